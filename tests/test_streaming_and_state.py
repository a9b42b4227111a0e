"""Streaming jobs against their batch equivalents, with restarts, reordering and replays."""

from __future__ import annotations

import glob
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from planmetrics.operators.current_state import (
    current_state_view,
    latest_records,
    merge_latest,
    merge_loads,
    read_current_state,
    registry_current_state,
    upsert_load,
)
from planmetrics.operators.measures import registry_keys
from planmetrics.sources import load_registry
from planmetrics.streaming import (
    append_distinct_rows,
    monthly_on_time_counts,
    read_dedup_table,
    read_late_rows,
    read_monthly_counts,
    registry_stream,
    start_current_state,
    start_dedup,
    start_monthly_late,
    start_operator_counts,
)
from tests.conftest import assert_same_rows, tables_dir


def split_by_month(folder: str, out: str, months: list[int]) -> None:
    """Write the registry rows of each listed month to its own Parquet file under ``out``."""
    table = pq.read_table(os.path.join(folder, "beneficiaries.parquet"))
    os.makedirs(out, exist_ok=True)
    for m in months:
        pq.write_table(table.filter(pc.equal(table["ref_month"], m)), os.path.join(out, f"beneficiaries_{m}.parquet"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def batch_counts(ben):
    keyed = registry_keys(ben).where("operator_id IS NOT NULL")
    return keyed.groupBy("operator_id").agg(
        F.count(F.lit(1)), F.count_if(F.col("age") <= 15), F.count_if(F.col("age") >= 60),
        F.count_if(F.col("age").between(15, 59)),
    )


def test_operator_counts_resume_after_restart(spark, scratch):
    d = tables_dir("sf0.001")
    src, result, ckpt = (os.path.join(scratch, x) for x in ("src", "result", "ckpt"))
    split_by_month(d, src, list(range(202301, 202307)))
    q = start_operator_counts(registry_stream(spark, src, max_files_per_trigger=2), result, ckpt)
    q.awaitTermination()
    split_by_month(d, src, list(range(202307, 202313)))
    q = start_operator_counts(registry_stream(spark, src, max_files_per_trigger=2), result, ckpt)
    q.awaitTermination()
    assert_same_rows(rows(spark.read.parquet(result)), rows(batch_counts(load_registry(spark, d))))


def test_monthly_late_counts_ignore_arrival_order_and_restarts(spark, scratch):
    d = tables_dir("sf0.001")
    src, counts, aside, ckpt = (os.path.join(scratch, x) for x in ("src", "counts", "late", "ckpt"))
    assert read_monthly_counts(spark, counts).count() == read_late_rows(spark, aside).count() == 0
    for months in ([202312, 202301, 202306, 202307], [m for m in range(202311, 202301, -1) if m not in (202306, 202307)]):
        split_by_month(d, src, months)
        start_monthly_late(registry_stream(spark, src, max_files_per_trigger=3), counts, aside, ckpt).awaitTermination()
    # A batch that ran before its progress was saved runs again.
    last = max(int(os.path.basename(p)) for p in glob.glob(os.path.join(ckpt, "commits", "[0-9]*")))
    for mark in (f"{last}", f".{last}.crc"):
        os.remove(os.path.join(ckpt, "commits", mark))
    start_monthly_late(registry_stream(spark, src, max_files_per_trigger=3), counts, aside, ckpt).awaitTermination()
    expected = monthly_on_time_counts(load_registry(spark, d))
    got = read_monthly_counts(spark, counts)
    assert_same_rows(rows(got), rows(expected))
    late_total = got.agg(F.sum("late_rows")).first()[0]
    late = registry_keys(read_late_rows(spark, aside)).where("operator_id IS NOT NULL")
    assert late_total > 0 and late.count() == late_total


def test_current_state_stream_with_late_months_and_replay(spark, scratch):
    d = tables_dir("sf0.001")
    src, table, ckpt = (os.path.join(scratch, x) for x in ("src", "table", "ckpt"))
    split_by_month(d, src, [202312, 202305, 202301, 202309])
    start_current_state(registry_stream(spark, src, max_files_per_trigger=1), table, ckpt).awaitTermination()
    split_by_month(d, src, [m for m in range(202301, 202313) if m not in (202312, 202305, 202301, 202309)])
    start_current_state(registry_stream(spark, src, max_files_per_trigger=2), table, ckpt).awaitTermination()
    expected = registry_current_state(load_registry(spark, d))
    assert_same_rows(rows(read_current_state(spark, table)), rows(expected), rel=0.0)


def test_dedup_stream_keeps_each_distinct_row_once(spark, scratch):
    d = tables_dir("sf0.001")
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    split_by_month(d, src, [202301, 202302])
    # The same month delivered a second time under another name: every row repeats.
    split_by_month(d, os.path.join(scratch, "again"), [202301])
    os.replace(os.path.join(scratch, "again", "beneficiaries_202301.parquet"), os.path.join(src, "beneficiaries_again.parquet"))
    start_dedup(registry_stream(spark, src, max_files_per_trigger=1), out, ckpt).awaitTermination()
    split_by_month(d, src, [202303])
    start_dedup(registry_stream(spark, src, max_files_per_trigger=1), out, ckpt).awaitTermination()
    ben = load_registry(spark, d).where(F.col("ref_month").isin(202301, 202302, 202303))
    got = read_dedup_table(spark, out)
    assert_same_rows(rows(got), rows(ben.distinct()), rel=0.0)


def test_upserts_in_any_order_equal_one_merge(spark):
    ben = load_registry(spark, tables_dir("sf0.001"))
    months = [202307, 202301, 202312, 202304, 202302, 202311, 202303, 202305, 202306, 202308, 202309, 202310]
    table = latest_records(ben.where(F.col("ref_month") == months[0]))
    for m in months[1:]:
        table = merge_latest(table, ben.where(F.col("ref_month") == m)).checkpoint(eager=True)
    replayed = merge_latest(table, ben.where(F.col("ref_month") == 202306))
    expected = rows(registry_current_state(ben))
    assert_same_rows(rows(current_state_view(table)), expected, rel=0.0)
    assert_same_rows(rows(current_state_view(replayed)), expected, rel=0.0)


def leave_unfinished(table, name, ben):
    """What a killed write leaves: data files without the mark of a finished one."""
    ben.write.parquet(os.path.join(table, name, "0"))
    os.remove(os.path.join(table, name, "0", "_SUCCESS"))


def test_loads_in_any_order_replayed_or_killed_give_one_state(spark, scratch):
    ben = load_registry(spark, tables_dir("sf0.001"))
    table, merged = os.path.join(scratch, "current"), os.path.join(scratch, "merged")
    assert read_current_state(spark, table).count() == 0
    leave_unfinished(table, "202302", ben.limit(3))
    for m in [202309, 202302, 202312, 202301, 202305, 202311, 202303, 202304, 202306, 202307, 202308, 202310, 202305]:
        upsert_load(spark, table, ben.where(F.col("ref_month") == m), str(m))
    expected = rows(registry_current_state(ben))
    assert_same_rows(rows(read_current_state(spark, table)), expected, rel=0.0)
    merge_loads(spark, table, merged)
    assert_same_rows(rows(read_current_state(spark, merged)), expected, rel=0.0)


def test_a_second_stream_adds_to_the_same_state(spark, scratch):
    d = tables_dir("sf0.001")
    table = os.path.join(scratch, "table")
    for name, months in (("a", [202301, 202302]), ("b", [202303])):
        split_by_month(d, os.path.join(scratch, name), months)
        stream = registry_stream(spark, os.path.join(scratch, name), max_files_per_trigger=1)
        start_current_state(stream, table, os.path.join(scratch, f"progress-{name}"), name).awaitTermination()
    expected = registry_current_state(load_registry(spark, d).where("ref_month <= 202303"))
    assert_same_rows(rows(read_current_state(spark, table)), rows(expected), rel=0.0)


def test_appended_rows_stay_distinct_over_replays_and_split_files(spark, scratch):
    ben = load_registry(spark, tables_dir("odd"))
    table = os.path.join(scratch, "clean")
    january, february = (ben.where(F.col("ref_month") == m) for m in (202301, 202302))
    leave_unfinished(table, "1", january.limit(5))
    half = january.where("bene_id % 2 = 0")
    for name, part in (("1", half), ("1", half), ("2", january), ("3", february.limit(0)), ("4", february.unionByName(january))):
        append_distinct_rows(spark, table, part, name)
    expected = rows(january.unionByName(february).distinct())
    assert_same_rows(rows(read_dedup_table(spark, table)), expected, rel=0.0)

"""Registry versions, stays, stored summaries and projections on made-up records and the test tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from planmetrics.jobs import history as jobs
from planmetrics.operators import churn, distinct_summaries, history
from planmetrics.operators.current_state import registry_current_state
from planmetrics.sources import REGISTRY_SCHEMA, load_registry
from tests.conftest import tables_dir


def record(bene: int, month: int, day: int, plan: int | None = 1, gone: str | None = None, operator: str | None = "000001") -> tuple:
    """A made-up registry row loaded on a day of 2024."""
    loaded = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return (bene, month, "f.csv", operator, "F", "1980", gone, "SP", "350000", plan, loaded)


def test_months_stay_as_they_were_known(spark):
    first = [record(1, 202301, 1), record(2, 202301, 1), record(1, 202302, 30)]
    late = [record(1, 202301, 60, plan=5), record(2, 202302, 60, gone="41"), record(2, 202301, 1)]
    table = lambda rows: spark.createDataFrame(rows, REGISTRY_SCHEMA)
    known = lambda rows, month, day: {
        (r.bene_id, r.plan_id, r.active) for r in history.month_as_known(history.registry_versions(table(rows)), month, f"2024-01-{day:02d} 12:00:00").collect()}
    for month in (202301, 202302):
        for day in (1, 2, 31):
            assert known(first, month, day) == known(first + late, month, day) == known(late[::-1] + first + first, month, day)
    versions = history.registry_versions(table(first + late))
    assert {(r.bene_id, r.plan_id) for r in history.month_as_known(versions, 202301, "2024-06-01").collect()} == {(1, 5), (2, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_month_as_known_now_is_the_current_state(spark, folder):
    ben = load_registry(spark, tables_dir(folder))
    columns = ("bene_id", "ref_month", "operator_id", "plan_id", "active")
    now = history.month_as_known(jobs.registry_as_known_on(spark, tables_dir(folder)), 999912, "2999-01-01").select(*columns)
    assert now.exceptAll(registry_current_state(ben).select(*columns)).count() == 0 == registry_current_state(ben).select(*columns).exceptAll(now).count()


def test_stays_end_with_the_next_other_record(spark):
    rows = [record(1, 202211, 1), record(1, 202301, 2), record(1, 202303, 3, plan=2), record(1, 202304, 4, plan=None), record(1, 202305, 5, gone="1"), record(2, 202306, 6)]
    stays = history.plan_stays(spark.createDataFrame(rows, REGISTRY_SCHEMA)).collect()
    assert {(r.bene_id, r.plan_id, r.months, r.ended) for r in stays} == {(1, 1, 4, True), (1, 2, 2, True), (2, 1, 0, False)}


def test_ranges_of_months_follow_from_their_summaries(spark, scratch):
    ben = load_registry(spark, tables_dir("sf0.01"))
    table = f"{scratch}/summaries"
    for month in (202301, 202302, 202304, 202305):
        for _ in range(2):  # a repeated delivery changes nothing
            distinct_summaries.store_month_summaries(spark, table, ben.where(f"ref_month = {month}"), f"month-{month}")
    found = {tuple(r)[:3]: (r.row_count, r.approx_beneficiaries) for r in distinct_summaries.distinct_per_range(spark, table).collect()}
    exact = duckdb.sql(f"""
        WITH b AS (SELECT TRY_CAST(trim(cd_operadora) AS INTEGER) AS op, ref_month, bene_id FROM '{tables_dir("sf0.01")}/beneficiaries.parquet'
                   WHERE ref_month IN (202301, 202302, 202304, 202305) AND regexp_full_match(trim(cd_operadora), '[0-9]+')),
        m AS (SELECT DISTINCT ref_month AS m FROM b)
        SELECT op, f.m, t.m, count(*), count(DISTINCT bene_id) FROM b JOIN m f ON f.m <= ref_month JOIN m t ON t.m >= ref_month GROUP BY ALL""").fetchall()
    assert set(found) == {r[:3] for r in exact}
    for *key, rows, people in exact:
        assert found[tuple(key)][0] == rows and abs(found[tuple(key)][1] - people) <= 0.05 * people


def test_records_that_tie_but_for_a_missing_operator_come_last(spark):
    rows = [record(1, 202301, 1, plan=7, operator=None), record(1, 202301, 1, plan=7), record(1, 202301, 1, plan=8)]
    changes = lambda more: {r.operator_id: r.changes for r in churn.plan_changes(spark.createDataFrame(rows + more, REGISTRY_SCHEMA)).collect()}
    assert changes([]) == {1: 1}
    assert changes([record(1, 202212, 0, plan=3)]) == {1: 2}

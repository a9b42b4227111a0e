"""Cancellations, entries, exits, plan changes and late corrections in the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.current_state import latest_records
from planmetrics.sources.readers import REGISTRY_COLUMNS

REGISTRY_COLUMN_NAMES = tuple(name for name, _ in REGISTRY_COLUMNS)


def cancellation_reason_counts(ben: DataFrame) -> DataFrame:
    """Cancelled rows and distinct beneficiaries per operator and raw cancellation reason."""
    rows = ben.select(
        C.operator_code().alias("operator_id"), F.col("cd_bene_motiv_cancelamento").alias("reason"), "bene_id"
    ).where(F.col("operator_id").isNotNull() & C.is_cancelled("reason"))
    return rows.groupBy("operator_id", "reason").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("bene_id").alias("beneficiaries")
    )


def monthly_cancellation_rate(ben: DataFrame) -> DataFrame:
    """Share of distinct registry records carrying a cancellation, per month and operator."""
    distinct_rows = ben.select(*REGISTRY_COLUMN_NAMES).distinct()
    keyed = distinct_rows.select(
        "ref_month", C.operator_code().alias("operator_id"), C.is_cancelled().alias("cancelled")
    ).where(F.col("operator_id").isNotNull())
    g = keyed.groupBy("ref_month", "operator_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("cancelled").alias("cancelled")
    )
    return g.select("ref_month", "operator_id", "records", "cancelled", C.percent("cancelled", "records").alias("cancel_pct"))


def monthly_entries_and_exits(ben: DataFrame) -> DataFrame:
    """Distinct beneficiaries entering and leaving each operator per month.

    One shuffle by (beneficiary, operator) gathers the first month and the set
    of months with a cancellation of each pair; that set is bounded by the
    number of distinct months. The pairs are then exploded into entry and exit
    events and counted per month with partial aggregation.
    """
    keyed = ben.select(
        "bene_id", "ref_month", C.operator_code().alias("operator_id"), C.is_cancelled().alias("cancelled")
    ).where(F.col("operator_id").isNotNull())
    pairs = keyed.groupBy("bene_id", "operator_id").agg(
        F.min("ref_month").alias("first_month"),
        F.collect_set(F.when(F.col("cancelled"), F.col("ref_month"))).alias("exit_months"),
    )
    events = pairs.select(
        "operator_id",
        F.inline(
            F.concat(
                F.array(F.struct(F.col("first_month").alias("ref_month"), F.lit(True).alias("entry"))),
                F.transform("exit_months", lambda m: F.struct(m.alias("ref_month"), F.lit(False).alias("entry"))),
            )
        ),
    )
    g = events.groupBy("ref_month", "operator_id").agg(
        F.count_if("entry").alias("entries"), F.count_if(~F.col("entry")).alias("exits")
    )
    return g.select("ref_month", "operator_id", "entries", "exits", (F.col("entries") - F.col("exits")).alias("net"))


def _record_order() -> list:
    """Total order of a beneficiary's records (every column takes part)."""
    return [
        F.col("ref_month").asc(),
        F.col("dt_carga").asc(),
        F.col("source_file").asc(),
        F.col("cd_plano").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in REGISTRY_COLUMN_NAMES[3:9]],
    ]


def plan_changes(ben: DataFrame) -> DataFrame:
    """Moves between two non-null plans on consecutive distinct records of a beneficiary.

    Neighbours are compared within each (beneficiary, month, UTC load day), so
    the records of one beneficiary are spread over many tasks. Each of these
    groups is reduced to its changes per operator, its first record and its
    last plan; a second window links the last plan of a group to the first
    record of the next. Repeated rows stand next to each other in the order
    and are never a change.
    """
    day = F.floor(F.unix_seconds("dt_carga") / 86_400)
    rows = ben.select(*REGISTRY_COLUMN_NAMES, C.operator_code().alias("operator_id"), day.alias("_day"))
    group = Window.partitionBy("bene_id", "ref_month", "_day").orderBy(*_record_order())
    rows = rows.select(
        "bene_id", "ref_month", "_day", "operator_id", "cd_plano",
        F.lag("cd_plano").over(group).alias("_before"),
        F.lag(F.lit(True)).over(group).isNull().alias("_first"),
        F.lead(F.lit(True)).over(group).isNull().alias("_last"),
    )
    plan = F.struct("cd_plano")
    groups = rows.groupBy("bene_id", "ref_month", "_day", "operator_id").agg(
        F.count_if(F.col("cd_plano") != F.col("_before")).alias("_inner"),
        F.max(F.when(F.col("_first"), plan)).alias("_opens"),
        F.max(F.when(F.col("_last"), plan)).alias("_closes"),
    )
    # The row that opens a group comes first in it, so all rows before it belong to earlier groups.
    earlier = Window.partitionBy("bene_id").orderBy("ref_month", "_day", F.col("_opens").isNull(), "operator_id")
    before = F.last("_closes", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    linked = groups.select("bene_id", "operator_id", "_inner", "_opens", before.alias("_before"))
    moved = F.coalesce(F.col("_opens.cd_plano") != F.col("_before.cd_plano"), F.lit(False)).cast("long")
    changes = linked.select("bene_id", "operator_id", (F.col("_inner") + moved).alias("changes"))
    return changes.where("operator_id IS NOT NULL AND changes > 0").groupBy("operator_id").agg(
        F.sum("changes").alias("changes"), F.count_distinct("bene_id").alias("beneficiaries")
    )


def late_correction_impact(ben: DataFrame, correction_suffix: str = "_retif.csv") -> DataFrame:
    """Regular against correction-file rows per month and operator, with the longest delay."""
    correction = F.coalesce(F.col("source_file").endswith(correction_suffix), F.lit(False))
    keyed = ben.select(
        "ref_month",
        C.operator_code().alias("operator_id"),
        correction.alias("correction"),
        C.whole_days_since("dt_carga", C.next_month_start("ref_month")).alias("delay_days"),
    ).where(F.col("operator_id").isNotNull())
    g = keyed.groupBy("ref_month", "operator_id").agg(
        F.count_if(~F.col("correction")).alias("regular_rows"),
        F.count_if("correction").alias("correction_rows"),
        F.max(F.when(F.col("correction"), F.col("delay_days"))).alias("max_delay_days"),
    )
    return g.select(
        "ref_month",
        "operator_id",
        "regular_rows",
        "correction_rows",
        C.percent("correction_rows", "regular_rows").alias("change_pct"),
        "max_delay_days",
    )


def insured_periods(ben: DataFrame) -> DataFrame:
    """Periods in which the latest record of a beneficiary is active with a readable operator.

    The beneficiary belongs to ``operator_id`` from month ``valid_from`` until
    before ``valid_to``, which is null for a period that still lasts.
    """
    monthly = latest_records(ben.where("ref_month IS NOT NULL"), ("bene_id", "ref_month")).select(
        "bene_id", "ref_month", F.when(C.is_active(), C.operator_code()).alias("operator_id")
    )
    months = Window.partitionBy("bene_id").orderBy("ref_month")
    before = monthly.withColumn("_before", F.lag("operator_id").over(months))
    changes = before.where(~F.col("operator_id").eqNullSafe(F.col("_before")))
    periods = changes.select("bene_id", "operator_id", F.col("ref_month").alias("valid_from"), F.lead("ref_month").over(months).alias("valid_to"))
    return periods.where("operator_id IS NOT NULL")


def _moves(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Periods that begin (``gained``) and end (``lost``) in each month, per ``keys``."""
    begins, ends = (
        F.struct(F.col(month).alias("ref_month"), F.lit(1 - end).cast("long").alias("gained"), F.lit(end).cast("long").alias("lost"))
        for month, end in (("valid_from", 0), ("valid_to", 1))
    )
    moves = periods.select(*keys, F.inline(F.array(begins, ends))).where("ref_month IS NOT NULL")
    return moves.groupBy(*keys, "ref_month").agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))


def _in_every_month(groups: DataFrame, first: str, moves: DataFrame, months: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group and month from ``first`` on, with its moves and its running ``current_count``.

    Only counts are joined here: ``months`` has one row per month.
    """
    rows = groups.join(F.broadcast(months), F.col("ref_month") >= F.col(first)).join(moves, [*keys, "ref_month"], "left")
    rows = rows.fillna(0, ["gained", "lost"])
    so_far = Window.partitionBy(*keys).orderBy("ref_month")
    return rows.withColumn("current_count", F.sum(F.col("gained") - F.col("lost")).over(so_far))


def _months(ben: DataFrame) -> DataFrame:
    return ben.select("ref_month").where("ref_month IS NOT NULL").distinct()


def registry_month_over_month(ben: DataFrame) -> DataFrame:
    """Beneficiaries that every operator gained and lost from one month to the next.

    A beneficiary counts for the operator of its latest record up to the month,
    while that record is active. Counts are summed up from the changes between
    a beneficiary's monthly records, so no month needs a snapshot of its own.
    """
    moves = _moves(insured_periods(ben), ["operator_id"])
    operators = moves.groupBy("operator_id").agg(F.min("ref_month").alias("_first"))
    months = _months(ben).withColumn("_earlier", F.lag("ref_month").over(Window.orderBy("ref_month")))
    rows = _in_every_month(operators, "_first", moves, months, ["operator_id"])
    rows = rows.withColumn("previous_count", F.col("current_count") - F.col("gained") + F.col("lost"))
    rows = rows.where("_earlier IS NOT NULL AND (previous_count > 0 OR current_count > 0)")
    return rows.select("ref_month", "operator_id", "previous_count", "gained", "lost", "current_count")


def retention_by_entry_month(ben: DataFrame) -> DataFrame:
    """Share of the beneficiaries who entered an operator in the same month that it still insures in each later one.

    A beneficiary enters an operator with its first row there. Who cancels and
    comes back is retained again from then on.
    """
    keys = ["operator_id", "entry_month"]
    rows = ben.select("bene_id", "ref_month", C.operator_code().alias("operator_id")).where("operator_id IS NOT NULL AND ref_month IS NOT NULL")
    entries = rows.groupBy("bene_id", "operator_id").agg(F.min("ref_month").alias("entry_month"))
    periods = insured_periods(ben).alias("p").join(
        entries.alias("e"), F.col("p.bene_id").eqNullSafe(F.col("e.bene_id")) & (F.col("p.operator_id") == F.col("e.operator_id"))
    ).select("p.operator_id", "entry_month", "valid_from", "valid_to")
    entered = entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("entered"))
    rows = _in_every_month(entered, "entry_month", _moves(periods, keys), _months(ben), keys)
    month_number = lambda c: F.floor(F.col(c) / 100) * 12 + F.col(c) % 100
    since = (month_number("ref_month") - month_number("entry_month")).cast("int").alias("months_since_entry")
    rows = rows.withColumnRenamed("current_count", "retained")
    return rows.select(*keys, "ref_month", since, "entered", "retained", C.percent("retained", "entered").alias("retention_pct"))

"""What the registry said at any time, and how long people stay in a plan."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.current_state import current_state_view, latest_records
from planmetrics.operators.network import plan_contract_types


def registry_versions(ben: DataFrame) -> DataFrame:
    """Every version of a beneficiary's record of a month: one row from each load time that changed it.

    A version holds from ``known_from`` until ``known_to``, null for the last
    one. The record known at an instant is the latest loaded one, so each load
    time counts with its winning record and later loads never touch a version
    but for its end. Repeated rows and the order of loads make no difference.
    """
    known = current_state_view(latest_records(ben, ("bene_id", "ref_month", "dt_carga")))
    state = F.struct("operator_id", "plan_id", "active")
    loads = Window.partitionBy("bene_id", "ref_month").orderBy("load_time")
    first = F.lag(F.lit(True)).over(loads).isNull()
    changed = known.withColumn("_new", first | ~state.eqNullSafe(F.lag(state).over(loads))).where("_new")
    return changed.select(
        "bene_id", "ref_month", F.col("load_time").alias("known_from"), F.lead("load_time").over(loads).alias("known_to"), "operator_id", "plan_id", "active")


def month_as_known(versions: DataFrame, ref_month: int, known_at: _dt.datetime | str) -> DataFrame:
    """The registry of ``ref_month`` as it was known at an instant: per beneficiary, the version of the latest month up to then."""
    at = F.lit(known_at).cast("timestamp")
    known = versions.where((F.col("ref_month") <= ref_month) & (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
    latest = Window.partitionBy("bene_id").orderBy(F.desc("ref_month"))
    return known.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank")


def _month_number(ref_month: Column) -> Column:
    return F.floor(ref_month / 100).cast("int") * 12 + ref_month % 100


def plan_stays(ben: DataFrame) -> DataFrame:
    """Unbroken stays of beneficiaries in a plan: ``plan_id``, ``months`` of stay, and whether it has ``ended``.

    Each month counts with its latest record; active records without a plan say
    nothing. A stay ends with the next record that differs; without one it still
    runs in the registry's last month.
    """
    last = F.lit(ben.agg(F.max("ref_month")).first()[0]).cast("int")
    monthly = latest_records(ben, ("bene_id", "ref_month")).select("bene_id", "ref_month", C.is_active().alias("active"), F.col("cd_plano").alias("plan_id"))
    plan = F.when(F.col("active"), F.col("plan_id"))  # null once a beneficiary has left
    records = monthly.where("not active or plan_id is not null").select("bene_id", "ref_month", plan.alias("plan_id"))
    months = Window.partitionBy("bene_id").orderBy("ref_month")
    starts = records.withColumn("_before", F.lag("plan_id").over(months)).where(~F.col("plan_id").eqNullSafe(F.col("_before")))
    stays = starts.withColumn("_until", F.lead("ref_month").over(months)).where(F.col("plan_id").isNotNull())
    length = _month_number(F.coalesce("_until", last)) - _month_number(F.col("ref_month"))
    return stays.select("bene_id", "plan_id", length.cast("int").alias("months"), F.col("_until").isNotNull().alias("ended"))


def plan_survival(ben: DataFrame, prov: DataFrame) -> DataFrame:
    """Share of stays in a plan that outlast each number of months, per contract type (product-limit estimate).

    Stays that still run count as at risk up to their length so far.
    """
    per_plan = plan_stays(ben).groupBy("plan_id", "months").agg(F.count("*").alias("n"), F.count_if("ended").alias("n_ended"))
    kinds = plan_contract_types(prov).withColumnRenamed("plan", "plan_id")
    lengths = per_plan.join(kinds, "plan_id", "left").groupBy(F.coalesce("kind", F.lit("unknown")).alias("contract_type"), "months").agg(
        F.sum("n").alias("n"), F.sum("n_ended").alias("ended"))
    kind = Window.partitionBy("contract_type")
    lengths = lengths.withColumn("at_risk", F.sum("n").over(kind.orderBy(F.desc("months")))).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(kind.orderBy("months"))
    return lengths.select("contract_type", "months", "at_risk", "ended", survival.alias("survival"))


def lapsed_beneficiaries(latest: DataFrame, months: int = 3) -> DataFrame:
    """Beneficiaries whose last record is active but at least ``months`` older than the newest month of all.

    ``latest`` holds the winning raw record of every beneficiary.
    """
    newest = F.lit(latest.agg(F.max("ref_month")).first()[0]).cast("int")
    missing = (_month_number(newest) - _month_number(F.col("ref_month"))).cast("int")
    rows = current_state_view(latest).where("active").withColumn("months_missing", missing)
    return rows.where(F.col("months_missing") >= months).select("bene_id", "operator_id", "plan_id", F.col("ref_month").alias("last_month"), "months_missing")

"""Monthly releases of the operator indicators, counted over insured people, and renewed when late files change them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.current_state import latest_records
from planmetrics.operators.indicators import with_indicators
from planmetrics.operators.network import plan_contract_types
from planmetrics.sources.readers import schema_of
from planmetrics.sources.tables import add_load, read_loads

RELEASE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("ref_month", "int"),
    ("operator_id", "int"),
    ("beneficiaries", "bigint"),
    ("young_count", "bigint"),
    ("elderly_count", "bigint"),
    ("working_age_count", "bigint"),
    ("corporate_count", "bigint"),
    ("individual_count", "bigint"),
    ("affinity_count", "bigint"),
    ("collective_pct", "double"),
    ("elderly_pct", "double"),
    ("dependency_ratio", "double"),
    ("ageing_index", "double"),
    ("mean_age", "double"),
)
_NAMES = [name for name, _ in RELEASE_COLUMNS]


def monthly_indicators(ben: DataFrame, prov: DataFrame) -> DataFrame:
    """Indicators of every month and operator over the people it insures then.

    A person counts with the latest record up to the month, while that is
    active. People are counted where their record changes; the counts per
    operator, plan and birth year, not the people, are then carried on to later
    months. ``mean_age`` is that of all people insured in the month, those
    without a readable operator included.
    """
    dated = ben.where("ref_month IS NOT NULL")
    state = F.struct(C.operator_code().alias("operator_id"), C.birth_year().alias("birth_year"), F.col("cd_plano").alias("plan"))
    monthly = latest_records(dated, ("bene_id", "ref_month")).select("bene_id", "ref_month", F.when(C.is_active(), state).alias("now"))
    monthly = monthly.withColumn("before", F.lag("now").over(Window.partitionBy("bene_id").orderBy("ref_month")))
    step = lambda state, n: F.struct(F.col(state).alias("state"), F.lit(n).alias("n"))
    steps = monthly.where(~F.col("now").eqNullSafe(F.col("before"))).select(F.col("ref_month").alias("since"), F.inline(F.array(step("now", 1), step("before", -1))))
    counts = steps.where("state IS NOT NULL").groupBy("since", "state").agg(F.sum("n").alias("n")).select("since", "state.*", "n")
    counts = counts.join(plan_contract_types(prov), "plan", "left").groupBy("since", "operator_id", "birth_year", "kind").agg(F.sum("n").alias("n"))
    months = dated.select("ref_month").distinct()
    people = counts.join(F.broadcast(months), F.col("since") <= F.col("ref_month"))
    age = C.age_in_years(F.col("birth_year"), F.floor(F.col("ref_month") / 100))
    total = lambda when: F.sum(F.when(when, F.col("n")).otherwise(0))
    report = people.groupBy("ref_month", "operator_id").agg(
        F.sum("n").alias("beneficiary_count"),
        total(C.young(age)).alias("young_count"),
        total(C.elderly(age)).alias("elderly_count"),
        total(C.working_age(age)).alias("working_age_count"),
        *[total(F.col("kind") == kind).alias(f"{kind}_count") for kind in ("corporate", "individual", "affinity")],
        F.sum(age * F.col("n")).alias("age_sum"),
        total(age.isNotNull()).alias("age_count"),
    )
    month = Window.partitionBy("ref_month")
    report = report.withColumn("mean_age", F.try_divide(F.sum("age_sum").over(month), F.sum("age_count").over(month)).cast("double"))
    report = with_indicators(report.where("operator_id IS NOT NULL AND beneficiary_count > 0"))
    return report.withColumnRenamed("beneficiary_count", "beneficiaries").select(*_NAMES)


def publish_months(spark: SparkSession, table: str, ben: DataFrame, prov: DataFrame, name: str, since: int | None = None) -> None:
    """Release every month of ``ben`` from ``since`` on, as release ``name`` of ``table``.

    Of two releases of a month, the one with the greater ``name`` counts. Rows
    that arrive late change no month before their own, so the smallest
    ``ref_month`` among them is the ``since`` of the next release. Publishing
    the same release again changes nothing.
    """
    wanted = F.lit(True) if since is None else F.col("ref_month") >= since
    # A row without an operator marks the month as released, should it have no people.
    marks = ben.where("ref_month IS NOT NULL").select("ref_month").distinct()
    rows = monthly_indicators(ben, prov).unionByName(marks, allowMissingColumns=True).where(wanted)
    add_load(spark, table, name, rows.withColumn("release", F.lit(name)))


def read_releases(spark: SparkSession, table: str) -> DataFrame:
    """The last release of every month."""
    rows = read_loads(spark, table, schema_of((*RELEASE_COLUMNS, ("release", "string"))))
    last = rows.groupBy("ref_month").agg(F.max("release").alias("release"))
    return rows.join(last, ["ref_month", "release"]).where("operator_id IS NOT NULL").select(*_NAMES)

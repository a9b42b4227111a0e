"""Distinct beneficiaries of any range of months from one small stored summary per operator and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planmetrics.functions import columns as C
from planmetrics.sources.tables import add_load, read_loads

SUMMARY_SCHEMA = StructType().add("operator_id", "integer").add("ref_month", "integer").add("row_count", "long").add("people", "binary")
LOG_SIZE = 14  # summaries of at most 16 kB, with a standard error below 1%


def month_summaries(ben: DataFrame) -> DataFrame:
    """Rows and a sketch of the distinct beneficiaries of every operator and month."""
    rows = ben.select(C.operator_code().alias("operator_id"), "ref_month", "bene_id").where(F.col("operator_id").isNotNull())
    return rows.groupBy("operator_id", "ref_month").agg(F.count("*").alias("row_count"), F.hll_sketch_agg("bene_id", LOG_SIZE).alias("people"))


def store_month_summaries(spark: SparkSession, table: str, ben: DataFrame, name: str) -> None:
    """Add the summaries of new months to a table; a delivery of the same ``name`` is added once."""
    add_load(spark, table, name, month_summaries(ben))


def distinct_per_range(spark: SparkSession, table: str) -> DataFrame:
    """For every operator and range of stored months in which it has rows: their number and the estimated distinct beneficiaries.

    Only the summaries are read. From each first month on, an operator's
    sketches are merged one after the other; a month without rows repeats the
    result before it. The driver gets the list of months.
    """
    stored = read_loads(spark, table, SUMMARY_SCHEMA)
    months = F.array(*[F.lit(r[0]) for r in stored.select("ref_month").distinct().orderBy("ref_month").collect()]).cast("array<int>")
    started = stored.withColumn("from_month", F.explode(F.filter(months, lambda m: m <= F.col("ref_month"))))
    ordered = Window.partitionBy("operator_id", "from_month").orderBy("ref_month")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = started.select(
        "operator_id", "from_month", "ref_month", F.lead("ref_month").over(ordered).alias("_next"), F.sum("row_count").over(so_far).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("people").over(so_far)).alias("approx_beneficiaries"))
    until = F.filter(months, lambda m: (m >= F.col("ref_month")) & (F.col("_next").isNull() | (m < F.col("_next"))))
    return merged.select("operator_id", "from_month", F.explode(until).alias("to_month"), "row_count", "approx_beneficiaries")

"""Jobs over the registry's past and future: versions, stays in a plan, stored summaries and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planmetrics.operators import distinct_summaries as D
from planmetrics.operators import history as H
from planmetrics.operators import projection as P
from planmetrics.plans import releases as R
from planmetrics.sources import load_providers, load_registry, new_work_dir, write_table
from planmetrics.sources.workspace import checkpoint_root


def registry_as_known_on(spark: SparkSession, tables: str) -> DataFrame:
    """Write the versions of every beneficiary's monthly records; ``month_as_known`` reads any month from them as of any instant."""
    versions, out = H.registry_versions(load_registry(spark, tables)), new_work_dir(spark, "registry_versions")
    write_table(versions, out)
    return spark.read.schema(versions.schema).parquet(out)


def plan_survival(spark: SparkSession, tables: str) -> DataFrame:
    """How long people stay in a plan, per contract type."""
    return H.plan_survival(load_registry(spark, tables), load_providers(spark, tables))


def stored_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Store a summary per operator and month; answer every range of months from the summaries."""
    table = new_work_dir(spark, "month_summaries")
    D.store_month_summaries(spark, table, load_registry(spark, tables), "registry")
    return D.distinct_per_range(spark, table)


def ageing_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Age indicators of every operator for the next ten years, without new members."""
    checkpoint_root(spark)
    return P.ageing_projection(load_registry(spark, tables))


def monthly_indicator_release(spark: SparkSession, tables: str) -> DataFrame:
    """Release every month's indicators from the regular files, then renew the months that the correction files change."""
    ben, prov, table = load_registry(spark, tables), load_providers(spark, tables), new_work_dir(spark, "monthly_indicators")
    correction = F.coalesce(F.col("source_file").endswith("_retif.csv"), F.lit(False))
    R.publish_months(spark, table, ben.where(~correction), prov, "1-regular")
    changed_from = ben.where(correction).agg(F.min("ref_month")).first()[0]
    if changed_from is not None:
        R.publish_months(spark, table, ben, prov, "2-corrected", changed_from)
    return R.read_releases(spark, table)

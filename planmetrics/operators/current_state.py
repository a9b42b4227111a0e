"""Current state of the registry: one row per beneficiary, the latest record winning.

The winner is the record with the greatest reference month, then the greatest
load time; among records equal in both, the smallest source file, then the
smallest plan (nulls last), then the remaining columns in order, so the choice
never depends on row order. Because the rule is a total order, merging loads
in any order, one at a time or all at once, and replaying a load all give the
same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.sources.readers import REGISTRY_COLUMNS, REGISTRY_SCHEMA
from planmetrics.sources.tables import add_load, read_loads

_RAW_COLUMNS = [n for n, _ in REGISTRY_COLUMNS]
CURRENT_STATE_COLUMNS = ("bene_id", "operator_id", "birth_year", "plan_id", "ref_month", "load_time", "active")


def latest_first() -> list[Column]:
    """Ordering of a beneficiary's records, the winning record first."""
    return [
        F.col("ref_month").desc_nulls_last(),
        F.col("dt_carga").desc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("cd_plano").asc_nulls_last(),
        F.col("cd_operadora").asc_nulls_last(),
        F.col("dt_nascimento").asc_nulls_last(),
        F.col("cd_bene_motiv_cancelamento").asc_nulls_last(),
        F.col("tp_sexo").asc_nulls_last(),
        F.col("sg_uf").asc_nulls_last(),
        F.col("cd_municipio").asc_nulls_last(),
    ]


def latest_records(ben: DataFrame, by: tuple[str | Column, ...] = ("bene_id",)) -> DataFrame:
    """The winning raw record of each beneficiary, or of each value of ``by``.

    ``row_number() ... = 1`` lets Spark insert a partial per-key limit before the
    shuffle (window group limit), so each task ships at most one record per
    beneficiary it has seen.
    """
    w = Window.partitionBy(*by).orderBy(*latest_first())
    return ben.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def merge_latest(current: DataFrame, load: DataFrame) -> DataFrame:
    """Upsert a load into a table of latest raw records; an older record never wins."""
    return latest_records(current.unionByName(load.select(*current.columns)))


def current_state_view(latest: DataFrame) -> DataFrame:
    """Typed columns of a latest-records table."""
    return latest.select(
        "bene_id",
        C.operator_code().alias("operator_id"),
        C.birth_year().alias("birth_year"),
        F.col("cd_plano").alias("plan_id"),
        "ref_month",
        F.col("dt_carga").alias("load_time"),
        C.is_active().alias("active"),
    )


def registry_current_state(ben: DataFrame) -> DataFrame:
    """One typed row per beneficiary from all registry loads at once."""
    return current_state_view(latest_records(ben))


def upsert_load(spark: SparkSession, table: str, load: DataFrame, name: str) -> None:
    """Add one registry load to a keyed table, as the latest record of each of its beneficiaries.

    Only the load itself is read and written. ``name`` identifies it: adding a
    load of the same name again changes nothing. Loads may come in any order,
    since readers apply the latest-record rule across all of them.
    """
    add_load(spark, table, name, latest_records(load.select(*_RAW_COLUMNS)))


def read_latest_records(spark: SparkSession, table: str) -> DataFrame:
    """The winning raw record of each beneficiary over all loads of a keyed table."""
    return latest_records(read_loads(spark, table, REGISTRY_SCHEMA))


def merge_loads(spark: SparkSession, table: str, merged: str, name: str = "merged") -> None:
    """Write the state of ``table`` as a single load of another table, for faster reads."""
    add_load(spark, merged, name, read_latest_records(spark, table))


def read_current_state(spark: SparkSession, table: str) -> DataFrame:
    """Typed current-state rows of a keyed table; no rows before its first load."""
    return current_state_view(read_latest_records(spark, table))


def beneficiary_history(ben: DataFrame) -> DataFrame:
    """Periods with the same operator, plan and status of every beneficiary.

    Each month counts with its latest record. A period starts in ``valid_from``
    and no longer holds from ``valid_to`` on, which is null for the last one.
    """
    monthly = latest_records(ben, ("bene_id", "ref_month")).select(
        "bene_id", "ref_month", F.struct(C.operator_code().alias("operator_id"), F.col("cd_plano").alias("plan_id"), C.is_active().alias("active")).alias("state")
    )
    months = Window.partitionBy("bene_id").orderBy("ref_month")
    starts = monthly.withColumn("_before", F.lag("state").over(months)).where(~F.col("state").eqNullSafe(F.col("_before")))
    return starts.select("bene_id", F.col("ref_month").alias("valid_from"), F.lead("ref_month").over(months).alias("valid_to"), "state.*")

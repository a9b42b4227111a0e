"""Loading raw deliveries into typed tables, with a quarantine for unusable operator codes.

Each load is one pass over the input and one write: accepted and quarantined
rows are written together, partitioned by ``load_status``, so the clean table
(``<out>/load_status=accepted``) and the quarantine
(``<out>/load_status=quarantined``) are separate folders produced by the same
job. Writes replace the target, so loading the same files again leaves the
same tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.sources.readers import PROVIDER_SCHEMA, REGISTRY_SCHEMA
from planmetrics.sources.writers import write_table

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

REGISTRY_TABLE_COLUMNS = (
    "bene_id",
    "ref_month",
    "operator_id",
    "sex",
    "birth_year",
    "age",
    "cancelled",
    "sg_uf",
    "plan_id",
    "source_file",
    "load_time",
)
REGISTRY_QUARANTINE_COLUMNS = ("bene_id", "ref_month", "source_file", "raw_operator", "reason")
PROVIDER_TABLE_COLUMNS = ("plan_id", "operator_id", "contract_class", "contract_type", "state", "provider_code")
PROVIDER_QUARANTINE_COLUMNS = (
    "id_plano",
    "raw_operator",
    "contratacao",
    "de_tipo_contratacao",
    "sg_uf",
    "cd_cnes",
    "nm_prestador",
    "cd_municipio",
    "reason",
)


def operator_reject_reason(raw: str = "cd_operadora"):
    """``missing_operator`` for null or blank codes, ``bad_operator`` for unreadable ones, else null."""
    code = F.col(raw)
    return (
        F.when(code.isNull() | (F.trim(code) == ""), F.lit("missing_operator"))
        .when(C.operator_code(raw).isNull(), F.lit("bad_operator"))
    )


def normalise_registry(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Typed registry rows plus the quarantine columns and ``load_status``."""
    birth = C.birth_year()
    reason = operator_reject_reason()
    return ben.select(
        "bene_id",
        "ref_month",
        C.operator_code().alias("operator_id"),
        C.clean_sex().alias("sex"),
        birth.alias("birth_year"),
        C.age_in_years(birth, C.as_of_year(as_of)).alias("age"),
        C.is_cancelled().alias("cancelled"),
        "sg_uf",
        F.col("cd_plano").alias("plan_id"),
        "source_file",
        F.col("dt_carga").alias("load_time"),
        F.col("cd_operadora").alias("raw_operator"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)).alias("load_status"),
    )


def ingest_registry(ben: DataFrame, out: str, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> tuple[str, str]:
    """Write the typed registry partitioned by ``ref_month`` and its quarantine; returns both paths.

    No repartition precedes the write: registry files arrive one month at a
    time, so each scan task already holds few months and writes few files.
    """
    write_table(normalise_registry(ben, as_of), out, partition_by=["load_status", "ref_month"])
    return f"{out}/load_status={ACCEPTED}", f"{out}/load_status={QUARANTINED}"


def _read_part(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """One ``load_status`` part of an ingested table; no rows where the load had none of that status."""
    folder, status = path.rsplit("/load_status=", 1)
    return spark.read.schema(written.schema).parquet(folder).where(F.col("load_status") == status)


def _registry_part(spark: SparkSession, path: str) -> DataFrame:
    return _read_part(spark, path, normalise_registry(spark.createDataFrame([], REGISTRY_SCHEMA)))


def _provider_part(spark: SparkSession, path: str) -> DataFrame:
    return _read_part(spark, path, normalise_providers(spark.createDataFrame([], PROVIDER_SCHEMA)))


def read_registry_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean registry table written by :func:`ingest_registry`."""
    return _registry_part(spark, path).select(*REGISTRY_TABLE_COLUMNS)


def read_registry_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine written by :func:`ingest_registry`."""
    return _registry_part(spark, path).select(*REGISTRY_QUARANTINE_COLUMNS)


def registry_rejects(ben: DataFrame) -> DataFrame:
    """The quarantine columns of the registry rows without a usable operator code."""
    return normalise_registry(ben).where(F.col("reason").isNotNull()).select(*REGISTRY_QUARANTINE_COLUMNS)


def normalise_providers(prov: DataFrame) -> DataFrame:
    """Typed provider rows (labels untouched) plus the raw columns needed by the quarantine."""
    reason = operator_reject_reason()
    return prov.select(
        F.col("id_plano").alias("plan_id"),
        C.operator_code().alias("operator_id"),
        F.col("contratacao").alias("contract_class"),
        F.col("de_tipo_contratacao").alias("contract_type"),
        F.col("sg_uf").alias("state"),
        F.col("cd_cnes").alias("provider_code"),
        F.col("nm_prestador").alias("provider_name"),
        F.col("cd_municipio").alias("municipality"),
        F.col("cd_operadora").alias("raw_operator"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)).alias("load_status"),
    )


def ingest_providers(prov: DataFrame, out: str) -> tuple[str, str]:
    """Write the typed plan-provider table and its quarantine; returns both paths."""
    write_table(normalise_providers(prov), out, partition_by=["load_status"])
    return f"{out}/load_status={ACCEPTED}", f"{out}/load_status={QUARANTINED}"


def read_provider_table(spark: SparkSession, path: str) -> DataFrame:
    return _provider_part(spark, path).select(*PROVIDER_TABLE_COLUMNS)


def _quarantined_providers(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("plan_id").alias("id_plano"),
        "raw_operator",
        F.col("contract_class").alias("contratacao"),
        F.col("contract_type").alias("de_tipo_contratacao"),
        F.col("state").alias("sg_uf"),
        F.col("provider_code").alias("cd_cnes"),
        F.col("provider_name").alias("nm_prestador"),
        F.col("municipality").alias("cd_municipio"),
        "reason",
    )


def provider_rejects(prov: DataFrame) -> DataFrame:
    """The plan-provider rows without a usable operator code, and why they are rejected."""
    return _quarantined_providers(normalise_providers(prov).where(F.col("reason").isNotNull()))


def read_provider_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine written by :func:`ingest_providers`."""
    return _quarantined_providers(_provider_part(spark, path))

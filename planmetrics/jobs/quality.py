"""Jobs that load, clean and check the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators import quality as Q
from planmetrics.operators.current_state import beneficiary_history as history_of
from planmetrics.operators.current_state import read_current_state, upsert_load
from planmetrics.plans import ingest as I
from planmetrics.sources import (
    load_operator_list,
    load_providers,
    load_registry,
    new_work_dir,
    read_plan_providers,
    write_table,
)


def _written(rows: DataFrame, out: str) -> DataFrame:
    write_table(rows, out)
    return rows.sparkSession.read.schema(rows.schema).parquet(out)


def registry_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load the registry into a typed table partitioned by month; return the clean table."""
    accepted, _ = I.ingest_registry(load_registry(spark, tables), new_work_dir(spark, "registry_ingest"))
    return I.read_registry_table(spark, accepted)


def registry_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Write the registry rows rejected for an unusable operator code to a quarantine table; return them."""
    rejected = I.registry_rejects(load_registry(spark, tables))
    return _written(rejected, new_work_dir(spark, "registry_quarantine"))


def provider_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Write the plan-provider rows rejected for an unusable operator code to a quarantine table; return them."""
    rejected = I.provider_rejects(load_providers(spark, tables)).select("id_plano", "cd_cnes", "raw_operator", "reason")
    return _written(rejected, new_work_dir(spark, "provider_quarantine"))


def provider_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load the plan-provider table into a typed table; return the accepted rows."""
    accepted, _ = I.ingest_providers(load_providers(spark, tables), new_work_dir(spark, "provider_ingest"))
    return I.read_provider_table(spark, accepted)


def registry_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Write the deduplicated registry (with each row's copy count); summarise per file."""
    out = new_work_dir(spark, "registry_dedup")
    write_table(Q.copies_per_row(load_registry(spark, tables)), out)
    return Q.dedup_summary(spark.read.parquet(out), ["source_file"])


def provider_csv_ingest(spark: SparkSession, files: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Load plan-provider CSV files in the given encoding into a typed table; return the accepted rows."""
    prov = read_plan_providers(spark, files, encoding=encoding, fmt="csv", line_breaks=True)
    accepted, _ = I.ingest_providers(prov, new_work_dir(spark, "provider_csv_ingest"))
    return I.read_provider_table(spark, accepted)


def provider_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Write the deduplicated plan-provider table; summarise per operator."""
    out = new_work_dir(spark, "provider_dedup")
    write_table(Q.copies_per_row(load_providers(spark, tables)), out)
    return Q.dedup_summary(spark.read.parquet(out), [C.operator_code().alias("operator_id")])


def registry_current_state(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each monthly load into a keyed table of latest records; return its typed view.

    Each month is read with a pushed-down month filter and written once, one
    row per beneficiary. Later deliveries are added with further calls of
    ``upsert_load`` on the same table folder.
    """
    ben = load_registry(spark, tables)
    months = [r[0] for r in ben.select("ref_month").distinct().orderBy("ref_month").collect()]
    table = new_work_dir(spark, "registry_current_state")
    for month in months:
        upsert_load(spark, table, ben.where(F.col("ref_month").eqNullSafe(month)), f"month-{month}")
    return read_current_state(spark, table)


def source_file_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per-file load summary of the registry."""
    return Q.source_file_summary(load_registry(spark, tables))


def data_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Column-by-column profile of both raw inputs."""
    return Q.data_quality_profile(load_registry(spark, tables), load_providers(spark, tables))


def plan_contract_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Plans whose rows disagree on contract label or operator."""
    return Q.plan_contract_conflicts(load_providers(spark, tables))


def operator_code_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw operator text with its parsed code and row counts."""
    return Q.operator_code_parse(load_registry(spark, tables), load_providers(spark, tables))


def birth_year_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw birth text with the birth year it gives."""
    return Q.birth_year_parse(load_registry(spark, tables))


def contract_label_map(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw contract label with its canonical type."""
    return Q.contract_label_map(load_providers(spark, tables))


def unmatched_plan_refs(spark: SparkSession, tables: str) -> DataFrame:
    """Registry plan references with no plan in the plan-provider table."""
    return Q.unmatched_plan_refs(load_registry(spark, tables), load_providers(spark, tables))


def operator_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Operators missing from the registry, the provider table or the saved list."""
    return Q.operator_coverage_gaps(
        load_registry(spark, tables), load_providers(spark, tables), load_operator_list(spark, tables)
    )


def operator_code(spark: SparkSession, tables: str) -> DataFrame:
    """Raw and parsed operator code of every plan-provider row."""
    prov = load_providers(spark, tables)
    return prov.select("cd_operadora", C.operator_code().alias("operator_id"))


def birth_year(spark: SparkSession, tables: str) -> DataFrame:
    """Raw birth field and parsed birth year of every registry row."""
    ben = load_registry(spark, tables)
    return ben.select("dt_nascimento", C.birth_year().alias("birth_year"))


def read_operator_list(spark: SparkSession, tables: str) -> DataFrame:
    """The saved operator list."""
    return load_operator_list(spark, tables)


def beneficiary_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write the periods of every beneficiary (operator, plan and status) as a table; return it."""
    return _written(history_of(load_registry(spark, tables)), new_work_dir(spark, "beneficiary_history"))

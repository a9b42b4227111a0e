"""Sinks: CSV reports, per-operator report folders, the operator list and Parquet tables.

Every writer replaces the content of its target folder (Spark's ``overwrite``
save mode), so rerunning a job never appends a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Portuguese column headers of the single-operator CSV export layout, by report column.
SOURCE_HEADERS = {
    "beneficiary_count": "Beneficiários Totais",
    "provider_rows": "Tamanho da PP_HOSPITALARES",
    "young_count": "P15",
    "elderly_count": "P60",
    "working_age_count": "P1559",
    "corporate_count": "COLETIVO EMPRESARIAL",
    "individual_count": "INDIVIDUAL OU FAMILIAR",
    "affinity_count": "COLETIVO ADESÃO",
    "collective_count": "TOTAL EM COLETIVO",
    "contract_total": "TOTAL",
    "collective_pct": "PERCENTUAL EM COLETIVO",
    "elderly_pct": "IDOSOS",
    "dependency_ratio": "RAZÃO DE DEPENDÊNCIA",
    "ageing_index": "ÍNDICE DE ENVELHECIMENTO",
    "mean_age": "IDADE MÉDIA",
}


def write_csv(df: DataFrame, path: str, sep: str = ",", partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV with a header line per file; nulls become empty fields."""
    writer = df.write.mode("overwrite").option("header", True).option("sep", sep).option("encoding", "UTF-8")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a folder written by :func:`write_csv` back with a fixed schema, checking the header names."""
    return spark.read.schema(schema).option("header", True).option("sep", sep).option("enforceSchema", False).csv(path)


def write_report(report: DataFrame, path: str, source_headers: bool = False) -> None:
    """Write a report as comma-separated CSV with a header.

    ``source_headers=True`` renames the measures to the Portuguese headers of
    the single-operator export layout; the operator code keeps its English name.
    """
    if source_headers:
        report = report.select(*[report[c].alias(SOURCE_HEADERS.get(c, c)) for c in report.columns])
    write_csv(report, path)


def write_report_per_operator(report: DataFrame, path: str) -> None:
    """One sub-folder ``operator_id=<code>`` per operator, each holding that operator's row.

    The report has one row per operator, so hashing on ``operator_id`` sends each
    operator's row to one task and each folder gets exactly one file. The
    partition count is fixed so that adaptive execution cannot merge the tiny
    report into a single task that would write every folder in turn.
    """
    n = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    write_csv(report.repartition(n, "operator_id"), path, partition_by=["operator_id"])


def read_report_per_operator(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a per-operator report folder back; ``operator_id`` comes from the folder names."""
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.select(*schema.fieldNames())


def write_operator_list(operators: DataFrame, path: str) -> None:
    """Save a numbered operator list ``(idx, operadoras)`` as ``;``-separated CSV with a header."""
    write_csv(operators.select("idx", "operadoras"), path, sep=";")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table, replacing what the folder held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

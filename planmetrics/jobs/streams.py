"""Streaming jobs: the registry table is read as a file stream and run to completion.

Each job starts its query with an ``availableNow`` trigger, waits until every
file present has been processed, and returns the result table it maintains.
Every run uses a new folder under the session's checkpoint folder for its
progress and results; to keep a stream going across runs, call the
``planmetrics.streaming`` start functions with the same result and progress
folders, which resume where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planmetrics.operators.current_state import read_current_state, read_latest_records
from planmetrics.operators.history import lapsed_beneficiaries
from planmetrics.sources import new_work_dir
from planmetrics.streaming import registry_streams as S


def _source(spark: SparkSession, tables: str) -> DataFrame:
    # Every registry delivery in the folder: beneficiaries.parquet and any
    # later beneficiaries*.parquet files dropped next to it.
    return S.registry_stream(spark, f"{tables.rstrip('/')}/beneficiaries*.parquet")


def registry_stream_operator_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running counts and age bands per operator over the registry stream."""
    work = new_work_dir(spark, "registry_stream_operator_counts")
    q = S.start_operator_counts(_source(spark, tables), f"{work}/result", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/result")


def registry_stream_monthly_late(spark: SparkSession, tables: str) -> DataFrame:
    """On-time and late rows per month and operator over the registry stream."""
    work = new_work_dir(spark, "registry_stream_monthly_late")
    q = S.start_monthly_late(_source(spark, tables), f"{work}/counts", f"{work}/late_rows", f"{work}/checkpoint")
    q.awaitTermination()
    return S.read_monthly_counts(spark, f"{work}/counts")


def registry_stream_current_state(spark: SparkSession, tables: str) -> DataFrame:
    """Current-state table kept up to date from the registry stream."""
    work = new_work_dir(spark, "registry_stream_current_state")
    q = S.start_current_state(_source(spark, tables), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return read_current_state(spark, f"{work}/table")


def registry_stream_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct registry rows appended once each from the registry stream."""
    work = new_work_dir(spark, "registry_stream_dedup")
    q = S.start_dedup(_source(spark, tables), f"{work}/clean", f"{work}/checkpoint")
    q.awaitTermination()
    return S.read_dedup_table(spark, f"{work}/clean")


def stream_lapsed_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    """Beneficiaries who vanished from the registry stream without a cancellation."""
    work = new_work_dir(spark, "stream_lapsed_beneficiaries")
    q = S.start_current_state(_source(spark, tables), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return lapsed_beneficiaries(read_latest_records(spark, f"{work}/table"))

"""Structured Streaming jobs over registry files as they land in a folder.

Every query reads Parquet files with the fixed registry schema (no inference),
keeps its progress in a checkpoint folder, and writes its result in a way that
a batch replayed after a restart overwrites rather than adds to: either an
exactly-once file sink, or ``foreachBatch`` writes addressed by batch id. Run
them with ``trigger(availableNow=True)`` for catch-up loads or with a
processing-time trigger for continuous operation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from planmetrics.functions import columns as C
from planmetrics.operators.current_state import upsert_load
from planmetrics.operators.measures import age_measures, registry_keys
from planmetrics.sources.readers import REGISTRY_COLUMNS, REGISTRY_SCHEMA
from planmetrics.sources.tables import add_load, finished_loads, read_loads

LATE_LIMIT_DAYS = 60
MONTHLY_COUNTS_SCHEMA = "ref_month int, operator_id int, on_time_rows long, late_rows long"


def registry_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, base_path: str | None = None
) -> DataFrame:
    """Registry rows from Parquet files arriving under ``source``, oldest files first.

    ``source`` is a folder or a glob of files; with a glob, ``base_path`` names
    the folder it lies in.
    """
    reader = spark.readStream.schema(REGISTRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(source)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def running_operator_counts(stream: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Streaming aggregate: rows and overlapping age bands per operator."""
    keyed = registry_keys(stream, as_of).where(F.col("operator_id").isNotNull())
    return keyed.groupBy("operator_id").agg(*age_measures("age")[:4])


def start_operator_counts(
    stream: DataFrame, result: str, checkpoint: str, as_of=C.DEFAULT_AS_OF, available_now: bool = True
) -> StreamingQuery:
    """Keep ``result`` (Parquet) equal to the counts over every row seen so far.

    The state holds one row per operator. Each batch rewrites the small result
    table in full, which makes a replayed batch harmless.
    """
    counts = running_operator_counts(stream, as_of)
    return _start(counts.writeStream.outputMode("complete").foreachBatch(_overwrite(result)), checkpoint, available_now)


def on_time(ref_month: str = "ref_month", loaded: str = "dt_carga", limit_days: int = LATE_LIMIT_DAYS):
    """True when a row was loaded before the end of its month plus ``limit_days`` (00:00 UTC)."""
    deadline = F.date_add(C.next_month_start(ref_month), limit_days)
    return C.micros_since(loaded, deadline) < 0


def monthly_on_time_counts(rows: DataFrame, limit_days: int = LATE_LIMIT_DAYS) -> DataFrame:
    """On-time and late rows per month and operator.

    Lateness is judged per row, from its reference month and its load time, so
    the counts do not depend on the order in which files arrive.
    """
    keyed = rows.select(
        "ref_month", C.operator_code().alias("operator_id"), on_time(limit_days=limit_days).alias("on_time")
    ).where(F.col("operator_id").isNotNull())
    return keyed.groupBy("ref_month", "operator_id").agg(
        F.count_if("on_time").alias("on_time_rows"), F.count_if(~F.col("on_time")).alias("late_rows")
    )


def start_monthly_late(
    stream: DataFrame,
    counts: str,
    late_rows: str,
    checkpoint: str,
    name: str = "registry",
    limit_days: int = LATE_LIMIT_DAYS,
    available_now: bool = True,
) -> StreamingQuery:
    """Count on-time and late rows per month and operator, and set the late rows themselves aside.

    Every micro-batch adds its own counts and its own late rows, each as load
    ``<name>-<batch>``; a batch replayed after a restart finds its loads there
    and leaves them. Nothing accumulates in the stream's state. Read the
    tables with :func:`read_monthly_counts` and :func:`read_late_rows`.
    """
    spark = stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        load = f"{name}-{batch_id:012d}"
        add_load(spark, late_rows, load, batch.where(~on_time(limit_days=limit_days)))
        add_load(spark, counts, load, monthly_on_time_counts(batch, limit_days))

    return _start(stream.writeStream.foreachBatch(add), checkpoint, available_now)


def read_monthly_counts(spark: SparkSession, counts: str) -> DataFrame:
    """On-time and late rows per month and operator over every batch of :func:`start_monthly_late`."""
    loads = read_loads(spark, counts, StructType.fromDDL(MONTHLY_COUNTS_SCHEMA))
    return loads.groupBy("ref_month", "operator_id").agg(F.sum("on_time_rows").alias("on_time_rows"), F.sum("late_rows").alias("late_rows"))


def read_late_rows(spark: SparkSession, late_rows: str) -> DataFrame:
    """The registry rows that :func:`start_monthly_late` set aside as late."""
    return read_loads(spark, late_rows, REGISTRY_SCHEMA)


def start_current_state(
    stream: DataFrame, table: str, checkpoint: str, name: str = "registry", available_now: bool = True
) -> StreamingQuery:
    """Add every micro-batch to a keyed table of latest records.

    A batch writes only its own latest records, as load ``<name>-<batch>``; a
    batch replayed after a restart finds its load there and leaves it. Give
    each stream that feeds the same table, and each new ``checkpoint``, its own
    ``name``.
    """
    spark = stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        upsert_load(spark, table, batch, f"{name}-{batch_id:012d}")

    return _start(stream.writeStream.foreachBatch(add), checkpoint, available_now)


def append_distinct_rows(spark: SparkSession, table: str, rows: DataFrame, name: str) -> None:
    """Append the distinct registry ``rows`` that the clean table does not hold yet, as load ``name``.

    Equal rows share their ``source_file``, and loads are sorted by it, so only
    the stored row groups within the range of source files in ``rows`` are read
    back. Stored rows are never written again, and a load that is already there
    stays as it is.
    """
    if name in finished_loads(spark, table):
        return
    rows = rows.select(*[n for n, _ in REGISTRY_COLUMNS])
    low, high = rows.agg(F.min("source_file"), F.max("source_file")).first()
    same_files = F.col("source_file").isNull() | F.col("source_file").between(F.lit(low), F.lit(high))
    new = rows.subtract(read_loads(spark, table, REGISTRY_SCHEMA).where(same_files))
    add_load(spark, table, name, new.repartitionByRange("source_file", "bene_id").sortWithinPartitions("source_file", "bene_id"))


def start_dedup(
    stream: DataFrame, output: str, checkpoint: str, name: str = "registry", available_now: bool = True
) -> StreamingQuery:
    """Keep ``output`` holding each distinct registry row once, whenever its copies arrive.

    Each micro-batch appends its new rows with :func:`append_distinct_rows`;
    nothing accumulates in the stream's state. Streams that feed the same
    table must run one after the other, each under its own ``name``.
    """
    spark = stream.sparkSession

    def append(batch: DataFrame, batch_id: int) -> None:
        append_distinct_rows(spark, output, batch, f"{name}-{batch_id:012d}")

    return _start(stream.writeStream.foreachBatch(append), checkpoint, available_now)


def read_dedup_table(spark: SparkSession, output: str) -> DataFrame:
    """The clean registry rows written by :func:`start_dedup`."""
    return read_loads(spark, output, REGISTRY_SCHEMA)

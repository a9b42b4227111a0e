"""Tables built from loads: every load is written once, to a folder of its own.

A load's folder is ``<table>/<name>/<attempt>``. Spark marks a finished write
with ``_SUCCESS``; what a killed write leaves behind has no mark and is never
read. Nothing is replaced or removed, so readers and restarts are safe at any
time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def finished_loads(spark: SparkSession, table: str) -> dict[str, str]:
    """Folder of every finished load by its name; of two finished attempts, the first by name."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/*/*/_SUCCESS")
    marks = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    loads: dict[str, str] = {}
    for folder in sorted(m.getPath().getParent().toString() for m in marks):
        loads.setdefault(folder.rsplit("/", 2)[1], folder)
    return loads


def add_load(spark: SparkSession, table: str, name: str, rows: DataFrame) -> None:
    """Write ``rows`` as load ``name``; a load that is already there stays as it is."""
    if name not in finished_loads(spark, table):
        rows.write.parquet(f"{table}/{name}/{uuid.uuid4().hex}")


def read_loads(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of all finished loads; no rows where there are none."""
    folders = list(finished_loads(spark, table).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

"""Jobs that discover operator codes and read the saved operator list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from planmetrics.plans import roster as O
from planmetrics.sources import load_operator_list, load_registry, new_work_dir, read_csv, write_operator_list

ROSTER_SIZE = 16
OPERATOR_LIST_FILE_SCHEMA = T.StructType([T.StructField("idx", T.LongType()), T.StructField("operadoras", T.IntegerType())])


def operator_discovery(spark: SparkSession, tables: str) -> DataFrame:
    """Number the registry's distinct operator codes, save the list as ``;`` CSV, read it back."""
    out = new_work_dir(spark, "operator_discovery")
    write_operator_list(O.sorted_operators(load_registry(spark, tables)), out)
    return read_csv(spark, out, OPERATOR_LIST_FILE_SCHEMA, sep=";")


def roster_first16(spark: SparkSession, tables: str) -> DataFrame:
    """The sixteen smallest codes of the saved operator list."""
    return O.first_operators(load_operator_list(spark, tables), ROSTER_SIZE)

"""Operator rosters: discovering the registry's operator codes and reading a saved list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planmetrics.operators.measures import distinct_operators
from planmetrics.operators.ranking import global_positions


def sorted_operators(ben: DataFrame) -> DataFrame:
    """Distinct operator codes of the registry in ascending order, numbered from 0.

    Partial aggregation shrinks every task's rows to its distinct codes before
    the shuffle; the numbering is a global position computed by range
    partitioning, so even a very large set of codes is never ordered in one task.
    """
    codes = distinct_operators(ben)
    numbered = global_positions(codes, [F.col("operator_id").asc()], "_position")
    return numbered.select(
        (F.col("_position") - 1).cast("long").alias("idx"), F.col("operator_id").cast("int").alias("operadoras")
    )


def first_operators(operator_list: DataFrame, n: int = 16) -> DataFrame:
    """The ``n`` smallest distinct codes of a saved operator list, ascending."""
    codes = operator_list.select(F.col("operadoras").cast("int").alias("operator_id")).distinct()
    return codes.orderBy("operator_id").limit(n)

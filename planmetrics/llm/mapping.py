"""Columns computed from whole texts by Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planmetrics.sources.workspace import new_work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a compressed table under the checkpoint folder and read again, which cuts their lineage."""
    folder = new_work_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def kept_beside(docs: DataFrame, keep: Sequence[str | Column], new: Sequence[str]) -> list[str | Column]:
    """Those columns of ``keep`` that are not named like one of the ``new`` ones."""
    taken = {name.lower() for name in new}
    return [c for c in keep if docs.select(c).columns[0].lower() not in taken]


def map_texts(
    docs: DataFrame,
    keep: list[str | Column],
    made: str,
    function: Callable[..., list[pa.Array]],
    text: str | Column = "text",
    rows_at_once: int = 1000,
    also: Sequence[Column] = (),
) -> DataFrame:
    """The columns ``keep`` and the columns ``made`` (DDL), which ``function`` returns for an array of texts
    and one of each column in ``also``.

    ``rows_at_once`` bounds the texts that ``function`` gets in one call. Other
    columns of ``docs`` are not read, so their names cannot clash. A column in
    ``keep`` named like a new one gives way to it; keep it in a struct to have both.
    """
    new = StructType.fromDDL(made)
    keep = kept_beside(docs, keep, new.names)
    rows = docs.select((F.col(text) if isinstance(text, str) else text).alias("_text"), *[c.alias(f"_also{i}") for i, c in enumerate(also)], *keep)
    first_kept = 1 + len(also)
    schema = StructType([*rows.schema.fields[first_kept:], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), rows_at_once):
                part = batch.slice(first, rows_at_once)
                yield pa.RecordBatch.from_arrays([*part.columns[first_kept:], *function(*part.columns[:first_kept])], schema.names)

    return rows.mapInArrow(run, schema)

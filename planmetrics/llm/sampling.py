"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str | Column, folds: int) -> Column:
    """Fold number of a row: crc32 of the key's text modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")), F.lit(folds))


def sample_per_class(rows: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """About ``size`` rows of every label, chosen by a hash of ``key``; all rows of rarer labels.

    Only the counts per label reach the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, size / n))])
    unit = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(unit < F.element_at(share, F.col(label)))

"""Equal-size random audit samples of distinct registry rows per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.churn import REGISTRY_COLUMN_NAMES

SAMPLE_COLUMNS = ("operator_id", "bene_id", "ref_month", "source_file", "cd_operadora", "dt_nascimento", "cd_bene_motiv_cancelamento")


def audit_sample_per_operator(ben: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """``min(n, distinct rows)`` distinct registry rows of every operator.

    Each distinct row gets a pseudo-random priority, a seeded 64-bit hash of
    all its columns, so copies of a row share it, the draw is the same on every
    run, and every subset of size ``n`` is equally likely. A row is kept when
    its priority is among the ``n`` smallest of its operator. The ``dense_rank
    <= n`` filter becomes a per-task group limit before the shuffle, so a large
    operator ships at most ``n`` rows from each task and repeated rows are only
    removed from the small sample.
    """
    rows = ben.select(*REGISTRY_COLUMN_NAMES).withColumn("operator_id", C.operator_code()).where(
        F.col("operator_id").isNotNull()
    )
    priority = F.xxhash64(F.lit(seed), *[F.col(c) for c in REGISTRY_COLUMN_NAMES])
    ranked = rows.withColumn("_priority", priority).withColumn(
        "_rank",
        F.dense_rank().over(
            Window.partitionBy("operator_id").orderBy("_priority", *[F.col(c).asc_nulls_first() for c in REGISTRY_COLUMN_NAMES])
        ),
    )
    picked = ranked.where(F.col("_rank") <= n).select(*REGISTRY_COLUMN_NAMES, "operator_id").distinct()
    return picked.select(*SAMPLE_COLUMNS)

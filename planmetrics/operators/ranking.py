"""Global positions (1, 2, 3, ...) of rows in a total order, computed without
gathering the rows into one task.

The frame is range-partitioned on the ordering and sorted inside each
partition; ``monotonically_increasing_id`` then encodes (partition, position in
partition). The row count of each partition is a frame with one row per
partition, whose running sum gives each partition's offset. The tagged rows are
checkpointed to the session's checkpoint folder first, so counting and
numbering read the very same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planmetrics.sources.workspace import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Append ``name``: the 1-based position of each row in ``order``, which must be total."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_row_id") - F.shiftleft(part, _ROW_BITS)
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + local + 1).cast("long")).drop("_row_id", "_part", "_offset")

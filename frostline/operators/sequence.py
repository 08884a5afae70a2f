"""Dense, ordered numbering of a large table without a single-partition window.

``row_number()`` over a global ordering moves every row into one task. This
numbering instead

1. range-partitions the rows on the ordering keys and sorts each partition,
2. takes each row's position inside its partition,
3. counts rows per partition (one small row per partition),
4. turns those counts into starting offsets with a window over the counts
   (as many rows as partitions, a bound fixed by the partition count, which
   is sized from the input so each partition holds a bounded number of bytes), and
5. adds the broadcast offset of the row's partition to its position.

The positioned rows are checkpointed to the session's shared checkpoint
folder before counting, so the counts and the numbers come from the same
materialised partitions even if an executor is lost and work is recomputed.
Rows equal in every ordering key get consecutive numbers in some order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.session import checkpoint_root, partitions_for

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition index above bit 33


def _sort_key(key) -> Column:
    return key if isinstance(key, Column) else F.col(key)


def assign_sequence(
    df: DataFrame,
    order_by: list,
    start: int = 1,
    name: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with a column ``name`` numbering rows start, start+1, … in ``order_by`` order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [_sort_key(k) for k in order_by]
    n = partitions or partitions_for(df)
    positioned = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos", F.monotonically_increasing_id() - F.col("_part").cast("long") * F.lit(_PARTITION_SHIFT)
        )
        .checkpoint(eager=True)
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.lit(start).cast("long") + F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )


def sequence_history(history: DataFrame, start: int = 1) -> DataFrame:
    """Status events numbered by arrival: ``created_at`` then ``status_id``."""
    return assign_sequence(history.select("status_id", "created_at"), ["created_at", "status_id"], start).select(
        "status_id", "seq"
    )

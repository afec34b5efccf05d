"""Dense 1..n positions over a total order, without a single-partition window.

``row_number()`` over a window with no partition key moves the whole table
into one task. Here the table is range-partitioned by the order instead; each
row takes its index inside its partition, and each partition an offset equal
to the number of rows in all earlier partitions. The offsets table has one row
per partition, so it is small whatever the data size and is joined by
broadcast. The sorted table is checkpointed first, so that the counts and the
rows come from the same materialised partitioning even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.session import ensure_checkpoint_dir

_PART_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition id above bit 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (end with a unique key) for the result to
    be deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local_index = F.col("_mono") - F.col("_part").cast("long") * F.lit(_PART_SHIFT)
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local_index + 1).cast("long"))
            .drop("_part", "_mono", "_offset"))


def max_before(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Add ``name`` = the largest ``value_col`` among rows with a strictly smaller
    ``order_col`` (NULL for the smallest), without a single-partition window.

    Rows are first reduced to one per distinct ``order_col`` value, so ties
    never see each other. The distinct values are range-partitioned and
    checkpointed; each partition scans its own rows, and a table with one row
    per partition supplies the maximum of all earlier partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    per_key = df.groupBy(order_col).agg(F.max(value_col).alias("_v"))
    ranged = (per_key.repartitionByRange(order_col).sortWithinPartitions(order_col)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    part_max = ranged.groupBy("_part").agg(F.max("_v").alias("_pm"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_part", F.max("_pm").over(earlier).alias("_prev"))
    inside = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    prefix = (ranged.join(F.broadcast(carried), "_part")
              .select(order_col, F.greatest(F.max("_v").over(inside), F.col("_prev")).alias(name)))
    return df.join(prefix, order_col)

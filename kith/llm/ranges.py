"""Running totals over a global order, with no task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.session import ensure_checkpoint_dir


def running_total(df: DataFrame, order: list[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row in ``order``.

    Rows are dealt out by ranges of the order, so one frequent key spreads over
    many tasks. The totals of all earlier ranges come from a table with one row
    per range, which is why it may be broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(F.broadcast(before), "_range")
            .withColumn(name, F.col("_before") + F.sum(value).over(inside))
            .drop("_range", "_before"))

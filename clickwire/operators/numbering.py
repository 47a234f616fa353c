"""Dense row numbers without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, order_by: list, name: str = "idx") -> DataFrame:
    """Number rows 0..n-1 in ``order_by`` order (which must be a total order).

    A window without a partition would move every row into one task. Instead the rows are
    range-sorted across partitions, each partition counts its rows, and the per-partition
    starting offsets (one row per partition, so small and bounded by the partition count)
    are broadcast back and added to each row's position within its partition.
    """
    sorted_df = df.orderBy(*order_by).withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    staged = sorted_df
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    out = staged.join(F.broadcast(starts), "_part")
    return out.select(
        *df.columns, (F.col("_start") + F.col("_mono") - F.col("_first")).alias(name)
    )

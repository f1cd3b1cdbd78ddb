"""Row numbers over a whole sorted table, without passing it through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.llm.storage import written


def numbered(df: DataFrame, *order: Column, purpose: str = "order") -> DataFrame:
    """``df`` with ``place``: each row's number, from 0, in the given order.

    Equal rows of the order get their numbers by chance, so pass columns that tell all rows apart. The
    sorted table is written once, because a repeated sort could cut its partitions elsewhere.
    """
    rows = written(df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")), purpose)
    parts = rows.groupBy("_part").agg(F.count("*").alias("n"), F.min("_row").alias("first"))
    # One row per partition of the sort: few, whatever the table holds.
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")
    parts = parts.select("_part", (before - F.col("first")).alias("_shift"))
    return rows.join(F.broadcast(parts), "_part").withColumn("place", F.col("_row") + F.col("_shift")).drop(
        "_part", "_row", "_shift")

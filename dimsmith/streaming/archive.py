"""A message topic kept for good, as a table by day.

The archive of a partition begins at its first record that is not older than the start time, and takes every later
one. The job keeps, for each partition, that first offset and the last offset archived. A partition delivers its
records in offset order, so an offset at or below that mark is a replay. Marks are written after the records they
cover, and a batch that runs again replaces its own files, so a stop loses and doubles nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.sinks import files


def run_topic_archive(spark: SparkSession, records: DataFrame, archive: str, work_dir: str, start: datetime, run: int = 1) -> DataFrame:
    """Archive the available records of a topic stream; run again with the same folders to go on.

    ``start`` counts for partitions that have nothing archived yet. ``run`` is kept with every record. With Kafka,
    give the source ``startingOffsetsByTimestamp`` as well, so that older records are not even read.
    """
    marks = f"{work_dir}/marks"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if files.exists(spark, f"{marks}/v={batch_id + 1}/_SUCCESS"):
            return
        schema = "partition INT, first BIGINT, last BIGINT"
        before = f"{marks}/v={batch_id}"
        known = spark.read.schema(schema).parquet(before) if files.exists(spark, f"{before}/_SUCCESS") else spark.createDataFrame([], schema)
        found = batch.groupBy("partition").agg(F.min(F.when(F.col("timestamp") >= F.lit(start), F.col("offset"))).alias("_from"),
                                               F.max("offset").alias("_to"))
        # One row per partition of the topic.
        now = known.join(found, "partition", "full").select(
            "partition", F.coalesce("first", "_from").alias("first"), "last", F.greatest("last", "_to").alias("_to"))
        new = batch.join(F.broadcast(now), "partition").where("offset >= first AND (last IS NULL OR offset > last)")
        new.dropDuplicates(["partition", "offset"]).select(
            "seq", "partition", "offset", "timestamp", "value", F.lit(run).alias("run"),
            F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())).alias("day"), F.lit(batch_id).alias("batch")).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(archive)
        now.select("partition", "first", F.col("_to").alias("last")).coalesce(1).write.mode("overwrite").parquet(f"{marks}/v={batch_id + 1}")

    records.writeStream.foreachBatch(apply).option("checkpointLocation", f"{work_dir}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return spark.read.parquet(archive).drop("batch")

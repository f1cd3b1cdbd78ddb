"""Topics read continuously into tables, and table changes published as keyed topics.

Each job works through the available records and stops; run again with the same folders, it goes on where it
stopped, from Spark's checkpoint. Without a broker a topic is a folder of Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith.operators import keyed, records as rec
from dimsmith.session import new_work_dir
from dimsmith.sources import tables
from dimsmith.streaming.jobs import stream_table


def from_positions(records: DataFrame, positions: dict[int, int]) -> DataFrame:
    """The records of a topic from a given offset of each partition on; partitions not named are read whole.

    For Kafka, ``startingOffsets`` does this in the source.
    """
    start = F.lit(None)
    for partition, offset in positions.items():
        start = F.when(F.col("partition") == partition, F.lit(offset)).otherwise(start)
    return records.where(start.isNull() | (F.col("offset") >= start)) if positions else records


def run_to_table(rows: DataFrame, table: str, work_dir: str) -> None:
    """Append the available rows of a stream to a folder of Parquet files, each exactly once."""
    rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", f"{work_dir}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()


def run_topic_source(records: DataFrame, table: str, work_dir: str, positions: dict[int, int] | None = None) -> None:
    """Keep every delivered record, repeats included, with the columns that later steps need."""
    run_to_table(rec.topic_records(from_positions(records, positions or {})), table, work_dir)


def run_json_table(records: DataFrame, schema: T.StructType, table: str, work_dir: str) -> None:
    """Keep a topic of JSON records as a table with the caller's schema."""
    run_to_table(keyed.json_table(records, schema), table, work_dir)


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """The change topic as delivered, read as a stream into a table."""
    work = new_work_dir(spark, "topic-source")
    run_topic_source(stream_table(spark, folder, tables.CHANGES), f"{work}/table", work)
    return spark.read.parquet(f"{work}/table")


def json_topic_table(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line topic, read as a stream into a table of text columns."""
    work = new_work_dir(spark, "json-topic-table")
    run_json_table(stream_table(spark, folder, tables.KEYED), keyed.text_schema(keyed.ORDER_LINE_FIELDS), f"{work}/table", work)
    return spark.read.parquet(f"{work}/table")


def run_upsert_topic_write(changes: DataFrame, table_name: str, topic: str, work_dir: str) -> None:
    """Publish a source table's changes as a keyed topic, in order of ``seq``: JSON key and value, deletes as null values.

    Every micro-batch publishes its own changes (update mode). One that runs again replaces its own records, and a
    replayed change is published again with the same seq, which a keyed topic tolerates.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        log = rec.changelog_view(rec.parsed_distinct(batch))
        rows = log.where((F.col("table_name") == table_name) & F.col("type").isin("insert", "update", "delete")
                         & F.try_element_at("data", F.lit("id")).isNotNull())
        records = keyed.upsert_records(rows.select("seq", "data", (F.col("type") == "delete").alias("deleted")), "id", "deleted")
        records.repartitionByRange("seq").sortWithinPartitions("seq").write.mode("overwrite").parquet(f"{topic}/batch={batch_id}")

    changes.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", f"{work_dir}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()


def upsert_topic_write(spark: SparkSession, folder: str, table_name: str = "cart_info") -> DataFrame:
    """The changes of one source table published as a keyed topic; its records read back, each seq once."""
    work = new_work_dir(spark, "upsert-topic")
    run_upsert_topic_write(stream_table(spark, folder, tables.CHANGES), table_name, f"{work}/topic", work)
    back = spark.read.parquet(f"{work}/topic").dropDuplicates(["seq"])
    return back.select("seq", F.map_values(F.from_json("key", "map<string,string>"))[0].alias("id"), F.col("value").isNull().alias("deleted"),
                       F.from_json("value", "map<string,string>").alias("data"))

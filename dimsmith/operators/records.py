"""From raw topic records to parsed change objects.

Each step is a DataFrame-to-DataFrame transform usable on batch and streaming input:

* ``topic_records``: the record columns later steps need, one row per delivered record.
* ``decode_records``: bytes to UTF-8 text, skipping null records; invalid byte sequences
  become U+FFFD, one per maximal ill-formed subsequence.
* ``parse_changes``: strict JSON-object check plus the envelope members and the exact
  member texts of ``data`` and ``old``.

Replayed copies share a ``seq`` and are identical, so steps whose result does not depend
on multiplicity (the upserts) never pay for a de-duplication shuffle; queries that report
one row per record call ``distinct_seq`` on their narrowest columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.functions.json_members import (
    cell_text,
    json_object_parser,
    members_to_map,
)

RECORD_COLUMNS = ("seq", "partition", "offset", "timestamp", "value")
ENVELOPE_SCALARS = ("database", "table", "type", "ts")
ENVELOPE_OBJECTS = ("data", "old")

_parse_change_object = json_object_parser(ENVELOPE_SCALARS, ENVELOPE_OBJECTS)


def topic_records(topic: DataFrame) -> DataFrame:
    """Keep the columns of a topic read that later steps use (key and topic are dropped)."""
    return topic.select(*RECORD_COLUMNS)


def decoded_text(value: Column) -> Column:
    """UTF-8 text of record bytes, with each ill-formed subsequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_records(records: DataFrame) -> DataFrame:
    """Skip null records and decode the rest: columns of ``records`` plus ``text``."""
    return records.where(F.col("value").isNotNull()).withColumn("text", decoded_text(F.col("value")))


def distinct_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a seq are copies of one delivered record."""
    return df.dropDuplicates(["seq"])


#: Records of a part, which take about 50 MB when parsed.
ROWS_PER_PART = 25_000


def spread(df: DataFrame) -> DataFrame:
    """Deal the records of a batch input evenly over all cores before per-record Python work.

    A part has the same number of records however large the input is, so no task gets more of a larger one. Counting
    the records of a Parquet table reads its footers only.
    """
    if df.isStreaming:
        return df
    parts = max(2 * df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_PART))
    return df.repartition(parts, "seq")


def parse_changes(decoded: DataFrame) -> DataFrame:
    """Parse decoded text as a change object.

    Adds ``is_object`` (strict JSON object), ``source_table`` (the table member when it is
    a string), ``database``, ``type`` and ``ts`` as text, ``ts_kind``, the member lists
    ``data_members`` and ``old_members`` (NULL when missing or not objects) and
    ``has_data``.
    """
    p = "_parsed"
    out = decoded.withColumn(p, _parse_change_object(F.col("text")))
    pc = F.col(p)
    return (out
            .withColumn("is_object", F.coalesce(pc["is_object"], F.lit(False)))
            .withColumn("source_table",
                        F.when(pc["table"]["kind"] == "string", pc["table"]["text"]))
            .withColumn("table_text", pc["table"]["text"])
            .withColumn("database", pc["database"]["text"])
            .withColumn("type", pc["type"]["text"])
            .withColumn("ts", pc["ts"]["text"])
            .withColumn("ts_kind", pc["ts"]["kind"])
            .withColumn("data_members", pc["data"])
            .withColumn("old_members", pc["old"])
            .withColumn("has_data", pc["data"].isNotNull())
            .drop(p))


def parsed_records(topic: DataFrame) -> DataFrame:
    """The non-null records of a topic read, parsed; replayed copies included."""
    return parse_changes(decode_records(spread(topic_records(topic))))


def parsed_distinct(topic: DataFrame) -> DataFrame:
    """The non-null records of a topic read, parsed, one row per ``seq``.

    Parsed before copies are dropped, so that shuffle carries only the columns a query uses.
    """
    return distinct_seq(parsed_records(topic))


def integer_ts(parsed: DataFrame) -> Column:
    """``ts`` as a whole number of epoch seconds, NULL unless it is an integer number."""
    return F.when((F.col("ts_kind") == "number") & F.col("ts").rlike(r"^-?[0-9]+$"),
                  F.col("ts").try_cast("bigint"))


def payload_cells(parsed: DataFrame) -> DataFrame:
    """One row per member of ``data``: ``column_name``, ``kind`` and ``cell_value``."""
    exploded = parsed.select("*", F.explode("data_members").alias("_m"))
    return (exploded
            .withColumn("column_name", F.col("_m")["name"])
            .withColumn("kind", F.col("_m")["kind"])
            .withColumn("cell_value", cell_text(F.col("_m")))
            .drop("_m"))


def changelog_view(parsed: DataFrame) -> DataFrame:
    """The typed changelog table: envelope members as text, data and old as string maps."""
    return parsed.where("is_object").select(
        "seq",
        "database",
        F.col("table_text").alias("table_name"),
        "type",
        "ts",
        members_to_map(F.col("data_members")).alias("data"),
        members_to_map(F.col("old_members")).alias("old"),
        "timestamp",
        "ts_kind",
    )


def utc_time(text: Column) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' text as a time in UTC, whatever the session time zone; NULL for any other text."""
    plain = text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")
    return F.when(plain, F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def utc_hour(ts: Column) -> Column:
    """The hour (UTC) a timestamp falls in, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def with_processing_time(df: DataFrame) -> DataFrame:
    """Add ``proc_time``: one timestamp per query execution or micro-batch."""
    return df.withColumn("proc_time", F.current_timestamp())

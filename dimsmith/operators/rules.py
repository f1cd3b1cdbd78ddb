"""The routing-rule change stream: parse, validate, fold and expand.

A rule says that records of ``source_table`` go to ``sink_table`` keeping the columns of
``sink_columns`` (comma-separated, also the target's column order) with key ``sink_pk``
(``id`` when null). Rule changes arrive as CDC records with ``op`` r, c, u or d; a delete
reads its ``before`` image and any other op its ``after`` image.

The rule stream is a configuration table: its size is bounded by how often people edit
routing, not by data volume, so its folds (windows over ``source_table``) are cheap, and
the versions it yields are broadcast to the event side only after their size is checked
(see ``dimsmith.operators.routing``).

Every function takes the raw rule stream (``seq``, ``value``) or the output of
``classify``, which parses it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.functions.json_members import json_object_parser

RULE_FIELDS = ("source_table", "source_type", "sink_table", "sink_type",
               "sink_columns", "sink_pk", "sink_extend")
DEFAULT_KEY = "id"

_parse_rule_object = json_object_parser(("op", "ts_ms"), ("before", "after"))


def _field(image: Column, name: str) -> Column:
    found = F.filter(image, lambda m: m["name"] == name)
    return F.when(F.size(found) > 0, found[0]["text"])


def listed_names(sink_columns: Column) -> Column:
    """Names of a column list, split on commas and kept exactly; empty names dropped."""
    return F.filter(F.split(sink_columns, ",", -1), lambda n: n != "")


def key_column(sink_pk: Column) -> Column:
    return F.coalesce(sink_pk, F.lit(DEFAULT_KEY))


def rule_records(rule_changes: DataFrame) -> DataFrame:
    """Non-tombstone rule records, one per seq, with the parsed CDC envelope."""
    recs = rule_changes.where(F.col("value").isNotNull()).dropDuplicates(["seq"])
    p = F.col("_p")
    return (recs.withColumn("_p", _parse_rule_object(F.col("value")))
            .select("seq", "value",
                    F.coalesce(p["is_object"], F.lit(False)).alias("is_object"),
                    p["op"]["text"].alias("op"),
                    p["op"].isNotNull().alias("has_op"),
                    p["ts_ms"].alias("ts_ms_member"),
                    p["before"].alias("before"),
                    p["after"].alias("after")))


def rule_source(rule_changes: DataFrame) -> DataFrame:
    """Rule stream records in arrival order: op, snapshot flag and ts_ms."""
    recs = rule_records(rule_changes)
    ts = F.col("ts_ms_member")
    return recs.select(
        "seq",
        F.when(F.col("is_object"), F.col("op")).alias("op"),
        (F.col("is_object") & F.coalesce(F.col("op") == "r", F.lit(False))).alias("snapshot"),
        F.when((ts["kind"] == "number") & ts["text"].rlike(r"^-?[0-9]+$"),
               ts["text"].try_cast("bigint")).alias("ts_ms"),
    )


def parse_rule_changes(rule_changes: DataFrame) -> DataFrame:
    """Typed rules: the before image for deletes, the after image otherwise.

    One row per seq whose value is a JSON object with an ``op`` member; rule fields are NULL
    when the image is missing or not an object. No defaults are applied.
    """
    recs = rule_records(rule_changes).where("is_object AND has_op")
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return recs.select("seq", "op", image.alias("_image")).select(
        "seq", "op",
        *[_field(F.col("_image"), f).alias(f) for f in RULE_FIELDS],
        F.col("_image").isNotNull().alias("has_image"))


MAX_LOCAL_RULE_RECORDS = 100_000


def is_bounded(rule_changes: DataFrame, limit: int = MAX_LOCAL_RULE_RECORDS) -> bool:
    """Whether the rule stream holds at most ``limit`` records (a count of raw records)."""
    return rule_changes.limit(limit + 1).count() <= limit


def classify(rule_changes: DataFrame, local: bool = False) -> DataFrame:
    """Every non-null rule record with its typed rule and a refusal reason (or NULL).

    With ``local`` (for a rule stream whose size ``is_bounded`` proved) the result is
    collected once and rebuilt as a local relation, so the folds over it parse nothing
    twice and everything derived from it broadcasts with a known size.
    """
    classified = _classify(rule_changes)
    if local:
        spark = rule_changes.sparkSession
        return spark.createDataFrame(classified.collect(), classified.schema)
    return classified


def _is_classified(df: DataFrame) -> bool:
    return "reason" in df.columns and "has_image" in df.columns


def _classified(rule_changes: DataFrame) -> DataFrame:
    return rule_changes if _is_classified(rule_changes) else _classify(rule_changes)


def _classify(rule_changes: DataFrame) -> DataFrame:
    recs = rule_records(rule_changes)
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    typed = recs.select("seq", "is_object", "has_op", "op", image.alias("_image"))
    typed = typed.select("seq", "is_object", "has_op", "op",
                         F.col("_image").isNotNull().alias("has_image"),
                         *[_field(F.col("_image"), f).alias(f) for f in RULE_FIELDS])
    names = listed_names(F.col("sink_columns"))
    key = key_column(F.col("sink_pk"))
    reason = (F.when(~(F.col("is_object") & F.col("has_op") & F.col("has_image")), F.lit("not_json"))
              .when(F.col("op") == "d", F.lit(None))
              .when(F.col("sink_columns").isNull() | (F.size(names) == 0), F.lit("no_columns"))
              .when((key == "") | key.contains(",") | ~F.array_contains(names, key), F.lit("bad_key")))
    return typed.withColumn("reason", reason)


def rule_rejects(rule_changes: DataFrame) -> DataFrame:
    """Rule changes refused because the target they describe cannot be built."""
    return (_classified(rule_changes).where(F.col("reason").isNotNull())
            .select("seq", "op", "source_table", "reason"))


def accepted_changes(rule_changes: DataFrame) -> DataFrame:
    """Accepted rule changes: ``is_delete``, the rule fields and the derived column list.

    ``names`` is the listed column names, ``key_column`` the rule's key with its default.
    """
    c = _classified(rule_changes).where(F.col("reason").isNull())
    return c.select(
        "seq", "op", (F.col("op") == "d").alias("is_delete"), *RULE_FIELDS,
        listed_names(F.col("sink_columns")).alias("names"),
        key_column(F.col("sink_pk")).alias("key_column"))


def rule_versions(rule_changes: DataFrame) -> DataFrame:
    """Each accepted non-delete change with the seq interval in which it was in force.

    ``valid_to`` is the seq of the next accepted change (set or delete) for the same
    ``source_table``, NULL if none. A record with seq q is governed by the version with
    ``valid_from < q`` and ``q < valid_to`` (or ``valid_to`` NULL).
    """
    acc = accepted_changes(rule_changes).where(F.col("source_table").isNotNull())
    w = Window.partitionBy("source_table").orderBy("seq")
    return (acc.withColumn("valid_to", F.lead("seq").over(w))
            .where(~F.col("is_delete"))
            .withColumnRenamed("seq", "valid_from")
            .drop("op", "is_delete"))


def current_rules(rule_changes: DataFrame) -> DataFrame:
    """The rule set in force after the last change: one rule per source table."""
    v = rule_versions(rule_changes).where(F.col("valid_to").isNull())
    return v.select("source_table", "sink_table", "sink_columns", "sink_pk", "key_column",
                    "sink_extend", "source_type", "sink_type",
                    F.col("valid_from").alias("version_seq"))


def derive_schemas(rule_changes: DataFrame) -> DataFrame:
    """Ordered STRING columns and key of the target each accepted rule describes."""
    acc = accepted_changes(rule_changes).where(~F.col("is_delete"))
    exploded = acc.select("seq", "sink_table", "key_column", "sink_extend",
                          F.posexplode("names").alias("_pos", "column_name"))
    first = Window.partitionBy("seq", "column_name").orderBy("_pos")
    kept = exploded.withColumn("_rank", F.row_number().over(first)).where("_rank = 1")
    order = Window.partitionBy("seq").orderBy("_pos")
    return kept.select(
        "seq", "sink_table",
        F.row_number().over(order).cast("int").alias("position"),
        "column_name",
        (F.col("column_name") == F.col("key_column")).alias("is_key"),
        F.lit("STRING").alias("data_type"),
        F.coalesce(F.col("sink_extend"), F.lit("")).alias("extend"))


def target_schemas(rule_changes: DataFrame) -> DataFrame:
    """Final schema of every target table the rules describe.

    The first accepted non-delete change naming a ``sink_table`` fixes its key column and
    extend (``created_seq``); its columns are the first change's columns in order, then
    every new name in order of first appearance.
    """
    cols = derive_schemas(rule_changes).where(F.col("sink_table").isNotNull())
    firsts = (cols.withColumn("_first", F.min("seq").over(Window.partitionBy("sink_table")))
              .where(F.col("seq") == F.col("_first")))
    created = firsts.groupBy("sink_table").agg(
        F.first("seq").alias("created_seq"),
        F.first("extend").alias("extend"),
        F.max(F.when(F.col("is_key"), F.col("column_name"))).alias("target_key"))
    appear = cols.groupBy("sink_table", "column_name").agg(
        F.min(F.struct("seq", "position")).alias("_at"))
    order = Window.partitionBy("sink_table").orderBy(F.col("_at")["seq"], F.col("_at")["position"])
    return (appear.join(created, "sink_table")
            .select("sink_table",
                    F.row_number().over(order).cast("int").alias("position"),
                    "column_name",
                    (F.col("column_name") == F.col("target_key")).alias("is_key"),
                    "created_seq", "extend", "target_key"))


def rule_change_diff(rule_changes: DataFrame) -> DataFrame:
    """Rule fields each update changed, with old and new text."""
    recs = rule_records(rule_changes).where(
        "is_object AND op = 'u' AND before IS NOT NULL AND after IS NOT NULL")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"),
                               _field(F.col("before"), f).alias("before_value"),
                               _field(F.col("after"), f).alias("after_value"))
                      for f in RULE_FIELDS])
    return (recs.select("seq", F.explode(pairs).alias("d")).select("seq", "d.*")
            .where(~F.col("before_value").eqNullSafe(F.col("after_value"))))

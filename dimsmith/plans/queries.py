"""Named queries over a folder of input tables.

Every function takes ``(spark, folder)``, reads ``db_changes``, ``rule_changes`` or
``order_detail_changelog`` from that folder and returns a DataFrame. They cover the
pipeline step by step (decode, parse, route, prune, upsert), the whole job, and the
audit and capacity reports a data team runs beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.operators import  records as rec, routing, rules, scan, upsert
from dimsmith.plans.dimension_job import DimensionPlan
from dimsmith.session import new_work_dir
from dimsmith.sources import tables

BOOTSTRAP_START = "bootstrap-start"
BOOTSTRAP_COMPLETE = "bootstrap-complete"
BOOTSTRAP_INSERT = "bootstrap-insert"
ROW_TYPES = ("insert", "update", "delete", BOOTSTRAP_INSERT)


def _plan(spark: SparkSession, folder: str, upto: int | None = None, after: int | None = None) -> DimensionPlan:
    return DimensionPlan(tables.changes(spark, folder), tables.rule_stream(spark, folder), upto, after)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new work folder and read back, for results that a query reads more than once."""
    path = new_work_dir(df.sparkSession, purpose) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _decoded_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return rec.decode_records(rec.distinct_seq(rec.topic_records(tables.changes(spark, folder))))


def _parsed_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return rec.parsed_distinct(tables.changes(spark, folder))


def _changelog(spark: SparkSession, folder: str) -> DataFrame:
    return rec.changelog_view(_parsed_distinct(spark, folder))


def median_change_seq(spark: SparkSession, folder: str) -> int:
    """Lower median of the distinct seq values of the change topic."""
    seqs = tables.changes(spark, folder).select("seq").distinct()
    return scan.lower_median(seqs, "seq")


# ---------------------------------------------------------------------------------
# Reading and parsing the change topic
# ---------------------------------------------------------------------------------

def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered record, repeats included, with the columns later steps need."""
    return rec.topic_records(tables.changes(spark, folder))


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per seq with a non-null value: the value decoded as UTF-8."""
    return _decoded_distinct(spark, folder).select("seq", "text")


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each record is a strict JSON object, its table name and whether it has data."""
    return _parsed_distinct(spark, folder).select(
        "seq", "is_object", "source_table",
        (F.col("has_data") & F.col("is_object")).alias("has_data"))


def extract_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Table name and payload members of each valid change object, one row per member."""
    p = _parsed_distinct(spark, folder).where("is_object AND source_table IS NOT NULL AND has_data")
    return rec.payload_cells(p).select("seq", "source_table", "column_name", "cell_value")


def stringify_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stored text and JSON kind of every payload value."""
    p = _parsed_distinct(spark, folder).where("is_object AND has_data")
    return rec.payload_cells(p).select("seq", "column_name", "kind", "cell_value")


def changelog_table(spark: SparkSession, folder: str, view_name: str = "changelog") -> DataFrame:
    """The change topic as a typed changelog, registered as a temporary view."""
    df = rec.with_processing_time(_changelog(spark, folder)).select(
        "seq", "database", "table_name", "type", "ts", "data", "old", "proc_time")
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """A processing-time column on every record."""
    return rec.with_processing_time(_decoded_distinct(spark, folder)).select("seq", "proc_time")


def invalid_utf8_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose bytes are not valid UTF-8, with how many U+FFFD decoding inserted."""
    d = _decoded_distinct(spark, folder).where(~F.is_valid_utf8(F.col("value").cast("string")))
    spaced = F.regexp_replace(F.hex("value"), "(..)", "$1 ")
    already = (F.length(spaced) - F.length(F.replace(spaced, F.lit("EF BF BD "), F.lit("")))) / 9
    in_text = F.length("text") - F.length(F.replace("text", F.lit("\ufffd"), F.lit("")))
    return d.select("seq", (in_text - already).cast("int").alias("replacements"))


# ---------------------------------------------------------------------------------
# Rules
# ---------------------------------------------------------------------------------

def rule_source(spark: SparkSession, folder: str) -> DataFrame:
    """The rule stream in arrival order: op, snapshot flag and ts_ms."""
    return rules.rule_source(tables.rule_stream(spark, folder))


def parse_rule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rule of each rule change: before image for deletes, after image otherwise."""
    return rules.parse_rule_changes(tables.rule_stream(spark, folder)).drop("has_image")


def rule_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_rejects(tables.rule_stream(spark, folder))


def current_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules.current_rules(tables.rule_stream(spark, folder))


def rule_versions(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_versions(tables.rule_stream(spark, folder)).select(
        "source_table", "valid_from", "valid_to", "sink_table", "sink_columns", "key_column")


def derive_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return rules.derive_schemas(tables.rule_stream(spark, folder))


def rule_change_diff(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_change_diff(tables.rule_stream(spark, folder))


def target_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rules whose key differs from the key their target was created with.

    A target keeps the key of its first rule, so records routed by such a rule are still
    keyed by the original column; this lists them for review.
    """
    classified = rules.classify(tables.rule_stream(spark, folder), local=True)
    versions = rules.rule_versions(classified)
    keys = rules.target_schemas(classified).select("sink_table", "target_key").distinct()
    return (versions.join(keys, "sink_table")
            .where(F.col("key_column") != F.col("target_key"))
            .select("sink_table", "target_key", "source_table",
                    F.col("valid_from").alias("rule_seq"), F.col("key_column").alias("rule_key")))


# ---------------------------------------------------------------------------------
# Routing and upserts
# ---------------------------------------------------------------------------------

def route_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each routed record with the rule version that governs it."""
    return (_plan(spark, folder).routed
            .select("seq", "source_table", "rule_seq", "sink_table").dropDuplicates(["seq"]))


def prune_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For every payload member of a routed record: does its rule keep it?"""
    routed = _plan(spark, folder).routed.dropDuplicates(["seq"])
    return routing.prune_flags(routed)


def tag_target(spark: SparkSession, folder: str) -> DataFrame:
    """Routed records labelled with their target, payload pruned to the listed columns."""
    routed = _plan(spark, folder).routed.dropDuplicates(["seq"])
    return routing.tag_rows(routed).select("seq", "sink_table", "data")


def upsert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One stored value per target, key and column, with the seq that set it."""
    return _plan(spark, folder).cells


def dim_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job replayed: final dimension tables cell by cell."""
    return _plan(spark, folder).cells.drop("set_seq")


def dim_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Change records the job cannot apply, with a reason."""
    return _plan(spark, folder).rejects.select("seq", "reason", "source_table", "value")


def dim_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension tables as they stood at the median arrival position."""
    s = median_change_seq(spark, folder)
    return _plan(spark, folder, upto=s).cells.drop("set_seq")


def dim_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that changed after the median position, and in which columns."""
    s = median_change_seq(spark, folder)
    before = _plan(spark, folder, upto=s).cells.select(
        "sink_table", "pk", "column_name", F.col("cell_value").alias("old_value"))
    after = _plan(spark, folder).cells.select(
        "sink_table", "pk", "column_name", F.col("cell_value").alias("new_value"))
    existed = before.select("sink_table", "pk").distinct().withColumn("_existed", F.lit(True))
    changed = (after.join(before.withColumn("_had", F.lit(True)), ["sink_table", "pk", "column_name"], "left")
               .where(F.col("_had").isNull() | ~F.col("new_value").eqNullSafe(F.col("old_value"))))
    return (changed.join(existed, ["sink_table", "pk"], "left")
            .groupBy("sink_table", "pk").agg(
                F.when(F.max("_existed").isNull(), F.lit("insert")).otherwise(F.lit("update"))
                .alias("change_type"),
                F.array_sort(F.collect_list("column_name")).alias("changed_columns")))


# ---------------------------------------------------------------------------------
# Reports over the dimension job
# ---------------------------------------------------------------------------------

def routing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table: records seen, routed, dropped (and dropped early), rejected."""
    plan = _plan(spark, folder)
    cands = routing.route_candidates(plan.parsed).select("seq", "source_table").dropDuplicates(["seq"])
    judged = plan.judged.select("seq", F.col("reason").isNotNull().alias("_rej")).dropDuplicates(["seq"])
    last_version = plan.versions.groupBy("source_table").agg(F.max("valid_from").alias("_last_from"))
    rows = (cands.join(judged, "seq", "left")
            .join(F.broadcast(last_version), "source_table", "left"))
    routed = F.col("_rej").isNotNull()
    return rows.groupBy("source_table").agg(
        F.count("*").alias("records"),
        F.count(F.when(routed, 1)).alias("routed"),
        F.count(F.when(~routed, 1)).alias("dropped"),
        F.count(F.when(~routed & (F.col("_last_from") > F.col("seq")), 1)).alias("dropped_early"),
        F.count(F.when(F.col("_rej"), 1)).alias("rejected"))


def rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule version: records routed and rejected, first and last routed seq."""
    plan = _plan(spark, folder)
    judged = (plan.judged.select("seq", "source_table", "rule_seq", "reason").dropDuplicates(["seq"])
              .groupBy("source_table", "rule_seq").agg(
                  F.count("*").alias("routed"),
                  F.count(F.when(F.col("reason").isin("no_data", "no_key"), 1)).alias("rejected"),
                  F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))
    v = plan.versions.select("source_table", F.col("valid_from").alias("rule_seq"), "sink_table")
    return (v.join(judged, ["source_table", "rule_seq"], "left")
            .select("source_table", F.col("rule_seq").alias("valid_from"), "sink_table",
                    F.coalesce("routed", F.lit(0)).cast("long").alias("routed"),
                    F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
                    "first_seq", "last_seq"))


def pruned_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payload columns that routed records carry but their rule does not list."""
    routed = _plan(spark, folder).routed.dropDuplicates(["seq"])
    flags = (routed.where("has_data")
             .select("seq", "source_table", "names", F.explode("data_members").alias("_m"))
             .where(~F.array_contains("names", F.col("_m")["name"]))
             .select("seq", "source_table", F.col("_m")["name"].alias("column_name")))
    return flags.groupBy("source_table", "column_name").agg(
        F.count_distinct("seq").alias("records"), F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"))


def deleted_but_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose latest write came from a delete record (kept by design)."""
    w = _plan(spark, folder).writes
    last = w.groupBy("sink_table", "pk").agg(
        F.max_by(F.struct("seq", "type", "source_table"), "seq").alias("_l"))
    return (last.where(F.col("_l")["type"] == "delete")
            .select("sink_table", "pk", F.col("_l")["seq"].alias("delete_seq"),
                    F.col("_l")["source_table"].alias("source_table")))


def dim_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written from more than one source table."""
    w = _plan(spark, folder).writes
    g = w.groupBy("sink_table", "pk").agg(
        F.array_sort(F.collect_set("source_table")).alias("sources"),
        F.max_by("source_table", "seq").alias("last_source"))
    return g.where(F.size("sources") >= 2)


def dim_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of empty cells per non-key column of every target that has rows."""
    plan = _plan(spark, folder)
    cells = _stored(plan.cells, "null-rates")
    rows = cells.groupBy("sink_table").agg(F.count_distinct("pk").alias("rows"))
    filled = (cells.where(F.col("cell_value").isNotNull())
              .groupBy("sink_table", "column_name").agg(F.count("*").alias("filled")))
    cols = plan.targets.where(~F.col("is_key")).select("sink_table", "column_name")
    return (cols.join(rows, "sink_table")
            .join(filled, ["sink_table", "column_name"], "left")
            .select("sink_table", "column_name", "rows",
                    F.coalesce("filled", F.lit(0)).cast("long").alias("filled"))
            .withColumn("null_share", 1.0 - F.col("filled") / F.col("rows")))


def approx_distinct_rows_per_target(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated row count of each target, from HyperLogLog sketches of the written keys."""
    w = _plan(spark, folder).writes
    return w.groupBy("sink_table").agg(
        F.approx_count_distinct("pk", 0.01).cast("double").alias("approx_rows"))


def bootstrap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each full-table reload: start, completion and the rows it carried."""
    return _bootstrap_runs(_changelog(spark, folder))


def _bootstrap_runs(log: DataFrame) -> DataFrame:
    marks = log.where(F.col("type").isin(BOOTSTRAP_START, BOOTSTRAP_COMPLETE)).select(
        "database", "table_name", "seq", "type")
    w = (Window.partitionBy("database", "table_name").orderBy("seq")
         .rowsBetween(1, Window.unboundedFollowing))
    runs = (marks.withColumn("complete_seq", F.min(
        F.when(F.col("type") == BOOTSTRAP_COMPLETE, F.col("seq"))).over(w))
        .where(F.col("type") == BOOTSTRAP_START)
        .select("database", "table_name", F.col("seq").alias("start_seq"), "complete_seq"))
    inserts = log.where(F.col("type") == BOOTSTRAP_INSERT).select(
        F.col("database").alias("_db"), F.col("table_name").alias("_tn"), F.col("seq").alias("_s"))
    # Runs are few, but counting them would parse the topic twice; adaptive execution
    # measures the run side at run time and broadcasts it when it is small.
    side = runs
    cond = (F.col("database").eqNullSafe(F.col("_db")) & F.col("table_name").eqNullSafe(F.col("_tn"))
            & (F.col("_s") > F.col("start_seq"))
            & (F.col("complete_seq").isNull() | (F.col("_s") < F.col("complete_seq"))))
    counted = (inserts.join(side, cond, "inner")
               .groupBy("database", "table_name", "start_seq").agg(F.count("*").alias("rows")))
    return (runs.join(counted, ["database", "table_name", "start_seq"], "left")
            .select("database", "table_name", "start_seq", "complete_seq",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def bootstrap_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Cells where a reloaded row differs from the stored row just before the reload."""
    plan = _plan(spark, folder)
    # Both are read several times; stored, they keep the topic from being parsed each time.
    parsed = plan.persist_parsed()
    try:
        log = _stored(rec.changelog_view(rec.distinct_seq(parsed)).select("seq", "database", "table_name", "type"), "reload-log")
        writes = _stored(plan.writes.select("seq", "offset", "sink_table", "pk", "type", "data"), "reload-writes")
    finally:
        parsed.unpersist()
    runs = _bootstrap_runs(log)
    reloads = writes.where(F.col("type") == BOOTSTRAP_INSERT).dropDuplicates(["seq"])
    meta = log.select("seq", "database", "table_name")
    side = runs.select(F.col("database").alias("_db"), F.col("table_name").alias("_tn"),
                       "start_seq", "complete_seq")
    in_run = (reloads.join(meta, "seq")
              .join(side, F.col("database").eqNullSafe(F.col("_db"))
                    & F.col("table_name").eqNullSafe(F.col("_tn"))
                    & (F.col("seq") > F.col("start_seq"))
                    & (F.col("complete_seq").isNull() | (F.col("seq") < F.col("complete_seq")))))
    reloaded = (in_run.select("start_seq", "sink_table", "pk", "seq",
                              F.explode("data").alias("column_name", "reloaded_value"))
                .groupBy("start_seq", "sink_table", "pk", "column_name")
                .agg(F.max_by("reloaded_value", "seq").alias("reloaded_value")))
    # The stored cell just before start_seq: the latest write with a smaller seq. Reloads
    # are few, so each write meets at most a few probes; the latest is a partial aggregate.
    probes = reloaded.select("sink_table", "pk", "column_name", "start_seq").distinct()
    stored = (upsert.write_cells(writes).join(probes, ["sink_table", "pk", "column_name"])
              .where(F.col("seq") < F.col("start_seq"))
              .groupBy("start_seq", "sink_table", "pk", "column_name")
              .agg(F.max_by(F.struct(F.col("cell_value").alias("v")), "seq").alias("_stored")))
    out = reloaded.join(stored, ["start_seq", "sink_table", "pk", "column_name"], "left")
    return (out.where(F.col("_stored").isNull()
                      | ~F.col("_stored")["v"].eqNullSafe(F.col("reloaded_value")))
            .select("start_seq", "sink_table", "pk", "column_name",
                    F.col("_stored")["v"].alias("stored_value"),
                    F.col("_stored").isNotNull().alias("present"), "reloaded_value"))


# ---------------------------------------------------------------------------------
# Reports over the change topic alone
# ---------------------------------------------------------------------------------

PARTITION_PROGRESS_SQL = """
SELECT "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS repeats, min("offset") AS min_offset,
       max("offset") AS max_offset, max("timestamp") AS last_timestamp
FROM db_changes GROUP BY "partition"
"""


def partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, distinct offsets, repeats, offset range, last time."""
    t = tables.changes(spark, folder)
    return t.groupBy("partition").agg(
        F.count("*").alias("records"), F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("last_timestamp")).select(
        "partition", "records", "distinct_offsets",
        (F.col("records") - F.col("distinct_offsets")).alias("repeats"),
        "min_offset", "max_offset", "last_timestamp")


REPLAYED_RECORDS_SQL = """
SELECT seq, count(*) AS copies,
       count(DISTINCT (key, value, topic, "partition", "offset", "timestamp")) = 1 AS identical
FROM db_changes GROUP BY seq HAVING count(*) > 1
"""


def replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Seqs delivered more than once, and whether the copies are identical.

    Rows are compared by a SHA-256 fingerprint of all their columns, so the shuffle
    carries 32 bytes per record instead of the record.
    """
    t = tables.changes(spark, folder)
    # JSON text cuts timestamps to milliseconds.
    exact = [F.unix_micros("timestamp").alias(c) if c == "timestamp" else F.col(c) for c in t.columns]
    digest = F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256)
    g = t.groupBy("seq").agg(F.count("*").alias("copies"), F.min(digest).alias("_lo"),
                             F.max(digest).alias("_hi"))
    return (g.where(F.col("copies") > 1)
            .select("seq", "copies", (F.col("_lo") == F.col("_hi")).alias("identical")))


def change_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Change records per hour, database, table and change type."""
    log = _changelog(spark, folder)
    return log.groupBy(rec.utc_hour(F.col("timestamp")).alias("hour"),
                       "database", "table_name", "type").agg(F.count("*").alias("records"))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose commit time is older than one that arrived before them."""
    log = _changelog(spark, folder)
    ts = rec.integer_ts(log)
    timed = log.select("seq", "table_name", ts.alias("ts")).where(F.col("ts").isNotNull())
    scanned = scan.running_max_before(timed, "seq", "ts", "max_ts_before",
                                      chunk_source=tables.changes(spark, folder).select("seq"))
    return (scanned.where(F.col("ts") < F.col("max_ts_before"))
            .select("seq", "table_name", "ts", (F.col("max_ts_before") - F.col("ts")).alias("lag_seconds")))


def payload_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Observed payload schema per source table: kinds, counts and longest text."""
    p = _parsed_distinct(spark, folder).where("is_object AND source_table IS NOT NULL AND has_data")
    cells = rec.payload_cells(p)
    return cells.groupBy("source_table", "column_name", "kind").agg(
        F.count_distinct("seq").alias("records"),
        F.max(F.char_length("cell_value")).cast("int").alias("max_chars"))


def _row_ids(spark: SparkSession, folder: str) -> DataFrame:
    log = _changelog(spark, folder)
    return log.select("seq", "database", "table_name", "type", "timestamp",
                      F.try_element_at("data", F.lit("id")).alias("id"), "data", "ts", "ts_kind"
                      ).where(F.col("id").isNotNull())


def hot_keys_topk(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The twenty source rows changed most often."""
    counts = _row_ids(spark, folder).groupBy("table_name", "id").agg(F.count("*").alias("records"))
    top = counts.orderBy(F.desc("records"), "table_name", "id").limit(k)
    w = Window.orderBy(F.desc("records"), "table_name", "id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "table_name", "id", "records")


def approx_hot_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Source rows with at least ``share`` of all change records."""
    ids = _row_ids(spark, folder)
    counts = ids.groupBy("table_name", "id").agg(F.count("*").alias("records"))
    total = counts.agg(F.sum("records").alias("n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("records") >= F.lit(share) * F.col("n"))
            .select("table_name", "id", F.col("records").cast("double").alias("approx_records")))


def approx_change_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of commit-to-arrival delay per source table."""
    log = _changelog(spark, folder)
    ts = rec.integer_ts(log)
    lag = (F.unix_micros("timestamp") / F.lit(1e6)) - ts
    lags = log.select("table_name", lag.alias("lag")).where(F.col("lag").isNotNull())
    q = lags.groupBy("table_name").agg(
        F.count("*").alias("records"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], 10000).alias("_q"))
    return q.select("table_name", "records", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def cross_database_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of same-named tables changed from two or more databases."""
    ids = _row_ids(spark, folder)
    g = ids.groupBy("table_name", "id").agg(
        F.array_sort(F.collect_set("database")).alias("databases"),
        F.count("*").alias("records"),
        F.max_by("database", "seq").alias("last_database"))
    return g.where(F.size("databases") >= 2)


# ---------------------------------------------------------------------------------
# Keyed changelog topics
# ---------------------------------------------------------------------------------


KEYED_TOPIC_COMPACT_SQL = """
SELECT key, seq, value FROM order_detail_changelog
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
"""


KEYED_TOPIC_KEY_STATS_SQL = """
SELECT key,
       count(*) FILTER (WHERE value IS NOT NULL) AS versions,
       count(*) FILTER (WHERE value IS NULL) AS deletes,
       coalesce(max(seq) FILTER (WHERE value IS NOT NULL)
                > min(seq) FILTER (WHERE value IS NULL), false) AS recreated,
       max(seq) AS last_seq,
       arg_max(value IS NOT NULL, seq) AS live
FROM order_detail_changelog GROUP BY key
"""


PRODUCER_DUPLICATES_SQL = """
SELECT seq, prev_seq, key FROM (
  SELECT seq, key, value,
         lag(seq) OVER (PARTITION BY key ORDER BY seq) AS prev_seq,
         lag(value) OVER (PARTITION BY key ORDER BY seq) AS prev_value
  FROM order_detail_changelog)
WHERE prev_seq IS NOT NULL AND value IS NOT DISTINCT FROM prev_value
"""

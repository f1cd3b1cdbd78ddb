"""Route change records to the rule in force at their arrival, prune and label them.

Routing is an as-of join: a record of table T with seq q goes to the version of T's rule
with ``valid_from < q < valid_to``. Rule versions come from the rule stream, whose size is
bounded by configuration edits, so the join broadcasts them after checking their count
(``MAX_BROADCAST_VERSIONS``). The broadcast side is one row per version, the probe is an
equi-join on ``source_table`` with the interval as a residual condition, so each record
meets only the few versions of its own table and the change stream is never shuffled.
Above the bound the same join runs as a shuffle join and adaptive execution splits hot
tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.functions.json_members import cell_text, members_to_map

MAX_BROADCAST_VERSIONS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_VERSIONS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count runs on the (small, derived) rule side only. A larger side is returned
    unchanged and the planner chooses a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def routing_table(versions: DataFrame, targets: DataFrame) -> DataFrame:
    """Rule versions with what routing needs: listed names and the target's key column.

    The key column of a target is fixed by the first accepted rule naming it, so a later
    rule that changes ``sink_pk`` does not re-key rows already stored.
    """
    keys = targets.select("sink_table", "target_key").distinct()
    return (versions.join(keys, "sink_table", "left")
            .select(F.col("source_table").alias("rule_source_table"),
                    F.col("valid_from").alias("rule_seq"),
                    F.col("valid_to").alias("rule_valid_to"),
                    "sink_table", "names", "target_key"))


def route(candidates: DataFrame, rules: DataFrame, small_rules: bool | None = None) -> DataFrame:
    """Inner as-of join of records (``seq``, ``source_table``) to ``routing_table`` rows.

    Records without a governing version (no rule yet, rule deleted, unknown table) drop out.
    ``small_rules`` says whether the rule side's size is already proven small; when None
    it is counted here.
    """
    if small_rules is None:
        side = broadcast_if_small(rules)
    else:
        side = F.broadcast(rules) if small_rules else rules
    cond = ((F.col("source_table") == F.col("rule_source_table"))
            & (F.col("rule_seq") < F.col("seq"))
            & (F.col("rule_valid_to").isNull() | (F.col("seq") < F.col("rule_valid_to"))))
    return candidates.join(side, cond, "inner").drop("rule_source_table", "rule_valid_to")


def route_candidates(parsed: DataFrame) -> DataFrame:
    """Records that can be routed: JSON objects whose table member is a string."""
    return parsed.where(F.col("is_object") & F.col("source_table").isNotNull())


def prune_flags(routed: DataFrame) -> DataFrame:
    """One row per payload member of a routed record, with whether its rule keeps it."""
    return (routed.where("has_data")
            .select("seq", "names", F.explode("data_members").alias("_m"))
            .select("seq", F.col("_m")["name"].alias("column_name"),
                    F.array_contains("names", F.col("_m")["name"]).alias("kept")))


def tag_rows(routed: DataFrame) -> DataFrame:
    """Routed records with a data object: the label and the pruned payload as a map.

    The label is its own column; a payload member that happens to be named ``sink_table``
    is pruned or kept like any other.
    """
    return routed.where("has_data").withColumn(
        "data", members_to_map(F.col("data_members"), F.col("names")))


def key_text(members: Column, names: Column, target_key: Column) -> Column:
    """Cell text of the target's key column among the kept members (NULL if absent or empty)."""
    found = F.filter(members, lambda m: m["name"] == target_key)
    return F.when(F.array_contains(names, target_key) & (F.size(found) > 0), cell_text(found[0]))


def with_reject_reason(routed: DataFrame) -> DataFrame:
    """Routed records with ``pk``, the pruned ``data`` map and ``reason``.

    ``reason`` is no_data (no data object), no_key (the key is absent, null or empty) or
    NULL when the record writes a row.
    """
    pk = key_text(F.col("data_members"), F.col("names"), F.col("target_key"))
    reason = (F.when(~F.col("has_data"), F.lit("no_data"))
              .when(pk.isNull(), F.lit("no_key")))
    return (routed.withColumn("pk", pk).withColumn("reason", reason)
            .withColumn("data", F.when(F.col("has_data"),
                                       members_to_map(F.col("data_members"), F.col("names")))))

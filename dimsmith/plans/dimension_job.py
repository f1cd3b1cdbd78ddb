"""The dimension job as one lazily built DataFrame plan.

``DimensionPlan`` wires the operators together for a batch replay of history: the change
topic and the rule stream share one arrival sequence, so routing every record to the rule
version in force at its seq reproduces a continuous run exactly, whatever the batching.
Each property is a DataFrame; nothing is computed until a caller acts on one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.operators import records as rec
from dimsmith.operators import routing, rules, upsert


@dataclass
class DimensionPlan:
    """Plan of the job over a change topic read and a rule stream read.

    ``upto`` keeps only records and rule changes with ``seq <= upto`` (a position in the
    shared arrival order), for as-of snapshots. ``after`` keeps only records with a greater
    seq, which are then routed by all rules before them.
    """

    db_changes: DataFrame
    rule_changes: DataFrame
    upto: int | None = None
    after: int | None = None

    @cached_property
    def changes(self) -> DataFrame:
        df = self.db_changes
        if self.after is not None:
            df = df.where(F.col("seq") > F.lit(self.after))
        return df if self.upto is None else df.where(F.col("seq") <= F.lit(self.upto))

    @cached_property
    def rule_stream(self) -> DataFrame:
        df = self.rule_changes
        return df if self.upto is None else df.where(F.col("seq") <= F.lit(self.upto))

    def under_current_rules(self) -> "DimensionPlan":
        """The same records as if the rules now in force had always been: for rebuilding targets.

        Targets keep the key they were created with.
        """
        plan = DimensionPlan(self.db_changes, self.rule_changes, self.upto, self.after)
        since_ever = self.versions.where("valid_to IS NULL").withColumn("valid_from", F.lit(-(1 << 63)).cast("bigint"))
        plan.__dict__.update(classified_rules=self.classified_rules, rules_bounded=self.rules_bounded, versions=since_ever)
        return plan

    def persist_parsed(self) -> DataFrame:
        """Keep the parsed records in memory for several actions over one plan.

        Returns the persisted frame; the caller unpersists it when done.
        """
        parsed = self.parsed.persist()
        self.__dict__["parsed"] = parsed
        return parsed

    @cached_property
    def decoded(self) -> DataFrame:
        return rec.decode_records(rec.spread(rec.topic_records(self.changes)))

    @cached_property
    def parsed(self) -> DataFrame:
        return rec.parse_changes(self.decoded)

    @cached_property
    def rules_bounded(self) -> bool:
        """Whether the rule stream is small enough to hold locally and broadcast."""
        return rules.is_bounded(self.rule_stream)

    @cached_property
    def classified_rules(self) -> DataFrame:
        return rules.classify(self.rule_stream, local=self.rules_bounded)

    @cached_property
    def versions(self) -> DataFrame:
        return rules.rule_versions(self.classified_rules)

    @cached_property
    def targets(self) -> DataFrame:
        return rules.target_schemas(self.classified_rules)

    @cached_property
    def routing_table(self) -> DataFrame:
        return routing.routing_table(self.versions, self.targets)

    @cached_property
    def routed(self) -> DataFrame:
        """Routed records (copies included): record columns plus the governing rule."""
        cands = routing.route_candidates(self.parsed).select(
            "seq", "offset", "source_table", "type", "has_data", "data_members", "text")
        return routing.route(cands, self.routing_table, small_rules=self.rules_bounded)

    @cached_property
    def judged(self) -> DataFrame:
        """Routed records with their pruned ``data`` map, ``pk`` and reject ``reason``."""
        return routing.with_reject_reason(self.routed)

    @cached_property
    def writes(self) -> DataFrame:
        return self.judged.where(F.col("reason").isNull())

    @cached_property
    def write_cells(self) -> DataFrame:
        return upsert.write_cells(self.writes)

    @cached_property
    def cells(self) -> DataFrame:
        """Final cells: ``sink_table, pk, column_name, cell_value, set_seq``."""
        return upsert.reduce_cells(self.write_cells)

    @cached_property
    def rejects(self) -> DataFrame:
        """Records the job cannot apply: not_json, or routed with no_data or no_key."""
        not_json = (self.parsed.where(~F.col("is_object"))
                    .select("seq", F.lit("not_json").alias("reason"),
                            F.lit(None).cast("string").alias("source_table"), "text"))
        routed_bad = (self.judged.where(F.col("reason").isNotNull())
                      .select("seq", "reason", "source_table", "text"))
        return (not_json.unionByName(routed_bad).dropDuplicates(["seq"])
                .withColumnRenamed("text", "value"))

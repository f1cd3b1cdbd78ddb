"""Input tables: the change topic, the rule stream and the keyed changelog topic.

Each is a Parquet table named ``<name>.parquet`` under a folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHANGES = "db_changes"
RULES = "rule_changes"
KEYED = "order_detail_changelog"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHANGES)


def rule_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RULES)


def keyed_topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, KEYED)

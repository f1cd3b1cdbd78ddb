"""Dimension tables with real column types, beside the stored all-text ones.

The type of a column is the first of BIGINT, DECIMAL, BOOLEAN, DATE and TIMESTAMP that holds every value it has
exactly as written; so ``007``, ``1e3`` and `` 5`` stay text. Keys become BIGINT or stay text, as other types could
make two keys equal. Every run writes new files, and a table's view moves to them when they are complete.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.operators.records import utc_time
from dimsmith.sinks.dimensions import DimensionStore, for_each_target, physical_column, physical_name, visible_names

MAX_DIGITS = 38
DATABASE = "typed_dimensions"


def column_types(cells: DataFrame) -> DataFrame:
    """``sink_table, column_name, column_type`` of every column that has a value in ``cells``."""
    v = F.col("cell_value")
    digits = lambda pattern: F.max(F.length(F.regexp_extract(v, pattern, 1)))
    fits = cells.where(v.isNotNull()).groupBy("sink_table", "column_name").agg(
        F.bool_and(v.rlike(r"\A(0|-?[1-9][0-9]*)\z") & v.try_cast("bigint").isNotNull()).alias("whole"),
        F.bool_and(v.rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z")).alias("number"),
        digits(r"\A-?([0-9]+)").alias("before"), digits(r"\.([0-9]+)\z").alias("after"),
        F.bool_and(v.isin("true", "false")).alias("truth"),
        F.bool_and(v.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & v.try_cast("date").isNotNull()).alias("date"),
        F.bool_and(utc_time(v).isNotNull()).alias("time"))
    precision = F.col("before") + F.col("after")
    decimal = F.format_string("DECIMAL(%d,%d)", precision, F.col("after"))
    return fits.select("sink_table", "column_name", F.when(F.col("whole"), "BIGINT").when(
        F.col("number") & (precision <= MAX_DIGITS), decimal).when(F.col("truth"), "BOOLEAN").when(F.col("date"), "DATE").when(
        F.col("time"), "TIMESTAMP").otherwise("STRING").alias("column_type"))


def _typed(text: Column, column_type: str) -> Column:
    return utc_time(text) if column_type == "TIMESTAMP" else text.cast(column_type)


def publish_typed(store: DimensionStore, database: str = DATABASE) -> DataFrame:
    """Write a typed copy of every table in ``store`` and show it in catalog ``database`` under the table's name.

    Returns ``sink_table, column_name, column_type`` and ``filled``, the number of values in the new column, for
    every column. One without values is text. Only column types reach the driver, never rows.
    """
    spark = store.spark
    types = {(r["sink_table"], r["column_name"]): r["column_type"] for r in column_types(store.read_all_cells()).collect()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{store.root}/catalog/{database}.db'")
    run = uuid.uuid4().hex

    def write(target: str) -> DataFrame:
        schema, table = store.schemas[target], store.read_table(target)
        kinds = [types.get((target, c), "STRING") for c in schema.columns]
        kinds = ["STRING" if c == schema.key and k != "BIGINT" else k for c, k in zip(schema.columns, kinds)]
        names = [physical_column(c) for c in schema.columns]
        path = f"{store.root}/typed/{physical_name(target)}/{run}"
        table.toDF(*names).select(*[_typed(F.col(n), k).alias(n) for n, k in zip(names, kinds)]).write.parquet(path)
        shown = ", ".join("`" + c.replace("`", "``") + "`" for c in visible_names(schema.columns))
        view = f"`{database}`.`{physical_name(target)}`"
        spark.sql(f"CREATE OR REPLACE VIEW {view} ({shown}) AS SELECT {', '.join(names)} FROM parquet.`{path}`")
        stored = spark.table(view).toDF(*names)
        kept = [f.dataType.simpleString().upper() for f in stored.schema]
        counts = stored.agg(*[F.count(n).alias(n) for n in names])
        return counts.select(F.lit(target).alias("sink_table"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("column_type"), F.col(n).alias("filled"))
            for c, k, n in zip(schema.columns, kept, names)])).alias("c")).select("sink_table", "c.*")

    none = spark.createDataFrame([], "sink_table STRING, column_name STRING, column_type STRING, filled BIGINT")
    return reduce(DataFrame.union, for_each_target(write, sorted(store.schemas)), none)

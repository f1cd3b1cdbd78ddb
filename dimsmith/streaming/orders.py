"""Views over orders and the rows that belong to them, kept current from the change topic and published as keyed topics.

An order and its lines or payments arrive in any order and any time apart, are revised and deleted. Three tables are
kept between micro-batches: what is known of each order, what is known of each row that belongs to one, and the rows
that stand, in the bucket of their order. A batch works out the view before and after it, but only in the buckets of
orders that it touches, and publishes the rows that differ: a row that is gone as a null value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.operators import current, keyed, records as rec
from dimsmith.operators.orders import LINES, ORDERS, PAYMENTS
from dimsmith.operators.records import utc_time
from dimsmith.sinks.keyed_state import KeyedState

ROW, OF_ORDER = ["database", "id"], ["database", "order_id"]
WIDE_LINE = ("database STRING, id STRING, order_id STRING, sku_id STRING, sku_num STRING, split_total_amount STRING, "
             "user_id STRING, province_id STRING, order_status STRING")
TIMEOUT = "database STRING, order_id STRING, deadline TIMESTAMP, paid_at TIMESTAMP"


def differences(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``was`` and ``now`` of the rows that differ; one of the two is NULL for a new or removed row."""
    row = F.struct(*before.columns)
    none = F.lit(None).cast(before.select(row.alias("r")).schema["r"].dataType)
    both = before.select(*keys, row.alias("was"), none.alias("now")).union(after.select(*keys, none.alias("was"), row.alias("now")))
    return both.groupBy(*keys).agg(F.max("was").alias("was"), F.max("now").alias("now")).where(~F.col("was").eqNullSafe(F.col("now")))


def _same_order(database: str, order_id: str) -> Column:
    """Rows of a table with ``_database`` and ``_order`` that name the same order; databases may both be NULL."""
    return F.col(database).eqNullSafe(F.col("_database")) & (F.col(order_id) == F.col("_order"))


def wide_lines(orders: DataFrame, lines: DataFrame, clock: Column) -> DataFrame:
    """Every line with the cells of its order, which are NULL while there is none."""
    header = orders.select(F.col("database").alias("_database"), F.col("id").alias("_order"), "user_id", "province_id", "order_status")
    return lines.join(header, _same_order("database", "order_id"), "left").select(
        *ROW, "order_id", "sku_id", "sku_num", "split_total_amount", "user_id", "province_id", "order_status")


def unpaid_orders(orders: DataFrame, payments: DataFrame, clock: Column) -> DataFrame:
    """Orders whose deadline is before ``clock`` and that had no payment by then; ``paid_at`` is a later one."""
    paid = payments.groupBy(F.col("database").alias("_database"), F.col("order_id").alias("_order")).agg(
        F.min(utc_time(F.col("create_time"))).alias("paid_at"))
    due = orders.withColumn("deadline", utc_time(F.col("expire_time"))).where(F.col("deadline") < clock)
    return due.join(paid, _same_order("database", "id"), "left").where("paid_at IS NULL OR paid_at > deadline").select(
        "database", F.col("id").alias("order_id"), "deadline", "paid_at")


class OrderView:
    """``foreachBatch`` handler for micro-batches of the change topic.

    ``view`` takes the standing orders, the standing rows of ``table`` and the clock, which is the greatest timestamp of
    all records so far. ``due`` names the order column whose time changes the view when the clock passes it.
    """

    def __init__(self, spark: SparkSession, work_dir: str, topic: str, table: str, order_columns: list[str], row_columns: list[str],
                 keys: list[str], view: Callable[[DataFrame, DataFrame, Column], DataFrame], due: str | None = None, buckets: int = 16):
        self.topic, self.table, self.keys, self.view, self.due = topic.rstrip("/"), table, keys, view, due
        self.order_columns, self.row_columns = order_columns, ["order_id", *row_columns]
        self.columns = [*self.row_columns, *order_columns]
        state = lambda name, schema, by: KeyedState(spark, f"{work_dir}/state/{name}", schema, by, buckets)
        versions = f"database STRING, id STRING, {current.version_columns(self.columns)}"
        # Orders and standing rows have the same buckets, so those of an order are found in both.
        self.orders, self.rows = state("orders", versions, ROW), state("rows", versions, ROW)
        self.standing = state("standing", "database STRING, id STRING, " + ", ".join(f"{c} STRING" for c in self.row_columns), OF_ORDER)
        self.clock = state("clock", "name STRING, micros BIGINT", ["name"])

    def _rows(self, state: KeyedState, version: int, buckets: set[int] | None = None) -> DataFrame:
        found = current.standing_rows(state.read(version, buckets), self.columns, ROW)
        return found.select(*ROW, *(self.order_columns if state is self.orders else self.row_columns))

    def _merge(self, state: KeyedState, versions: DataFrame, batch_id: int) -> DataFrame:
        """Add what a batch says to the state; return the rows it changed."""
        buckets = state.touched(versions)
        state.write(current.merged_versions(state.read(batch_id, buckets).unionByName(versions), ROW), batch_id + 1, buckets)
        return differences(self._rows(state, batch_id, buckets), self._rows(state, batch_id + 1, buckets), ROW).persist()

    def _tick(self, batch: DataFrame, batch_id: int) -> tuple[Column, Column]:
        """The clock before and after the batch."""
        before = self.clock.read(batch_id)
        after = before.union(batch.select(F.lit("clock"), F.unix_micros("timestamp"))).groupBy("name").agg(F.max("micros").alias("micros"))
        self.clock.write(after, batch_id + 1, self.clock.touched(after))
        time = lambda found: F.timestamp_micros(F.lit(found["micros"] if found else None).cast("bigint"))
        return time(before.first()), time(self.clock.read(batch_id + 1).first())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.standing.last_version() > batch_id:
            return
        log = rec.changelog_view(rec.parsed_records(batch))
        found = current.row_versions(log, self.columns, [ORDERS, self.table]).persist()
        of = lambda table: found.where(F.col("table_name") == table).drop("table_name")
        orders, rows = self._merge(self.orders, of(ORDERS), batch_id), self._merge(self.rows, of(self.table), batch_id)
        past, now = self._tick(batch, batch_id)

        touched = orders.select("database", F.col("id").alias("order_id"))
        for end in ("was", "now"):
            touched = touched.union(rows.where(F.col(end).isNotNull()).select("database", f"{end}.order_id"))
        if self.due:
            time = utc_time(F.col(self.due))
            passed = (time < now) & (past.isNull() | (time >= past))
            touched = touched.union(self._rows(self.orders, batch_id + 1).where(passed).select("database", "id"))
        buckets = self.standing.touched(touched)

        before = self.standing.read(batch_id, buckets)
        changed = rows.select(F.col("database").alias("_database"), F.col("id").alias("_order"))
        after = before.join(changed, _same_order("database", "id"), "left_anti").unionByName(
            rows.where("now IS NOT NULL").select("now.*")).persist()
        self._publish(differences(self.view(self._rows(self.orders, batch_id, buckets), before, past),
                                  self.view(self._rows(self.orders, batch_id + 1, buckets), after, now), self.keys), batch_id)
        # This manifest comes last: it marks the batch as done.
        self.standing.write(after, batch_id + 1, buckets)
        for df in (found, orders, rows, after):
            df.unpersist()

    def _publish(self, changes: DataFrame, batch_id: int) -> None:
        text = lambda value: F.to_json(value, {"ignoreNullFields": "false"})
        changes.select(text(F.struct(*self.keys)).alias("key"), F.lit(batch_id).cast("bigint").alias("seq"),
                       F.when(F.col("now").isNotNull(), text(F.col("now"))).alias("value")).write.mode("overwrite").parquet(
            f"{self.topic}/batch={batch_id}")


def run_order_view(changes: DataFrame, view: OrderView, work_dir: str) -> None:
    """Process the available change records; run again to go on from there."""
    changes.writeStream.foreachBatch(view).option("checkpointLocation", f"{work_dir}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()


def run_wide_lines(spark: SparkSession, changes: DataFrame, topic: str, work_dir: str, buckets: int = 16) -> None:
    """Publish order lines with the cells of their order, keyed by database and line id."""
    run_order_view(changes, OrderView(spark, work_dir, topic, LINES, ["user_id", "province_id", "order_status"],
                                      ["sku_id", "sku_num", "split_total_amount"], ROW, wide_lines, buckets=buckets), work_dir)


def run_order_timeouts(spark: SparkSession, changes: DataFrame, topic: str, work_dir: str, buckets: int = 16) -> None:
    """Publish an alert for each order that is unpaid at its deadline, keyed by database and order id."""
    run_order_view(changes, OrderView(spark, work_dir, topic, PAYMENTS, ["expire_time"], ["create_time"], OF_ORDER, unpaid_orders,
                                      due="expire_time", buckets=buckets), work_dir)


def read_published(spark: SparkSession, topic: str, schema: str) -> DataFrame:
    """The table that an output topic describes."""
    records = spark.read.schema("key STRING, seq BIGINT, value STRING").parquet(topic)
    return keyed.compact(records).where("value IS NOT NULL").select(F.from_json("value", schema).alias("r")).select("r.*")

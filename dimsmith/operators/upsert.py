"""Upserts by key, reduced to cells.

A routed record writes one row of its target, identified by the text of the target's key
column, and sets exactly the columns its pruned payload carries: a carried NULL clears a
cell, an absent column keeps it. Arrival order (``seq``) decides, never ``ts``.

The reduction works on cells ``(sink_table, pk, column_name)`` with ``max_by(value, seq)``.
That aggregate is partial: every map task first keeps one row per cell, so a hot source
row (one key can carry a tenth of all records) is collapsed before the shuffle instead of
landing whole in one reducer. Replayed copies share their seq and value, so they need no
separate de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.operators.scan import seq_chunks

CELL_KEYS = ("sink_table", "pk", "column_name")


def write_cells(w: DataFrame) -> DataFrame:
    """One row per (write, carried column): ``sink_table, pk, column_name, cell_value, seq``.

    ``offset`` (the topic position) is kept when present: records sharing a seq are copies
    and agree, but where a producer reused a seq the later topic position wins.
    """
    extra = ["offset"] if "offset" in w.columns else []
    return w.select("seq", *extra, "sink_table", "pk",
                    F.explode("data").alias("column_name", "cell_value"))


def _arrival(cells: DataFrame):
    if "offset" in cells.columns:
        return F.struct("seq", "offset")
    return F.col("seq")


def reduce_cells(cells: DataFrame) -> DataFrame:
    """Latest value per cell: the carried value of the greatest seq, and that seq."""
    return (cells.groupBy(*CELL_KEYS)
            .agg(F.max_by("cell_value", _arrival(cells)).alias("cell_value"),
                 F.max("seq").alias("set_seq")))


def merge_cells(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge reduced incoming cells into stored cells; the greater ``set_seq`` wins.

    Both sides carry ``set_seq`` so merging is order-free and idempotent: replaying a
    batch, or merging an older slice after a newer one, leaves the result unchanged.
    """
    cols = [*CELL_KEYS, "cell_value", F.col("set_seq").alias("seq")]
    return reduce_cells(stored.select(*cols).unionByName(incoming.select(*cols)))


ROWS_PER_CHUNK = 100_000



def row_versions(cells: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK,
                 chunk_source: DataFrame | None = None) -> DataFrame:
    """Every version of every target row: the full row after each write.

    ``cells`` holds one row per (write seq, carried column). The row after write v holds,
    for each column written at or before v, the value of its latest write.

    A single row can take a large share of all writes, so no window runs over a whole
    row's history. Writes are cut into seq-range chunks; each (row, column, chunk) is
    summarised by its last write, the value carried into a chunk comes from a window over
    those few summaries, and the forward fill inside a chunk is a window over that chunk
    only. ``valid_to`` (the next write of the row) is found the same way.

    ``chunk_source`` (any frame with the same or a wider ``seq`` range, such as the raw
    topic) sizes the chunks without computing ``cells`` an extra time.
    """
    lo, width = seq_chunks(cells if chunk_source is None else chunk_source, "seq", rows_per_chunk)
    chunk = F.floor((F.col("seq") - F.lit(lo)) / F.lit(width)).cast("long")
    row = ["sink_table", "pk"]
    written = (cells.groupBy(*row, "column_name", "seq")
               .agg(F.max_by(F.struct(F.col("cell_value").alias("v")), _arrival(cells)).alias("_w"))
               .withColumn("_chunk", chunk))
    versions = written.select(*row, "seq", "_chunk").distinct()
    first_writes = (written.groupBy(*row, "column_name").agg(F.min("seq").alias("_first"))
                    .groupBy(*row).agg(F.map_from_entries(
                        F.collect_list(F.struct("column_name", "_first"))).alias("_cols")))
    grid = (versions.join(first_writes, row)
            .select(*row, "seq", "_chunk", F.explode("_cols").alias("column_name", "_first"))
            .where(F.col("seq") >= F.col("_first")).drop("_first")
            .join(written.drop("_chunk"), [*row, "column_name", "seq"], "left"))
    cell = [*row, "column_name"]
    summaries = written.groupBy(*cell, "_chunk").agg(F.max_by("_w", "seq").alias("_last"))
    carried = (grid.select(*cell, "_chunk").distinct()
               .join(summaries, [*cell, "_chunk"], "left")
               .withColumn("_in", F.last("_last", ignorenulls=True).over(
                   Window.partitionBy(*cell).orderBy("_chunk")
                   .rowsBetween(Window.unboundedPreceding, -1)))
               .select(*cell, "_chunk", "_in"))
    inside = (Window.partitionBy(*cell, "_chunk").orderBy("seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (grid.join(carried, [*cell, "_chunk"], "left")
              .withColumn("_cur", F.coalesce(F.last("_w", ignorenulls=True).over(inside), F.col("_in"))))
    rows = filled.groupBy(*row, "seq", "_chunk").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", F.col("_cur")["v"]))).alias("data"))
    next_chunk = (versions.groupBy(*row, "_chunk").agg(F.min("seq").alias("_head"))
                  .withColumn("_next_head", F.lead("_head").over(Window.partitionBy(*row).orderBy("_chunk")))
                  .select(*row, "_chunk", "_next_head"))
    in_chunk = Window.partitionBy(*row, "_chunk").orderBy("seq")
    return (rows.join(next_chunk, [*row, "_chunk"])
            .select(*row, F.col("seq").alias("valid_from"),
                    F.coalesce(F.lead("seq").over(in_chunk), F.col("_next_head")).alias("valid_to"),
                    "data"))


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """Reduced cells of one or many targets to ``sink_table, pk, data`` maps."""
    return cells.groupBy("sink_table", "pk").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "cell_value"))).alias("data"))

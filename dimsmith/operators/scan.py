"""Order statistics and prefix scans without a single-partition window.

``kth_smallest`` finds an exact order statistic of a large integer column by histogram
refinement: each pass counts values in up to ``BUCKETS`` equal-width ranges with one
distributed aggregation, keeps the range holding the k-th value and narrows into it. Only
bucket counts reach the driver, never values, and a 64-bit range needs at most a handful
of passes.

``running_max_before`` computes, for each row, the greatest value over all rows with a
smaller order key. Rows are cut into ordered chunks of about ``ROWS_PER_CHUNK`` rows by
ranges of the key; each chunk's maximum is an aggregate, the exclusive prefix over the
chunk maxima (one row per chunk) is broadcast, and a window inside each chunk finishes
the scan in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def kth_smallest(df: DataFrame, col: str, k: int) -> int | None:
    """The k-th smallest (1-based) value of integer column ``col``, duplicates counted."""
    values = df.select(F.col(col).cast("long").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n")).first()
    if bounds is None or bounds["n"] == 0 or k < 1 or k > bounds["n"]:
        return None
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    rank = k
    while lo < hi:
        width = (hi - lo) // BUCKETS + 1
        counts = (values.where((F.col("v") >= lo) & (F.col("v") <= hi))
                  .groupBy(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).alias("b"))
                  .count().orderBy("b").collect())
        seen = 0
        for row in counts:
            if seen + row["count"] >= rank:
                lo, hi = lo + int(row["b"]) * width, min(hi, lo + (int(row["b"]) + 1) * width - 1)
                rank -= seen
                break
            seen += row["count"]
        if width == 1:
            break
    return lo


def lower_median(df: DataFrame, col: str) -> int | None:
    """Lower middle value of ``col`` (the middle one when the count is odd)."""
    n = df.where(F.col(col).isNotNull()).count()
    return kth_smallest(df, col, (n + 1) // 2) if n else None


ROWS_PER_CHUNK = 200_000


def seq_chunks(df: DataFrame, order_col: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> tuple[int, int]:
    """(lowest value, width) of equal ranges of ``order_col`` holding about
    ``rows_per_chunk`` rows each when the values are spread evenly (arrival order is)."""
    b = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
               F.count(order_col).alias("n")).first()
    if not b["n"]:
        return 0, 1
    chunks = max(1, -(-int(b["n"]) // rows_per_chunk))
    return int(b["lo"]), max(1, (int(b["hi"]) - int(b["lo"])) // chunks + 1)


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       rows_per_chunk: int = ROWS_PER_CHUNK,
                       chunk_source: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be unique. NULL values are ignored; the first row gets NULL.
    ``chunk_source`` (a cheaper frame covering the same ``order_col`` range) sizes the
    chunks without computing ``df`` an extra time.
    """
    lo, width = seq_chunks(df if chunk_source is None else chunk_source, order_col, rows_per_chunk)
    chunked = df.withColumn("_chunk", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long"))
    chunk_max = chunked.groupBy("_chunk").agg(F.max(value_col).alias("_cmax"))
    # One row per chunk: a single ordered window over them is small at any input size.
    prefix = (chunk_max
              .withColumn("_before", F.max("_cmax").over(
                  Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)))
              .select("_chunk", "_before"))
    inner = (Window.partitionBy("_chunk").orderBy(order_col)
             .rowsBetween(Window.unboundedPreceding, -1))
    local = chunked.withColumn("_local", F.max(value_col).over(inner))
    return (local.join(F.broadcast(prefix), "_chunk", "left")
            .withColumn(out_col, F.greatest("_local", "_before"))
            .drop("_chunk", "_local", "_before"))


def previous_in_group(df: DataFrame, keys: list[str], order_col: str, cols: list[str],
                      rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``prev_<c>`` for ``order_col`` and each of ``cols``: the previous row of its group.

    A group (one key) may hold a large share of all rows, so no window spans a whole
    group: rows are cut into ranges of ``order_col``; inside a (group, range) a ``lag``
    window finds the previous row, and the first row of a range takes the last row of the
    group's previous non-empty range, found over one summary row per range.
    """
    lo, width = seq_chunks(df, order_col, rows_per_chunk)
    chunked = df.withColumn("_chunk", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long"))
    row = F.struct(*[F.col(c) for c in [order_col, *cols]])
    inside = chunked.withColumn(
        "_prev", F.lag(row).over(Window.partitionBy(*keys, "_chunk").orderBy(order_col)))
    tails = (chunked.groupBy(*keys, "_chunk").agg(F.max_by(row, order_col).alias("_tail"))
             .withColumn("_prev_tail", F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_chunk")))
             .select(*keys, "_chunk", "_prev_tail"))
    prev = F.coalesce(F.col("_prev"), F.col("_prev_tail"))
    return (inside.join(tails, [*keys, "_chunk"])
            .select(*df.columns, *[prev[c].alias("prev_" + c) for c in [order_col, *cols]]))


def latest_before(probes: DataFrame, writes: DataFrame, keys: list[str], order_col: str, cols: list[str],
                  rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """``probes`` with each of ``cols`` as the latest non-null one of ``writes`` of the same keys before it.

    An as-of join for which no key is too hot: writes and probes of a key are cut into ranges of ``order_col``. A
    window runs inside a range only, and what a range starts with comes from one summary row per key and range.
    Probes keep their columns and number; a probe with a null key finds nothing. Equal ``order_col`` is not before.
    """
    rest = [c for c in probes.columns if c not in (*keys, order_col)]
    carried = F.struct(*rest) if rest else F.lit(True)
    kinds = {f.name: f.dataType for f in writes.schema}
    rows = probes.select(*keys, order_col, carried.alias("_probe"), *[F.lit(None).cast(kinds[c]).alias(f"_{c}") for c in cols]).unionByName(
        writes.select(*keys, order_col, *[F.col(c).alias(f"_{c}") for c in cols]), allowMissingColumns=True)
    lo, width = seq_chunks(rows, order_col, rows_per_chunk)
    rows = rows.withColumn("_chunk", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long"))
    # At equal positions the probe comes first, so it does not see that write.
    order = [F.col(order_col), F.col("_probe").isNull()]
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tails = rows.groupBy(*keys, "_chunk").agg(*[F.max_by(F.col(f"_{c}"), F.when(F.col(f"_{c}").isNotNull(), F.col(order_col))).alias(f"_tail_{c}")
                                                for c in cols])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_chunk").alias("_c"),
                         *[F.last(f"_tail_{c}", ignorenulls=True).over(earlier).alias(f"_in_{c}") for c in cols])
    same = F.col("_chunk") == F.col("_c")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    found = rows.select("*", *[F.last(f"_{c}", ignorenulls=True).over(inside).alias(f"_own_{c}") for c in cols]).where("_probe IS NOT NULL")
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    return found.join(tails, same).select(
        *keys, order_col, *[F.col("_probe")[c].alias(c) for c in rest],
        *[F.when(known, F.coalesce(F.col(f"_own_{c}"), F.col(f"_in_{c}"))).alias(c) for c in cols])

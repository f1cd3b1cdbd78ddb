"""Mixing sources to target weights by entropy balancing.

Of all document rates that give each source its target number of words, the balanced ones stay closest, in
relative entropy, to taking every document once. A document counts there by its words divided by their logarithm,
so its rate is exponential in that logarithm times a multiplier of its source: long documents carry more of the
change than short ones, but none vanishes. Newton steps on the convex dual find the multipliers; each step sums
over all documents. Rates become whole copies from long documents to short ones, which settle the words left over.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.quality_rules import word_array
from dimsmith.llm.storage import written

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
NEWTON_STEPS = 40
#: How far a source's expected words may be from its target, as a share of it.
TOLERANCE = 1e-5
#: About how many documents of a source are rounded one after the other in one task.
ROUNDED_TOGETHER = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row per source: its place ``source_no`` by code point (null last), words, and target words.

    Sources get the weights in turn and share all words by them. A target ends at ``most`` times its
    source's words; what is left over is shared again until no target is above. A source without words
    has target 0.
    """
    spark = sizes.sparkSession
    summed = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.col("source").asc_nulls_last())
    numbered = summed.rdd.zipWithIndex().map(lambda x: (x[0][0], x[0][1], x[1]))
    table = written(spark.createDataFrame(numbered, "source string, source_size bigint, source_no bigint"), "mix-sources")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")).cast("double")
    table = table.withColumn("weight", weight)
    full, share = most * F.col("source_size"), 0.0
    while True:  # the share of one unit of weight only grows, and with it the set of full sources
        left = F.when(F.col("weight") * share > full, None)
        sums = table.agg(F.sum("source_size"), F.sum(left.otherwise(F.col("weight"))),
                         F.sum(F.when(F.col("weight") * share > full, full))).first()
        new = ((sums[0] or 0) - (sums[2] or 0)) / sums[1] if sums[1] else share
        if new <= share * (1 + 1e-12):
            break
        share = new
    return table.withColumn("target", F.least(F.col("weight") * share, full.cast("double"))).drop("weight")


def _rate(multiplier: Column, size: Column) -> Column:
    return F.least(F.pow(size + 1.0, multiplier), F.lit(float(MOST_COPIES)))


def balanced_multipliers(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """source_no and ``multiplier`` of each source whose target is neither 0 nor all that it can give.

    A document's rate depends on its source and size alone, so the sums of a step run over the number of
    documents of each size. They are decimals, which add up to the same in any order.
    """
    ratio = F.col("target") / F.col("source_size")
    state = sources.where((F.col("target") > 0) & (ratio < MOST_COPIES * (1 - TOLERANCE))).select(
        "source_no", "target", F.lit(0.0).alias("multiplier"), F.least(F.log2(ratio), F.lit(0.0)).alias("low"),
        F.log2(F.lit(float(MOST_COPIES))).alias("high"))
    kinds = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    names = sources.select(F.col("source").alias("_source"), "source_no")
    kinds = written(kinds.join(names, F.col("source").eqNullSafe(F.col("_source"))).select("source_no", "size", "n"), "mix-kinds")
    exact = lambda x: F.sum(x.cast("decimal(38,6)")).cast("double")
    old = F.col("multiplier")
    for _ in range(NEWTON_STEPS):
        rate = _rate(old, F.col("size"))
        words = F.col("n") * F.col("size") * rate
        sums = kinds.join(state, "source_no").groupBy("source_no", "target", "multiplier", "low", "high").agg(
            exact(words).alias("words"), exact(F.when(rate < MOST_COPIES, words * F.log1p("size")).otherwise(0.0)).alias("slope"))
        off = F.log(F.col("words") / F.col("target"))
        sums = sums.withColumns({"off": F.abs(off), "low": F.when(off < 0, old).otherwise(F.col("low")),
                                 "high": F.when(off > 0, old).otherwise(F.col("high")),
                                 "step": old - off * F.col("words") / F.nullif(F.col("slope"), F.lit(0.0))})
        # A step that leaves the interval known to hold the multiplier goes to its middle instead.
        inside = F.col("step").between(F.col("low"), F.col("high"))
        new = F.when(F.col("off") <= TOLERANCE, old).when(inside, F.col("step")).otherwise((F.col("low") + F.col("high")) / 2)
        state = written(sums.select("source_no", "target", new.alias("multiplier"), "low", "high", "off"), "mix-multipliers")
        if (state.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            break
    return state.select("source_no", "multiplier")


def _whole_copies(batches):
    """Add ``copies`` to rows sorted by source, group and falling size: each takes what is owed so far, as near as it can."""
    group, owed = None, 0.0
    for batch in batches:
        copies = []
        for *own, size, rate in zip(*(batch.column(c).to_pylist() for c in ("source_no", "group", "size", "rate"))):
            if own != group:
                group, owed = own, 0.0
            owed += size * rate
            n = min(MOST_COPIES, max(0, int(owed / size + 0.5))) if size and rate else 0
            owed -= n * size
            copies.append(n)
        kept = [c for c in batch.schema.names if c not in ("source_no", "group")]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(copies, pa.int32())], kept + ["copies"])


def with_copies(docs: DataFrame, text: str = "text", weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """doc_id, size, source_size, target, ``rate`` and ``copies`` (0 to MOST_COPIES) of every document.

    Size is the number of words; a null or empty text has none and is never copied. A source misses its target by
    about half its shortest documents, or by more if it has only few. Equal input gives equal copies. ``docs``
    needs the columns doc_id, source and ``text``.
    """
    sizes = written(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                                F.size(word_array(F.col(text))).cast("long").alias("size")), "mix-sizes")
    sources = source_targets(sizes, weights)
    counts = sizes.groupBy(F.col("source").alias("_source")).agg(F.ceil(F.count("*") / ROUNDED_TOGETHER).alias("groups"))
    # As a stored table its size is known, so Spark can tell whether documents must move to meet it.
    sources = written(sources.join(balanced_multipliers(sizes, sources), "source_no", "left").join(
        counts, F.col("source").eqNullSafe(F.col("_source"))).drop("source"), "mix-rates")
    size = F.col("size")
    rate = F.when((size == 0) | (F.col("target") <= 0), 0.0).when(F.col("multiplier").isNull(), float(MOST_COPIES)).otherwise(
        _rate(F.col("multiplier"), size))
    rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", rate.alias("rate"), "source_no",
        F.pmod(F.xxhash64("doc_id"), F.col("groups")).alias("group"))
    # Every group holds long and short documents, so each comes near its share of the target by itself.
    rows = rows.repartition("source_no", "group").sortWithinPartitions("source_no", "group", F.desc("size"), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_whole_copies, f"doc_id {kind}, size bigint, source_size bigint, target double, rate double, copies int")

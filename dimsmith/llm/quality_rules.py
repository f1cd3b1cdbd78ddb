"""Quality filter: fixed text rules, then a likelihood ratio of trusted text to raw text.

Every n-gram (a word, or two words in a row) falls into one of ``buckets`` hash buckets.
Two multinomials over the buckets are counted, one over trusted documents and one over the whole
corpus. A document's score is the mean of log(p_trusted / p_raw) over its n-grams, so long and
short documents compare. Everything is DataFrame expressions: counting moves one row per bucket
and task, scoring moves nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "[^#*$%&|<>]+"

BUCKETS = 16384
PRIOR = 5
MIN_SCORE = -0.15
MIN_WORDS = 20
WINDOW = 8
MAX_REPEAT_PERCENT = 30


def word_array(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. Null has none."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")  # a single character splits without a regex


def _pairwise(values: Column, step: int) -> Column:
    """Hashes of each element with the one ``step`` places on; the last ``step`` have no partner."""
    there = F.greatest(F.size(values) - step, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), there), F.slice(values, F.lit(1 + step), there),
                      lambda a, b: F.xxhash64(a, b))


def _covered(places: Column, window: int) -> Column:
    """How many places the windows starting at the sorted ``places`` cover together."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
    return F.aggregate(places, zero, lambda seen, p: F.struct(
        (seen["n"] + F.least(p - seen["last"], F.lit(window))).alias("n"), p.alias("last")))["n"]


def _grams(hashes: Column, order: int) -> Column:
    """Hashes of ``order`` words in a row (1 or 2), from the hashes of single words."""
    return hashes if order == 1 else _pairwise(hashes, 1)


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_stats`` (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) and ``_h1``, the word hashes.

    Each step keeps only what the next one reads, so no long array is copied from step to step.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({"_words": word_array(F.col(text)), "_lines": lines})
    hashed = split.withColumns({
        "_h1": F.transform("_words", lambda w: F.xxhash64(w)),
        "_counts": F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(whole, SYMBOLS, "")).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines")),
    }).drop("_words", "_lines")
    fours = hashed.withColumn("_h2", _pairwise(F.col("_h1"), 1)).withColumn("_h4", _pairwise(F.col("_h2"), 2)).drop("_h2")
    # A repeated window of eight words repeats five runs of four: few texts need the longer look.
    repeats = F.size("_h4") - F.size(F.array_distinct("_h4")) >= WINDOW - 3
    placed = fours.withColumn("_placed", F.when(repeats, F.sort_array(F.transform(
        _pairwise(F.col("_h4"), 4), lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_h4")
    # Sorted by hash, a window is repeated if the one before or behind it has the same hash.
    same = placed.withColumn("_same", F.zip_with("_placed", F.slice("_placed", F.lit(2), F.size("_placed")),
                                                 lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))))
    places = F.sort_array(F.array_compact(F.transform("_placed", lambda p, k: F.when(
        F.get("_same", k) | F.coalesce(F.get("_same", k - 1), F.lit(False)), p["i"]))))
    return same.withColumn("_stats", F.struct("_counts.*", F.coalesce(
        _covered(places, WINDOW), F.lit(0)).cast("long").alias("n_repeat_words"))).drop("_counts", "_placed", "_same")


def log_ratios(docs: DataFrame, trusted: DataFrame, text: str = "text", order: int = 1,
               buckets: int = BUCKETS) -> list[float]:
    """The log ratio of trusted to raw frequency of every bucket.

    ``trusted`` holds the ``doc_id`` of trusted documents and is broadcast: pass a bounded set.
    With no trusted text every ratio is 0. The list has ``buckets`` numbers, however large the corpus.
    """
    trusted = F.broadcast(trusted.select("doc_id").distinct().withColumn("_good", F.lit(1)))
    marked = docs.select("doc_id", word_array(F.col(text)).alias("_words")).join(trusted, "doc_id", "left")
    if order == 1:
        grams = marked.select(F.explode("_words").alias("gram"), "_good").select(F.xxhash64("gram").alias("h"), "_good")
    else:
        grams = marked.select(F.explode(_grams(F.transform("_words", lambda w: F.xxhash64(w)), order)).alias("h"), "_good")
    counts = grams.groupBy(F.pmod("h", F.lit(buckets)).cast("int").alias("bucket")).agg(
        F.count("*").alias("raw"), F.count("_good").alias("good")).collect()
    n_raw, n_good = (sum(r[k] for r in counts) for k in ("raw", "good"))
    ratios = [0.0] * buckets
    if n_good:
        # A bucket starts with PRIOR n-grams that agree with the raw corpus, so a small trusted set says little.
        prior = PRIOR * buckets
        for r in counts:
            share = r["raw"] / n_raw
            ratios[r["bucket"]] = math.log((r["good"] + prior * share) / (n_good + prior) / share)
    return ratios


def quality_scores(docs: DataFrame, trusted: DataFrame, text: str = "text", min_score: float = MIN_SCORE,
                   order: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with ``quality``: text statistics, ``score``, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the fixed rules. A document is kept when it has
    ``MIN_WORDS`` words, at most ``MAX_REPEAT_PERCENT`` percent of them in repeated 8-word windows,
    and a score of at least ``min_score``. All columns of ``docs`` stay, except that a column named
    ``quality`` is replaced.
    """
    ratios = ",".join(f"{x:.6f}" for x in log_ratios(docs, trusted, text, order, buckets))
    table = F.split(F.lit(ratios), ",").cast("array<double>")  # folded to one constant when planned
    scored = with_text_statistics(docs, text)
    scored = scored.withColumn("_grams", _grams(F.col("_h1"), order))
    total = F.aggregate("_grams", F.lit(0.0), lambda sum_, h: sum_ + F.get(table, F.pmod(h, F.lit(buckets)).cast("int")))
    scored = scored.withColumn("_score", F.round(total / F.greatest(F.size("_grams"), F.lit(1)), 6))
    s = F.col("_stats")
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
    return scored.withColumn("quality", F.struct(
        "_stats.*", F.col("_score").alias("score"), failed.alias("base_failed"),
        (~failed & (F.col("_score") >= min_score)).alias("kept"))).drop("_stats", "_h1", "_grams", "_score")


#: Most labelled documents that the trusted text is taken from.
MAX_TRUSTED = 20_000


def trusted_documents(labels: DataFrame, most: int = MAX_TRUSTED) -> DataFrame:
    """Up to ``most`` documents labelled good and not toxic, chosen by the hash of their id."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)).select("doc_id")
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def kept_documents(scored: DataFrame) -> DataFrame:
    """The documents of ``quality_scores`` that are kept, without their scores.

    A filter on the verdict alone would be pushed below the steps that compute it and repeat them all. The
    partition number, which never drops a row, holds the filter where it is.
    """
    fixed = scored.withColumn("_partition", F.spark_partition_id())
    return fixed.where(F.col("quality.kept") & (F.col("_partition") >= 0)).drop("quality", "_partition")

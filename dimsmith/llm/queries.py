"""Named queries over a folder of tables: each applies one operator to a whole table.

Every function takes (spark, folder) and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm import (class_model, decontamination, language_id, license_scan, mixing, near_duplicates, page_text, quality_rules,
                          repeated_text, token_alignment, token_files, vector_codes, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, likelihood-ratio score and verdict of every document."""
    trusted = quality_rules.trusted_documents(_table(spark, folder, "labels"))
    scored = quality_rules.quality_scores(_table(spark, folder, "documents"), trusted)
    return scored.select("doc_id", "quality.*")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands word for word in benchmark items, and in which."""
    found = decontamination.with_matches(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", decontamination.words_hit(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"), "matches")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never sees a quarter of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.with_language(docs.select("doc_id", "text"), language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.nearest").alias("lang_pred"),
                        "language.score", "language.accepted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it stands in WARC archives that were written, normalised and read back."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = license_scan.with_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    places, others = F.col("licenses.places"), F.col("licenses.detections")
    words = F.transform(places, lambda p: p["word"])
    base, own = F.transform(places, lambda p: p["label"]), F.transform(others, lambda d: d["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.coalesce(F.array_max(F.transform(others, lambda d: d["score"])), F.lit(0.0))
    return found.select(
        "doc_id", "licenses.n_words", F.size(places).cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), joined(base).alias("base_labels"), joined(F.concat(base, own)).alias("labels"),
        F.greatest(best, F.when(F.size(places) > 0, 0.7).otherwise(0.0)).alias("score"), others.alias("detections"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the balanced mix of sources takes."""
    mixed = mixing.with_copies(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "rate")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, by four-word shingles."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from token files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.tokenize_to_files(_table(spark, folder, "documents"), tokenizer, end_id=2)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by word counts and by a class model, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = class_model.class_scores(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document repeat an earlier passage, and a checksum of the rest."""
    found = repeated_text.without_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without what its site repeats."""
    return page_text.main_texts(_table(spark, folder, "pages"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer align in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as b:
        return token_alignment.align_tokens(_table(spark, folder, "documents"), a.read(), b.read())


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code and quantisation error of every embedding, with a checksum of the codebooks."""
    coded, books = vector_codes.compress(_table(spark, folder, "embeddings"))
    numbers = ",".join(str(x) for book in books for x in book.entries.ravel().tolist())
    return coded.select("vec_id", "code", "error", F.col("group_error").alias("label_error"),
                        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))

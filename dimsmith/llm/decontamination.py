"""Benchmark decontamination: find every passage that documents share with benchmark items.

Each batch of documents gets a suffix array over its words. Every suffix of every benchmark item is
looked up in it by binary search, and hits that continue each other are joined into the longest
verbatim match. The documents are read once and never shuffled. The benchmark is passed to the tasks
in blocks of a bounded size, so it may be of any size too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.batches import with_columns
from dimsmith.llm.words import LETTERS_DIGITS, Words, steps, text_buffers, words

#: Words in a row that make a match; an item with fewer must stand in the document as a whole.
MATCH_WORDS = 10
#: Characters of benchmark text that go to the tasks at once.
BLOCK_CHARS = 20_000_000
_BITS = 22


def _all_words(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, and where each text's begin."""
    data, offsets = text_buffers(texts)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for a, b in steps(offsets):
        found: Words = words(data[offsets[a]:offsets[b]], offsets[a:b + 1], LETTERS_DIGITS, lower=True)
        hashes.append(found.hash)
        counts.append(np.diff(found.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def _suffixes(hashes: np.ndarray, first: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` words from each place in ``at`` on, as byte strings that sort; texts end with zeros."""
    last = first[np.searchsorted(first, at, "right")]
    place = at[:, None] + np.arange(size)
    rows = np.where(place < last[:, None], hashes[np.minimum(place, len(hashes) - 1)], np.uint64(0))
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{8 * size}").ravel()


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A small number for each word and the one behind it."""
    behind = np.append(hashes[1:], np.uint64(0)) if len(hashes) else hashes
    return ((hashes * np.uint64(0x9E3779B97F4A7C15) ^ behind) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _BITS)


class BenchmarkBlock:
    """The suffixes of some benchmark items that have enough words behind them to make a match."""

    def __init__(self, texts: list[str | None], size: int):
        hashes, first = _all_words(pa.array(texts, pa.string()))
        count = np.diff(first)
        starts = np.where(count >= size, count - size + 1, (count > 0).astype(np.int64))
        self.item = np.repeat(np.arange(len(texts)), starts)
        self.place = np.arange(len(self.item)) - np.repeat(np.cumsum(starts) - starts, starts)
        at = first[self.item] + self.place
        self.length = np.minimum(count[self.item], size)
        self.size = size
        self.low = _suffixes(hashes, first, at, size) if len(at) else np.zeros(0, f"S{8 * size}")
        high = self.low.copy().view(np.uint8).reshape(-1, 8 * size)
        high[np.arange(8 * size)[None, :] >= 8 * self.length[:, None]] = 255
        self.high = high.view(f"S{8 * size}").ravel()
        # Only document suffixes that begin like an item's can match: by two words, or one if the item has but one.
        self.starts_pair = np.zeros(1 << _BITS, dtype=bool)
        self.starts_pair[_pairs(hashes)[at[self.length > 1]]] = True
        self.starts_word = np.unique(hashes[at[self.length == 1]])

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Document index, item index, start in the document, start in the item and length of each longest match."""
        may = self.starts_pair[_pairs(hashes)]
        if len(self.starts_word):
            may |= np.isin(hashes, self.starts_word)
        at = np.flatnonzero(may)
        if not len(at) or not len(self.item):
            return (np.zeros(0, np.int64),) * 5
        suffixes = _suffixes(hashes, first, at, self.size)
        order = np.argsort(suffixes, kind="stable")
        ranked, at = suffixes[order], at[order]
        lo, hi = np.searchsorted(ranked, self.low, "left"), np.searchsorted(ranked, self.high, "right")
        found = np.maximum(hi - lo, 0)
        query = np.repeat(np.arange(len(found)), found)
        place = at[np.arange(len(query)) - np.repeat(np.cumsum(found) - found - lo, found)]
        # Hits one word further in both texts belong to the same match.
        doc = np.searchsorted(first, place, "right") - 1
        item, start = self.item[query], self.place[query]
        order = np.lexsort((place, place - start, item, doc))
        doc, item, place, start, length = (x[order] for x in (doc, item, place, start, self.length[query]))
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(place) != 1) | (np.diff(start) != 1)
        opens = np.flatnonzero(new)
        run = np.diff(np.append(opens, len(doc)))
        return doc[opens], item[opens], place[opens] - first[doc[opens]], start[opens], run - 1 + length[opens]


def with_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", size: int = MATCH_WORDS) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: item_id, start, item_start and length of each passage, in words.

    Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z. Null and empty texts
    have no words and no matches, an item without words matches nothing, and an item that stands in the
    benchmark twice is reported for each copy. Columns named ``n_words`` or ``matches`` are replaced.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    added = f"n_words bigint, matches array<struct<item_id:{item_type},start:int,item_start:int,length:int>>"
    for k in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else benchmark
        items = part.select("item_id", "text").toArrow()
        block, ids = BenchmarkBlock(items.column("text").to_pylist(), size), items.column("item_id").combine_chunks()
        docs = with_columns(docs.withColumnRenamed("matches", "_earlier") if k else docs, added,
                            lambda batch, block=block, ids=ids: _match_batch(batch, text, block, ids))
        if k:
            docs = docs.withColumn("matches", F.concat("_earlier", "matches")).drop("_earlier")
    return docs


def _match_batch(batch: pa.RecordBatch, text: str, block: BenchmarkBlock, ids: pa.Array) -> list[pa.Array]:
    hashes, first = _all_words(batch.column(text))
    doc, item, start, item_start, length = block.matches(hashes, first)
    offsets = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [ids.take(pa.array(item)), *(pa.array(x.astype(np.int32)) for x in (start, item_start, length))],
        ["item_id", "start", "item_start", "length"])
    return [pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(offsets), spans)]


def words_hit(matches: Column) -> Column:
    """How many words of a document lie inside one or more matches."""
    spans = F.sort_array(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("to"))
    return F.aggregate(spans, zero, lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["b"] - F.greatest(s["a"], seen["to"]), F.lit(0))).alias("n"),
        F.greatest(s["b"], seen["to"]).alias("to")))["n"].cast("long")

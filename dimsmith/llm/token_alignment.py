"""How the tokens of two tokenizers lie over each other, and how widely each pair of them is linked in a corpus.

Both tokenizers cut the same bytes. Where an A token and a B token both end, a group ends. An A and a B token are
linked where they overlap. An index inverted by pair says which documents hold a pair linked:

* documents are numbered within blocks; for each block and pair, one compressed bitmap marks the documents that
  hold the pair (plane 0);
* further bitmaps, the multiplicity planes, mark the documents for which a binary digit of the number of further
  links is 1, so they add up to all links without a number for each document;
* blocks do not overlap, so the union of a pair's bitmaps is the set of them, and its number of documents is the
  sum of their bit counts;
* the bitmaps then carry each pair's count back to the documents they mark.

A pair that almost every document holds costs one short row per block, not one row per document.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.storage import written

#: Documents of a block, at most; also the links after which a block ends.
BLOCK_DOCS = 1 << 14
BLOCK_LINKS = 4_000_000
#: A bitmap with more documents than this is stored bit by bit, else as a list of numbers.
LISTED = BLOCK_DOCS // 16
#: Bits for a token id in a sort key; two ids and a document's number fill 64 bits.
ID_BITS = 25
#: Words whose alignment a task keeps.
KNOWN_WORDS = 500_000


class Aligned(NamedTuple):
    """Tokens of one text under both tokenizers: their numbers, the groups as text, and all links as sort keys."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


NOTHING = Aligned(0, 0, 0, "", b"")


def _byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for characters from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Aligns texts under a byte-level tokenizer (A, its JSON text) and a sentencepiece model (B, its bytes)."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(byte_tokenizer), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        alphabet = _byte_level_alphabet()
        size = self.a.get_vocab_size()
        entries = [self.a.id_to_token(i) or "" for i in range(size)]
        self.bytes_a = [bytes(alphabet[c] for c in e) if all(c in alphabet for c in e) else e.encode() for e in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # No piece goes on behind a word, so words can be encoded one by one.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.known: dict[str, Aligned | None] = {}

    def _align(self, texts: list[str]) -> list[Aligned | None]:
        """Each text with a space before it; None where one tokenizer does not give all bytes back."""
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
        return [self._overlay(t, a, b) for t, a, b in zip(texts, ids_a, self.b.encode(texts, num_threads=1))]

    def _overlay(self, text: str, a: list[int], b: list[int]) -> Aligned | None:
        whole = b" " + text.encode()
        parts_a, parts_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            return None
        links, groups = array("Q"), []
        i = j = first_a = first_b = 0
        end_a, end_b = len(parts_a[0]), len(parts_b[0])
        while True:
            links.append(a[i] << 64 - ID_BITS | b[j] << 64 - 2 * ID_BITS)
            next_a, next_b = end_a <= end_b, end_b <= end_a
            i, j = i + next_a, j + next_b
            if next_a and next_b:
                groups.append(",".join(map(str, a[first_a:i])) + "|" + ",".join(map(str, b[first_b:j])))
                if i == len(a):
                    return Aligned(len(a), len(b), len(groups), ";".join(groups), links.tobytes())
                first_a, first_b = i, j
            end_a += len(parts_a[i]) if next_a else 0
            end_b += len(parts_b[j]) if next_b else 0

    def align(self, text: str | None) -> Aligned:
        """Null, empty and texts that a tokenizer does not give back byte for byte have no tokens."""
        if not text:
            return NOTHING
        if self.by_word:
            words = text.split(" ")
            new = list({w for w in words if w not in self.known})
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known.clear()
                new = list(set(words))
            # A word that borders on further white space is not encoded alone: such runs are tokens of their own.
            if all(w and w == w.strip() for w in new):
                if new:
                    self.known.update(zip(new, self._align(new)))
                found = [self.known[w] for w in words]
                if None in found:
                    return NOTHING
                n_a, n_b, n_groups, groups, links = zip(*found)
                return Aligned(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links))
        return self._align([text])[0] or NOTHING


_aligners: dict[int, Aligner] = {}


def _aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """One aligner per Python process, so later tasks find the words of earlier ones."""
    key = hash((byte_tokenizer, piece_model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(byte_tokenizer, piece_model)
    return _aligners[key]


def bitmaps(links: np.ndarray) -> pa.Table:
    """All planes of a block's bitmaps, one row each: a, b, plane, n (documents marked) and the bitmap.

    ``links`` has a sort key for every link: the two ids and the document's number in the block.
    """
    mask = np.uint64((1 << (64 - 2 * ID_BITS)) - 1)
    keys, times = np.unique(links, return_counts=True)
    rows = []
    more = times - 1
    for plane in range(1 + int(more.max(initial=0)).bit_length()):
        marked = keys if not plane else keys[more >> (plane - 1) & 1 == 1]
        pair, doc = marked & ~mask, (marked & mask).astype("<u2")
        first = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1]))) if len(pair) else np.zeros(0, np.int64)
        size = np.diff(np.append(first, len(pair)))
        data = doc.tobytes()
        packed = [data[2 * i:2 * (i + n)] for i, n in zip(first.tolist(), size.tolist())]
        for k in np.flatnonzero(size > LISTED):
            bits = np.zeros(BLOCK_DOCS, bool)
            bits[doc[first[k]:first[k] + size[k]]] = True
            packed[k] = np.packbits(bits).tobytes()
        pair = pair[first]
        rows.append(pa.RecordBatch.from_arrays(
            [pa.array((pair >> np.uint64(64 - ID_BITS)).astype(np.int32)),
             pa.array((pair >> np.uint64(64 - 2 * ID_BITS) & np.uint64((1 << ID_BITS) - 1)).astype(np.int32)),
             pa.array(np.full(len(pair), plane, np.int32)), pa.array(size.astype(np.int32)), pa.array(packed, pa.binary())],
            ["a", "b", "plane", "n", "docs"]))
    return pa.Table.from_batches(rows)


def marked_documents(n: np.ndarray, docs: list[bytes]) -> np.ndarray:
    """The numbers of all documents in a list of bitmaps, one bitmap after the other."""
    for k in np.flatnonzero(n > LISTED):
        docs[k] = np.flatnonzero(np.unpackbits(np.frombuffer(docs[k], np.uint8))).astype("<u2").tobytes()
    return np.frombuffer(b"".join(docs), "<u2")


_DOC = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_BITMAP = "a int, b int, plane int, n int, docs binary"


def _index(docs: DataFrame, text: str, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """One row for every document (``doc``: its number in its block) and one for every bitmap of a block.

    Both come from the same pass, because encoding is what costs most; columns of the other kind are null.
    """
    models = docs.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_model))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block bigint, doc_id {kind}, doc int, {_DOC}, {_BITMAP}"

    def index(batches):
        aligner, block = _aligner(*models.value), TaskContext.get().partitionId() << 32
        rows, links, total = [], [], 0

        def flush():
            ids, found = zip(*rows)
            table = pa.table({
                "block": pa.array([block] * len(rows), pa.int64()), "doc_id": pa.concat_arrays(ids), "doc": pa.array(range(len(rows)), pa.int32()),
                "n_a": pa.array([f[0] for f in found], pa.int64()), "n_b": pa.array([f[1] for f in found], pa.int64()),
                "n_groups": pa.array([f[2] for f in found], pa.int64()), "n_links": pa.array([f[3] for f in found], pa.int64()),
                "groups_sha256": pa.array([f[4] for f in found], pa.string())})
            sizes = [f[3] for f in found]
            keys = np.frombuffer(b"".join(links), np.uint64) | np.repeat(np.arange(len(rows), dtype=np.uint64), sizes)
            maps = bitmaps(keys)
            maps = maps.append_column("block", pa.array(np.full(len(maps), block, np.int64)))
            both = pa.concat_tables([table, maps], promote_options="default")
            yield from both.to_batches(max_chunksize=50_000)

        for batch in batches:
            ids = batch.column("doc_id")
            for i, text_ in enumerate(batch.column(text).to_pylist()):
                found = aligner.align(text_)
                digest = hashlib.sha256(found.groups.encode()).hexdigest() if found.groups else ""
                rows.append((ids.slice(i, 1), (found.n_a, found.n_b, found.n_groups, len(found.links) // 8, digest)))
                links.append(found.links)
                total += len(found.links) // 8
                if len(rows) == BLOCK_DOCS or total >= BLOCK_LINKS:
                    yield from flush()
                    rows, links, total, block = [], [], 0, block + 1
        if rows:
            yield from flush()

    return docs.select("doc_id", text).mapInArrow(index, schema)


def pair_counts(index: DataFrame) -> DataFrame:
    """a, b, in how many documents they are linked, how many links they have, and whether no other b has more documents with a."""
    weight = F.when(F.col("plane") == 0, F.lit(1)).otherwise(F.pow(F.lit(2), F.col("plane") - 1).cast("bigint"))
    counts = index.where("a IS NOT NULL").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("n_docs"), F.sum(weight * F.col("n")).alias("n_links"))
    best = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(best, "a").select("a", "b", "n_docs", "n_links", (F.col("n_docs") == F.col("most")).alias("best"))


def _scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """block, doc, n_best and count_sum of every document with links."""
    def add_up(batches):
        at, sums = None, None

        def result():
            doc = np.flatnonzero(sums[0])
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), at, np.int64)), pa.array(doc.astype(np.int32)),
                                               *(pa.array(s[doc]) for s in sums[1:])], ["block", "doc", "n_best", "count_sum"])

        for batch in batches:
            block, n, plane, count, best = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "n", "plane", "n_docs", "best"))
            docs = batch.column("docs").to_pylist()
            weight = np.where(plane == 0, 1, 1 << np.maximum(plane - 1, 0).astype(np.int64))
            edges = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [len(block)]))
            for i, j in zip(edges[:-1], edges[1:]):
                if i == j:
                    continue
                if at != block[i]:
                    if at is not None:
                        yield result()
                    at, sums = block[i], np.zeros((3, BLOCK_DOCS), np.int64)
                doc = marked_documents(n[i:j], docs[i:j])
                for k, value in enumerate((weight, weight * best, weight * count)):
                    # Sums of whole numbers below 2^53 are exact.
                    sums[k] += np.bincount(doc, np.repeat(value[i:j], n[i:j]), BLOCK_DOCS).astype(np.int64)
        if at is not None:
            yield result()

    found = index.where("a IS NOT NULL").select("block", "a", "b", "plane", "n", "docs").join(counts.select("a", "b", "n_docs", "best"), ["a", "b"])
    return found.select("block", "plane", "n", "docs", "n_docs", "best").repartition("block").sortWithinPartitions("block").mapInArrow(
        add_up, "block bigint, doc int, n_best bigint, count_sum bigint")


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, text: str = "text") -> DataFrame:
    """How the tokens of every document align, and how common its links are in all documents.

    ``byte_tokenizer`` is the JSON of a byte-level BPE tokenizer (A), ``piece_model`` a sentencepiece model (B).
    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links to a B token that no other B token exceeds in
    documents shared with the A token), count_sum (documents with the linked pair, summed over links) and
    groups_sha256. Texts that are null, empty or not given back byte for byte by both have zeros and ''.
    Rows with equal doc_ids are separate documents; other columns are ignored.
    """
    index = written(_index(docs, text, byte_tokenizer, piece_model), "token-pairs")
    scores = _scores(index, pair_counts(index))
    found = index.where("doc IS NOT NULL").select("block", "doc", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    none = F.lit(0).cast("bigint")
    return found.join(scores, ["block", "doc"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")

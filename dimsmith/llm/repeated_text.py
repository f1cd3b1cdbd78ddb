"""Exact removal of repeated passages: every byte inside a ``MATCH_BYTES``-byte string that also starts earlier.

Two equal strings share the smallest hash among the short substrings inside them. Documents are cut where that
smallest hash changes, so equal strings lie in pieces with the same key. Pieces whose key occurs once are left
alone. The others meet by key, and a suffix sort of the strings in them tells which ones are equal. The first
one of each stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.llm.storage import written
from dimsmith.llm.suffix_sort import sort_suffixes
from dimsmith.llm.words import _BYTE_VALUES, _INVERSE, _MULTIPLIER, _power, mix, steps, text_buffers

MATCH_BYTES = 100
_GRAM = 24
_PLACE = np.uint64((1 << 24) - 1)
_SEGMENT_BYTES = 8_000_000
#: Bytes of pieces that are sorted at once.
_BLOCK_BYTES = 6_000_000


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, key, hash of all bytes, first string and number of strings of each piece, and whether its key repeats inside it."""
    offsets = offsets - offsets[0]
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 6
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_MULTIPLIER, n), out=total[1:])
    grams = mix((total[_GRAM:] - total[:-_GRAM]) * _power(_INVERSE, n + 1)[:n + 1 - _GRAM])
    # The low bits hold the place, so the smallest also tells where it is, and the first of equal ones wins.
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - _GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    size = np.maximum(np.diff(offsets) - length + 1, 0)  # strings in each text
    text = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
    if not len(text):
        return (text,) * 6
    places = (least[offsets[text] + at] & _PLACE).view(np.int64)
    moved = np.append(True, (places[1:] != places[:-1]) | (text[1:] != text[:-1]))
    opens = np.flatnonzero(moved)
    keys = grams[places[opens]].view(np.int64)
    new = np.append(True, (np.diff(text[opens]) != 0) | (keys[1:] != keys[:-1]))
    again = np.diff(np.append(np.flatnonzero(new), len(opens))) > 1
    opens = opens[new]
    size = np.diff(np.append(opens, len(text)))
    start = offsets[text[opens]] + at[opens]
    body = mix((total[start + size + length - 1] - total[start]) * _power(_INVERSE, n + 1)[start]).view(np.int64)
    return text[opens], keys[new], body, at[opens], size, again


def _segments(data: np.ndarray, offsets: np.ndarray, length: int):
    """The pieces of texts in runs of bounded size; a longer text is cut with an overlap that loses no string."""
    for a, b in steps(offsets):
        lo, hi = offsets[a], offsets[b]
        for at in range(lo, max(hi, lo + 1), _SEGMENT_BYTES):
            to = min(hi, at + _SEGMENT_BYTES + length - 1)
            own = offsets[a:b + 1] if hi - lo <= _SEGMENT_BYTES else np.array([at, to])
            text, key, body, start, n, again = _pieces(data[at:to], own, length)
            yield text + a, key, body, start + (at - lo), n, again


def _covered(rows: list[tuple], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of the removed bytes of pieces (group, start, n, body), given in the order of their places."""
    group, start, n, body = zip(*rows)
    data, start, n = np.frombuffer(b"".join(body), np.uint8), np.array(start), np.array(n)
    base = np.cumsum(n + length - 1) - (n + length - 1)
    row = np.repeat(np.arange(len(n)), n)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    order, new = sort_suffixes(data, base[row] + inner, np.array(group)[row], length)
    repeated = np.zeros(len(row), dtype=bool)
    repeated[order] = ~new
    edge = np.diff(row) != 0
    opens = np.flatnonzero(repeated & np.append(True, ~repeated[:-1] | edge))
    closes = np.flatnonzero(repeated & np.append(~repeated[1:] | edge, True))
    return row[opens], start[row[opens]] + inner[opens], start[row[closes]] + inner[closes] + length


def _runs(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch, joined into runs."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    opens = np.flatnonzero(np.append(True, start[1:] > reach[:-1])) if len(start) else order
    return start[opens], reach[np.append(opens[1:], len(start)) - 1] if len(start) else reach


def without_repeats(docs: DataFrame, text: str = "text", length: int = MATCH_BYTES) -> DataFrame:
    """doc_id, n_bytes, ``removed`` (start and end of each removed run) and ``kept``, the bytes that are left.

    Documents count in the order of doc_id, which must be unique. A null or empty text has no bytes. Strings
    are compared as UTF-8 bytes of the input and never reach from one document into the next.
    """
    docs = docs.select("doc_id", F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for doc, key, body, start, n, again in _segments(data, offsets, length):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc)), pa.array(key), pa.array(body), pa.array(start.astype(np.int32)),
                     pa.array(n.astype(np.int32)), pa.array(again.astype(bool))], ["doc_id", "key", "body", "start", "n", "again"])

    pieces = docs.mapInArrow(cut, f"doc_id {kind}, key bigint, body bigint, start int, n int, again boolean")
    # A piece that equals an earlier one goes whole. Only the first of each kind is compared with other kinds
    # of its key, so copies of a passage send no text.
    alike, same = Window.partitionBy("key", "body", "n").orderBy("doc_id", "start"), Window.partitionBy("key")
    known = pieces.withColumn("later", F.row_number().over(alike) > 1).withColumn(
        "varied", (F.min("body").over(same) != F.max("body").over(same)) | (F.min("n").over(same) != F.max("n").over(same)))
    marks = written(known.where("later or varied or again").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("later"), F.struct("start", (F.col("start") + F.col("n") + length - 1).alias("end")))).alias("copies"),
        F.collect_list(F.when(~F.col("later"), F.struct("key", "start", "n"))).alias("open")), "passage-marks")

    def bodies(batches):
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            whole, open_ = data.tobytes(), batch.column("open")
            key, start, n = (open_.flatten().field(f).to_numpy(zero_copy_only=False) for f in ("key", "start", "n"))
            doc = np.repeat(np.arange(len(batch)), pc.fill_null(pc.list_value_length(open_), 0).to_numpy(zero_copy_only=False))
            at = offsets[doc] + start
            body = [whole[a:b] for a, b in zip(at.tolist(), (at + n + length - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(key, pa.int64()), pa.array(start, pa.int32()),
                 pa.array(n, pa.int32()), pa.array(body, pa.binary())], ["doc_id", "key", "start", "n", "body"])

    def repeats(batches):
        waiting, size, last = [], 0, None

        def sorted_out(kind):
            row, start, end = _covered([w[:4] for w in waiting], length)
            return pa.RecordBatch.from_arrays(
                [pa.array([waiting[r][4] for r in row], kind), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                ["doc_id", "start", "end"])

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc, key, start, n, body in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last and size >= _BLOCK_BYTES:
                    yield sorted_out(kind)
                    waiting, size = [], 0
                last, size = key, size + len(body)
                waiting.append((key, start, n, body, doc))
        if waiting:
            yield sorted_out(kind)

    # Both joins to the texts are left joins, so that Spark shuffles the texts once and uses them twice.
    marked = docs.join(marks, "doc_id", "left")
    met = marked.select("doc_id", "text", "open").mapInArrow(bodies, f"doc_id {kind}, key bigint, start int, n int, body binary")
    met = met.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    spans = met.mapInArrow(repeats, f"doc_id {kind}, start int, end int").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches):
        for batch in batches:
            removed, kept, sizes = [], [], []
            lists = [batch.column(c) for c in ("copies", "spans")]
            for i, text_ in enumerate(batch.column("text").to_pylist()):
                whole, at, left = (text_ or "").encode(), 0, []
                own = [x[i].values for x in lists if x[i].is_valid]
                start, end = (np.concatenate([np.zeros(0, np.int64), *[o.field(f).to_numpy() for o in own]]).astype(np.int64)
                              for f in ("start", "end"))
                runs = list(zip(*(x.tolist() for x in _runs(start, end))))
                for a, b in runs:
                    left.append(whole[at:a])
                    at = b
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join([*left, whole[at:]]))
                sizes.append(len(whole))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    return marked.join(spans, "doc_id", "left").select("doc_id", "text", "copies", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")

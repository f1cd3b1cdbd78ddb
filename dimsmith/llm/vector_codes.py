"""Short codes for vectors by product quantisation, with Orchard's search for the nearest codebook entry.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in that part's
codebook. The search keeps, for every entry, a list of all others by distance. From a guess it walks down the
guess's list; a nearer entry becomes the new guess, whose own list is walked next. Entries met before are
marked and not measured again. An entry further from the guess than twice the vector's own distance to it
cannot be nearer (triangle inequality), so the walk stops there with the exact answer.

All arithmetic is on integers, so results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimsmith.llm.storage import written

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: A component x counts as the whole number floor(SCALE * x).
SCALE = 256
#: Most group sums that are sent to every task at once.
MAX_BROADCAST_GROUPS = 1_000_000


class Codebook:
    """Entries of one part position (rows of whole numbers), each with all entries by distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.near = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of, and squared distance to, the nearest entry of every point; of equal ones the lowest number.

        All points walk at the same time, each down the list of its own guess.
        """
        n, size = len(points), len(self.entries)
        guess = np.zeros(n, np.int64)
        least = ((points - self.entries[0]) ** 2).sum(axis=1)
        met = np.zeros((n, size), bool)
        met[:, 0] = True
        walking, at = np.arange(n), np.zeros(n, np.int64)
        while True:
            on = at[walking] < size
            walking = walking[on]
            # Squared distances: beyond twice the distance is beyond four times its square.
            walking = walking[self.apart[guess[walking], at[walking]] <= 4 * least[walking]]
            if not len(walking):
                return guess, least
            entry = self.near[guess[walking], at[walking]]
            at[walking] += 1
            new = ~met[walking, entry]
            who, entry = walking[new], entry[new]
            met[who, entry] = True
            far = ((points[who] - self.entries[entry]) ** 2).sum(axis=1)
            better = (far < least[who]) | ((far == least[who]) & (entry < guess[who]))
            who, entry, far = who[better], entry[better], far[better]
            guess[who], least[who], at[who] = entry, far, 0


def whole_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``table`` with ``whole``, the vector in whole numbers; rows that have none are left out.

    Left out are null and empty vectors, and those with a null, infinite or not-a-number component.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.size(vector) > 0).where(fine).withColumn(
        "whole", F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The ``whole`` column as rows of a matrix."""
    return batch.column("whole").flatten().to_numpy().reshape(batch.num_rows, -1)


def _assigned(whole: np.ndarray, books: list[Codebook]):
    """For each part position: the parts of all rows, their entries and squared distances."""
    for book, part in zip(books, np.split(whole, len(books), axis=1)):
        yield (part, *book.nearest(part))


def _moved(vectors: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """The codebooks with every used entry at the floor of the mean of its parts."""
    def sums(batches):
        total, count = None, None
        for batch in batches:
            for p, (part, entry, _) in enumerate(_assigned(_matrix(batch), books)):
                if total is None:
                    total = np.zeros((len(books), len(books[0].entries), part.shape[1]), np.int64)
                    count = np.zeros(total.shape[:2], np.int64)
                np.add.at(total[p], entry, part)
                count[p] += np.bincount(entry, minlength=count.shape[1])
        if total is not None:
            p, e = np.nonzero(count)
            width = total.shape[2]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(p, width)), pa.array(np.repeat(e, width)), pa.array(np.tile(np.arange(width), len(p))),
                 pa.array(total[p, e].ravel()), pa.array(np.repeat(count[p, e], width))], ["part", "entry", "place", "total", "n"])

    found = vectors.select("whole").mapInArrow(sums, "part bigint, entry bigint, place bigint, total bigint, n bigint")
    # One row per number of the codebooks, however many vectors there are.
    means = found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
    entries = [book.entries.copy() for book in books]
    for r in means:
        entries[r["part"]][r["entry"], r["place"]] = r["total"] // r["n"]
    return [Codebook(e) for e in entries]


def train(vectors: DataFrame, key: str = "vec_id", parts: int = PARTS, size: int = ENTRIES, rounds: int = ROUNDS) -> list[Codebook]:
    """One codebook per part position, from ``whole_vectors``: k-means from the ``size`` smallest keys' vectors.

    With fewer vectors the codebooks are smaller; without any there are none.
    """
    first = vectors.select(key, "whole").orderBy(key, "whole").limit(size).collect()
    if not first:
        return []
    start = np.array([r["whole"] for r in first], np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    books = [Codebook(e) for e in np.split(start, parts, axis=1)]
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def with_codes(vectors: DataFrame, books: list[Codebook]) -> DataFrame:
    """``key`` columns of ``whole_vectors`` with ``code`` (two hex digits for each part) and ``error`` (squared)."""
    others = [f for f in vectors.schema if f.name not in ("whole", "code", "error")]
    names = [f.name for f in others]

    def encode(batches):
        for batch in batches:
            codes, error = np.zeros((batch.num_rows, len(books)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for p, (_, entry, far) in enumerate(_assigned(_matrix(batch), books)):
                codes[:, p] = entry
                error += far
            text = codes.tobytes().hex()
            width = 2 * len(books)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array([text[k:k + width] for k in range(0, len(text), width)], pa.string()),
                 pa.array(error)], [*names, "code", "error"])

    schema = T.StructType(others[:]).add("code", "string").add("error", "long")
    return vectors.select(*names, "whole").mapInArrow(encode, schema)


def compress(table: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label") -> tuple[DataFrame, list[Codebook]]:
    """Codes of all vectors of a table, and the codebooks that turn codes back into vectors.

    Returns ``key``, ``code``, ``error`` and ``group_error``: the sum over all rows with the same ``group``, nulls
    being one group. Vectors must all have as many components as the first; ``whole_vectors`` says which rows are
    left out. Other columns are ignored, repeated rows each get their code, and an empty table gives no rows.
    """
    vectors = written(whole_vectors(table.select(key, F.col(group).alias("_group"), F.col(vector).alias("_vector")), "_vector").select(
        key, "_group", "whole"), "whole-vectors")
    books = train(vectors, key)
    coded = written(with_codes(vectors, books), "vector-codes")
    sums = written(coded.groupBy(F.col("_group").alias("_same")).agg(F.sum("error").alias("group_error")), "group-errors")
    if sums.count() <= MAX_BROADCAST_GROUPS:
        sums = F.broadcast(sums)  # so a large group's rows need not meet in one task
    return coded.join(sums, F.col("_group").eqNullSafe(F.col("_same"))).select(key, "code", "error", "group_error"), books

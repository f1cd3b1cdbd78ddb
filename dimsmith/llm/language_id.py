"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte n-grams (2 to 4 bytes of lower-case letters, other characters count
as a space), weighted by TF-IDF and scaled to length 1. Each language has a few centroids, found by
clustering its own texts, because one language holds several kinds of text. The predicted language is
that of the centroid with the largest cosine. A text further from its centroid than nearly all training
texts is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.batches import with_columns
from dimsmith.llm.words import steps, text_buffers

DIMENSIONS = 8192
CENTROIDS = 4
#: About how many texts of each language the centroids are clustered from.
SAMPLE_TEXTS = 2000
#: Texts whose counts are held at once; each has a row of DIMENSIONS.
STEP_TEXTS = 500
UNKNOWN = "und"

_LETTER = np.full(256, 32, dtype=np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """n-gram counts, one row per text."""
    offsets = offsets - offsets[0]
    n = len(offsets) - 1
    out = np.zeros(n * DIMENSIONS, dtype=np.float32)
    letters = _LETTER[data]
    row = np.repeat(np.arange(n, dtype=np.int64) * DIMENSIONS, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))  # bytes to the end of the text
    gram = letters
    for size in (2, 3, 4):
        gram = (gram[:-1] << np.uint32(8)) | letters[size - 1:] if len(gram) > 1 else gram[:0]
        at = row[:len(gram)] + ((gram * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(19))
        keep = (left[:len(gram)] >= size) & (gram != np.uint32(0x20202020 & ((1 << 8 * size) - 1)))
        out += np.bincount(at[keep], minlength=len(out))
    return out.reshape(n, DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def _cluster(lang: str, texts: pd.Series, idf: np.ndarray, k: int) -> pd.DataFrame:
    """Spherical k-means of one language's texts, started from texts far from each other."""
    data, offsets = text_buffers(pa.array(texts, pa.string()))
    x = np.concatenate([_vectors(_counts(data[offsets[a]:offsets[b]], offsets[a:b + 1]), idf) for a, b in steps(offsets, most=STEP_TEXTS)])
    centers = _unit(x.mean(axis=0, keepdims=True))
    while len(centers) < min(k, len(x)):
        centers = np.vstack([centers, x[np.argmin((x @ centers.T).max(axis=1))]])
    for _ in range(10):
        near = (x @ centers.T).argmax(axis=1)
        centers = _unit(np.stack([x[near == c].sum(axis=0) if (near == c).any() else centers[c] for c in range(len(centers))]))
    close = (x @ centers.T).max(axis=1)
    near = (x @ centers.T).argmax(axis=1)
    least = [float(np.quantile(close[near == c], 0.01)) if (near == c).any() else 1.0 for c in range(len(centers))]
    return pd.DataFrame({"lang": lang, "center": list(centers), "least": least})


class LanguageModel:
    """Centroids with their languages, the least cosine each accepts, and the n-gram weights."""

    def __init__(self, langs: list[str], centers: np.ndarray, least: np.ndarray, idf: np.ndarray):
        self.langs, self.centers, self.least, self.idf = langs, centers, least, idf

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_buffers(texts)
        langs, scores, accepted = [], [], []
        for a, b in steps(offsets, most=STEP_TEXTS):
            own = data[offsets[a]:offsets[b]]
            near = _vectors(_counts(own, offsets[a:b + 1]), self.idf) @ self.centers.T if self.langs else np.zeros((b - a, 1))
            best = near.argmax(axis=1)
            cosine = np.clip(near.max(axis=1), 0.0, 1.0)
            for i in range(b - a):
                text = own[offsets[a + i] - offsets[a]:offsets[a + i + 1] - offsets[a]]
                known = self.langs and (((text | 32) - 97 < 26).any() or any(map(str.isalpha, text.tobytes().decode(errors="ignore"))))
                langs.append(self.langs[best[i]] if known else UNKNOWN)
                scores.append(float(cosine[i]) if known else 0.0)
                accepted.append(bool(known and cosine[i] >= self.least[best[i]]))
        return [pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            ["nearest", "score", "accepted"])]


def train(docs: DataFrame, k: int = CENTROIDS, sample: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from the columns doc_id, text and lang; rows without text or lang are left out.

    n-gram weights come from all rows. Centroids come from about ``sample`` texts of each language,
    chosen by a hash of doc_id, so the data that one task or the driver holds is bounded.
    """
    docs = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())

    def frequencies(batches):
        total, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for a, b in steps(offsets, most=STEP_TEXTS):
                total += (_counts(data[offsets[a]:offsets[b]], offsets[a:b + 1]) > 0).sum(axis=0)
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(n, total))], ["i", "n"])

    df = np.zeros(DIMENSIONS + 1)
    for r in docs.select("text").mapInArrow(frequencies, "i bigint, n bigint").groupBy("i").sum("n").toLocalIterator():
        df[r[0] + 1] = r[1]
    idf = (np.log((1 + df[0]) / (1 + df[1:])) + 1).astype(np.float32)

    share = docs.groupBy("lang").agg(F.least(F.lit(1.0), sample / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = docs.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", "text")
    found = chosen.groupBy("lang").applyInPandas(
        lambda rows: _cluster(rows["lang"].iloc[0], rows["text"], idf, k),
        "lang string, center array<float>, least double").orderBy("lang", "least").collect()
    return LanguageModel([r["lang"] for r in found],
                         np.array([r["center"] for r in found], dtype=np.float32).reshape(-1, DIMENSIONS),
                         np.array([r["least"] for r in found]), idf)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``language``: nearest language, cosine ``score``, and whether the text is ``accepted``.

    A null text or one without a letter is ``und`` with score 0 and not accepted, as is every text when
    the model has learned no language. A column named ``language`` is replaced.
    """
    return with_columns(docs, "language struct<nearest:string,score:double,accepted:boolean>",
                        lambda batch: model.predict(batch.column(text)))

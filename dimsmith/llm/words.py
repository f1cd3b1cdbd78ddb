"""Words of whole texts as numpy arrays, taken from Arrow batches without Python strings.

Each word gets a 64-bit hash, so shingles, counts and look-ups run on integer arrays. Two
different words share a hash about once in 10^19 pairs.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy step works on; a longer text is a step of its own.
STEP_BYTES = 2_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Which bytes belong to a word: all but ASCII white space, or only digits, letters and non-ASCII.
NOT_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
LETTERS_DIGITS = np.array([b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 or 65 <= b <= 90 for b in range(256)])


class Words(NamedTuple):
    """Words of a run of texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    hash: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64; kept for the next call."""
    have = _powers.get(str(base))
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = _powers[str(base)] = np.multiply.accumulate(have)
    return have[:n]


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets between them; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def steps(offsets: np.ndarray, size: int = STEP_BYTES, most: int | None = None) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about ``size`` bytes and at most ``most`` texts, never inside a text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        to = min(to, n, at + (most or n))
        yield at, to
        at = to


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """The words of texts that lie one behind the other in ``data``."""
    offsets = offsets - offsets[0]
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = kind[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    full = offsets[1:] > offsets[:-1]
    edge = offsets[:-1][full]  # a text's first byte starts a word even behind another text's word
    opens[edge] = inside[1:-1][edge]
    edge = offsets[1:][full] - 1
    closes[edge] = inside[1:-1][edge]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power(_MULTIPLIER, n), out=total[1:])
    hashes = mix((total[end] - total[start]) * _power(_INVERSE, n + 1)[start])
    return Words(hashes, np.searchsorted(start, offsets), start, end, data)


def word_hash(word: str, lower: bool = False) -> int:
    """The hash of one word, as ``words`` gives it."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(words(data, np.array([0, len(data)]), np.ones(256, dtype=bool), lower).hash[0])


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row and the offsets of each text's; a shorter text is one."""
    count = np.diff(found.first)
    each = np.where(count >= size, count - size + 1, (count > 0).astype(count.dtype))
    first = np.concatenate(([0], np.cumsum(each)))
    at = np.repeat(found.first[:-1] - first[:-1], each) + np.arange(first[-1])
    last = np.repeat(found.first[1:], each)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        there = at + k < last
        word = found.hash[np.minimum(at + k, max(len(found.hash) - 1, 0))] if len(at) else out
        out = np.where(there, out * np.uint64(_MULTIPLIER) + word, out)
    return mix(out), first

"""Licence detection by ordered signature rules.

A rule runs only on texts that hold its keyword. Where detections overlap, one that lies inside another of
the same or a higher priority is dropped. Phrases that the caller names are reported at every place.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimsmith.llm.batches import with_columns
from dimsmith.llm.license_rules import Rule, signature_rules
from dimsmith.llm.words import LETTERS_DIGITS, NOT_SPACE

#: Phrases that name a licence wherever their words stand in a row, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_WORDS_ONLY = bytes((b + 32 if 65 <= b <= 90 else b) if LETTERS_DIGITS[b] else 32 for b in range(256))


def single_spaced(text: bytes) -> tuple[bytes, np.ndarray]:
    """The text with each run of white space as one space, or one line feed if it holds any, and each byte's old place."""
    data = np.frombuffer(text, dtype=np.uint8)
    space = ~NOT_SPACE[data]
    kept = np.flatnonzero(~space | np.append(True, ~space[:-1])[:len(data)])
    lines = np.append(0, np.cumsum(space & (data == 10)))
    broken = lines[np.append(kept[1:], len(data))[:len(kept)]] > lines[kept]
    return np.where(space[kept], np.where(broken, 10, 32), data[kept]).astype(np.uint8).tobytes(), kept


class Scanner:
    def __init__(self, rules: list[Rule], phrases: dict[str, str]):
        self.by_keyword = defaultdict(list)
        for rule in rules:
            self.by_keyword[rule.keyword.encode()].append((re.compile(rb"(?<![\w-])" + rule.pattern.encode()), rule))
        self.phrases = []
        for phrase, label in phrases.items():
            words = [re.escape(w) for w in phrase.encode().split()]
            self.phrases.append((re.compile(b"(?<![^ ])(?=" + b" +".join(words) + b"(?![^ ]))"), words, label))

    def places(self, spaced: bytes) -> list[dict]:
        """Word number and label of every place of a phrase; ``spaced`` has only words and spaces."""
        found = [(m.start(), label) for pattern, words, label in self.phrases if all(w in spaced for w in words)
                 for m in pattern.finditer(spaced)]
        out, word, at = [], 0, 0
        for start, label in sorted(found):
            word += len(spaced[at:start].split())
            at = start
            out.append({"word": word, "label": label})
        return out

    def detections(self, low: bytes) -> list[dict]:
        """Label, byte range and score of what the rules find in a lower-case text, without contained ones."""
        flat = b" ".join(low.split())
        rules = [r for keyword, rules in self.by_keyword.items() if keyword in flat for r in rules]
        if not rules:
            return []
        text, place = single_spaced(low)
        found = [(int(place[m.start()]), int(place[m.end() - 1]) + 1, rule) for pattern, rule in rules for m in pattern.finditer(text)]
        kept, reach = [], defaultdict(int)  # reach: how far the kept detections of a priority extend
        for start, end, rule in sorted(found, key=lambda x: (x[0], -x[1], -x[2].priority, x[2].label)):
            if all(to < end for priority, to in reach.items() if priority >= rule.priority):
                kept.append({"label": rule.label, "start": start, "end": end, "score": rule.score})
                reach[rule.priority] = end
        return kept

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        rows = []
        for text in texts.cast(pa.large_binary()).to_pylist():
            low = (text or b"").lower()
            spaced = low.translate(_WORDS_ONLY)
            rows.append({"n_words": len(spaced.split()), "places": self.places(spaced), "detections": self.detections(low)})
        return [pa.array(rows, _RESULT)]


_RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("places", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
    ("detections", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])


def with_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with ``licenses``: the word count, ``places`` of the phrases, and the rules' ``detections``.

    A place gives the phrase's first word, counted from 0; a detection gives a byte range. A null or empty
    text has neither. A column named ``licenses`` is replaced.
    """
    scanner = Scanner(signature_rules(), PHRASES if phrases is None else phrases)
    return with_columns(
        docs, "licenses struct<n_words:bigint,places:array<struct<word:bigint,label:string>>,"
        "detections:array<struct<label:string,start:bigint,end:bigint,score:double>>>",
        lambda batch: scanner.scan(batch.column(text)))

"""Token-id files: documents tokenized in doc_id order, packed with an adaptive range coder, and read back.

A file is a run of parts. Each part has a table of its documents and one coded segment of ids, and can be read
without the others.
"""

from __future__ import annotations

import json
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.llm.storage import filesystem, new_file, written
from dimsmith.llm.token_coder import decode, encode
from dimsmith.session import new_work_dir

#: Tokens after which a part ends.
PART_TOKENS = 1_000_000
#: Words whose ids a task keeps, in about 75 MB.
KNOWN_WORDS = 500_000
#: Bytes of text that are cut into words at one time.
TEXT_BYTES = 1 << 21

#: A pattern by which a tokenizer may cut texts. It never joins a letter to another kind of character, except after "'".
_LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Kind of each byte: 0 white space, 1 letter, 2 other ASCII character, 3 apostrophe, 4 part of a longer character.
_KINDS = bytes(0 if c in b" \t\n\v\f\r" else 4 if c > 127 else 1 if chr(c).lower() in _LETTERS else 3 if c == 39 else 2
               for c in range(256))
#: Whether a word starts at a byte, by 8 times the kind of the byte before it plus its own: cut at white space only, or
#: also where letters meet other characters.
_STARTS = bytes(k < 8 and k > 0 for k in range(256)), bytes(k < 8 and k > 0 or k in (8 + 2, 8 + 3, 16 + 1) for k in range(256))


class WordEncoder:
    """Token ids of texts. Where the tokenizer treats words apart, each different word is encoded once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(tokenizer_json), {}
        self.model = self.tokenizer.model
        self.by_word = self._joins("One two,\nthree", ["One", "two,", "three"])
        rules = json.loads(tokenizer_json)
        self.added = [token["content"].encode().lower() for token in rules.get("added_tokens") or []]
        self.letters_apart = (json.dumps(_LETTERS_APART) in json.dumps(rules.get("pre_tokenizer"))
                              and not any(token.isalpha() for token in self.added)
                              and '"Lowercase"' in json.dumps(rules.get("normalizer"))
                              and self._joins("One two,\nthree", ["one", "two", ",", "three"])
                              and self._letters(_LETTERS) == self._whole([_LETTERS])[0])

    def _joins(self, text: str, words: list[str]) -> bool:
        return self._whole([text])[0] == b"".join(self._whole(words))

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _each(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from one text of them all: a text for each word takes twice as long."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        cuts = (4 * np.searchsorted([start for start, _ in found.offsets], starts)).tolist()
        ids = array("I", found.ids).tobytes()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _letters(self, word: str) -> bytes:
        """The ids of lower-case letters, which no rule changes before the model sees them."""
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def _look_up(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [w for w, ids in zip(words, found) if ids is None]
        if not new:
            return found
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
            new = words
        if self.letters_apart:
            self.known.update((w, self._letters(w)) for w in new if w.isascii() and w.isalpha() and w.islower())
            new = [w for w in new if w not in self.known]
        self.known.update(zip(new, self._each(new)))
        return [self.known[w] for w in words]

    def _span(self, data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these bytes, and how many of them stand before each of the places where a text starts."""
        text = data.tobytes()
        lower = text.lower()  # A to Z only
        apart = self.letters_apart and not any(token in lower for token in self.added)
        kinds = np.frombuffer(text.translate(_KINDS), np.uint8)
        pairs = kinds.copy()
        pairs[1:] += kinds[:-1] << 3
        pairs[texts] &= 7  # nothing stands before a text
        starts = np.flatnonzero(np.frombuffer(pairs.tobytes().translate(_STARTS[apart]), bool))
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(texts), np.int64)
        seen = kinds > 0
        ends = np.append(np.cumsum(seen, dtype=np.int32)[starts] - 1, np.count_nonzero(seen)).astype(np.int32)
        letters = np.frombuffer(lower, np.uint8) if apart else data
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters[seen])).dictionary_encode()
        found = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        size = np.fromiter(map(len, found), np.int64, len(found)) >> 2
        place = words.indices.to_numpy()
        many = size[place]
        after = np.cumsum(many)
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat((np.cumsum(size) - size)[place] - after + many, many) + np.arange(after[-1])]
        return ids, np.append(0, after)[np.searchsorted(starts, texts)]

    def encode_all(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids end. A null has none."""
        if not self.by_word:
            found = self._whole(texts.fill_null("").to_pylist())
            return np.frombuffer(b"".join(found), "<u4"), np.cumsum([len(ids) // 4 for ids in found], dtype=np.int64)
        bounds = np.append(0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64))
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).drop_null().to_pylist()), np.uint8)
        ids, ends, a, total = [], np.zeros(len(bounds), np.int64), 0, 0
        while a < len(data):
            b = a + TEXT_BYTES
            b = min((int(bounds[np.searchsorted(bounds, b)]), *_white_space(data, b))) if b < len(data) else len(data)
            own = slice(np.searchsorted(bounds, a), np.searchsorted(bounds, b))
            found, before = self._span(data[a:b], bounds[own] - a)
            ids.append(found)
            ends[own] = total + before
            a, total = b, total + len(found)
        ends[np.searchsorted(bounds, len(data)):] = total
        return np.concatenate(ids) if ids else np.zeros(0, "<u4"), ends[1:]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        return self.encode_all(pa.array([text]))[0].tobytes()


def _white_space(data: np.ndarray, start: int) -> list[int]:
    """The first place from ``start`` on with white space, if there is one."""
    for a in range(start, len(data), 1 << 16):
        found = np.flatnonzero(np.frombuffer(data[a:a + (1 << 16)].tobytes().translate(_KINDS), np.uint8) == 0)
        if len(found):
            return [a + int(found[0])]
    return []


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, some at a time: about ``TEXT_BYTES`` of text, or one longer text."""
    sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(a, b - a)


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python process, so later tasks find the words of earlier ones."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, text: str = "text") -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, in doc_id order.

    Returns one row per file: its order, name, number of documents and tokens, and ``start``: the tokens in all
    files before it. A null or empty text is just the end id. Rows with equal doc_ids stay separate documents.
    """
    folder = new_work_dir(docs.sparkSession, "tokens")
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches):
        encoder, path = _encoder(tokenizer.value), new_file(folder, ".tokens")
        store, name = filesystem(path)
        part, ids, counts, tokens, total, n = -1, [], [], [], 0, 0
        with store.open_output_stream(name, compression=None) as out:
            def flush():
                table = zlib.compress(json.dumps([ids, counts]).encode())
                body = encode(np.concatenate(tokens))
                out.write(struct.pack("<QQ", len(table), len(body)) + table + body)

            for piece in (piece for batch in batches for piece in _pieces(batch) if piece.num_rows):
                found, ends = encoder.encode_all(piece.column(1))
                tokens.append(np.insert(found, ends, end_id))
                ids += piece.column(0).to_pylist()
                counts += (np.diff(ends, prepend=0) + 1).tolist()
                part, total, n = piece.column(2)[0].as_py(), total + len(tokens[-1]), n + piece.num_rows
                if sum(map(len, tokens)) >= PART_TOKENS:
                    flush()
                    ids, counts, tokens = [], [], []
            if ids:
                flush()
        if n:
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "docs": n, "tokens": total}])

    kind = docs.schema["doc_id"].dataType
    ids = F.col("doc_id") if kind.typeName() in ("long", "integer", "short", "byte") else F.col("doc_id").cast("string")
    ordered = docs.select("doc_id", text).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = written(ordered.select(ids.alias("doc_id"), text, F.spark_partition_id().alias("part")).mapInArrow(
        write, "part bigint, path string, docs bigint, tokens bigint"), "token-files")
    return files.withColumn("start", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))


def read_token_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """doc_id (as text), start, n_tokens and ids_crc32 of every document, from the files; also its ``ids`` if asked."""
    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, name = filesystem(path)
                with store.open_input_stream(name, compression=None) as source:
                    while head := source.read(16):
                        table, body = struct.unpack("<QQ", head)
                        ids, counts = json.loads(zlib.decompress(source.read(table)))
                        tokens, ends = decode(source.read(body)), np.cumsum(counts)
                        own = [tokens[b - n:b] for b, n in zip(ends, counts)]
                        columns = [pa.array([None if i is None else str(i) for i in ids], pa.string()),
                                   pa.array(start + ends - counts, pa.int64()), pa.array(counts, pa.int64()),
                                   pa.array([zlib.crc32(np.ascontiguousarray(t, "<u4")) for t in own], pa.int64())]
                        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                        if with_ids:
                            columns.append(pa.array([t.astype(np.int64) for t in own], pa.list_(pa.int64())))
                            names.append("ids")
                        yield pa.RecordBatch.from_arrays(columns, names)
                        start += int(ends[-1])

    more = ", ids array<bigint>" if with_ids else ""
    files = files.select("path", "start").repartition(max(1, files.count()), "path")
    return files.mapInArrow(read, "doc_id string, start bigint, n_tokens bigint, ids_crc32 bigint" + more)


def tokenize_to_files(docs: DataFrame, tokenizer_path: str, end_id: int, text: str = "text") -> DataFrame:
    """Write token files and return what they hold: see ``write_token_files`` and ``read_token_files``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        files = write_token_files(docs, f.read(), end_id, text)
    back = read_token_files(files)
    return back.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))

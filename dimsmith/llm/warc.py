"""WARC archives: write pages as records, and normalise archives that are one gzip stream.

An archive compressed as a whole can only be read from its start. The normaliser inflates each such file
once, as a stream, and writes every record as a gzip member of its own, with a sidecar index of offsets, so
single records can be read. Memory holds one record at a time, however large the archive is.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.storage import filesystem, new_file, written
from dimsmith.session import new_work_dir

#: A payload of at least so many bytes is stored once; equal ones refer to it.
MIN_REVISIT_BYTES = 0
RECORDS_PER_FILE = 200_000
_READ_BYTES = 1 << 20

_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of a payload in base32: each five hex digits are four of base32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def with_originals(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """page_id, url, html, ``bytes``, ``digest`` and ``refers_to``: the smallest page with an equal payload, if another.

    A null html counts as empty.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("bytes"),
                         sha1_base32(F.encode(html, "UTF-8")).alias("digest"))
    ids = pages.where(F.col("bytes") >= min_bytes).groupBy("digest", "bytes")
    repeated = ids.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = pages.join(repeated, ["digest", "bytes"], "left")
    return joined.withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first")


def _record(page: dict[str, Column]) -> Column:
    """The text of a WARC record, without its last line feed."""
    revisit = page["refers_to"].isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    page["bytes"].cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(page["html"]))
    url = F.regexp_replace(F.coalesce(page["url"], F.lit("")), r"[\x00-\x20\x7F]", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), page["page_id"].cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Payload-Digest: sha1:"), page["digest"],
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), page["refers_to"].cast("string"), F.lit(
            ">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_streams(pages: DataFrame, folder: str) -> None:
    """Write the pages of ``with_originals`` as WARC files, each one gzip stream."""
    text = _record({c: F.col(c) for c in pages.columns})
    pages.select(text.alias("value")).write.option("compression", "gzip").option("lineSep", "\n").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def inflated(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The bytes in a gzip file of one or more members, in pieces of at most ``_READ_BYTES``."""
    machine = zlib.decompressobj(31)
    for chunk in chunks:
        while chunk:
            piece = machine.decompress(chunk, _READ_BYTES)
            yield piece
            while len(piece) == _READ_BYTES and not machine.eof:  # more may wait inside, even without further input
                piece = machine.decompress(machine.unconsumed_tail, _READ_BYTES)
                yield piece
            chunk = machine.unused_data if machine.eof else machine.unconsumed_tail
            if machine.eof:
                machine = zlib.decompressobj(31)


def records(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record in a WARC stream. A cut record raises an error."""
    rest = bytearray()

    def fill(enough) -> bool:
        while not enough():
            more = next(chunks, None)
            if more is None:
                return False
            rest.extend(more)
        return True

    while fill(lambda: re.search(rb"[^\r\n]", rest)):
        if not fill(lambda: b"\r\n\r\n" in rest):
            raise ValueError("the archive ends inside a record's header")
        header = bytes(rest[:rest.index(b"\r\n\r\n")])
        size = int(fields(header)["content-length"])
        start = len(header) + 4
        if not fill(lambda: len(rest) >= start + size + 4):
            raise ValueError("the archive ends inside a record")
        yield header, bytes(rest[start:start + size])
        del rest[:start + size + 4]


def fields(header: bytes) -> dict[str, str]:
    """A record's named fields, names in lower case."""
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _read(path: str) -> Iterator[bytes]:
    store, name = filesystem(path)
    with store.open_input_stream(name, compression=None) as source:
        while chunk := source.read(_READ_BYTES):
            yield chunk


def normalise(paths: DataFrame, folder: str) -> DataFrame:
    """Rewrite each file in ``path`` with one gzip member per record: the new ``archive``, its ``index`` and ``n`` records.

    The index has a JSON line with offset, length and record id for each record. File names are new for
    every attempt of a task; only those of the attempt that succeeded are returned.
    """
    def rewrite(batches):
        for batch in batches:
            made = []
            for path in batch.column("path").to_pylist():
                archive = new_file(folder, ".warc.gz")
                store, name = filesystem(archive)
                offset = n = 0
                with store.open_output_stream(name, compression=None) as out, \
                        store.open_output_stream(name + ".index", compression=None) as index:
                    for header, block in records(inflated(_read(path))):
                        member = zlib.compress(header + b"\r\n\r\n" + block + b"\r\n\r\n", 6, 31)
                        out.write(member)
                        entry = {"offset": offset, "length": len(member), "id": fields(header)["warc-record-id"]}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset, n = offset + len(member), n + 1
                made.append({"archive": archive, "index": archive + ".index", "n": n})
            yield pa.RecordBatch.from_pylist(made, _MANIFEST)

    return paths.select("path").mapInArrow(rewrite, "archive string, index string, n bigint")


_MANIFEST = pa.schema([("archive", pa.string()), ("index", pa.string()), ("n", pa.int64())])
_PAGES = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.string())])


def _page(member: bytes) -> dict:
    """A page's row from its gzip member. A payload that doesn't match its digest raises an error."""
    (header, block), = records(iter([zlib.decompress(member, 31)]))
    named = fields(header)
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = named["warc-payload-digest"].removeprefix("sha1:")
    if named["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {named['warc-record-id']} doesn't match its digest")
    plain = lambda urn: urn[len("<urn:page:"):-1] if urn else None
    return {"page_id": plain(named["warc-record-id"]), "url": named["warc-target-uri"],
            "payload_bytes": int(fields(http)["content-length"]), "payload_digest": digest,
            "record_type": named["warc-type"], "refers_to": plain(named.get("warc-refers-to"))}


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of normalised archives, each read by its offset in the index."""
    def read(batches):
        for batch in batches:
            for archive, index in zip(batch.column("archive").to_pylist(), batch.column("index").to_pylist()):
                entries = b"".join(_read(index)).splitlines()
                store, name = filesystem(archive)
                with store.open_input_file(name) as source:
                    for k in range(0, len(entries), 5000):
                        rows = []
                        for entry in map(json.loads, entries[k:k + 5000]):
                            source.seek(entry["offset"])
                            rows.append(_page(source.read(entry["length"])))
                        yield pa.RecordBatch.from_pylist(rows, _PAGES)

    return manifest.mapInArrow(read, "page_id string, url string, payload_bytes bigint, payload_digest string, "
                                     "record_type string, refers_to string")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages (page_id, url, html) to archives, normalise them, and read every record back."""
    spark = pages.sparkSession
    folder = new_work_dir(spark, "warc")
    write_streams(with_originals(pages), f"{folder}/streams")
    streams = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{folder}/streams").select("path")
    target = new_work_dir(spark, "warc-members")
    manifest = written(normalise(streams, target), "warc-manifest")
    back = read_archives(manifest.repartition(max(1, manifest.count()), "archive"))
    kind = pages.schema["page_id"].dataType
    return back.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})

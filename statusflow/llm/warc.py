"""Write web pages as dictionary-compressed WARC archives, and read them back.

Every record is a Zstandard frame of its own, so that it can be read alone.  Single
pages are too short to compress well; a dictionary built from some of the records holds
what they share.  It leads each archive in a skippable frame, where readers of
``.warc.zst`` files look for it.

A payload that occurs again is not stored again: a revisit record refers to the page
that holds it.  Every task writes its own archives in shared storage.  Only those that
a finished task reports are read, so a repeated task leaves no page twice.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import configure
from .common import SLICE_BYTES, bounded_sample, slices

MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 1_000_000_000
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS = 2_000
SAMPLE_CHARS = 16_384
BROADCAST_PAYLOADS = 200_000

DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URI = "urn:page:"

RECORDS = "page string, record_type string, refers_to string, uri string, payload_bytes long, payload_digest string, payload binary"


def _headers(first: str, fields: dict) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]
    return "\r\n".join(lines).encode()


def record(page: dict, written: str) -> bytes:
    """The WARC record of a page with ``page, url, html, size, digest, refers_to``."""
    refers_to = page["refers_to"]
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]})
    if refers_to is None:
        block += (page["html"] or "").encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URI}{'' if page['page'] is None else page['page']}>",
        "WARC-Date": written,
        "WARC-Target-URI": page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m.group()), page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "WARC-Refers-To": refers_to and f"<{PAGE_URI}{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _read_headers(stream: io.BufferedReader) -> dict[str, str]:
    """The fields up to the next empty line; none at the end of the archive."""
    lines = list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))[1:]
    return dict(line.decode().split(": ", 1) for line in lines)


def read_records(stream: io.BufferedReader) -> Iterator[dict]:
    """The records of an uncompressed archive, as rows of ``RECORDS``; checks every stored payload."""
    while fields := _read_headers(stream):
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        stream.read(4)
        size, payload = int(_read_headers(block)["Content-Length"]), None
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        page, refers_to = (fields.get(f, "").strip("<>").removeprefix(PAGE_URI) or None for f in ("WARC-Record-ID", "WARC-Refers-To"))
        if fields["WARC-Type"] == "response":
            payload = block.read()
            if (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                raise ValueError(f"the payload of page {page} is damaged")
        values = (page, fields["WARC-Type"], refers_to, fields.get("WARC-Target-URI"), size, digest, payload)
        yield dict(zip(("page", "record_type", "refers_to", "uri", "payload_bytes", "payload_digest", "payload"), values))


def _storage(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return pa.fs.FileSystem.from_uri(re.sub("^file:/*", "/", path))


class ArchiveWriter:
    """An archive that starts with the dictionary and holds a frame per record."""

    def __init__(self, path: str, dictionary: bytes):
        storage, name = _storage(path)
        self.path, self.file, self.records = path, storage.open_output_stream(name, compression=None), 0
        if dictionary:
            self.file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        self.compressor = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary))

    def write(self, data: bytes) -> None:
        self.file.write(self.compressor.compress(data))
        self.records += 1


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def open_archive(path: str) -> io.BufferedReader:
    """The records of an archive as one uncompressed stream."""
    storage, name = _storage(path)
    file = storage.open_input_file(name)
    kind, size = struct.unpack("<II", file.read(8).ljust(8, b"\0"))
    dictionary = file.read(size) if kind == DICTIONARY_FRAME else b""
    if not dictionary:
        file.seek(0)
    frames = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).stream_reader(file, read_across_frames=True)
    return io.BufferedReader(frames, 1 << 18)


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary of what the records share; empty if there are too few to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: for a page whose payload a page with a smaller id has too, the smallest such id.

    Payloads that many pages share are looked up in a broadcast table.  It has at most
    ``BROADCAST_PAYLOADS`` rows: all repeated payloads, or those in more than that share of all pages.
    """
    copies = (
        pages.filter(F.col("size") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .checkpoint()
    )
    least = 0 if copies.count() <= BROADCAST_PAYLOADS else pages.count() / BROADCAST_PAYLOADS
    found = pages.join(F.broadcast(copies.filter(F.col("copies") > least).drop("copies")), "digest", "left")
    if least:
        # pages already found, and payloads that every task may hold, are spread by page
        rest = copies.filter(F.col("copies") <= least).select(F.col("digest").alias("key"), F.col("first").alias("other"))
        key = F.when(F.col("first").isNull(), F.col("digest")).otherwise(F.concat("digest", F.lit(" "), F.xxhash64("page_id").cast("string")))
        found = found.withColumn("key", key).join(rest, "key", "left").withColumn("first", F.coalesce("first", "other")).drop("key", "other")
    again = (F.col("size") >= MIN_SHARED_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first"))
    return found.withColumn("refers_to", F.when(again, F.col("first").cast("string"))).drop("first")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) and return ``archive, records``.

    A null html is an empty payload.  Of pages with equal payloads of ``MIN_SHARED_BYTES`` or more,
    that with the smallest id holds it (each of them, if the id repeats) and the others revisit it.
    Ids must not be null for that; a page without one never holds a payload for others.
    """
    configure(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha2(html.cast("binary"), 256).alias("digest"))
    named = F.col("page_id").cast("string").alias("page")
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    opening = F.substring("html", 1, SAMPLE_CHARS).alias("html")
    sample = bounded_sample(sized.select(named, "url", opening, "size", "digest", F.lit(None).alias("refers_to")), SAMPLE_RECORDS)
    dictionary = build_dictionary([record(r.asDict(), written) for r in sample.collect()])
    _storage(folder)[0].create_dir(_storage(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives: list[ArchiveWriter] = []
        for batch in slices(batches):
            for page in batch.to_pylist():
                if not archives or archives[-1].file.tell() > ARCHIVE_BYTES:
                    archives.append(ArchiveWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst", dictionary))
                archives[-1].write(record(page, written))
        for archive in archives:
            archive.file.close()
            yield pa.RecordBatch.from_pydict({"archive": [archive.path], "records": [archive.records]})

    stored = with_first_copies(sized)
    # a revisit stores no payload
    stored = stored.select(named, "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "size", "digest", "refers_to")
    return stored.mapInArrow(write, "archive string, records long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives in column ``archive``, one task each: ``page`` (its id as text), ``record_type``,
    ``refers_to``, ``uri``, ``payload_bytes``, ``payload_digest`` and ``payload`` (null in a revisit)."""
    schema = archives.sparkSession.createDataFrame([], RECORDS).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                rows, held = [], 0
                for row in read_records(open_archive(path)):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if held > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ARROW_RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, ARROW_RECORDS)

    return archives.select("archive").repartition(max(archives.count(), 1)).mapInArrow(read, schema)


ARROW_RECORDS = pa.schema(
    [(n, pa.string()) for n in ("page", "record_type", "refers_to", "uri")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)

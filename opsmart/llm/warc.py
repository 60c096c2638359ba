"""WARC archives: written by many tasks, with revisit records for repeated payloads, and read by byte ranges.

Every record is a gzip member of its own. A reader task gets a range of an archive, scans it for the gzip magic, takes
a hit for a member only if it decodes to a WARC header, and owns the records that start inside its range. So one large
archive is read by many tasks without an index. Archives are reached through pyarrow's file systems (local or shared
folders, HDFS, object stores).
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 16 << 20
BLOCK = 1 << 16
MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_CHARACTERS = "".join(map(chr, range(33, 127)))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6:7] != "/" else path)


def _member(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
              f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url:
        header.append(f"WARC-Target-URI: {quote(url, safe=URL_CHARACTERS)}")
    if refers_to is not None:
        header += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    header.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record for each page into archives in `folder`, one archive for each task.

    Of pages with equal payloads of at least min_revisit_bytes, that with the smallest id is written as a response,
    the others as revisits of it. Returns the manifest: path, bytes, records. Only archives in it count; what a lost
    task leaves in the folder is in none. A NULL html is an empty payload.
    """
    own = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    digests = own.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("n")).where(F.col("n") >= min_revisit_bytes)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits = digests.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        size = records = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for key, link, payload, refers_to in zip(*(batch.column(k) for k in ("page_id", "url", "payload", "refers_to"))):
                    body = payload.as_py()
                    record = _member(key.as_py(), link.as_py(), body, hashlib.sha256(body).hexdigest(), refers_to.as_py(), date)
                    out.write(record)
                    size, records = size + len(record), records + 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size], "records": [records]})

    return own.join(revisits, "page_id", "left").mapInArrow(write, "path string, bytes long, records long").checkpoint()


class Record(NamedTuple):
    record_id: str
    record_type: str
    url: str | None
    refers_to: str | None
    payload_digest: str | None
    payload_bytes: int
    payload: bytes | None


def _parse(data: bytes) -> Record:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    revisit, n = fields.get("warc-type") == "revisit", len(payload)
    for line in http.split(b"\r\n") if revisit else ():
        if line.lower().startswith(b"content-length:"):
            n = int(line[15:])
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    return Record(fields.get("warc-record-id", ""), fields.get("warc-type", ""), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                  digest or None, n, None if revisit else payload)


class _Reader:
    """Bytes of an archive from any position on, read in blocks."""

    def __init__(self, file, size: int):
        self._file, self.size, self._start, self._data = file, size, 0, b""

    def block(self, at: int) -> bytes:
        if not self._start <= at < self._start + len(self._data):
            self._file.seek(at)
            self._start, self._data = at, self._file.read(min(BLOCK, self.size - at))
        return self._data[at - self._start :]

    def find_magic(self, at: int, end: int) -> int | None:
        """The next position before `end` at which the magic stands, also across two blocks."""
        while at < end:
            data = self.block(at)
            if len(data) < len(MAGIC) and at + len(data) < self.size:
                data += self.block(at + len(data))[: len(MAGIC)]
            hit = data.find(MAGIC)
            if hit >= 0:
                return at + hit if at + hit < end else None
            at += max(1, len(data) - len(MAGIC) + 1)
        return None

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The whole member that starts here and the position after it; None unless it decodes to a WARC record."""
        unpacker, parts, position, checked = zlib.decompressobj(31), [], at, False
        while not unpacker.eof:
            if position >= self.size:
                return None
            data = self.block(position)
            try:
                parts.append(unpacker.decompress(data))
            except zlib.error:
                return None
            position += len(data) - len(unpacker.unused_data)
            if not checked and sum(map(len, parts)) >= 5:
                if not b"".join(parts).startswith(b"WARC/"):
                    return None
                checked = True
        return (b"".join(parts), position) if checked else None


def records_in_range(file, size: int, start: int, end: int) -> Iterator[Record]:
    """The records of an open archive that start at start <= position < end."""
    reader, at, end = _Reader(file, size), start, min(end, size)
    while (hit := reader.find_magic(at, end)) is not None:
        found = reader.member(hit)
        if found is None:
            at = hit + 1
        else:
            at = found[1]
            yield _parse(found[0])


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """All records of the archives (path, bytes), each range of range_bytes read by a task of its own.

    Returns record_id, record_type, url, refers_to, payload_digest (SHA-256 in hexadecimal, of the payload as read; for
    a revisit as recorded), payload_bytes and, if asked for, payload. Bytes that are no record are passed over.
    """
    ranges = archives.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    count = max(1, ranges.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open(row["path"])
                with store.open_input_file(path) as file:
                    rows: list[tuple] = []
                    held = 0
                    for record in records_in_range(file, row["bytes"], row["start"], row["start"] + range_bytes):
                        rows.append(record if with_payload else record[:-1])
                        held += len(record.payload or b"") if with_payload else 100
                        if held > 8 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    names = list(Record._fields)[: None if with_payload else -1]
    kinds = [pa.string()] * 5 + [pa.int64()] + [pa.binary()] * with_payload

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long"
    return ranges.repartitionByRange(count, "path", "start").mapInArrow(read, schema + ", payload binary" * with_payload)


def page_of(record_id: str):
    """The page id in a record id that write_archives gave."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

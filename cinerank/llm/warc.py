"""Web archives: writing pages as WARC records and reading them back.

An archive holds one gzip member per record, so a reader can start at any
record and a damaged one does not spoil the rest.  Of pages with the same
payload only the one with the largest id is stored; the others become revisit
records that refer to it.

Archives are written and read by the tasks themselves through ``pyarrow.fs``,
which opens local and shared folders, S3, GCS and HDFS by their addresses.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.work import small_side, stored
from cinerank.session import fresh_dir

#: Size at which a task goes on with a new archive, and bytes read at a time.
ARCHIVE_BYTES, READ_BYTES = 256_000_000, 1 << 16
BLANK = b"\r\n\r\n"


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of the page
    ``refers_to``, which keeps the HTTP headers and leaves out the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}").encode() + BLANK
    kind = "response" if refers_to is None else "revisit"
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_page(page_id)}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_page(refers_to)}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + BLANK + block + BLANK) + packer.flush()


@dataclass
class Record:
    """A record read from an archive.  ``intact`` is false when its length or
    payload differs from what its headers say."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes
    intact: bool


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The decompressed pieces of each gzip member, as they are read."""
    rest = stream.read(READ_BYTES)

    def pieces() -> Iterator[bytes]:
        nonlocal rest
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise EOFError("the archive ends inside a record")
            yield member.decompress(rest)
            rest = member.unused_data
        rest = rest or stream.read(READ_BYTES)

    while rest:
        yield pieces()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive, one after the other.

    The record's ``Content-Length`` frames its block.  A response's payload
    is checked against its digest.
    """
    for pieces in _members(stream):
        held = bytearray()
        for piece in pieces:
            held += piece
        head, _, rest = bytes(held).partition(BLANK)
        headers = _headers(head)
        size = int(headers.get("content-length", -1))
        block, closing = rest[:size], rest[size:]
        http, _, payload = block.partition(BLANK)
        stated = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        intact = closing == BLANK and len(block) == size and (
            headers.get("warc-type") != "response" or stated == digest(payload))
        yield Record(headers, _headers(http), payload, intact)


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(revisit, refers_to)``: pages whose payload, of at least
    ``least_bytes`` bytes, a page with a larger id has too."""
    marks = stored(pages.select("page_id", F.sha2("payload", 256).alias("mark"),
                                F.octet_length("payload").alias("size")), "payload-marks")
    shared = (marks.where(F.col("size") >= least_bytes).groupBy("mark")
              .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    return stored(marks.where(F.col("size") >= least_bytes).join(shared, "mark")
                  .where("page_id < refers_to")
                  .select(F.col("page_id").alias("revisit"), "refers_to"), "revisits")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every page as a record below ``folder``; returns ``(path, records)``.

    The payload is the HTML in UTF-8; a null one is empty.  A missing URL is
    left out.  A task that is run again writes new files, and only the files of
    the attempt that counted are listed.  The folder has to exist where the
    store has folders.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    again = revisits(rows, least_bytes)
    rows = rows.join(small_side(again), F.col("page_id") == F.col("revisit"), "left").drop("revisit")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, size, count = None, "", 0, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for values in zip(*batch.columns):
                page, url, payload, refers_to = (v.as_py() for v in values)
                if out is None or size > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                        done.append((name, count))
                    name, size, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                data = record(page, url, payload, refers_to, date)
                out.write(data)
                size, count = size + len(data), count + 1
        if out is not None:
            out.close()
            done.append((name, count))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{n}" for n, _ in done], pa.string()),
             pa.array([c for _, c in done], pa.int64())], names=["path", "records"])

    return stored(rows.mapInArrow(write, "path string, records long"), "archives")


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per response or revisit record of the archives in ``path``:
    ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url, intact)``.

    Size and digest are those of the full payload; for a revisit they come
    from its headers.  Each archive is read in order by one task.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_()]

    def rows(path: str) -> Iterator[tuple]:
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_stream(name, compression=None) as stream:
            for r in read_records(stream):
                kind = r.headers.get("warc-type")
                if kind not in ("response", "revisit"):
                    continue
                size = len(r.payload) if kind == "response" else int(r.http.get("content-length", 0))
                yield (_page_id(r.headers.get("warc-record-id")), size,
                       r.headers.get("warc-payload-digest", "").removeprefix("sha1:"), kind,
                       _page_id(r.headers.get("warc-refers-to")), r.headers.get("warc-target-uri"), r.intact)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def batch() -> pa.RecordBatch:
            columns = list(zip(*held)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for paths_batch in batches:
            for path in paths_batch.column(0):
                for row in rows(path.as_py()):
                    held.append(row)
                    if len(held) == 10_000:
                        yield batch()
                        held.clear()
        yield batch()

    count = max(1, paths.count())
    return paths.select("path").repartition(count, "path").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, url string, intact boolean")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in the shared work folder and read the archives back."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return read_archives(write_archives(pages, fresh_dir(spark, "corpus", "warc")))

"""Web archives: write captured pages as WARC files, read them back into capture runs.

A payload that several pages share is stored once, as the response record of
the capture with the largest id; the others become revisit records that point
to it. Every record is a gzip member of its own, so one can be read by offset.
Reading an archive gives a run: its captures sorted by URL key and time, the
input of the index merge in ``capture_index``.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrow_tasks import text_slices
from starloom.llm.capture_index import FIELDS, merge_runs, write_run
from starloom.llm.shared_files import open_for_reading, writing
from starloom.session import scratch_path
from starloom.sources.tables import read_table

CRAWL_TIME = dt.datetime(2025, 1, 1)
ARCHIVE_BYTES = 1 << 30
# An archive also ends after so many records, as the index of an archive is sorted in memory.
ARCHIVE_RECORDS = 200_000
READ_BYTES = 1 << 20
CAPTURE_ID = "urn:capture:"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query; a leading www is dropped."""
    try:
        parts = urlsplit((url or "").strip())
    except ValueError:
        return url or ""
    host = (parts.netloc.rpartition("@")[2]).lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, capture: int | None, url: str | None, time: dt.datetime, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip-compressed WARC record; a revisit keeps the HTTP header and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if kind == "response" else b"")
    headers = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{CAPTURE_ID}{'' if capture is None else capture}>",
        f"WARC-Date: {time:%Y-%m-%dT%H:%M:%SZ}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if kind == "revisit":
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{CAPTURE_ID}{refers_to}>"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def payload_of_row() -> Column:
    """The bytes of a page's html; none for null."""
    return F.coalesce(F.col("html"), F.lit("")).cast("binary")


def stored_once(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Captures whose payload another capture stores: (page_id, digest, refers_to).

    Of equal payloads of at least ``min_bytes`` bytes the capture with the
    largest page_id is the response, together with rows that repeat its id.
    """
    payload = payload_of_row()
    digests = pages.where(F.col("page_id").isNotNull()).select("page_id", F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
    digests = digests.where(F.col("size") >= min_bytes).select("page_id", "digest")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    shared = shared.where(F.col("refers_to") > F.col("first")).drop("first")
    return digests.join(shared, "digest").where(F.col("page_id") < F.col("refers_to")).select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, time: dt.datetime = CRAWL_TIME) -> list[str]:
    """Write one record per row of ``pages`` (page_id, url, html) and return the archives' paths.

    Null html is an empty payload, a null url leaves the target out, and a row
    without a page_id is always a response. All captures carry ``time``.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    revisits = stored_once(pages, min_bytes)
    revisits.write.parquet(f"{folder}/revisits")  # a table of known size, which the join below can plan for
    revisits = pages.sparkSession.read.parquet(f"{folder}/revisits")
    # An id may repeat with another payload, which then is no revisit.
    planned = pages.withColumn("digest", F.sha1(payload_of_row())).join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in text_slices(batches, 2) for row in part.to_pylist())
        row = next(rows, None)
        while row is not None:
            path, written, records = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0, 0
            with writing(path) as sink:
                while row is not None and written < ARCHIVE_BYTES and records < ARCHIVE_RECORDS:
                    kind = "response" if row["refers_to"] is None else "revisit"
                    data = record(kind, row["page_id"], row["url"], time, (row["html"] or "").encode(), row["refers_to"])
                    written += sink.write(data) or len(data)
                    row, records = next(rows, None), records + 1
            yield pa.RecordBatch.from_pydict({"archive": [path]})

    planned.mapInArrow(run, "archive string").write.parquet(f"{folder}/archives")
    return sorted(r.archive for r in pages.sparkSession.read.parquet(f"{folder}/archives").collect())


def members(source: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Offset, stored length and content of each gzip member of a file."""
    at, waiting = 0, b""
    while waiting or (waiting := source.read(READ_BYTES)):
        unpacker, parts, taken = zlib.decompressobj(wbits=31), [], 0
        while not unpacker.eof:
            if not waiting and not (waiting := source.read(READ_BYTES)):
                raise EOFError("the archive ends within a record")
            parts.append(unpacker.decompress(waiting))
            taken += len(waiting) - len(unpacker.unused_data)
            waiting = unpacker.unused_data
        yield at, taken, b"".join(parts)
        at += taken


def parse_record(content: bytes) -> dict:
    """Index fields of a record; a response's digest and size come from the payload it holds."""
    head, _, block = content.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(named["Content-Length"])].partition(b"\r\n\r\n")
    kind, url = named["WARC-Type"], named.get("WARC-Target-URI")
    number = lambda name: int(x) if (x := named.get(name, "").strip("<>").removeprefix(CAPTURE_ID)) else None
    stated = next(int(x[15:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    return {
        "url_key": url_key(url), "captured": named["WARC-Date"], "page_id": number("WARC-Record-ID"), "url": url, "record_type": kind,
        "refers_to": number("WARC-Refers-To"), "payload_bytes": len(payload) if kind == "response" else stated,
        "payload_digest": payload_digest(payload) if kind == "response" else named["WARC-Payload-Digest"].removeprefix("sha1:"),
    }


def index_archives(spark: SparkSession, archives: list[str]) -> DataFrame:
    """Read every archive and write its captures as a sorted run beside it; returns (run, marks), marks being keys at even steps."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            with open_for_reading(path) as source:
                found = [{**parse_record(data), "archive": path, "offset": at, "length": size} for at, size, data in members(source)]
            marks = write_run(f"{path}.run", found)
            yield pa.RecordBatch.from_pydict({"run": [f"{path}.run"], "marks": pa.array([marks], pa.list_(pa.string()))})

    names = spark.createDataFrame([(a,) for a in archives], "archive string").repartition(max(1, len(archives)))
    return names.mapInArrow(run, "run string, marks array<string>")


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archive pages and return their capture index, ordered by URL key, time and id (columns ``capture_index.FIELDS``)."""
    spark = pages.sparkSession
    archives = write_archives(pages, folder, min_bytes)
    index_archives(spark, archives).write.parquet(f"{folder}/runs")
    return merge_runs(spark.read.parquet(f"{folder}/runs"), f"{folder}/index")


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, storing equal payloads once, and return what the merged index of the archives says of each page."""
    index = archive_pages(read_table(spark, root, "pages"), scratch_path(spark, "archives"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *[c for c in FIELDS if c not in first])

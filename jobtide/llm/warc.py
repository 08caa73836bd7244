"""Writing web pages as WARC archives, and a reader that splits archives into byte ranges.

Every record is a gzip member of its own. A reading task looks for gzip's magic
bytes in its range, decodes the start of each candidate to see whether a record
header comes out, and reads the records that begin inside the range, the last
one to its end even if that lies beyond.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
RECORD = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload binary"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``uri``; Hadoop's short form ``file:/x`` is understood too."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, response: int, day: str) -> bytes:
    """One record; a revisit (``response`` is another page) names that page and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = response != page_id
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {day}", f"WARC-Target-URI: {quote(url or f'urn:page:{page_id}', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{response}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, day: str = "2025-01-01T00:00:00Z") -> list[tuple[str, int]]:
    """Write ``pages(page_id, url, html)`` under ``folder``; returns each finished file's address and size.

    ``folder`` must be storage that all tasks reach. Of equal payloads the
    page with the largest id is a response and the others are revisits of it;
    null html is an empty payload, and pages without an id are left out. Each
    task attempt writes a file of its own, so what a lost or repeated attempt
    leaves behind is not in the list and is not read.
    """
    found = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    payload = F.sha2("html", 256).alias("payload")
    latest = found.groupBy(payload).agg(F.max("page_id").alias("response"))
    rows = found.withColumn("payload", payload).join(latest, "payload").drop("payload")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        written = 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            batch = first
            while batch is not None:
                for row in batch.itertuples(index=False):
                    written += out.write(_record(row.page_id, row.url, row.html.encode("utf-8", "replace"), row.response, day))
                batch = next(batches, None)
        yield pd.DataFrame({"file": [f"{folder.rstrip('/')}/{name}"], "size": [written]})

    return [tuple(r) for r in rows.mapInPandas(write, "file string, size long").collect()]  # a row per written file


def _members(data, start: int, end: int) -> Iterator[bytes]:
    """Decoded gzip members that begin in ``[start, end)`` of an open file and hold a WARC record."""
    at = start
    while at < end:
        data.seek(at)
        window = data.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        if found < 0:
            at += max(1, len(window) - len(MAGIC) + 1)
            continue
        at += found
        data.seek(at)
        decoder, parts, used = zlib.decompressobj(31), [], 0
        try:
            while not decoder.eof and (chunk := data.read(CHUNK if parts else 4096)):
                parts.append(decoder.decompress(chunk))
                used += len(chunk)
                if not parts[0].startswith(b"WARC/"):
                    break
        except zlib.error:
            parts = []
        if decoder.eof and (record := b"".join(parts)).startswith(b"WARC/"):
            yield record
            at += used - len(decoder.unused_data)
        else:
            at += 1


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length", 0))]
    http = fields.get("content-type", "").startswith("application/http")
    payload, kind = block.partition(b"\r\n\r\n")[2] if http else block, fields.get("warc-type")
    digest = payload_digest(payload) if kind == "response" else fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return (fields.get("warc-record-id", "").strip("<>"), kind, fields.get("warc-refers-to", "").strip("<>") or None,
            fields.get("warc-target-uri"), digest or None, payload)


def read_archives(spark: SparkSession, files: list[tuple[str, int]], split_bytes: int = 8 << 20) -> DataFrame:
    """One row per record of ``files`` (address and size): id, type, reference, address, digest and payload.

    A file is read in ranges of ``split_bytes``; a record belongs to the range its first byte lies in.
    """
    listed = spark.createDataFrame(files, "file string, size long")
    ranges = listed.select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)),
                                                                F.lit(split_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                store, path = open_store(row.file)
                with store.open_input_file(path) as data:
                    held, size = [], 0
                    for record in _members(data, row.start, min(row.start + split_bytes, row.size)):
                        held.append(_parse(record))
                        size += len(record)
                        if size > 4 * CHUNK:
                            yield pd.DataFrame(held, columns=[c.split()[0] for c in RECORD.split(", ")])
                            held, size = [], 0
                    yield pd.DataFrame(held, columns=[c.split()[0] for c in RECORD.split(", ")])

    return ranges.repartition(max(1, sum(size // split_bytes + 1 for _, size in files)), "file", "start").mapInPandas(read, RECORD)


def archived_pages(records: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of records written by :func:`write_archives`.

    Sizes and digests of responses are taken from the payload as read; a revisit takes those of the response it refers to.
    """
    number = F.regexp_extract("record_id", r"(-?\d+)$", 1).cast("long")
    rows = records.select(number.alias("page_id"), "record_type", F.regexp_extract("refers_to", r"(-?\d+)$", 1).cast("long").alias("refers_to"),
                          F.length("payload").cast("long").alias("bytes"), "payload_digest").checkpoint()
    responses = rows.where("record_type = 'response'").select(
        F.col("page_id").alias("response"), F.col("bytes").alias("payload_bytes"), F.col("payload_digest").alias("digest")).distinct()
    return rows.join(responses, F.coalesce("refers_to", "page_id") == F.col("response")) \
        .select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def delete_archives(files: list[tuple[str, int]]) -> None:
    """Delete files that :func:`write_archives` has returned."""
    for file, _ in files:
        store, path = open_store(file)
        store.delete_file(path)

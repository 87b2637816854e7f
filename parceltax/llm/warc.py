"""WARC archives: a writer with one gzip member per record, and a reader that splits files.

Records of equal payload are stored once. The others are ``revisit`` records that name the first
one and keep its HTTP headers, among them the payload's full length.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltax.llm.storage import file_system, written
from parceltax.session import scratch_dir

GZIP_MAGIC = b"\x1f\x8b\x08"

#: Record ids are this prefix and the row's id.
ID_PREFIX = "urn:x-page:"

#: Bytes that one task scans, and that it reads at a time.
SPLIT_BYTES, READ_BYTES = 16_000_000, 1_000_000

RECORD_SCHEMA = "record_id string, record_type string, refers_to string, uri string, payload_bytes long, payload_digest string, payload binary"


def record(row_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record. With ``refers_to`` it is a revisit, without the payload itself."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{row_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((uri or "").split()) or None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{ID_PREFIX}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` rows as gzipped WARC files under ``folder``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, those with the smallest
    page_id become responses and the others revisit them; shorter payloads are all responses. A
    null html is an empty payload. A row with a null id is a response only if no equal row has an
    id. ``date`` is the time of capture, such as ``2026-01-31T00:00:00Z``. Returns ``path, bytes``
    of each file. A task that runs again writes files of new names; only those returned count.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.unhex(F.sha2(payload, 256)).alias("_key"))
    repeated = (
        keyed.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("_key")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_rows"))
        .filter("_rows > 1 and _first is not null")
    )
    joined = keyed.join(written(repeated.drop("_rows"), "repeated-payloads"), "_key", "left").select(
        F.col("page_id").cast("string").alias("page_id"),
        "url",
        "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        task, out, size = TaskContext.get(), None, 0
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        for batch in batches:
            for page_id, url, html, refers_to in batch.itertuples(index=False, name=None):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record(page_id or "", url, html.encode(), refers_to, date)) + packer.flush()
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size]})

    return written(joined.mapInPandas(write, "path string, bytes long"), "archive-list")


class _Window:
    """A file's bytes from any place, read ahead in blocks."""

    def __init__(self, file: fs.NativeFile | io.BytesIO) -> None:
        self.file, self.start, self.data = file, 0, b""

    def at(self, place: int) -> bytes:
        """Some bytes from ``place`` on, at least four unless the file ends; empty at its end."""
        if not self.start <= place or place + 4 > self.start + len(self.data):
            self.file.seek(place)
            self.start, self.data = place, self.file.read(READ_BYTES)
        return self.data[place - self.start :]


def _member(window: _Window, place: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``place`` and where it ends, if it is a WARC record."""
    unpacker, parts, size = zlib.decompressobj(31), [], 0
    start = place
    try:
        while not unpacker.eof:
            data = window.at(place)
            if not data:
                return None
            # a candidate's first bytes already show whether it is a record
            data = data[:512] if place == start else data
            parts.append(unpacker.decompress(data))
            size += len(parts[-1])
            place += len(data) - len(unpacker.unused_data)
            if size >= 5 and not b"".join(parts[:2])[:5] == b"WARC/"[:5]:
                return None
    except zlib.error:
        return None
    return (b"".join(parts), place) if size >= 5 else None


def records(file: fs.NativeFile | io.BytesIO, start: int, end: int) -> Iterator[bytes]:
    """The WARC records whose gzip members start in ``[start, end)``.

    Looks for gzip's magic bytes and decodes what follows; only a member that holds a WARC record
    counts. After a record the next one is expected at once; damaged bytes are skipped by looking
    for the magic bytes again. The last record is read beyond ``end``.
    """
    window, place = _Window(file), start
    while place < end:
        data = window.at(place)
        if not data:
            return
        found = data.find(GZIP_MAGIC)
        if found < 0:
            place += max(1, len(data) - 2)
            continue
        place += found
        if place >= end:
            return
        if member := _member(window, place):
            content, place = member
            yield content
        else:
            place += 1


def parsed(content: bytes) -> tuple:
    """A record's fields in the order of ``RECORD_SCHEMA``."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    block = block[: int(fields.get("content-length") or 0)]
    http, _, payload = block.partition(b"\r\n\r\n")
    lengths = [int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    kind = fields.get("warc-type")
    bare = lambda name: fields[name].strip("<>").removeprefix(ID_PREFIX) if name in fields else None
    return (
        bare("warc-record-id"),
        kind,
        bare("warc-refers-to"),
        fields.get("warc-target-uri"),
        lengths[0] if lengths else len(payload),
        fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        None if kind == "revisit" else payload,
    )


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of gzipped WARC files given as ``path, bytes``, large files by several tasks."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for path, start, end in zip(batch["path"], batch["start"], batch["end"], strict=True):
                system, name = file_system(path)
                with system.open_input_file(name) as file:
                    rows, size = [], 0
                    for content in records(file, start, end):
                        rows.append(parsed(content))
                        size += len(content)
                        if size > 8 * READ_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=names)

    splits = files.filter("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start")
    )
    splits = splits.withColumn("end", F.least("bytes", F.col("start") + split_bytes))
    return splits.repartition(max(1, splits.count())).mapInPandas(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return what each record says."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    found = read_archives(write_archives(pages, scratch_dir(spark, "archives"), "2026-01-01T00:00:00Z"))
    return found.select(
        F.col("record_id").try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )

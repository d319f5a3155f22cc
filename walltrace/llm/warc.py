"""Write pages to WARC archives and read archives in parallel.

Each record is a gzip member of its own.  Archives are read in byte ranges: a
task looks for the gzip magic in its range, takes a candidate for a record only
if its header decodes as WARC and another record or the file's end follows it,
and owns the records that start inside the range, even if they end beyond it.

Pages with equal payloads above a size are stored once; the others revisit that
record.  Null payloads are stored as empty ones, null addresses as empty.  An
archive stored as a payload could be mistaken for records of its own; text
can't, as the gzip magic isn't valid UTF-8.

Workers open archives through Arrow's file systems, so the folder may be on any
store that those reach.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walltrace.llm.common import new_shared_dir, staged, table

MAGIC = b"\x1f\x8b\x08"
REVISIT_FROM_BYTES = 1000
RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 20
RECORD = "record_id string, uri string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary"


def record(record_id: str, uri: str, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed record; a revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:record:{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to:
        headers |= {"WARC-Refers-To": f"<urn:record:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, record_id: str = "record_id", uri: str = "url", payload: str = "payload",
                   revisit_from: int = REVISIT_FROM_BYTES) -> DataFrame:
    """Write a record per row and return the archives as (path, bytes, records).

    Of rows with equal payloads of at least ``revisit_from`` bytes the one with
    the greatest ``record_id`` is stored.  A retried task writes new files; only
    those of tasks that finished are returned.
    """
    rows = pages.select(F.col(record_id).alias("_id"), F.coalesce(F.col(uri), F.lit("")).alias("_uri"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("_payload"))
    rows = rows.select("*", F.sha1("_payload").alias("_digest"), F.octet_length("_payload").alias("_bytes"))
    # Joining on the size as well deals both sides anew, which lets Spark split a payload that very many pages share.
    stored = rows.where(F.col("_bytes") >= revisit_from).groupBy("_digest").agg(
        F.max("_id").alias("_stored"), F.first("_bytes").alias("_bytes"), F.count("*").alias("_pages")).where("_pages > 1").drop("_pages")
    planned = rows.join(stored, ["_digest", "_bytes"], "left").select(
        F.col("_id").cast("string"), "_uri", "_payload", "_digest",
        F.when(F.col("_stored") != F.col("_id"), F.col("_stored").cast("string")).alias("_refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, out, records = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                out.write(record(row[0], row[1], date, row[2], row[3], row[4]))
                records += 1
        if out:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "bytes": size, "records": records}])

    return staged(planned.mapInArrow(write, "path string, bytes long, records long"), "archives")


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """The archives of a folder as (path, bytes)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", True).load(folder)
    return files.select("path", F.col("length").alias("bytes"))


def starts_record(file: pa.NativeFile, at: int) -> bool:
    file.seek(at)
    try:
        return zlib.decompressobj(31).decompress(file.read(512), 5) == b"WARC/"
    except zlib.error:
        return False


def unpack(file: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The member that starts at a position, and where it ends; None if it is damaged."""
    unpacker, parts, read = zlib.decompressobj(31), [], at
    file.seek(at)
    try:
        while not unpacker.eof:
            block = file.read(READ_BYTES if parts else 1 << 14)
            if not block:
                return None
            read += len(block)
            parts.append(unpacker.decompress(block))
    except zlib.error:
        return None
    return b"".join(parts), read - len(unpacker.unused_data)


def candidates(file: pa.NativeFile, begin: int, end: int) -> Iterator[int]:
    """Positions of the gzip magic from ``begin`` to before ``end``."""
    while begin < end:
        file.seek(begin)
        block = file.read(min(READ_BYTES, end - begin) + len(MAGIC) - 1)
        at = block.find(MAGIC)
        while at >= 0:
            yield begin + at
            at = block.find(MAGIC, at + 1)
        begin += READ_BYTES


def records_in_range(file: pa.NativeFile, size: int, begin: int, end: int) -> Iterator[bytes]:
    """The records that start in a byte range."""
    at = begin
    while at < end:
        found = unpack(file, at) if starts_record(file, at) else None
        if found and (found[1] == size or starts_record(file, found[1])):
            yield found[0]
            at = found[1]
        else:
            at = next(candidates(file, at + 1, end), end)


def parsed(data: bytes) -> dict:
    """The fields of a record; raises ValueError if a stored payload doesn't match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    header = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[:int(header.get("content-length", 0))].partition(b"\r\n\r\n")
    sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    digest = base64.b32decode(header["warc-payload-digest"].partition(":")[2]).hex() if "warc-payload-digest" in header else None
    revisit = header.get("warc-type") == "revisit"
    if digest and not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {header.get('warc-record-id')}")
    return {"record_id": header.get("warc-record-id", "").strip("<>").removeprefix("urn:record:"), "uri": header.get("warc-target-uri"),
            "record_type": header.get("warc-type"), "payload_digest": digest, "payload_bytes": sizes[0] if sizes else len(payload),
            "refers_to": header["warc-refers-to"].strip("<>").removeprefix("urn:record:") if "warc-refers-to" in header else None,
            "payload": None if revisit else payload}


def read_archives(archives: DataFrame, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives, given as (path, bytes); without ``payloads`` that column is null."""
    ranges = archives.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("begin"))
    tasks = max(1, ranges.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path, size, begin in zip(*(c.to_pylist() for c in batch.columns)):
                store, base = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(base) as file:
                    for data in records_in_range(file, size, begin, min(size, begin + range_bytes)):
                        row = parsed(data)
                        rows.append(row if payloads else row | {"payload": None})
                        held += len(data) if payloads else 500
                        if held > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(tasks).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list the records as they are read back."""
    pages = table(spark, folder, "pages").select(F.col("page_id"), "url", F.col("html").alias("payload"))
    archives = write_archives(pages, new_shared_dir(spark, "warc"), record_id="page_id")
    return read_archives(archives, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))

"""Writing web archives with Spark and reading them back, damaged ones included.

Archives hold one gzip member for each record, so any record can be read on its own.
The reader checks every member and record; where a check fails it searches for the next
gzip member or version line, goes on from there, and reports the bytes it passed over.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
#: A gzip member of no data. Spark's text writer puts it after every record.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "urn:page:"
#: Fields that every record has beside its length, and the types of record there are.
MANDATORY = {b"warc-type", b"warc-record-id", b"warc-date"}
TYPES = {"warcinfo", "response", "resource", "request", "metadata", "revisit", "conversion", "continuation"}

_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.")

RECORDS = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
    ("payload_digest", pa.string()), ("payload", pa.binary()),
])
RECORDS_DDL = ("archive string, offset long, length long, problem string, record_id string, record_type string,"
               " refers_to string, uri string, payload_digest string, payload binary")


def record_bytes(record_id: str | None, uri: str | None, payload: bytes, digest: str, refers_to: str | None,
                 written: datetime | None = None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names its response."""
    written = written or datetime.now(timezone.utc)
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    head = [
        b"WARC/1.1",
        b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"),
        b"WARC-Record-ID: <" + f"{RECORD_ID}{record_id if record_id is not None else ''}".encode() + b">",
        b"WARC-Date: " + written.strftime("%Y-%m-%dT%H:%M:%SZ").encode(),
        b"WARC-Target-URI: " + quote(uri or "", safe="%/:=&?~#+!$,;'@()*[]").encode(),
        b"WARC-Payload-Digest: sha256:" + digest.encode(),
        b"Content-Type: application/http; msgtype=response",
        b"Content-Length: " + str(len(block)).encode(),
    ]
    if refers_to is not None:
        head.append(b"WARC-Refers-To: <" + f"{RECORD_ID}{refers_to}".encode() + b">")
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def mark_revisits(pages: DataFrame, page_id: str, payload: str, least_bytes: int) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the smallest id with an equal payload, where that is another row.

    Payloads shorter than ``least_bytes`` refer to nothing. Rows that repeat the smallest
    id are all responses. Null payloads count as empty.
    """
    hashed = (pages.withColumn(payload, F.coalesce(F.col(payload).cast("binary"), F.lit(b"")))
              .withColumn("digest", F.sha2(payload, 256)))
    long = F.octet_length(payload) >= least_bytes
    firsts = (hashed.where(long).groupBy("digest").agg(F.min(page_id).alias("first_id"), F.count("*").alias("held"))
              .where("held > 1").drop("held"))
    return (hashed.join(firsts, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first_id") != F.col(page_id), F.col("first_id")))
            .drop("first_id"))


def write_archives(pages: DataFrame, path: str, page_id: str, uri: str, payload: str) -> None:
    """Write rows marked by ``mark_revisits`` as archives in a new folder, one for each partition."""

    def members(batches):
        for batch in batches:
            out = []
            for i, u, body, digest, refers in zip(*(c.to_pylist() for c in batch.columns)):
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                out.append(packer.compress(record_bytes(i, u, body, digest, refers)) + packer.flush())
                if sum(map(len, out[-256:])) > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])
                    out = []
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])

    rows = pages.select(F.col(page_id).cast("string"), F.col(uri).cast("string"), payload, "digest",
                        F.col("refers_to").cast("string"))
    (rows.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path))


def _inflate(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and its end; None if it is damaged or cut off."""
    unpack, out, fed = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof:
            if fed >= len(data):
                return None
            out.append(unpack.decompress(data[fed:fed + (1 << 16)]))
            fed = min(fed + (1 << 16), len(data))
    except zlib.error:
        return None
    return b"".join(out), fed - len(unpack.unused_data)


def _parse(data, at: int) -> tuple[dict, int] | str:
    """The record whose version line is at ``at`` and its end, or what is wrong with it."""
    blank = data.find(b"\r\n\r\n", at)
    if blank < 0:
        return "header without end"
    fields = {}
    for line in data[at:blank].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
    if not MANDATORY <= fields.keys():
        return "no " + min(MANDATORY - fields.keys()).decode()
    if fields[b"warc-type"] not in TYPES:
        return "unknown record type"
    length = fields.get(b"content-length", "")
    if not length.isdigit():
        return "no content length"
    start, end = blank + 4, blank + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        return "content length doesn't match"
    block = data[start:end]
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in fields.get(b"content-type", "") else block
    kind, digest = fields.get(b"warc-type"), fields.get(b"warc-payload-digest")
    found = hashlib.sha256(payload).hexdigest()
    if kind != "revisit" and digest and digest.startswith("sha256:") and digest[7:] != found:
        return "payload doesn't match its digest"
    name = lambda key: fields[key].strip("<>").removeprefix(RECORD_ID) if key in fields else None
    return {"record_id": name(b"warc-record-id") or None, "record_type": kind, "refers_to": name(b"warc-refers-to"),
            "uri": fields.get(b"warc-target-uri"), "payload": payload,
            "payload_digest": digest[7:] if kind == "revisit" and digest else found}, end + 4


def salvage(data: bytes) -> Iterator[dict]:
    """Every readable record of an archive, and a row with ``problem`` for each run of bytes that is none.

    ``offset`` and ``length`` count bytes of the archive. Records may be gzip members or
    plain text. After a failed check the search goes on one byte further, so a record
    behind a damaged length or a false start is still found.
    """
    view, at, gap, problem = memoryview(data), 0, None, ""

    def closed(upto: int) -> Iterator[dict]:
        if gap is not None and upto > gap:
            yield {"offset": gap, "length": upto - gap, "problem": problem}

    while at < len(data):
        found, end, wrong = [], at + 1, "not a record"
        if data.startswith(MAGIC, at):
            member = _inflate(view, at)
            if member is None:
                wrong = "damaged member"
            else:
                content, end = member
                inner, wrong = 0, ""
                while inner < len(content):
                    got = _parse(content, inner) if content.startswith(VERSION, inner) else "not a record"
                    if isinstance(got, str):
                        wrong = got
                        inner = content.find(VERSION, inner + 1)
                        if inner < 0:
                            break
                    else:
                        found.append(got[0])
                        inner = got[1]
        elif data.startswith(VERSION, at):
            got = _parse(data, at)
            if isinstance(got, str):
                wrong = got
            else:
                found, end, wrong = [got[0]], got[1], ""
        if found or not wrong:
            yield from closed(at)
            gap = None
            if wrong:
                yield {"offset": at, "length": end - at, "problem": wrong}
            yield from ({"offset": at, "length": end - at, **record} for record in found)
            at = end
            continue
        if gap is None:
            gap, problem = at, wrong
        further = _NEXT.search(data, end if end > at + 1 else at + 1)
        at = further.start() if further else len(data)
    yield from closed(len(data))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archives in a folder, one row each.

    ``problem`` is null for records. An archive is read as one value, so it must fit in
    a task's memory; archives are usually cut at a gigabyte or less.
    """

    def read(batches):
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"archive": archive, **row})
                    held += len(row.get("payload") or b"")
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORDS_DDL)

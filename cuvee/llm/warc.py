"""Web archives (WARC) written from a table, and a reader that survives damage.

Archives are written by Spark's own text writer: each record is a gzip member of its
own, as the format advises, and the committed files lie wherever Spark can write.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

MIN_REVISIT_BYTES = 1000
_ID = "urn:page:"


def _gzip_member(record: bytes) -> bytes:
    """The record as a gzip member without its last byte, which is always zero.

    A member ends with its length, highest byte last: zero below 16 MiB. A larger
    record is followed by an empty member, whose length is zero."""
    packed = gzip.compress(record, 5, mtime=0)
    return (packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0))[:-1]


@F.pandas_udf(BinaryType())
def _members(records: pd.Series) -> pd.Series:
    return records.map(_gzip_member)


def plan_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Decide for each page whether its payload is written or refers to an equal one.

    Of equal payloads of at least ``min_revisit_bytes``, the page with the largest id
    keeps the payload (``response``) and the others refer to it (``revisit``). Smaller
    payloads, and rows without an id, are always written. A null html is an empty payload."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.length("payload").alias("size")
    )
    large = (F.col("size") >= min_revisit_bytes) & F.col("page_id").isNotNull()
    kept = (
        rows.where(large)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.max("page_id").alias("_kept"), F.count("*").alias("_n"))
        .where("_n > 1")
    )
    refers = F.when(large & (F.col("_kept") != F.col("page_id")), F.col("_kept"))
    # Only ids and digests go through the join on the digest; the payloads stay with their rows.
    return rows.join(kept, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", "digest", "size", refers.alias("refers_to")
    )


def write_archives(records: DataFrame, path: str, records_per_file: int = 5000, captured: Column | None = None) -> None:
    """Write planned records as gzipped WARC/1.1 files into the new folder ``path``.

    ``captured`` is the time given to the records, by default that of writing.

    A revisit has the HTTP header alone, whose Content-Length is that of the full payload."""
    captured = F.current_timestamp() if captured is None else captured
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    name = lambda page: F.concat(F.lit(f"<{_ID}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("size").cast("string")),
        F.lit("\r\n"),
    )
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Payload-Digest", digest),
        F.when(
            revisit,
            F.concat(
                line("WARC-Refers-To", name(F.col("refers_to"))),
                F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            ),
        ).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", (F.length(http) + F.length(body)).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(F.encode(header, "UTF-8"), F.encode(http, "UTF-8"), body, F.lit(b"\r\n\r\n"))
    (
        records.select(_members(record).cast("string").alias("value"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


_MEMBER = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
_VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r?\n")


def _parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Header fields, block and end of the record whose version line is at ``at``; None if it is damaged."""
    version = _VERSION.match(data, at)
    if not version:
        return None
    place, fields = version.end(), {}
    while found := _FIELD.match(data, place):
        fields[found[1].decode("latin-1").lower()] = found[2].decode("utf-8", "replace")
        place = found.end()
    blank = re.compile(rb"\r?\n").match(data, place)
    length = fields.get("content-length", "")
    if not blank or not length.isdigit():
        return None
    end = blank.end() + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block = data[blank.end() : end]
    claimed = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields.get("warc-type") == "response" and claimed:
        found_digest = hashlib.sha1(_payload(block))
        base32 = base64.b32encode(found_digest.digest()).decode()
        if claimed.lower() != found_digest.hexdigest() and claimed.upper() != base32:
            return None
    return fields, block, end + 4


def _payload(block: bytes) -> bytes:
    return block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block


def _member(data: bytes, at: int, step: int = 1 << 16) -> tuple[bytes, int | None]:
    """Contents and end of the gzip member at ``at``; if it is damaged, what can be unpacked and None."""
    unpack, out, place = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof and place < len(data):
            out.append(unpack.decompress(data[place : place + step]))
            place += step
    except zlib.error:
        return b"".join(out), None
    return b"".join(out), min(place, len(data)) - len(unpack.unused_data) if unpack.eof else None


class _Marks:
    """Finds where reading can go on. Each stretch of the data is searched once for each pattern."""

    def __init__(self, data: bytes) -> None:
        self.data, self.next = data, {_MEMBER: -1, _VERSION: -1}

    def after(self, at: int, *patterns: re.Pattern[bytes]) -> int:
        for pattern in patterns:
            if self.next[pattern] <= at:
                found = pattern.search(self.data, at + 1)
                self.next[pattern] = found.start() if found else len(self.data)
        return min(self.next[pattern] for pattern in patterns)


def salvage(data: bytes, packed: bool = True) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """(start, end, header fields, block) of each sound record of an archive, and
    (start, end, None, b"") of each stretch of bytes that was given up.

    After a record or gzip member that fails its checks, reading goes on at the next
    member or version line. Among gzip members only the next member counts: a version line
    there can belong to damaged contents that did not compress. Offsets are those in
    ``data``; records of one gzip member share its offsets. Of a broken member, those
    records are kept whose payload has its stated digest."""
    lost, at, marks = None, 0, _Marks(data)
    members = packed and (data[:2] == b"\x1f\x8b" or data[1:3] == b"\x8b\x08")

    def gap(end: int) -> Iterator[tuple[int, int, None, bytes]]:
        if lost is not None and data[lost:end].strip(b"\0\r\n"):
            yield lost, end, None, b""

    while at < len(data):
        if packed and _MEMBER.match(data, at):
            inner, end = _member(data, at)
            members = True
            until = end or marks.after(at, _MEMBER)
            found = [(at, until, fields, block) for _, _, fields, block in salvage(inner, packed=False)]
            if end is None:
                found = [x for x in found if x[2] and x[2].get("warc-type") == "response" and x[2].get("warc-payload-digest")]
        else:
            record = _parse_record(data, at)
            found, end = ([(at, record[2], *record[:2])], record[2]) if record else ([], None)
            members = members and not record
        if end is not None:
            yield from gap(at)
            lost = None
        yield from found
        if end is None:
            lost = at if lost is None else lost
            end = marks.after(at, *([_MEMBER] if members else [_MEMBER, _VERSION] if packed else [_VERSION]))
        at = end
    yield from gap(len(data))


RECORDS_SCHEMA = (
    "file string, start long, end long, kind string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary"
)


def _hex_digest(field: str | None) -> str | None:
    """The digest of a ``sha1:`` header field in lower-case hex; archives use base 32 too."""
    value = (field or "").rpartition(":")[2]
    if len(value) == 32:
        try:
            return base64.b32decode(value.upper()).hex()
        except ValueError:
            return None
    return value.lower() or None


def _row(file: str, start: int, end: int, fields: dict[str, str] | None, block: bytes, payloads: bool) -> dict:
    row = {"file": file, "start": start, "end": end, "kind": "gap" if fields is None else "record"}
    if fields is None:
        return row
    body = _payload(block)
    size = re.search(rb"(?im)^content-length:[ \t]*(\d+)", block.partition(b"\r\n\r\n")[0])
    revisit = fields.get("warc-type") == "revisit"
    return row | {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": _hex_digest(fields.get("warc-payload-digest")) or hashlib.sha1(body).hexdigest(),
        "payload_bytes": int(size[1]) if revisit and size else len(body),
        "payload": body if payloads else None,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True, most: int = 16 << 20) -> DataFrame:
    """Every sound record (``kind`` record) of the WARC files under ``path``, packed or
    not, and every quarantined gap (``kind`` gap) with its file and byte offsets.

    A task reads one file at a time as a whole, so archives should stay well below the
    memory of an executor (the format's usual size is 1 GB or less). An empty file has no rows."""
    schema = pa.schema(
        [(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in map(str.split, RECORDS_SCHEMA.split(", "))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(_row(file.as_py(), *found, payloads))
                    size += 500 + len(found[3]) * payloads
                    if size > most:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("path", "content").mapInArrow(read, RECORDS_SCHEMA)


def page_of(record_id: str) -> Column:
    """The page id in a record id written by ``write_archives``; null if it has none."""
    return F.regexp_extract(record_id, f"^<{_ID}(-?[0-9]+)>$", 1).try_cast("long")

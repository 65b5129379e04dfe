"""Web archives: write captures as WARC records and read them back whole.

Archives are gzip files of WARC 1.1 records, written and read by Spark's text
source with the end of a record as the line end, so any file system works. Long
records are cut into segments; the reader groups continuations by the record
that they continue, puts them in order, verifies the total length and undoes the
chunked transfer framing. A capture with the payload of an earlier one is
written as a revisit of it, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import table_path, work_path

#: Longer record blocks are cut into segments of this many bytes, so that rows on their way through Spark stay small.
SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13

_END = "\r\n\r\n"
#: What lies between two records, and the start of the second.
_BETWEEN = f"{_END}WARC/"
_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = "record_id string, kind string, url string, refers_to string, payload binary, payload_bytes bigint, payload_digest string, intact boolean"
_SEGMENT = "segment int, origin string, total bigint, whole boolean, digest string, block binary"
_ARROW = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}


def _arrow(columns: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, columns.split(", "))])


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """Payload in chunked transfer framing."""
    parts = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes | None:
    """Payload out of chunked transfer framing; null if the framing is broken."""
    parts, at = [], 0
    while True:
        end = framed.find(b"\r\n", at)
        size = re.match(rb"\s*([0-9a-fA-F]+)\s*(?:;|$)", framed[at : max(end, at)])
        if not size:
            return None
        n, at = int(size[1], 16), end + 2
        if n == 0:
            return b"".join(parts)
        if framed[at + n : at + n + 2] != b"\r\n":
            return None
        parts.append(framed[at : at + n])
        at += n + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    named = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{named}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _records(date: str, segment_bytes: int):
    """WARC records of captures; the end of a record is left to the writer."""

    def of_capture(name: str, url: str | None, payload: bytes, first: str | None) -> Iterator[bytes]:
        common = {
            "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
            "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
        }
        if first is not None:
            revisit = {"WARC-Type": "revisit", **common, "WARC-Refers-To": f"<{first}>", "WARC-Profile": _PROFILE}
            yield _record(revisit, _HEAD + b"Content-Length: %d\r\n\r\n" % len(payload))
            return
        block = _HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
        if len(block) <= segment_bytes:
            yield _record({"WARC-Type": "response", **common}, block)
            return
        yield _record({"WARC-Type": "response", **common, "WARC-Segment-Number": 1}, block[:segment_bytes])
        for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
            last = at + segment_bytes >= len(block)
            yield _record({
                "WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", "WARC-Date": date, "WARC-Segment-Number": number,
                "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Total-Length": len(block) if last else None,
            }, block[at : at + segment_bytes])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, size = [], 0
            for row in zip(*(batch.column(c) for c in ("name", "url", "payload", "first"))):
                for record in of_capture(*(x.as_py() for x in row)):
                    made.append(record)
                    size += len(record)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])
                    made, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    return records


def write_archives(
    captures: DataFrame, out: str, date: str = "1970-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES, least_revisit: int = 0,
) -> None:
    """Write ``captures`` (``capture_id``, ``url``, binary ``payload``) as WARC files to the new folder ``out``.

    Of captures with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest id is written with its payload and the others as revisits
    of it. Null payloads are empty. Rows without id are left out, as they can't
    be named; repeated rows are written as often as they occur. Record ids hold
    the capture id and the payload's digest: ``urn:capture:<id>:<digest>``.
    ``date`` is the time of capture that all records bear.
    """
    rows = captures.select("capture_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).filter("capture_id is not null")
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = rows.filter(F.octet_length("payload") >= least_revisit).groupBy("sha1").agg(
        F.min("capture_id").alias("first"), F.max("capture_id").alias("last")
    )
    # Written first, so that the planner knows its size and need not move the payloads where it is small.
    path = work_path(captures.sparkSession, "repeated-payloads")
    repeated = repeated.filter("first < last").drop("last")
    repeated.write.parquet(path)
    repeated = captures.sparkSession.read.schema(repeated.schema).parquet(path)

    def name(capture: str) -> F.Column:
        return F.concat(F.lit("urn:capture:"), F.col(capture).cast("string"), F.lit(":"), F.col("sha1"))

    first = F.when(F.col("capture_id") > F.col("first"), name("first"))
    named = rows.join(repeated, "sha1", "left").select(name("capture_id").alias("name"), "url", "payload", first.alias("first"))
    records = named.mapInArrow(_records(date, segment_bytes), "record binary")
    lines = records.select(F.col("record").cast("string")).write.option("lineSep", _END)
    lines.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(out)


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, the first of each."""
    lines = (line.partition(":") for line in reversed(head.decode("utf-8", "replace").split("\r\n")))
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def split_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Header fields and blocks of records, and whether they are whole, from pieces of files, in order, that were cut wherever one record seems to follow another.

    The stated length of a record tells whether it ends there; if not, its own
    text held such a place, and the next piece is joined to it.
    """
    file, parts, size, need = None, [], 0, None

    def record() -> tuple[dict[str, str], bytes, bool]:
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        whole = need is not None and size >= need
        return _fields(head), rest[: need - len(head) - 4] if whole else rest, whole

    for path, piece in pieces:
        if path != file:
            if parts:
                yield record()
            file, parts, size, need = path, [piece], len(piece), None
        else:
            parts.append((_BETWEEN.encode() if parts else b"WARC/") + piece)
            size += len(parts[-1])
        if need is None:
            head, gap, _ = b"".join(parts).partition(b"\r\n\r\n")
            if not gap:
                continue
            length = _fields(head).get("content-length", "")
            # A record without a length is not whole, and ends here.
            need = len(head) + 4 + int(length) if length.isdecimal() else None
        if need is None or size >= need:
            yield record()
            parts, size, need = [], 0, None
    if parts:
        yield record()


def _content(kind: str, digest: str | None, block: bytes | None, payloads: bool) -> dict:
    """Payload of a block that holds an HTTP response, null if the record isn't whole."""
    head, _, body = (block or b"").partition(b"\r\n\r\n")
    fields = _fields(head)
    if kind == "revisit":
        stated = fields.get("content-length", "")
        size = int(stated) if block is not None and stated.isdecimal() else None
        return {"payload_bytes": size, "payload_digest": digest, "intact": size is not None}
    payload = unchunked(body) if "chunked" in fields.get("transfer-encoding", "").lower() else body
    if block is None or payload is None:
        return {"payload_digest": digest, "intact": False}
    found = payload_digest(payload)
    return {"payload": payload if payloads else None, "payload_bytes": len(payload), "payload_digest": found, "intact": digest in (None, found)}


def _in_batches(rows: Iterator[dict], columns: str) -> Iterator[pa.RecordBatch]:
    made, size, schema = [], 0, _arrow(columns)
    for row in rows:
        made.append(row)
        size += len(row.get("payload") or row.get("block") or b"")
        if size > 1 << 22 or len(made) == 10_000:
            yield pa.RecordBatch.from_pylist(made, schema)
            made, size = [], 0
    yield pa.RecordBatch.from_pylist(made, schema)


def _read(payloads: bool):
    """Captures, and segments of captures as they are."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pieces = ((path.as_py(), piece.as_py()) for batch in batches for path, piece in zip(batch.column("path"), batch.column("piece")))
        for fields, block, whole in split_records(pieces):
            def name(field: str) -> str | None:
                return fields.get(field, "").strip("<>") or None

            def number(field: str) -> int | None:
                return int(fields[field]) if fields.get(field, "").isdecimal() else None

            kind, segment = fields.get("warc-type"), number("warc-segment-number")
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            row = {"record_id": name("warc-record-id"), "kind": kind, "url": fields.get("warc-target-uri"), "refers_to": name("warc-refers-to")}
            if segment is not None:
                about = {"segment": segment, "origin": name("warc-segment-origin-id"), "total": number("warc-segment-total-length")}
                yield row | about | {"whole": whole, "digest": digest, "block": block}
            elif kind in ("response", "revisit"):
                yield row | _content(kind, digest, block if whole else None, payloads)

    return lambda batches: _in_batches(rows(batches), f"{_CAPTURE}, {_SEGMENT}")


def _join(payloads: bool):
    """Captures from their segments in order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                block = b"".join(row["blocks"])
                complete = row["whole"] and len(row["blocks"]) == row["last"] and len(block) == row["total"]
                kept = {c: row[c] for c in ("record_id", "kind", "url", "refers_to")}
                yield kept | _content(row["kind"], row["digest"], block if complete else None, payloads)

    return lambda batches: _in_batches(rows(batches), _CAPTURE)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Responses and revisits in the gzip WARC files of a folder, one row per record.

    Returns ``record_id``, ``kind`` (``response`` or ``revisit``), ``url``,
    ``refers_to`` (the record that a revisit repeats), ``payload`` (null without
    ``payloads``, which makes a mere list cheaper), ``payload_bytes``,
    ``payload_digest`` and ``intact``. Revisits have no payload, but its length
    and digest. Where segments are missing, lengths don't add up, framing is
    broken or the digest differs from the record's own, ``intact`` is false, and
    what can't be read is null. Repeated segments count once. Records of other
    kinds are skipped; so are segments without the first of their record. Gzip
    files are read from their start by one task each, so no record is cut
    between tasks.
    """
    lines = spark.read.option("lineSep", _BETWEEN).option("pathGlobFilter", "*.gz").text(path)
    pieces = lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece"))
    # Written, so that the archives are read once for single records and segments.
    found = work_path(spark, "archive-records")
    pieces.mapInArrow(_read(payloads), f"{_CAPTURE}, {_SEGMENT}").write.parquet(found)
    records = spark.read.schema(f"{_CAPTURE}, {_SEGMENT}").parquet(found)

    about = F.struct("kind", "url", "refers_to", "digest")
    once = records.filter("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id"), "segment").agg(
        F.min("block").alias("block"), F.min("whole").alias("whole"), F.max("total").alias("total"), F.min(F.when(F.col("segment") == 1, about)).alias("about")
    )
    joined = once.groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.min("about").alias("about"), F.max("total").alias("total"),
        F.min("whole").alias("whole"), F.max("segment").alias("last"),
    )
    joined = joined.filter("about.kind in ('response', 'revisit')").select("record_id", "about.*", "total", "whole", "last", F.col("parts.block").alias("blocks"))
    return records.filter("segment is null").drop(*_arrow(_SEGMENT).names).union(joined.mapInArrow(_join(payloads), _CAPTURE))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages and list what the archives hold of each."""
    pages = spark.read.schema("page_id bigint, url string, html string").parquet(table_path(tables_dir, "pages"))
    out = work_path(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").cast("binary").alias("payload")), out)

    def page(record: str) -> F.Column:
        return F.regexp_extract(record, r"^urn:capture:(-?\d+):", 1).cast("bigint")

    found = read_archives(spark, out, payloads=False)
    # Pages that were given twice count once.
    return found.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("kind").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"), "intact",
    ).distinct()

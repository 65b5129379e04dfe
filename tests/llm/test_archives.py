import base64
import gzip
import hashlib
import os

import pytest

from cairn.llm import archives


def test_chunked_framing_comes_back():
    for payload in (b"", b"x", b"0\r\n\r\n" * 5000, bytes(range(256)) * 99):
        assert archives.unchunked(archives.chunked(payload)) == payload
    assert archives.unchunked(b"4;name=value\r\nWiki\r\n05\r\npedia\r\n0\r\nTrailer: x\r\n\r\n") == b"Wikipedia"
    for broken in (b"", b"5\r\nabc", b"zz\r\nabc\r\n0\r\n\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"3\r\nabc\r\n"):
        assert archives.unchunked(broken) is None


# Payloads made up for the test: empty, repeated, long, binary, and texts that look like records.
PAYLOADS = [
    b"", None, b"<p>one</p>", b"<p>one</p>", b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc" * 4, b"\r\n\r\nWARC/" * 900,
    bytes(range(256)) * 40, b"long " * 30_000, b"long " * 30_000, "späße ".encode() * 999, b"\r\n\r\n",
]


@pytest.fixture(scope="module")
def read_back(spark, tmp_path_factory):
    rows = [(i, f"https://a.example/{i} x\r\nWARC-Type: fake" if i else None, p, "x") for i, p in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "capture_id long, url string, payload binary, sha1 string")
    out = str(tmp_path_factory.mktemp("archives") / "warc")
    archives.write_archives(df.repartition(3), out, segment_bytes=3000)
    return out, {int(r.record_id.split(":")[2]): r for r in archives.read_archives(spark, out).collect()}


def test_captures_come_back_whole(read_back):
    _, got = read_back
    first = {}
    for i, payload in enumerate(PAYLOADS):
        payload = payload or b""
        row, known = got[i], first.setdefault(payload, i)
        assert row.intact and row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if known == i:
            assert (row.kind, row.payload, row.refers_to) == ("response", payload, None)
        else:
            assert (row.kind, row.payload, row.refers_to) == ("revisit", None, got[known].record_id)
    assert len(got) == len(PAYLOADS) and got[0].url is None and "\r" not in got[1].url


def test_records_follow_the_standard(read_back):
    """A plain reader that trusts the stated lengths finds every record, and segments add up."""
    out, _ = read_back
    continued, totals = {}, {}
    for name in os.listdir(out):
        if not name.endswith(".gz"):
            continue
        data, at = gzip.open(os.path.join(out, name)).read(), 0
        while at < len(data):
            head, _, rest = data[at:].partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            n = int(fields["Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[n : n + 4] == b"\r\n\r\n"
            at += len(head) + 4 + n + 4
            if "WARC-Segment-Number" in fields:
                origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
                continued[origin] = continued.get(origin, 0) + n
                totals[origin] = int(fields.get("WARC-Segment-Total-Length", totals.get(origin, 0)))
    assert len(continued) == 4 and continued == totals


def made(fields, block):
    return ("WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def test_damaged_archives_are_reported(spark, tmp_path):
    """Records made up for the test: segments in two files and out of order, repeated, missing; broken framing; a cut file."""
    http = b"HTTP/1.1 200 OK\r\n\r\n"
    def segment(origin, number, block, **more):
        named = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{origin}-{number}>", "WARC-Segment-Origin-ID": f"<{origin}>"} if number > 1 else {
            "WARC-Type": "response", "WARC-Record-ID": f"<{origin}>"}
        return made({**named, "WARC-Segment-Number": number, "Content-Length": len(block), **more}, block)
    total = {"WARC-Segment-Total-Length": len(http) + 6}
    one = [
        made({"WARC-Type": "warcinfo", "WARC-Record-ID": "<i>", "Content-Length": 0}, b""),
        segment("a", 3, b"ef", **total), segment("a", 1, http + b"ab"), segment("b", 1, http + b"ab"), segment("b", 3, b"ef", **total),
        made({"WARC-Type": "response", "WARC-Record-ID": "<c>", "Content-Length": 51}, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n9\r\nx"),
        made({"WARC-Type": "response", "WARC-Record-ID": "<d>", "WARC-Payload-Digest": "sha1:AAAA", "Content-Length": len(http) + 1}, http + b"d"),
        made({"WARC-Type": "response", "WARC-Record-ID": "<e>", "Content-Length": 999}, http + b"cut")[:-4],
    ]
    two = [segment("a", 2, b"cd"), segment("a", 2, b"cd"), segment("lost", 2, b"x"), made({"WARC-Type": "response", "WARC-Record-ID": "<f>", "Content-Length": len(http)}, http)]
    # One file is a single gzip stream, the other has one for each record.
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(b"".join(one)))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, two)))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    got = {r.record_id: (r.payload, r.intact) for r in archives.read_archives(spark, str(tmp_path)).collect()}
    assert got == {"a": (b"abcdef", True), "b": (None, False), "c": (None, False), "d": (b"d", False), "e": (None, False), "f": (b"", True)}


def test_short_payloads_may_repeat_and_tables_may_be_empty(spark, tmp_path):
    df = spark.createDataFrame([(5, None, b"same"), (2, None, b"same"), (2, None, b"same"), (None, None, b"x")], "capture_id long, url string, payload binary")
    archives.write_archives(df, str(tmp_path / "a"), least_revisit=5)
    assert sorted(r.kind for r in archives.read_archives(spark, str(tmp_path / "a")).collect()) == ["response"] * 3
    archives.write_archives(df.limit(0), str(tmp_path / "b"))
    assert archives.read_archives(spark, str(tmp_path / "b")).count() == 0

"""Legacy archives converted and read back. The archived pages are made up for the tests."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException

from paysentry.llm.archives import convert_archives, read_arc, read_warc, warc_date

FIELDS = {1: b"URL IP-address Archive-date Content-type Archive-length",
          2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
HTTP = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
PAGES = [  # address, date, block; the fifth repeats the first's payload, earlier
    ("http://a/1", "20010203040506", HTTP + b"<p>one\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\n"),
    ("http://a/two words", "20010203", HTTP + b"\xff\xfe\x00 no UTF-8 \r"),
    ("http://a/3", "20010203040507", HTTP),
    ("dns:a", "20010203040507", b"20010203040507\na. 60 IN A 192.0.2.7\n"),
    ("http://b/5", "19990101000000", b"HTTP/1.1 200 OK\n\n" + b"<p>one\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\n"),
    ("http://b/6", "20020101000000", HTTP + b"x" * 300_000 + b"\n" * 5),
]


def archive(path, version, pages, cut=0):
    first = b"%d 0 tests\n%s\n" % (version, FIELDS[version])
    out = b"filedesc://%s 0.0.0.0 20000101000000 text/plain %d\n%s\n" % (path.name.encode(), len(first), first)
    for url, date, block in pages:
        extra = b" 200 - - %d name" % len(out) if version == 2 else b""
        out += b"%s 192.0.2.9 %s text/html%s %d\n%s\n" % (url.encode(), date.encode(), extra, len(block), block)
    path.write_bytes(gzip.compress(out[:len(out) - cut]))


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    (folder / "arc").mkdir()
    archive(folder / "arc" / "one.arc.gz", 1, PAGES[:3])
    archive(folder / "arc" / "two.arc.gz", 2, PAGES[3:], cut=4)
    convert_archives(spark, f"{folder}/arc", f"{folder}/warc")
    return {r["uri"] or r["type"]: r for r in read_warc(spark, f"{folder}/warc").collect()}, folder


def test_payloads_survive(converted):
    records, _ = converted
    for url, date, block in PAGES:
        r = records[url]
        header, payload = (b"", block) if url == "dns:a" else (lambda end: (block[:end], block[end:]))(block.index(b"\n\n") + 2 if b"1.1" in block[:9] else len(HTTP))
        payload = payload[:-3] if url == "http://b/6" else payload  # broken off at the end of its archive
        assert (r["header"], r["date"]) == (header, warc_date(date))
        assert r["payload_digest"] == digest(payload)
        if r["type"] != "revisit":
            assert (r["payload"], r["payload_bytes"]) == (payload, len(payload))


def test_types_and_references(converted):
    records, _ = converted
    assert {k: r["type"] for k, r in records.items()} == {
        "http://a/1": "revisit", "http://a/two words": "response", "http://a/3": "response", "dns:a": "resource",
        "http://b/5": "response", "http://b/6": "response", "warcinfo": "warcinfo"}
    assert records["http://a/1"]["refers_to"] == records["http://b/5"]["record_id"]


def test_identifiers_are_repeatable_and_unique(spark, converted):
    _, folder = converted
    ids = [[r["record_id"] for r in read_arc(spark, f"{folder}/arc", payloads=False).orderBy("uri").collect()] for _ in range(2)]
    assert ids[0] == ids[1] and len(set(ids[0])) == 8


def test_short_payloads_are_never_revisits(spark, converted):
    _, folder = converted
    convert_archives(spark, f"{folder}/arc", f"{folder}/all", min_bytes=1000)
    assert read_warc(spark, f"{folder}/all", payloads=False).where("type = 'revisit'").count() == 0


def test_broken_header_line(spark, tmp_path):
    (tmp_path / "bad.arc.gz").write_bytes(gzip.compress(b"http://a/ 192.0.2.9 nothing\n"))
    with pytest.raises(PySparkException, match="no header line"):
        read_arc(spark, str(tmp_path)).count()


def test_dates():
    assert [warc_date(d) for d in ("20010203040506", "200102030405", "20010203", "2001")] == \
        ["2001-02-03T04:05:06Z", "2001-02-03T04:05Z", "2001-02-03", "2001"]

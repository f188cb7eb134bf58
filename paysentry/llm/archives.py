"""Convert legacy web archives (ARC, versions 1 and 2) to WARC, and read both.

An archive is a stream of records that only their declared lengths tell apart. Archives are stored compressed,
so one task reads each from its start, line by line, and holds one record at a time. Spark's text reader and
writer carry the bytes unchanged, wherever the folder is; the archives' names end as Spark names text files.

Identifiers are derived from an archive's name and a record's place in it, so that a repeated task makes the
same ones.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.session import checkpoint_root, fresh_dir

#: The fields of a record's header line, by the version that an archive's first record states.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of records that are gathered before they are passed on.
BATCH_BYTES = 4 << 20

ARC_SCHEMA = ("record_id string, uri string, ip string, date string, content_type string, http boolean, truncated boolean,"
              " payload_digest string, payload_bytes long, header binary, payload binary")
WARC_SCHEMA = ("record_id string, type string, uri string, date string, refers_to string,"
               " payload_digest string, payload_bytes long, header binary, payload binary")


class _Stream:
    """The bytes of one archive, from its lines in order."""

    def __init__(self, name: str, lines: Iterator[bytes]):
        self.name, self.lines, self.rest = name, lines, None

    def line(self) -> bytes | None:
        """The rest of the line, without its line break; None at the end."""
        found, self.rest = self.rest, None
        return next(self.lines, None) if found is None else found

    def read(self, length: int) -> bytes:
        """The next bytes, fewer at the end of the archive."""
        parts, size = [], 0
        while size <= length and (line := self.line()) is not None:
            parts += [line, b"\n"]
            size += len(line) + 1
        block = b"".join(parts)
        if size > length:
            # What follows in the last line; an empty rest is what a line break leaves.
            self.rest = block[length:-1]
        return block[:length]


def _records(spark: SparkSession, folder: str, parse: Callable[[_Stream], Iterator[tuple]], schema: str, payloads: bool) -> DataFrame:
    """Rows that ``parse`` makes of each archive's stream. The last column, the payload, is left out unless asked for."""
    names = [c.split()[0] for c in schema.split(", ")]
    lines = (spark.read.option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.bool_() if " boolean" in c else pa.int64() if " long" in c else pa.binary() if " binary" in c else pa.string()
                 for c in schema.split(", ")][:None if payloads else -1]

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names[:len(types)])

        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        out, size = [], 0
        for (file, start), group in itertools.groupby(rows, lambda row: row[:2]):
            if start:
                raise ValueError(f"{file} is read in parts; compress it, so that one task reads it from its start")
            for row in parse(_Stream(file.rsplit("/", 1)[-1], (line for *_, line in group))):
                out.append(row)
                size += len(row[-1]) * payloads + 500
                if size >= BATCH_BYTES:
                    yield batch()
                    out, size = [], 0
        if out:
            yield batch()

    return lines.mapInArrow(run, schema if payloads else schema.rsplit(", ", 1)[0])


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its empty line, and the payload."""
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def _parse_arc(stream: _Stream) -> Iterator[tuple]:
    fields, number = ARC_FIELDS["1"], 0
    while (line := stream.line()) is not None:
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        if len(values) < len(fields) or not values[-1].isdigit():
            raise ValueError(f"record {number} of {stream.name} has no header line of {len(fields)} fields")
        head = dict(zip(fields, values))
        block = stream.read(int(head["length"]))
        if number == 0 and head["url"].startswith("filedesc:"):
            version = block[:1].decode()
            if version not in ARC_FIELDS:
                raise ValueError(f"{stream.name} has the unknown version {version!r}")
            fields = ARC_FIELDS[version]
        http = block.startswith(b"HTTP/")
        header, payload = _split_http(block) if http else (b"", block)
        yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{stream.name}#{number}')}", head["url"], head["ip"], warc_date(head["date"]),
               head["content_type"], http, len(block) < int(head["length"]), _digest(payload), len(payload), header, payload)
        number += 1


def warc_date(digits: str) -> str:
    """``20240131235959`` as ``2024-01-31T23:59:59Z``; shorter dates are as exact as given."""
    parts = [digits[:4], *(sep + digits[i:i + 2] for sep, i in zip("--T::", range(4, len(digits), 2)))]
    return "".join(parts) + ("Z" if len(parts) > 3 else "")


def read_arc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the ARC archives in a folder, their version records included.

    ``header`` is the HTTP header of a web response, else empty. A record that its archive breaks off is
    ``truncated``. Empty archives have no records; one with a broken header line is an error, as nothing after
    it can be told apart.
    """
    return _records(spark, folder, _parse_arc, ARC_SCHEMA, payloads)


def _parse_warc(stream: _Stream) -> Iterator[tuple]:
    while (line := stream.line()) is not None:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{stream.name} has {line[:40]!r} where a record should begin")
        head = {}
        while (line := stream.line()) and line.strip():
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        is_http = head.get("content-type", "").startswith("application/http")
        header, payload = _split_http(block) if is_http else (b"", block)
        whole = head["warc-type"] != "revisit"
        yield (head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-target-uri"), head["warc-date"],
               head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               _digest(payload) if whole else head["warc-payload-digest"].removeprefix("sha1:"), len(payload) if whole else None, header, payload)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC archives in a folder.

    Digest and size are those of the stored payload. A revisit has none: its digest is the stated one, its size
    null, and ``refers_to`` names the record that holds the payload.
    """
    return _records(spark, folder, _parse_warc, WARC_SCHEMA, payloads)


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, order: Column | None = None, min_bytes: int = 0) -> None:
    """Write the records of ARC archives as WARC records.

    A version record becomes a ``warcinfo``, a web response a ``response``, anything else a ``resource``. Of web
    responses with equal payloads of ``min_bytes`` or more, the first by ``order`` (an expression over the
    columns of ``read_arc`` without the payload; by default the date, then the address) stays a ``response``, and
    the others become ``revisit`` records, which keep their HTTP header only.
    """
    order = F.struct("date", "uri") if order is None else order
    small = read_arc(spark, arc_folder, payloads=False).where(F.col("http") & (F.col("payload_bytes") >= min_bytes))
    first = F.min(F.struct(order.alias("order"), "record_id", "uri", "date")).alias("first")
    # Stored, so that Spark knows the size of this list before it plans the join with the payloads.
    path = fresh_dir(checkpoint_root(spark), "repeated-payloads")
    (small.groupBy("payload_digest").agg(first, F.count(F.lit(1)).alias("copies")).where("copies > 1")
     .select("payload_digest", F.col("first.record_id").alias("first_id"), F.col("first.uri").alias("first_uri"), F.col("first.date").alias("first_date"))
     .write.parquet(path))
    records = read_arc(spark, arc_folder).join(spark.read.parquet(path), "payload_digest", "left")
    records.select(_warc_record(min_bytes)).write.option("lineSep", "\n").option("compression", "gzip").text(warc_folder)


def _warc_record(min_bytes: int) -> Column:
    """A record's bytes, without the line break that the text writer adds."""
    revisit = F.coalesce(F.col("http") & (F.col("payload_bytes") >= min_bytes) & (F.col("record_id") != F.col("first_id")), F.lit(False))
    kind = (F.when(revisit, "revisit").when(F.col("http"), "response")
            .when(F.startswith("uri", F.lit("filedesc:")), "warcinfo").otherwise("resource"))
    block = F.when(revisit, F.col("header")).otherwise(F.concat("header", "payload"))
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.when(kind != "warcinfo", F.col("uri"))), ("WARC-Filename", F.when(kind == "warcinfo", F.substring_index("uri", "/", -1))),
        ("WARC-IP-Address", F.when(~F.col("ip").isin("", "-", "0.0.0.0"), F.col("ip"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), ("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)), ("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<"), "first_id", F.lit(">")))),
        ("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first_uri"))), ("WARC-Refers-To-Date", F.when(revisit, F.col("first_date"))),
        ("Content-Type", F.when(F.col("http"), "application/http; msgtype=response").otherwise(F.col("content_type"))),
        ("Content-Length", F.length(block).cast("string")),
    ]
    # A missing value leaves its line out.
    lines = F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields], F.lit("\r\n"))
    return F.concat(lines.cast("binary"), block, F.lit("\r\n\r").cast("binary")).cast("string").alias("value")

"""Web archives: legacy ARC files converted to WARC, and WARC files read back.

Archives are read whole, one file at a time, as Spark's binary files, and written by Spark's text
writer, so both work on any storage that Spark reaches. A file must fit an executor's memory; ARC
files were commonly cut at 100 MB. Files may be gzip-compressed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Payloads from this size on are stored once; equal ones become revisit records.
REVISIT_BYTES = 1000
#: Records of an archive are passed on in batches of about this many bytes.
BATCH_BYTES = 8 << 20
RECORDS_PER_FILE = 50_000


class ArcRecord(NamedTuple):
    """One document of an ARC file: the header's fields by name, where it began, and its content."""

    fields: dict[str, str]
    offset: int
    content: bytes
    complete: bool


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """The records of an ARC file, the version block at its start first.

    The version block names the fields of all later header lines: version 1 has five of them, version 2
    adds result code, checksum, location, offset and file name. The last is the content's length.
    """
    names = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    first = True
    while line := stream.readline():
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        # A URL may hold blanks, so the other fields are counted from the right. The version block's own
        # header has the fields of version 1 in either version.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC header at byte {offset}: {line[:100]!r}")
        length = int(values[-1])
        content = stream.read(length)
        yield ArcRecord(dict(zip(names, values, strict=True)), offset, content, len(content) == length)
        if first:
            names = content.split(b"\n")[1].decode("ascii").split()
            first = False


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of a WARC file."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:100]!r}")
        header = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.strip().lower()] = value.strip()
        yield header, stream.read(int(header["content-length"]))


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header, with its closing blank line, and body of an HTTP response; no header if it is none."""
    head, end, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    return head + end, body


def sha1_label(data: bytes) -> str:
    """Digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_files(
    spark: SparkSession, folder: str, rows_of: Callable[[str, BinaryIO], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Rows that `rows_of` makes of each file's name and content."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                raw = io.BytesIO(content.as_buffer())
                stream = gzip.GzipFile(fileobj=raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows, size = [], 0
                for row in rows_of(path.as_py().rpartition("/")[2], stream):
                    rows.append(row)
                    size += sum(len(v) for v in row if isinstance(v, bytes))
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(parse, from_arrow_schema(schema))


CAPTURE = pa.schema(
    [
        ("record_id", pa.string()),
        ("type", pa.string()),
        ("url", pa.string()),
        ("ip", pa.string()),
        ("date", pa.string()),
        ("content_type", pa.string()),
        ("complete", pa.bool_()),
        ("http_header", pa.binary()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("block_digest", pa.string()),
    ]
)


def _captures(file: str, stream: BinaryIO) -> Iterator[tuple]:
    """What a WARC record needs to say about each ARC record.

    Identifiers follow from the file's name and the record's place in it, so converting again gives the
    same ones. Dates get WARC's form; fields that ARC leaves out with a hyphen stay out.
    """
    for number, record in enumerate(read_arc(stream)):
        fields = {name: value for name, value in record.fields.items() if value != "-"}
        url, digits = fields.get("URL", ""), fields.get("Archive-date", "").ljust(14, "0")[:14]
        header, payload = split_http(record.content)
        kind = "warcinfo" if not number and url.startswith("filedesc:") else "response" if header else "resource"
        d = digits
        yield (
            f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{record.offset}')}",
            kind,
            url,
            fields.get("IP-address"),
            f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z",
            "application/http;msgtype=response" if header else fields.get("Content-type", "application/octet-stream"),
            record.complete,
            header,
            payload,
            sha1_label(payload),
            sha1_label(record.content),
        )


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a NULL value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def convert_arc(spark: SparkSession, arc_folder: str, warc_folder: str, newest: Column | None = None) -> None:
    """Convert all ARC files of a folder to WARC files in a new folder.

    Documents with an HTTP header become response records, whatever their URL looks like, others resource
    records, and each ARC version block a warcinfo record. Of responses with the same payload of at least `REVISIT_BYTES`, the newest stays
    and the others become revisit records that name it. `newest` is the order for this, over the
    columns of `CAPTURE`; by default the date. A record cut short by the end of its file keeps what is
    there and says so. Empty folders give no files.
    """
    captures = _read_files(spark, arc_folder, _captures, CAPTURE)
    order = F.struct((F.col("date") if newest is None else newest).alias("newest"), "record_id", "url", "date")
    large = (F.col("type") == "response") & (F.octet_length("payload") >= REVISIT_BYTES)
    originals = (
        captures.where(large)
        .groupBy("payload_digest")
        .agg(F.max(order).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("payload_digest").alias("digest"), "original")
    )
    known = captures.join(originals, large & (F.col("payload_digest") == F.col("digest")), "left")
    revisit = F.coalesce(F.col("original.record_id") != F.col("record_id"), F.lit(False))
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))

    def if_revisit(value: Column | str) -> Column:
        return F.when(revisit, F.lit(value) if isinstance(value, str) else value)

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        _header("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        _header("WARC-IP-Address", F.when(F.col("type") != "warcinfo", F.col("ip"))),
        _header("WARC-Profile", if_revisit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Refers-To", if_revisit(F.concat(F.lit("<"), "original.record_id", F.lit(">")))),
        _header("WARC-Refers-To-Target-URI", if_revisit(F.col("original.url"))),
        _header("WARC-Refers-To-Date", if_revisit(F.col("original.date"))),
        _header("WARC-Truncated", F.when(~F.col("complete"), "length")),
        _header("WARC-Payload-Digest", F.col("payload_digest")),
        _header("WARC-Block-Digest", F.when(~revisit, F.col("block_digest"))),
        _header("Content-Type", F.col("content_type")),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
    )
    # Binary cast to text keeps its bytes, and the blank lines after a record serve as line separator.
    record = F.concat(header.cast("binary"), block).cast("string")
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    known.select(record.alias("record")).write.mode("error").options(**options).text(warc_folder)


STORED = pa.schema(
    [
        ("type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.string()),
        ("url", pa.string()),
        ("date", pa.string()),
        ("payload_sha1", pa.string()),
        ("http_header", pa.binary()),
        ("payload", pa.binary()),
    ]
)


def _stored(_: str, stream: BinaryIO) -> Iterator[tuple]:
    for header, block in read_warc(stream):
        http_header, payload = split_http(block)
        kind = header["warc-type"]
        digest = header.get("warc-payload-digest", "")
        yield (
            kind,
            header["warc-record-id"].strip("<>"),
            header.get("warc-refers-to", "").strip("<>") or None,
            header.get("warc-target-uri"),
            header["warc-date"],
            base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None,
            http_header,
            None if kind == "revisit" else payload,
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder, with the columns of `STORED`.

    `payload_sha1` is hexadecimal. A revisit has no payload of its own; `refers_to` is the `record_id` of
    the record that has it.
    """
    return _read_files(spark, folder, _stored, STORED)

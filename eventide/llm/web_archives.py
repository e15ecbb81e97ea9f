"""Convert legacy ARC web archives to WARC, and read WARC files.

An ARC file starts with a version block, which says how many fields each
record's header line has; the line ends with the record's length.  The
converter gives every record what WARC asks for and ARC lacks: an identifier, an
ISO timestamp, a type and digests.  A record whose payload an earlier one
already has becomes a revisit that refers to it and holds the HTTP headers only.

Files may be compressed with gzip.  One task reads a whole file, so files should
stay below a few hundred megabytes; the converter writes one per shuffle partition.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.operators.hot_keys import join_groups

#: Fields of a record's header line after the URL, by the version in the file's version block.
ARC_FIELDS = {
    b"1": ["ip", "date", "mime", "length"],
    b"2": ["ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
#: HTTP header that holds a record's number; of equal payloads the smallest number is kept.
NUMBER_HEADER = "X-Record-Number"
#: Bytes of payload handed back to Spark at once.
BATCH_BYTES = 4 << 20

RECORD = ("number BIGINT, record_id STRING, record_type STRING, url STRING, ip STRING, date STRING, mime STRING, "
          "head BINARY, payload_bytes BIGINT, payload_digest STRING, block_digest STRING")
ARCHIVED = ("number BIGINT, record_id STRING, record_type STRING, url STRING, date STRING, payload BINARY, "
            "payload_bytes BIGINT, payload_digest STRING, refers_to BIGINT")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the empty line after them, and the payload; no headers if it is no HTTP message."""
    end = re.search(rb"\r?\n\r?\n", content) if content.startswith(b"HTTP/") else None
    return (content[:end.end()], content[end.end():]) if end else (b"", content)


def arc_records(file: BinaryIO) -> Iterator[tuple[dict[str, bytes], bytes]]:
    """Header fields and content of every record of an ARC file, version blocks left out.

    Lines that are no header line, such as the empty ones between records, are skipped.
    """
    names = ARC_FIELDS[b"1"]
    while line := file.readline():
        line = line.rstrip(b"\r\n")
        if line.startswith(b"filedesc://"):
            block = file.read(int(line.rsplit(b" ", 1)[1]))
            names = ARC_FIELDS[block[:1]]
            continue
        # URLs may hold spaces, the other fields don't.
        fields = line.rsplit(b" ", len(names))
        if len(fields) == len(names) + 1 and fields[-1].isdigit():
            found = dict(zip(["url", *names], fields))
            yield found, file.read(int(found["length"]))


def warc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields (in lower case) and block of every record of a WARC file."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def _read(spark: SparkSession, folder: str, records: Callable[[BinaryIO], Iterator[tuple[dict, int]]],
          schema: str) -> DataFrame:
    """Rows made from the records of every file in `folder`; `records` gives each row with its bytes of payload."""
    names = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(names)
        rows, held = [], 0
        for batch in batches:
            for content in batch.column("content"):
                data = content.as_py()
                file = io.BytesIO(data)
                for row, size in records(gzip.GzipFile(fileobj=file) if data.startswith(b"\x1f\x8b") else file):
                    rows.append(row)
                    held += size + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return files.mapInArrow(run, schema)


def read_arc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all ARC files in `folder`, with the identifiers, times, types and digests of WARC.

    An HTTP message is a response, anything else a resource.  A date that is not
    fourteen digits is filled up with the least month, day or time.
    """

    def records(file):
        for fields, content in arc_records(file):
            head, payload = split_http(content)
            stated = re.search(rb"(?im)^" + NUMBER_HEADER.encode() + rb":[ \t]*(\d{1,18})[ \t]*\r?$", head)
            digits = fields["date"].decode("ascii", "replace")
            time = (digits + "00000101000000"[len(digits):])[:14]
            url = fields["url"].decode("utf-8", "replace")
            number = int(stated[1]) if stated else None
            digest = sha1_base32(payload)
            row = {
                "number": number,
                "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{number} {time} {digest} {url}')}>",
                "record_type": "response" if head else "resource",
                "url": url, "ip": fields["ip"].decode("ascii", "replace"),
                "date": f"{time[:4]}-{time[4:6]}-{time[6:8]}T{time[8:10]}:{time[10:12]}:{time[12:]}Z",
                "mime": fields["mime"].decode("ascii", "replace"), "head": head,
                "payload_bytes": len(payload), "payload_digest": digest, "block_digest": sha1_base32(content),
            }
            yield (row | {"payload": payload}, len(payload)) if with_payload else (row, 0)

    return _read(spark, folder, records, RECORD + (", payload BINARY" if with_payload else ""))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def write_warc(records: DataFrame, firsts: DataFrame, folder: str) -> None:
    """Write `records` as WARC files; those with the payload of an earlier one, listed in `firsts`, as revisits."""
    joined = join_groups(records, firsts, "payload_digest", "copies", F.col("record_id"))
    repeats = (F.col("number") != F.col("first.number")) & (F.col("record_type") == "response")
    revisit = F.coalesce(repeats, F.lit(False))
    text = F.when(revisit, F.col("head").cast("string")).otherwise(
        F.concat(F.col("head").cast("string"), F.col("payload").cast("string")))
    http = F.lit("application/http; msgtype=response")
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("record_type"))),
        _field("WARC-Record-ID", F.col("record_id")),
        _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-IP-Address", F.col("ip")),
        F.when(revisit, _field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.when(revisit, _field("WARC-Refers-To", F.col("first.record_id"))),
        F.when(revisit, _field("WARC-Refers-To-Target-URI", F.col("first.url"))),
        F.when(revisit, _field("WARC-Refers-To-Date", F.col("first.date"))),
        F.when(revisit, _field("Refers-To-Number", F.col("first.number"))),
        F.when(~revisit, _field("WARC-Block-Digest", F.concat(F.lit("sha1:"), "block_digest"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("Payload-Length", F.col("payload_bytes")),
        _field("Record-Number", F.col("number")),
        _field("Content-Type", F.when(F.col("record_type") == "response", http).otherwise(F.col("mime"))),
        _field("Content-Length", F.octet_length(text)))
    # Two line breaks end the header, and two more the record.
    whole = F.concat(header, F.lit("\r\n\r\n"), text)
    joined.select(whole.alias("value")).write.options(lineSep="\r\n\r\n", compression="gzip").text(folder)


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str) -> None:
    """Convert all ARC files in `arc_folder` to WARC files in the new folder `warc_folder`.

    Of the HTTP responses with equal payloads, empty ones included, that with the
    smallest number stays a response.  Records without a number, and resources, always
    keep their payload.  Folders without records give none.
    """
    heads = read_arc(spark, arc_folder, with_payload=False)
    http = (F.col("record_type") == "response") & F.col("number").isNotNull()
    first = F.when(http, F.struct("number", "record_id", "url", "date"))
    firsts = heads.groupBy("payload_digest").agg(F.min(first).alias("first"), F.count("*").alias("copies"))
    firsts.write.parquet(f"{warc_folder}/_first")
    write_warc(read_arc(spark, arc_folder), spark.read.parquet(f"{warc_folder}/_first"), f"{warc_folder}/records")


def read_warc(spark: SparkSession, warc_folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all WARC files in a folder that `convert_archives` wrote.

    Length and digest of a payload are measured where the record holds it; a revisit
    states those of the full payload, and `refers_to` is the number of the record that has it.
    """

    def records(file):
        for fields, block in warc_records(file):
            kind = fields["warc-type"]
            head, payload = split_http(block) if kind in ("response", "revisit") else (b"", block)
            stated = kind == "revisit"
            number, refers_to = fields.get("record-number"), fields.get("refers-to-number")
            yield {
                "number": int(number) if number else None, "record_id": fields["warc-record-id"], "record_type": kind,
                "url": fields.get("warc-target-uri"), "date": fields["warc-date"],
                "payload": payload if with_payload and not stated else None,
                "payload_bytes": int(fields["payload-length"]) if stated else len(payload),
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if stated else sha1_base32(payload),
                "refers_to": int(refers_to) if refers_to else None,
            }, len(payload) if with_payload else 0

    return _read(spark, f"{warc_folder}/records", records, ARCHIVED)

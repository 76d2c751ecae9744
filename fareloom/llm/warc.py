"""A content-addressed web archive.

A record consists of its raw ``header`` bytes (the WARC header and any HTTP header) and its
``payload``. ``<folder>/payloads`` stores deduplicated payloads keyed by SHA-256, and
``<folder>/headers`` stores every header with that content address. Reading joins the two, verifies
each payload against its address and reconstructs the records byte for byte.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    isnull,
    lit,
    lpad,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from fareloom.llm.arrays import SLICE_SIZE
from fareloom.llm.workers import configure_executors
from fareloom.operators.joins import join_lookup
from fareloom.storage import join_path, materialize, release

_LINE_END = "\r\n"
_RECORD_END = b"\r\n\r\n"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's conv() and RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_digest(sha1_hex: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the Base32 encoding used by web archives."""
    groups = (
        conv(substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = concat(*(lpad(group, 8, "0") for group in groups))
    return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def header_field(name: str) -> Column:
    """Extract a field from the WARC section of ``header``, or null if it is missing or empty."""
    warc_header = substring_index(col("header").cast("string"), _LINE_END * 2, 1)
    value = regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def archive_pages(pages: DataFrame, captured_at: datetime, folder: str) -> None:
    """Write one WARC 1.1 record per ``page_id, url, html`` row to a new ``folder``.

    Among pages with identical HTML, the lowest ID becomes the response record and the others become
    revisit records that refer to it. Null IDs sort last, the URL breaks ties, and duplicate rows
    produce duplicate records. Null HTML is treated as empty, a null URL becomes ``about:blank``,
    and line breaks in URLs are percent-encoded. Other columns are ignored, and empty input produces
    an empty archive.
    """
    uri = coalesce(col("url").cast("string"), lit("about:blank"))
    for character in _LINE_END:
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    captures = pages.select(
        "page_id",
        uri.alias("uri"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("address", sha2("payload", 256))
    # Headers need only the payload size and digests, so exclude the payload bytes from the join.
    metadata = materialize(
        captures.selectExpr(
            "page_id",
            "uri",
            "address",
            "sha1(payload) AS sha1",
            "octet_length(payload) AS size",
        )
    )
    responses = metadata.groupBy("address").agg(
        F.min(struct(isnull("page_id"), "page_id", "uri")).alias("response")
    )
    enriched = join_lookup(metadata, responses, ["address"]).withColumns(
        {
            "http_header": format_string(_HTTP_HEADER, "size"),
            "is_revisit": expr(
                "NOT (page_id <=> response.page_id AND uri = response.uri)"
            ),
        }
    )
    headers = enriched.withColumn("header", _page_header(captured_at).cast("binary"))
    _write_archive(headers, captures, folder)
    release(metadata)


def _page_header(captured_at: datetime) -> Column:
    timestamp = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    date = lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = col("is_revisit")
    body_size = when(is_revisit, 0).otherwise(col("size"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "uri"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_digest(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id("response.page_id", "response.uri")
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("response.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("response.page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("http_header") + body_size,
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit("WARC/1.1"), *lines, lit(""), "http_header")


def _record_id(page_id_col: str, uri_col: str) -> Column:
    """Build a deterministic, name-based UUIDv8 so that task retries write the same header."""
    digest = sha2(concat_ws("\n", "address", page_id_col, uri_col), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def archive_records(records: DataFrame, folder: str) -> None:
    """Write existing records with ``header`` and ``payload`` columns to a new ``folder``.

    Nulls are stored as empty bytes and duplicate records are preserved. Other columns are ignored.
    """
    header, payload = (
        coalesce(name, lit(b"")).alias(name) for name in ("header", "payload")
    )
    hashed_records = materialize(
        records.select(header, payload).withColumn("address", sha2("payload", 256))
    )
    _write_archive(hashed_records, hashed_records, folder)
    release(hashed_records)


def _write_archive(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write payloads and headers. Payloads are deduplicated by exact bytes before the shuffle."""
    payloads.select("address", "payload").distinct().write.parquet(
        join_path(folder, "payloads")
    )
    stored_payloads = payloads.sparkSession.read.parquet(join_path(folder, "payloads"))
    if (
        collision := stored_payloads.groupBy("address")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(f"Different payloads have the address {collision.address}.")
    # Write headers last so that a readable archive always has all of its payloads.
    headers.select("header", "address").write.parquet(join_path(folder, "headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``header``, full ``payload``, ``address`` and original ``record`` bytes.

    For revisits, ``record`` omits the payload, as in a WARC file. Reading a payload that is
    missing or does not match its address raises an error.
    """
    headers, payloads = (
        spark.read.parquet(join_path(folder, t)) for t in ("headers", "payloads")
    )
    verified = payloads.filter(sha2("payload", 256) == col("address"))
    payload_error = raise_error(concat(lit("Missing or damaged payload "), "address"))
    joined = join_lookup(headers, verified, ["address"]).withColumn(
        "payload", coalesce("payload", payload_error)
    )
    body = when(header_field("WARC-Type") == "revisit", lit(b"")).otherwise(
        col("payload")
    )
    return joined.withColumn("record", concat("header", body, lit(_RECORD_END)))


def write_warc_files(
    records: DataFrame, folder: str, records_per_file: int = 10_000
) -> None:
    """Export each ``record`` to gzipped WARC files in a new ``folder`` for use by other tools."""
    unterminated = expr(
        f"substring(record, 1, octet_length(record) - {len(_RECORD_END)})"
    )
    (
        records.select(unterminated.cast("string"))
        .write.option("maxRecordsPerFile", records_per_file)
        .text(folder, compression="gzip", lineSep=_RECORD_END.decode())
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` and ``payload`` of every record in plain or gzipped WARC files.

    Each task holds one file's raw bytes in memory at a time. A malformed record raises an error.
    """
    configure_executors(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse_files, "header binary, payload binary")


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for content in (file.as_py() for batch in batches for file in batch["content"]):
        stream = io.BytesIO(content)
        for header, payload in _parse_records(
            gzip.open(stream) if content[:2] == b"\37\213" else stream
        ):
            records.append({"header": header, "payload": payload})
            if (
                buffered_bytes := buffered_bytes + len(header) + len(payload)
            ) >= SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(records)
                records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record and found {header[:40]!r}.")
        while not header.endswith(_RECORD_END) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"The WARC record {header[:200]!r} is incomplete.")

        payload_start = 0
        if re.search(rb"(?i)\r\nWARC-Type:[ \t]*revisit", header):
            payload_start = len(block)
        elif re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
            payload_start = len(block) - len(block.partition(_RECORD_END)[2])
        yield header + block[:payload_start], block[payload_start:]

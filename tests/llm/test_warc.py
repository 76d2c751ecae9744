"""Test lossless WARC archive round trips, using synthetic pages and simulated corruption."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest

from fareloom.llm import warc
from tests.llm.corpus import sort_rows

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
TEXT_WITH_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
PAGES = [
    (5, "http://example.org/copy", TEXT_WITH_WARC_HEADER),
    (3, "http://example.org/\r\nWARC-Type: revisit", TEXT_WITH_WARC_HEADER),
    (None, "http://example.org/no-id", TEXT_WITH_WARC_HEADER),
    (7, None, None),
    (8, "http://example.org/empty", ""),
    *[(9, "http://example.org/long", "<p>" * 700_000)] * 2,
]


def round_trip_archive(spark, rows, archive_dir):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    warc.archive_pages(
        pages_df.selectExpr("*", "1 AS address", "2 AS payload"),
        CAPTURED_AT,
        archive_dir,
    )
    return warc.read_archive(spark, archive_dir)


@pytest.fixture(scope="module")
def folder(session, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "archive")
    round_trip_archive(session, PAGES, path)
    return path


def test_records_are_well_formed_and_duplicates_reference_original(session, folder):
    actual, page_ids = [], {}
    for row in warc.read_archive(session, folder).collect():
        raw_headers, _, content = bytes(row.record).partition(b"\r\n\r\n")
        headers = BytesHeaderParser().parsebytes(
            raw_headers.removeprefix(b"WARC/1.1\r\n")
        )
        assert len(content) == int(headers["Content-Length"]) + 4 and content.endswith(
            b"\r\n\r\n"
        )
        digest = base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert headers["WARC-Date"] == "2025-01-02T03:04:05Z"
        page_ids[headers["WARC-Record-ID"]] = headers["Page-ID"]
        body = content[:-4].partition(b"\r\n\r\n")[2].decode()
        (warc_type,) = headers.get_all("WARC-Type")
        actual.append((headers["Page-ID"], warc_type, headers["WARC-Refers-To"], body))
    assert sort_rows(
        (page_id, warc_type, page_ids.get(refers_to), body)
        for page_id, warc_type, refers_to, body in actual
    ) == sort_rows(
        [
            ("3", "response", None, TEXT_WITH_WARC_HEADER),
            ("5", "revisit", "3", ""),
            (None, "revisit", "3", ""),
            ("7", "response", None, ""),
            ("8", "revisit", "7", ""),
            *[("9", "response", None, PAGES[-1][2])] * 2,
        ]
    )
    assert session.read.parquet(f"{folder}/payloads").count() == 3


def test_warc_export_and_import_preserve_records(session, folder, tmp_path):
    records_df = warc.read_archive(session, folder)
    warc.write_warc_files(records_df, str(tmp_path / "files"))
    originals = [bytes(row.record) for row in records_df.collect()]
    written_bytes = b"".join(
        gzip.decompress(p.read_bytes()) for p in Path(tmp_path).glob("files/*.gz")
    )
    assert len(written_bytes) == sum(map(len, originals))

    external_record = b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-length: 3\r\n\r\n\xff\x00\xfe\r\n\r\n"
    (tmp_path / "files" / "other.warc").write_bytes(external_record)
    warc.archive_records(
        warc.read_warc_files(session, f"{tmp_path}/files"), f"{tmp_path}/second"
    )
    restored_rows = warc.read_archive(session, f"{tmp_path}/second").collect()
    assert sorted(bytes(row.record) for row in restored_rows) == sorted(
        [*originals, external_record]
    )


def test_corrupt_payload_raises_on_read(session, folder, output):
    session.read.parquet(f"{folder}/headers").write.parquet(f"{output}/headers")
    payloads_df = session.read.parquet(f"{folder}/payloads")
    payloads_df.selectExpr("address", "binary('x') AS payload").write.parquet(
        f"{output}/payloads"
    )
    with pytest.raises(Exception, match="Missing or damaged payload"):
        warc.read_archive(session, output).collect()


def test_empty_input(session, output):
    assert round_trip_archive(session, [], output).collect() == []

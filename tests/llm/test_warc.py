"""Test that WARC payloads are deduplicated and records round-trip byte for byte."""

import base64
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bateia.llm.warc import archive_pages, archive_records, describe_pages, read_records
from bateia.llm.warc_files import read_warc_files, write_warc_files
from tests.llm.support import canonicalize_rows, generate_text, table

SCHEMA = "page_id long, url string, html string"
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\né汉"
)
LONG_TEXT = generate_text(1, 100_000)

# Pairs of (page, ID of the original page its revisit record should refer to, or None for a response record).
PAGES = [
    ((5, "http://a/5", "<p>é</p>"), 2),
    ((2, "http://a/é\r\nPage-ID: 9", "<p>é</p>"), None),
    ((None, "http://a/none", "<p>é</p>"), 2),
    ((3, None, None), None),
    ((4, "", ""), 3),
    ((6, "http://a/6", RECORD_LIKE_PAYLOAD), None),
    ((6, "http://a/6", RECORD_LIKE_PAYLOAD), 6),
    ((7, "http://a/7", LONG_TEXT), None),
]


def described(page: tuple, original: int | None) -> tuple:
    payload = (page[2] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page[0],
        len(payload),
        digest,
        "response" if original is None else "revisit",
        original,
    )


def test_pages_round_trip_through_archive_and_warc_files(spark, tmp_path):
    archive_pages(
        table(spark, [page for page, _ in PAGES], SCHEMA), str(tmp_path / "pages")
    )
    records_df = read_records(spark, str(tmp_path / "pages"))
    assert canonicalize_rows(describe_pages(records_df).collect()) == canonicalize_rows(
        described(*page) for page in PAGES
    )
    assert pq.read_table(tmp_path / "pages/payloads").num_rows == 4
    round_trip_df = read_warc_files(
        write_warc_files(records_df, str(tmp_path / "files"))
    )
    assert canonicalize_rows(round_trip_df.collect()) == canonicalize_rows(
        records_df.collect()
    )


def test_payloads_below_min_size_are_not_stored_as_revisits(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    archive_pages(table(spark, pages, SCHEMA), str(tmp_path), min_revisit_bytes=3)
    actual = describe_pages(read_records(spark, str(tmp_path))).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        map(described, pages, [None, None, None, 3])
    )


def record(content_type: bytes, block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nX-Odd:  \xff kept \r\ncontent-type: %s\r\nContent-Length: %d"
        % (content_type, len(block))
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_external_records_round_trip_and_corruption_is_detected(spark, tmp_path):
    image = bytes(range(256)) + b"\r\n\r\n"
    originals = [
        record(b"application/http", b"HTTP/1.0 200 OK\r\nServer: a\r\n\r\n" + image),
        record(b"application/http", b"HTTP/1.1 404 No\r\n\r\n" + image),
        record(b"application/http", b"cut off"),
        record(b"image/png", image),
        record(b"text/plain", b""),
        record(b"text/plain", b""),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(originals))
    paths_df = table(spark, [((tmp_path / "crawl.warc").as_uri(),)], "path string")
    archive_records(read_warc_files(paths_df), str(tmp_path / "good"))
    assert sorted(
        row.record for row in read_records(spark, str(tmp_path / "good")).collect()
    ) == sorted(originals)
    payloads = pq.read_table(tmp_path / "good/payloads")
    assert sorted(payloads["payload"].to_pylist()) == [image, b"cut off"]

    # Build a copy of the archive with deliberately corrupted payloads.
    (tmp_path / "bad/payloads").mkdir(parents=True)
    (tmp_path / "bad/headers").symlink_to(tmp_path / "good/headers")
    corrupted_payloads = pa.table(
        {"address": payloads["address"], "payload": [b"x", b"y"]}
    )
    pq.write_table(corrupted_payloads, tmp_path / "bad/payloads/part.parquet")
    with pytest.raises(Exception, match="missing or damaged payload"):
        read_records(spark, str(tmp_path / "bad")).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(table(spark, [], SCHEMA), str(tmp_path))
    assert describe_pages(read_records(spark, str(tmp_path))).collect() == []

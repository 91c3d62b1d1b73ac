"""Tests for WARC format validity, read/write round trips and payload deduplication."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from tests.llm.support import run_reference_sql, table
from tests.support.compare import assert_same_rows
from tremorlake.llm import queries
from tremorlake.llm.revisits import (
    to_response_records,
    deduplicate_archives,
    resolve_revisits,
)
from tremorlake.llm.tables import SCHEMAS
from tremorlake.llm.warc_files import read_archives, write_archives

# Synthetic payload that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4


def pages(spark, rows):
    return table(spark, rows, SCHEMAS["pages"])


def report(spark, data_dir, rows):
    pages(spark, rows).write.parquet(str(data_dir / "pages.parquet"))
    return queries.warc_revisits(
        spark, str(data_dir), str(data_dir / "archives")
    ).collect()


def expected_record_summary(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_records_round_trip(spark, tmp_path):
    rows = [
        (1, "http://a.test/é", WARC_LIKE_PAYLOAD),
        (None, None, None),
        (3, "", "x" * 2**24),
        (4, "u", "y"),
    ]
    records_df = to_response_records(
        pages(spark, rows), datetime(2024, 5, 6, tzinfo=UTC)
    ).coalesce(1)
    write_archives(records_df, str(tmp_path / "out"))
    assert_same_rows(
        read_archives(spark, str(tmp_path / "out")).collect(), records_df.collect()
    )

    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    first_member = zlib.decompressobj(31).decompress(archive.read_bytes())
    assert first_member.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Date: 2024-05-06T00:00:00Z" in first_member
    assert first_member.endswith(WARC_LIKE_PAYLOAD.encode() + b"\r\n\r\n")


def test_duplicate_payloads_are_stored_once(spark, tmp_path):
    cases = [
        (7, WARC_LIKE_PAYLOAD),
        *((page_id, WARC_LIKE_PAYLOAD, 7) for page_id in [None, *range(8, 60)]),
    ]
    cases += [
        (1, "s" * 99),
        (2, "s" * 99),
        (3, "é" * 50),
        (4, "é" * 50, 3),
        (4, "é" * 50, 3),
    ]
    cases += [(5, None), (6, ""), (70, "r" * 200), (70, "r" * 200), (71, "r" * 200, 70)]
    rows = [
        (page_id, "http://a.test/\r\nWARC-Type: x", html) for page_id, html, *_ in cases
    ]
    assert_same_rows(
        report(spark, tmp_path, rows),
        [expected_record_summary(*case) for case in cases],
    )
    archives = (tmp_path / "archives").glob("*.warc.gz")
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(WARC_LIKE_PAYLOAD.encode())
            for file in archives
        )
        == 1
    )


def make_external_record(record_type, url, digest, block):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: {url}\r\nWARC-Record-ID: <old>\r\n"
    header += f"WARC-Date: {url}\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}"
    return f"{header}\r\n\r\n{block}\r\n\r\n".encode()


def test_external_archives_are_deduplicated(spark, tmp_path):
    # The URLs, dates (same values as the URLs) and digests are placeholders.
    records = [
        make_external_record("warcinfo", "0", "", "software: none"),
        make_external_record("response", "2", "sha1:A", "p" * 150),
        make_external_record("response", "1", "sha1:A", "p" * 150),
        make_external_record("revisit", "3", "sha1:A", ""),
        make_external_record("revisit", "4", "sha1:GONE", ""),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    deduplicate_archives(spark, str(tmp_path), str(tmp_path / "out"))
    actual = (
        resolve_revisits(read_archives(spark, str(tmp_path / "out")))
        .orderBy("url")
        .collect()
    )
    assert [
        (row.record_type, row.payload_bytes, row.refers_to_id) for row in actual
    ] == [
        ("response", 150, None),
        ("revisit", 150, actual[0].record_id),
        ("revisit", 150, actual[0].record_id),
        ("revisit", None, None),
    ]
    assert len({row.record_id for row in actual}) == 4


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(
        make_external_record("response", "1", "", "p" * 150)[:-20]
    )
    with pytest.raises(Exception, match="is cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_report_is_empty_for_empty_input(spark, tmp_path):
    assert not report(spark, tmp_path, [])


def test_report_matches_reference_sql(spark, small_data):
    actual = queries.warc_revisits(spark, small_data).collect()
    assert_same_rows(actual, run_reference_sql("warc_revisits", small_data, "pages"))

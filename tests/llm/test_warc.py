"""Tests for WARC round trips and error reporting on corrupt archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordloom.llm.warc import FramingConfig, read_warc, warc_round_trip, write_warc
from recordloom.llm.warc_format import encode_chunked, extract_http_payload, record
from tests.llm.corpora import make_edge_case_documents, read_table_rows, table
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
# Synthetic page whose URL and body try to inject WARC headers and record delimiters.
HEADER_INJECTION_PAGE = (
    50,
    "https://example.org/é x\r\nWARC-Type: revisit",
    "0\r\n\r\n\r\n\r\nWARC/1.1\r\n",
)
EDGE_CASE_PAGES = [
    (n, n and f"https://example.org/{n}", html)
    for n, html in make_edge_case_documents()
]
EDGE_CASE_PAGES += [
    HEADER_INJECTION_PAGE,
    *2 * [(51, "", "long " * 9_000)],
    (52, None, "long " * 9_000),
]


def compute_expected_report(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        canonical_id = min(
            {n for n, other in payloads if other == payload} - {None}, default=None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), digest, *dedup_fields


def make_warc_segment(origin_id, segment_number, block, total_length=None):
    """Build a WARC segment as a third-party writer would format it."""
    lines = [
        "WARC/1.0",
        f"warc-segment-number:\r\n {segment_number}",
        f"Content-Length: {len(block)}",
    ]
    if segment_number == 1:
        lines += ["WARC-Type: response", f"WARC-Record-ID: {origin_id}"]
        lines += ["Content-Type: application/http"]
    else:
        lines += ["WARC-Type: continuation", f"WARC-Segment-Origin-ID: {origin_id}"]
    lines += [f"WARC-Segment-Total-Length: {total_length}"] if total_length else []
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


@settings(deadline=None, database=None)
@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trip(payload, chunk_bytes):
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADERS + encode_chunked(payload, chunk_bytes)
        )
        == payload
    )


def test_skips_chunk_extensions_and_trailers_and_preserves_unchunked_bodies():
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADERS + b"A;x=y\r\n0123456789\r\n0\r\nEnd: yes\r\n\r\n"
        )
        == b"0123456789"
    )
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\na\r\n") == b"1\r\na\r\n"


# Synthetic bodies with intentionally malformed chunks.
@pytest.mark.parametrize(
    "body", [b"", b"3\r\nab", b"1\r\nab\r\n0\r\n", b"-1\r\n", b"1\r\na\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(ValueError, match="broken"):
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + body)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_round_trip_handles_edge_case_and_empty_tables(
    spark, tmp_path, tiny_tasks, pages
):
    table(spark, pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(warc_round_trip(spark, str(tmp_path)), compute_expected_report(pages))


def test_reassembles_payloads_from_many_small_segments(spark, tmp_path):
    output_dir = tmp_path / "with space"
    pages_df = table(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)
    assert write_warc(pages_df, str(output_dir), FramingConfig(7, 300)) == len(
        EDGE_CASE_PAGES
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert warc_bytes.count(b"WARC-Type: continuation\r\n") > 1_000
    assert (
        b"WARC-Target-URI: https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit\r\n"
        in warc_bytes
    )

    responses_df = read_warc(spark, str(output_dir)).filter("record_type = 'response'")
    expected = [
        (page_id, (html or "").encode(), None)
        for (page_id, _, html), report_row in zip(
            EDGE_CASE_PAGES, compute_expected_report(EDGE_CASE_PAGES)
        )
        if "response" in report_row
    ]
    assert_rows(
        responses_df.selectExpr("bigint(page_id)", "payload", "problem"), expected
    )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], PAGE_SCHEMA), str(output_dir))


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # Synthetic records: all but the first are intentionally corrupt.
    block = CHUNKED_RESPONSE_HEADERS + b"5\r\nhello\r\n0\r\n\r\n"
    head = block[:20]
    middle = block[20:-9]
    tail = block[-9:]
    size = len(block)
    record_ids = ("whole", "gap", "open", "short", "clash", "chunks")
    first_segments = [make_warc_segment(record_id, 1, head) for record_id in record_ids]
    continuations = [
        make_warc_segment(record_id, 3, tail, size)
        for record_id in ("whole", "whole", "gap", "orphan", "clash")
    ]
    continuations += [
        make_warc_segment(record_id, 2, middle)
        for record_id in ("whole", "open", "clash")
    ]
    continuations += [
        make_warc_segment("clash", 2, middle[::-1]),
        make_warc_segment("short", 2, middle, size),
    ]
    continuations += [make_warc_segment("chunks", 2, middle, size - len(tail))]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(continuations)))
    (tmp_path / "b.warc").write_bytes(
        b"".join(first_segments) + make_warc_segment("cut", 1, head)[:-10]
    )

    incomplete_error = "segments are missing or in conflict"
    truncated_error = "a record has no length or is cut off"
    assert_rows(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("whole", b"hello", None),
            *(
                (record_id, None, incomplete_error)
                for record_id in ("gap", "open", "orphan", "clash")
            ),
            ("short", None, "the segments do not add up to their total length"),
            ("chunks", None, "the chunked framing is broken"),
            (None, None, f"the rest of the archive is unreadable: {truncated_error}"),
        ],
    )


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    payloads = [
        random.Random(n).randbytes(40 + 30_000 * (n % 4)).hex().encode()
        for n in range(12)
    ]
    members = [
        gzip.compress(record({"Page-ID": n}, payload))
        for n, payload in enumerate(payloads)
    ]
    # Synthetic corruption: members are overwritten, replaced with non-WARC data or truncated.
    members[0] = bytes(len(members[0]))
    members[4] = members[4][:30] + bytes(9) + members[4][39:]
    members[5] = gzip.compress(b"no record\r\n")
    members[8], members[11] = members[8][:-30], members[11][:-900]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))

    records_df = read_warc(spark, str(tmp_path)).selectExpr(
        "int(page_id)", "payload", "isnull(problem)"
    )
    valid_rows = [(n, payloads[n], True) for n in (1, 2, 3, 6, 7, 9, 10)]
    assert_rows(records_df, valid_rows + 4 * [(None, None, False)])


def test_sample_pages_round_trip(spark, sample_tables):
    pages = read_table_rows(sample_tables.folder, "pages", "page_id", "url", "html")
    assert_rows(
        warc_round_trip(spark, sample_tables.folder), compute_expected_report(pages)
    )

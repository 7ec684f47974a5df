"""Write web pages to WARC archives and read them back as complete payloads.

A long response is split into a first segment and continuation records, which may appear in any
order and in any file. Only segmented records are shuffled for reassembly; all others are decoded
by the task that reads them. Archives are streamed, so they can be of any size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm.batches import map_rows
from recordloom.llm.corpus import read_corpus_table, text_or_empty, join_findings
from recordloom.llm.files import create, resolve_new_output_path, open_file
from recordloom.llm.warc_format import (
    GzipMemberReader,
    encode_chunked,
    extract_http_payload,
    record,
    records,
)
from recordloom.operators.skew import salted_join
from recordloom.sinks import filesystem
from recordloom.workspace import (
    new_scratch_path,
    release_staged,
    stage,
    stage_and_count,
)

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# Standard WARC profile for a revisit whose payload digest matches an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Maps output columns to WARC headers. Page-ID is specific to this library.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to_record": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "page_id": "page-id",
}
_FIELDS = ["archive", *_HEADERS]
_RECORD_SCHEMA = ", ".join([*(f"{name} string" for name in _FIELDS), "payload binary"])
_RECORD_SCHEMA += ", payload_digest string, problem string"
_SEGMENT_SCHEMA = "origin string, number string, total string, block binary"
_NO_SEGMENT = (None,) * 4


@dataclass(frozen=True)
class FramingConfig:
    """Maximum HTTP chunk size and maximum record block size before segmentation."""

    chunk_bytes: int = 8 << 10
    segment_bytes: int = 16 << 10


def write_warc(
    pages: DataFrame, folder: str, framing: FramingConfig = FramingConfig()
) -> int:
    """Write a record per row (``page_id``, ``url``, ``html``) to a new folder; return the count.

    The payload is the UTF-8 HTML, or empty if null. Among rows with the same payload, those with
    the smallest ``page_id`` (nulls last) become responses and the rest become revisits. A null id
    or URL omits the header, and invalid URL characters are percent-encoded. Long pages are split
    into segments, and empty input produces a folder with no archives. Other columns are ignored.
    Each task writes one multi-member gzip archive, and ``_SUCCESS`` marks a completed write.
    """
    spark = pages.sparkSession
    output_path = resolve_new_output_path(pages.sparkSession, folder)
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = text_or_empty("html").cast("binary")
    row_key = F.struct(F.sha2(payload, 256).alias("content"), "page_id").alias("row")
    pages = pages.select(row_key, "url", payload.alias("payload"))

    def write_archive(rows: Iterator[tuple]) -> Iterator[tuple]:
        with create(
            f"{output_path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        ) as stream:
            for n_pages, page in enumerate(rows, 1):
                for segment in _build_page_records(*page, date, framing):
                    stream.write(gzip.compress(segment, compresslevel=1, mtime=0))
        yield (n_pages,)

    keys, n_pages = stage_and_count(pages.select("row", "row.content"))
    original_ids = keys.groupBy("content").agg(F.min("row.page_id").alias("first"))
    duplicates = salted_join(keys, original_ids, ["content"], n_pages).filter(
        "NOT row.page_id <=> first"
    )
    revisits = duplicates.select("row", "first").distinct()
    pages = join_findings(pages, revisits).select("row.*", "url", "payload", "first")
    page_counts, metrics = stage(
        map_rows(pages, write_archive, "n long"), n_pages=F.sum("n")
    )
    release_staged(keys, page_counts)
    filesystem.touch(spark, f"{folder}/_SUCCESS")
    return metrics["n_pages"] or 0


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per reassembled record.

    Returns the ``archive``, the main headers, the ``payload`` without HTTP framing, and its
    ``payload_digest`` (base32 SHA-1); the last two are null for revisits. Corrupt data neither
    fails the read nor is silently dropped: missing, conflicting or orphaned segments, length or
    digest mismatches, malformed chunks and unreadable file regions each produce a row with the
    error in ``problem``. After an unreadable region, a compressed archive resumes at the next gzip
    member. Repeated segments are deduplicated.
    """

    def read_archives(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in paths:
            yield from _read_archive(path)

    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    paths = files.select("_metadata.file_path")
    parsed, _ = stage(
        map_rows(paths, read_archives, f"{_RECORD_SCHEMA}, {_SEGMENT_SCHEMA}")
    )
    unsegmented = parsed.filter("block IS NULL").drop(
        "origin", "number", "total", "block"
    )
    return unsegmented.unionByName(
        _reassemble_segments(parsed.filter("block IS NOT NULL"))
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC and return per-page payload metadata read back from the archives."""
    folder = folder or new_scratch_path(spark, "warc")
    n_pages = write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    payload_size = F.octet_length("payload").cast("long").alias("payload_bytes")
    header_columns = ["page_id", "record_id", "record_type", "refers_to_record"]
    warc_records = read_warc(spark, folder).select(
        *header_columns, payload_size, "payload_digest", "problem"
    )
    warc_records = warc_records.withColumn("page_id", F.col("page_id").cast("long"))
    warc_records, metrics = stage(warc_records, problem=F.max("problem"))
    if metrics["problem"] or metrics["n_rows"] != n_pages:
        raise ValueError(f"wrote {n_pages} pages to {folder}, but read back {metrics}")

    responses = warc_records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = warc_records.filter("record_type = 'revisit'").select(header_columns)
    revisits = salted_join(
        revisits, originals.distinct(), ["refers_to_record"], n_pages, "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _build_page_records(
    content_hash: str,
    page_id,
    url: str | None,
    payload: bytes,
    original_page_id,
    date: str,
    framing: FramingConfig,
) -> Iterator[bytes]:
    """Yield a revisit of ``original_page_id`` if set, otherwise a possibly segmented response."""
    record_id = _record_id(content_hash, page_id)
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe=punctuation),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if original_page_id is not None:
        revisit_headers = {
            "WARC-Refers-To": _record_id(content_hash, original_page_id),
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        }
        yield record({**headers, "WARC-Type": "revisit", **revisit_headers}, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + encode_chunked(payload, framing.chunk_bytes)
    size = framing.segment_bytes
    yield record(
        {**headers, "WARC-Segment-Number": 1 if len(block) > size else None},
        block[:size],
    )
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield record(continuation_headers, block[start : start + size])


def _read_archive(path: str) -> Iterator[tuple]:
    """Yield a row per record in the archive and an error row per corrupt region."""
    error_fields = path, *(None,) * (len(_HEADERS) + 2)
    with open_file(path) as file:
        buffered = io.BufferedReader(file, 1 << 20)
        if not path.endswith(".gz"):
            try:
                yield from _read_records(path, buffered)
            except ValueError as error:
                yield *error_fields, f"the rest of the archive is unreadable: {error}", *_NO_SEGMENT
            return
        reader, error_reported = GzipMemberReader(buffered), False
        while reader:
            try:
                for row in _read_records(path, io.BufferedReader(reader, 1 << 16)):
                    error_reported = False
                    yield row
                return
            except (ValueError, zlib.error) as error:
                if not error_reported:
                    yield *error_fields, f"a part of the archive is unreadable: {error}", *_NO_SEGMENT
                reader, error_reported = reader.after_damage(), True


def _read_records(path: str, stream: BinaryIO) -> Iterator[tuple]:
    """Yield decoded rows for unsegmented records and raw rows for segments."""
    for headers, block in records(stream):
        fields = path, *map(headers.get, _HEADERS.values())
        if segment_number := headers.get("warc-segment-number"):
            origin_id = headers.get(
                "warc-segment-origin-id", headers.get("warc-record-id")
            )
            total_length = headers.get("warc-segment-total-length")
            yield *fields, None, None, None, origin_id, segment_number, total_length, block
        else:
            yield *_decode_record(fields, block), *_NO_SEGMENT


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return a reassembled record per first segment, and an error row per origin without one."""

    def join_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *fields, segment_numbers, total_lengths, blocks in rows:
            if (
                segment_numbers != list(range(1, len(segment_numbers) + 1))
                or total_lengths[-1] is None
            ):
                yield *fields, None, None, "segments are missing or in conflict"
            elif total_lengths[-1] != sum(map(len, blocks)):
                yield *fields, None, None, "the segments do not add up to their total length"
            else:
                yield _decode_record(fields, b"".join(blocks))

    numeric_columns = {
        name: F.col(name).try_cast("long") for name in ("number", "total")
    }
    segments = segments.withColumns(
        {**numeric_columns, "origin": F.coalesce("origin", "archive")}
    )
    sorted_parts = F.sort_array(
        F.collect_set(F.struct("number", "total", "block"))
    ).alias("parts")
    grouped = segments.groupBy("origin").agg(
        sorted_parts, F.min("archive").alias("found_in")
    )
    first_segments = segments.filter("number = 1").select("origin", *_FIELDS)
    with_headers = first_segments.join(grouped, "origin", "right").withColumns(
        {"record_id": F.col("origin"), "archive": F.coalesce("archive", "found_in")}
    )
    parts = with_headers.select(*_FIELDS, "parts.number", "parts.total", "parts.block")
    return map_rows(parts, join_segments, _RECORD_SCHEMA)


def _decode_record(fields: Sequence[str | None], block: bytes) -> tuple:
    """Return the record's fields followed by its payload, payload digest and any error message."""
    fields_by_name = dict(zip(_FIELDS, fields))
    if fields_by_name["record_type"] == "revisit":
        return *fields, None, None, None
    try:
        is_http = (
            (fields_by_name["content_type"] or "")
            .lower()
            .startswith("application/http")
        )
        payload = extract_http_payload(block) if is_http else block
    except ValueError as error:
        return *fields, None, None, str(error)
    digest = _digest(payload)
    algorithm, _, declared_digest = (fields_by_name["declared_digest"] or "").partition(
        ":"
    )
    is_comparable = algorithm.lower() == "sha1" and len(declared_digest) == len(digest)
    is_mismatch = is_comparable and declared_digest.upper() != digest
    return (
        *fields,
        payload,
        digest,
        "the payload does not have its digest" if is_mismatch else None,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"

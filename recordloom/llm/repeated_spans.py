"""Remove long byte strings that occur more than once in a corpus, using suffix arrays.

A corpus-wide suffix array would not fit in one task, so the search is partitioned by anchor. The
anchor (minimizer) of a ``min_length``-byte window is the smallest hash of its fixed-length
substrings, so identical windows have the same anchor. Consecutive windows with the same anchor form
a segment, and segments that share an anchor are searched in one suffix array. An anchor with too
many segments is split into parts. Each part finds its own repeats and forwards one copy of its text
to the next pass, where longer anchors partition it more finely. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm.batches import (
    make_batcher,
    map_groups,
    map_rows,
    concat_ranges,
    slice_by_weight,
)
from recordloom.llm.corpus import (
    add_row_key,
    read_corpus_table,
    get_column_type,
    join_findings,
    join_texts,
)
from recordloom.llm.hashing import rolling_hashes
from recordloom.llm.suffix_array import compute_lcp_array, sort_suffixes
from recordloom.operators.skew import salted_join
from recordloom.workspace import release_staged, stage, stage_and_count

_BYTES_PER_SUFFIX_ARRAY = 1 << 16
_WINDOWS_PER_STEP = 1 << 16
# Separates the segments in a suffix array and keeps runs of identical bytes short.
_SEPARATOR = b"\xff"
_SEGMENT_COLUMNS = ["anchor", "part", "n_parts", "start", "stop"]


def remove_repeated_spans(
    documents: DataFrame, min_length: int = 400, segments_per_part: int = 512
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``,
    ``stop``) and the ``kept`` bytes, which may contain partial characters. Texts are UTF-8, null is
    treated as empty, and matches never cross document boundaries. All occurrences are removed,
    including those that overlap or fall in the same text, and duplicate rows match each other. Null
    or duplicate ids and other columns have no effect, texts are never truncated, and empty input
    gives empty output.
    """
    if min_length < 1 or segments_per_part < 4:
        raise ValueError(
            "min_length must be at least 1, and segments_per_part at least 4"
        )
    rows = add_row_key(documents).select("row", "doc_id", F.col("text").cast("binary"))

    def remove_spans(records: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, starts, stops in records:
            removed = _merge_spans(zip(starts or (), stops or ()))
            bounds = [0, *(bound for span in removed for bound in span), len(text)]
            kept = b"".join(
                text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            )
            yield doc_id, len(text), removed, kept

    with_spans = _add_repeated_spans(rows, min_length, segments_per_part).drop("row")
    columns = (
        "n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    )
    return map_rows(
        with_spans, remove_spans, f"doc_id {get_column_type(rows, 'doc_id')}, {columns}"
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes; report per-document counts and a hash of the remaining text."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _add_repeated_spans(rows: DataFrame, min_length: int, part_size: int) -> DataFrame:
    """Add the ``starts`` and ``stops`` offsets of repeated spans to each row that has any."""
    anchors, n_segments = stage_and_count(_compute_anchors(rows, min_length))
    locations = F.collect_set(F.struct(*_SEGMENT_COLUMNS)).alias("places")
    candidates, n_candidates = stage_and_count(
        _filter_shared_anchors(anchors, n_segments, part_size)
        .groupBy("row")
        .agg(locations)
    )
    release_staged(anchors)
    segments = _join_segment_data(candidates, n_candidates, rows)
    pass_outputs = []
    for level in count(1):
        output, metrics = stage(
            _search_segments(segments, min_length, level), n_handed_on=F.count("anchor")
        )
        pass_outputs.append(output)
        if not metrics["n_handed_on"]:
            break
        forwarded = output.filter("anchor IS NOT NULL")
        segments = _filter_shared_anchors(forwarded, metrics["n_handed_on"], part_size)

    repeats = reduce(DataFrame.unionByName, pass_outputs).filter("anchor IS NULL")
    spans_by_row = repeats.groupBy("row").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    spans = spans_by_row.selectExpr(
        "row", "spans.start AS starts", "spans.stop AS stops"
    )
    result = join_findings(rows, spans)
    release_staged(candidates, *pass_outputs)
    return result


def _compute_anchors(rows: DataFrame, min_length: int) -> DataFrame:
    """Return the ``anchor``, ``start`` and ``stop`` of every segment, without its text."""

    def find_anchors(records: Iterator[tuple]) -> Iterator[tuple]:
        for row_key, text in records:
            for segments in _iter_segments(text, min_length, level=0):
                yield row_key, *segments

    columns = "anchor array<long>, start array<long>, stop array<long>"
    schema = f"row {get_column_type(rows, 'row')}, {columns}"
    anchors = map_rows(rows.select("row", "text"), find_anchors, schema)
    return anchors.select("row", F.inline(F.arrays_zip("anchor", "start", "stop")))


def _filter_shared_anchors(
    segments: DataFrame, n_segments: int, part_size: int
) -> DataFrame:
    """Keep segments whose anchor occurs more than once, and hash each into one of ``n_parts``."""
    anchor_counts = segments.groupBy("anchor").count().filter("count > 1")
    part_counts = anchor_counts.select(
        "anchor", F.ceil(F.col("count") / part_size).alias("n_parts")
    )
    joined = salted_join(segments, part_counts, ["anchor"], n_segments)
    return joined.withColumn("part", F.pmod(F.xxhash64("row", "start"), "n_parts"))


def _join_segment_data(
    candidates: DataFrame, n_candidates: int, rows: DataFrame
) -> DataFrame:
    """Return the segments listed in each candidate's ``places``, with their bytes as ``data``."""

    def extract_segments(records: Iterator[tuple]) -> Iterator[tuple]:
        for row_key, text, n_copies, *segment_fields in records:
            # Two copies of a duplicate row are enough to detect the repeat.
            for anchor, part, n_parts, start, stop in min(n_copies, 2) * list(
                zip(*segment_fields)
            ):
                yield anchor, part, n_parts, row_key, start, text[start:stop]

    texts = join_texts(candidates, n_candidates, rows)
    texts = texts.select(
        "row", "text", "n_copies", *(f"places.{field}" for field in _SEGMENT_COLUMNS)
    )
    schema = f"anchor long, part long, n_parts long, row {get_column_type(rows, 'row')}, start long"
    return map_rows(texts, extract_segments, f"{schema}, data binary")


def _search_segments(
    segments: DataFrame, min_length: int, next_level: int
) -> DataFrame:
    """Return the repeats within each part (null ``anchor``) and the segments for the next pass."""
    schema = f"row {get_column_type(segments, 'row')}, start long, stop long, anchor long, data binary"
    to_batches = make_batcher(schema)

    def search_parts(parts: pa.RecordBatch) -> Iterator[tuple]:
        encoded = pc.dictionary_encode(parts["data"])
        texts = encoded.dictionary.to_pylist()
        text_ids = encoded.indices.to_numpy()
        begins, ends = _find_repeated_windows(
            texts, np.bincount(text_ids) > 1, min_length
        )
        row_keys = parts["row"].to_pylist()
        starts = parts["start"].to_pylist()
        spans = np.column_stack([begins, ends])[text_ids].tolist()
        for row_key, start, (begin, end) in zip(row_keys, starts, spans):
            if begin < end:
                yield row_key, start + begin, start + end, None, None

        split_indices = np.flatnonzero(parts["n_parts"].to_numpy() > 1)
        forwarded = {}
        for text_id, i in dict(zip(text_ids[split_indices], split_indices)).items():
            for subsegments in _iter_segments(texts[text_id], min_length, next_level):
                for anchor, begin, end in zip(*subsegments):
                    location = row_keys[i], starts[i] + begin, starts[i] + end, anchor
                    forwarded[texts[text_id][begin:end]] = location
        yield from ((*location, data) for data, location in forwarded.items())

    def search_suffix_arrays(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        n_bytes = np.add.reduceat(
            pc.binary_length(batch["data"]).to_numpy(), bounds[:-1]
        )
        chunks = slice_by_weight(n_bytes, _BYTES_PER_SUFFIX_ARRAY)
        sub_batches = (
            batch[bounds[chunk.start] : bounds[chunk.stop]] for chunk in chunks
        )
        return to_batches(chain.from_iterable(map(search_parts, sub_batches)))

    segments = segments.select("anchor", "part", "n_parts", "row", "start", "data")
    return map_groups(segments, ["anchor", "part"], search_suffix_arrays, schema)


def _iter_segments(
    text: bytes, min_length: int, level: int
) -> Iterator[list[list[int]]]:
    """Yield lists of segment anchors, starts and stops, one chunk of the text at a time.

    Anchors cover a quarter of a window at level 0 and grow to the full window within a few levels.
    A segment whose anchor recurs may contain its own repeat, so it is emitted twice to ensure that
    it passes the shared-anchor filter.
    """
    slack = min_length // 8**level if level else min_length * 3 // 4
    for offset in range(0, len(text) - min_length + 1, _WINDOWS_PER_STEP):
        chunk = text[offset : offset + _WINDOWS_PER_STEP + min_length - 1]
        hashes = _substring_hashes(chunk, min_length - slack)
        anchors = _sliding_minimum(hashes, slack + 1)
        run_bounds = [
            0,
            *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
            len(anchors),
        ]
        # Cap the segment length, since periodic text keeps the same anchor indefinitely.
        starts = [
            start for run in pairwise(run_bounds) for start in range(*run, slack + 1)
        ]
        bounds = offset + np.array([*starts, len(anchors)])
        anchors = anchors[starts]
        segments = np.array(
            [anchors.view(np.int64), bounds[:-1], bounds[1:] + min_length - 1]
        )

        low_hashes = np.sort(hashes[hashes <= anchors.max()])
        if len(recurring := low_hashes[1:][low_hashes[1:] == low_hashes[:-1]]):
            segments = np.hstack([segments, segments[:, np.isin(anchors, recurring)]])
        yield segments.tolist()


def _substring_hashes(text: bytes, length: int) -> np.ndarray:
    if length < 8:
        return rolling_hashes(np.frombuffer(text, np.uint8).astype(np.uint64), length)
    uint64_windows = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    return rolling_hashes(uint64_windows.copy(), length, covered=8)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_repeated_windows(
    texts: list[bytes], has_duplicates: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the begin and end offsets of each segment's repeated windows.

    All windows in a segment overlap, so the repeated ones form a single span.
    """
    data = np.frombuffer(_SEPARATOR.join([*texts, b""]), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.cumsum(lengths + 1) - (lengths + 1)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets, lengths - min_length + 1)] = True

    suffixes = sort_suffixes(data, min_length)
    windows = suffixes[is_window_start[suffixes]]
    matches_next = compute_lcp_array(data, windows, min_length) == min_length
    repeated = windows[np.append(matches_next, False) | np.append(False, matches_next)]

    text_ids = np.repeat(np.arange(len(texts)), lengths + 1)[repeated]
    begins = np.where(has_duplicates, 0, lengths)
    ends = np.where(has_duplicates, lengths, 0)
    np.minimum.at(begins, text_ids, repeated - offsets[text_ids])
    np.maximum.at(ends, text_ids, repeated - offsets[text_ids] + min_length)
    return begins, ends


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged

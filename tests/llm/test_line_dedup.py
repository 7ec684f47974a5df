"""Test cuckoo filters, and compare batch and incremental line deduplication with brute force."""

from __future__ import annotations

import shutil
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from recordloom.llm import line_dedup
from recordloom.llm.cuckoo import CuckooFilter, might_contain, concat_filters
from recordloom.llm.line_dedup import LineIndex, LineDedupConfig, deduplicate_lines
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    add_extra_columns,
)
from tests.support import assert_rows, rows_of

SMALL_LINE_RULES = LineDedupConfig(min_length=10, min_documents=3, n_shards=3)


def compute_expected_rows(documents, indexed_documents, config):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_documents:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_id_by_line = {
        line: max(doc_ids - {None})
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= config.min_length and len(doc_ids) >= config.min_documents
    }
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def probe_cuckoo_filter(cuckoo_filter, keys):
    return might_contain(
        *concat_filters({1: cuckoo_filter.to_bytes()}, 3), np.ones(len(keys), int), keys
    )


def test_filter_retains_keys_after_deletes_with_few_false_positives():
    keys, absent_keys = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 50_000))
    cuckoo_filter = CuckooFilter.holding(keys.tolist())
    assert (
        probe_cuckoo_filter(cuckoo_filter, keys).all()
        and probe_cuckoo_filter(cuckoo_filter, absent_keys).mean() < 5e-4
    )
    for key in keys[::2].tolist():
        cuckoo_filter.delete(key)
    assert (
        probe_cuckoo_filter(cuckoo_filter, keys[1::2]).all()
        and probe_cuckoo_filter(cuckoo_filter, keys[::2]).mean() < 5e-4
    )


def test_filter_reaches_high_load_factor_before_insert_fails():
    cuckoo_filter = CuckooFilter(bytes(2 * 4_096))
    keys = np.random.default_rng(2).integers(2**63, size=5_000)
    assert (
        3_700
        < [cuckoo_filter.insert(key) for key in keys.tolist()].index(False)
        <= 4_096
    )


def test_compares_lines_by_normalized_key(spark):
    footer = generate_text(9, "footer")
    min_length_line = "é" * 40
    short_line = "é" * 39
    variants = [
        footer,
        f" \t{footer}\r",
        footer.encode().upper().decode(),
        f"{footer}\n{footer}",
    ]
    texts = (f"{variant}\n\n{min_length_line}\n{short_line}\n" for variant in variants)
    documents = [*enumerate(texts, 20), (None, footer)]
    documents += [
        (30, f"{min_length_line}\n{short_line}"),
        (30, min_length_line),
        (31, "É" * 40),
    ]
    documents += [
        (40 + n % 4, generate_text(9, "in four documents")) for n in range(9)
    ] + make_edge_case_documents()
    result_df = deduplicate_lines(create_corpus_df(spark, documents))
    expected = list(compute_expected_rows(documents, documents, LineDedupConfig()))
    assert [n_dropped for *_, n_dropped in expected[:9]] == [2, 2, 2, 1, 1, 0, 0, 0, 0]
    assert_rows(
        result_df,
        [
            (*row, input_row)
            for row, input_row in zip(expected, add_extra_columns(documents))
        ],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert deduplicate_lines(create_corpus_df(spark, [])).isEmpty()


def test_incremental_updates_match_full_rebuild(spark, tmp_path, tiny_tasks):
    def make_text(n):
        return "\n".join(
            generate_text(4, seed)
            for seed in ("all", n % 7, f"a{n % 19}", f"b{n % 28}")
        )

    def open_index():
        return LineIndex(spark, str(tmp_path), SMALL_LINE_RULES)

    documents = [(n, make_text(n)) for n in range(60)] + [(None, make_text(5))]
    first_batch = documents[:12]
    second_batch = documents[8:]
    added_df = open_index().add(create_corpus_df(spark, first_batch)).drop("document")
    assert_rows(
        added_df, compute_expected_rows(first_batch, first_batch, SMALL_LINE_RULES)
    )
    added_df = open_index().add(create_corpus_df(spark, second_batch)).drop("document")
    assert_rows(
        added_df, compute_expected_rows(second_batch, documents, SMALL_LINE_RULES)
    )

    open_index().remove(
        create_corpus_df(spark, [*documents[45:], (999, "never added")])
    )
    deduplicated_df = (
        open_index().deduplicate(create_corpus_df(spark, documents)).drop("document")
    )
    assert_rows(
        deduplicated_df,
        compute_expected_rows(documents, documents[:45], SMALL_LINE_RULES),
    )

    open_index().remove(create_corpus_df(spark, documents))
    assert (
        open_index()
        .deduplicate(create_corpus_df(spark, documents))
        .filter("n_dropped > 0")
        .isEmpty()
    )
    latest_filters_df = spark.read.parquet(f"{tmp_path}/*/filters").filter(
        "generation = 3"
    )
    assert {
        byte
        for (filter_bytes,) in rows_of(latest_filters_df.select("table"))
        for byte in filter_bytes
    } == {0}
    assert_rows(
        open_index().add(create_corpus_df(spark, second_batch)).drop("document"),
        compute_expected_rows(second_batch, second_batch, SMALL_LINE_RULES),
    )
    with pytest.raises(ValueError, match="other rules"):
        LineIndex(spark, str(tmp_path))


def test_compacted_index_supports_updates_without_obsolete_directories(spark, tmp_path):
    def open_index():
        return LineIndex(spark, f"{tmp_path}/index", SMALL_LINE_RULES)

    documents = [
        (
            n,
            f"{generate_text(4, 'all')}\n{generate_text(4, n % 3)}\n{generate_text(5, n + 3)}",
        )
        for n in range(10)
    ]
    documents.insert(0, (None, documents[0][1]))
    stale_index = open_index()
    open_index().add(create_corpus_df(spark, documents))
    open_index().remove(create_corpus_df(spark, documents[-2:]))
    open_index().compact()
    unused_dirs = [Path(folder).name for folder in stale_index.unused_folders()]
    assert len(unused_dirs) == 2

    shutil.copytree(
        tmp_path / "index",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(*unused_dirs),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/copy/*/references")
        .filter("doc_id >= 8")
        .isEmpty()
    )
    copied_index = LineIndex(spark, f"{tmp_path}/copy", SMALL_LINE_RULES)
    copied_index.add(create_corpus_df(spark, documents[-2:-1]))
    deduplicated_df = copied_index.deduplicate(create_corpus_df(spark, documents)).drop(
        "document"
    )
    assert_rows(
        deduplicated_df,
        compute_expected_rows(documents, documents[:-1], SMALL_LINE_RULES),
    )


def test_interrupted_add_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_args):
        raise InterruptedError

    documents_df = create_corpus_df(
        spark, [(n, generate_text(4, "line")) for n in range(4)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(line_dedup.filesystem, "write_json", raise_interrupted)
        LineIndex(spark, str(tmp_path), SMALL_LINE_RULES).add(documents_df)
    deduplicated_df = LineIndex(spark, str(tmp_path), SMALL_LINE_RULES).deduplicate(
        documents_df
    )
    assert deduplicated_df.filter("n_dropped > 0").isEmpty()


def test_sample_matches_reference_sql(spark, sample_tables):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_tables.folder}/documents.parquet'"
    )
    expected = rows_of(pa.table(connection.sql(line_dedup.DEDUPLICATED_LINES_SQL)))
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_rows(line_dedup.frequent_line_removal(spark, sample_tables.folder), expected)

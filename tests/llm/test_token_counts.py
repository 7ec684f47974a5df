"""Test that token counts match the reference tokenizer and each distinct text is encoded once."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from recordloom.llm.token_counts import TokenCountCache, document_token_counts
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, get_file_mtimes


def compute_expected_counts(documents, encode, is_cached):
    return [
        (doc_id, len((text or "").encode()), len(encode(text)), is_cached)
        for doc_id, text in documents
    ]


def test_adds_only_distinct_cache_misses(
    spark, tmp_path, piece_bpe, piece_ids, tiny_tasks
):
    first_batch = make_edge_case_documents() + [
        (n, "a text with many copies") for n in range(300)
    ]
    second_batch = [(n, generate_text(20, n % 900)) for n in range(1_000)]
    cache = TokenCountCache(spark, str(tmp_path), piece_bpe)
    assert_rows(
        cache.count(create_corpus_df(spark, first_batch)),
        compute_expected_counts(first_batch, piece_ids, False),
    )

    reopened_cache = TokenCountCache(spark, str(tmp_path), piece_bpe)
    expected = compute_expected_counts(
        first_batch, piece_ids, True
    ) + compute_expected_counts(second_batch, piece_ids, False)
    assert_rows(
        reopened_cache.count(create_corpus_df(spark, first_batch + second_batch)),
        expected,
    )
    assert reopened_cache.entries().count() == len(
        {text or "" for _, text in first_batch + second_batch}
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows(
        reopened_cache.count(create_corpus_df(spark, second_batch)),
        compute_expected_counts(second_batch, piece_ids, True),
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_cache_entries_are_not_shared_across_tokenizers(
    spark, tmp_path, piece_bpe, byte_bpe, byte_ids
):
    documents = [(1, generate_text(30, 1))]
    TokenCountCache(spark, str(tmp_path), piece_bpe).count(
        create_corpus_df(spark, documents)
    )
    counts_df = TokenCountCache(spark, str(tmp_path), byte_bpe).count(
        create_corpus_df(spark, documents)
    )
    assert_rows(counts_df, compute_expected_counts(documents, byte_ids, False))


def test_texts_equal_after_normalization_share_cache_entry(
    spark, tmp_path, piece_bpe, piece_ids
):
    cache = TokenCountCache(spark, str(tmp_path), piece_bpe)
    counts_df = cache.count(
        create_corpus_df(spark, [(1, "ka lo"), (2, "  ka lo ")]), normalise=F.trim
    )
    n_tokens = len(piece_ids("ka lo"))
    assert_rows(counts_df, [(1, 5, n_tokens, False), (2, 8, n_tokens, False)])
    assert cache.entries().count() == 1


def test_compaction_merges_all_entries_into_one_directory(
    spark, tmp_path, piece_bpe, piece_ids
):
    documents = [(n, generate_text(10, n)) for n in range(6)]
    cache = TokenCountCache(spark, str(tmp_path), piece_bpe)
    for start in (0, 2, 4):
        cache.count(create_corpus_df(spark, documents[start : start + 3]))
        cache.compact()
    (active_dir,) = {Path(file).parent.name for file in cache.entries().inputFiles()}
    unused_dirs = [Path(folder).name for folder in cache.unused_folders()]
    assert (
        len(unused_dirs) == 4
        and active_dir not in unused_dirs
        and cache.entries().count() == 6
    )
    assert_rows(
        cache.count(create_corpus_df(spark, documents)),
        compute_expected_counts(documents, piece_ids, True),
    )


def test_empty_corpus_returns_no_counts(spark, tmp_path, piece_bpe):
    assert (
        TokenCountCache(spark, str(tmp_path), piece_bpe)
        .count(create_corpus_df(spark, []))
        .isEmpty()
    )


def test_sample_counts_match_reference_tokenizer(spark, sample_tables, piece_ids):
    documents = read_table_rows(sample_tables.folder, "documents", "doc_id", "text")
    expected = [
        (*row[:3], row[2] > 4_096, False)
        for row in compute_expected_counts(documents, piece_ids, False)
    ]
    assert_rows(document_token_counts(spark, sample_tables.folder), expected)

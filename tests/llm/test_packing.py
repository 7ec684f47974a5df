"""Test that sequence packing preserves all tokens, leaves no gaps and is near-optimal."""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest

from recordloom.llm import packing
from recordloom.llm.cutting_stock import solve_cutting_stock
from recordloom.llm.tokenizer import pack_ids
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    read_table_rows,
    table,
)
from tests.support import assert_rows, rows_of


def pieces_of(documents, encode, capacity):
    for doc_id, text in documents:
        token_ids = [*encode(text), 0]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start, len(chunk), pack_ids(chunk), len(token_ids)


def get_sequence_lengths(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    placements = rows_of(packed_df.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


def compute_min_sequence_count(lengths, counts, capacity):
    @cache
    def solve(remaining):
        patterns = (
            np.array(pattern) for pattern in product(*(range(n + 1) for n in remaining))
        )
        feasible_patterns = [
            pattern for pattern in patterns if 0 < pattern @ lengths <= capacity
        ]
        return min(
            (1 + solve(tuple(remaining - pattern)) for pattern in feasible_patterns),
            default=0,
        )

    return solve(tuple(counts))


@pytest.mark.parametrize("seed", range(12))
def test_plan_covers_all_chunks_within_one_sequence_of_optimum(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(30, 4, replace=False) + 1)
    counts = rng.integers(1, 5, 4)
    plan = solve_cutting_stock(lengths, counts, 30, 0)
    assert (
        sum(n_uses * pattern for pattern, n_uses in plan.patterns).tolist()
        == counts.tolist()
    )
    assert all(pattern @ lengths <= 30 for pattern, _ in plan.patterns)
    optimum = compute_min_sequence_count(lengths, counts, 30)
    assert plan.lower_bound - 1e-6 <= optimum <= plan.n_sequences <= optimum + 1


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    lengths = np.array([23, 26, 27, 51])
    counts = np.array([12, 6, 6, 6]) * 10**9
    assert solve_cutting_stock(lengths, counts, 101, 0).n_sequences <= 9 * 10**9 + 1


def test_large_dense_histogram_packs_close_to_lower_bound():
    lengths = np.arange(1, 1025)
    counts = (1e9 * np.exp(-np.square(np.log(lengths / 350)))).astype(np.int64) + 1
    plan = solve_cutting_stock(lengths, counts, 1024, 1e-4)
    assert (
        sum(n_uses * pattern for pattern, n_uses in plan.patterns).tolist()
        == counts.tolist()
    )
    assert plan.lower_bound <= plan.n_sequences < 1.002 * plan.lower_bound


def test_edge_case_documents_are_chunked_packed_and_assembled(
    spark, byte_bpe, byte_ids
):
    chunks_df = packing.chunk_documents(
        create_corpus_df(spark, make_edge_case_documents()), byte_bpe, capacity=64
    )
    packed_df = packing.pack_pieces(chunks_df, capacity=64)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        pieces_of(make_edge_case_documents(), byte_ids, 64),
    )

    sequences = dict(
        rows_of(packing.assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert [len(sequences[n]) // 4 for n in sorted(sequences)] == get_sequence_lengths(
        packed_df, 64
    )
    for sequence_id, offset, token_ids in rows_of(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id].startswith(token_ids, 4 * offset)


def test_duplicate_chunks_with_skewed_length_get_unique_positions(spark):
    rows = [(n % 700, 0, 3) for n in range(3_000)] + [(None, None, 1)] * 1_000
    packed_df = packing.pack_pieces(
        table(spark, rows, "doc_id long, start long, length int"), 10
    )
    assert get_sequence_lengths(packed_df, 10) == [10] * 1_000


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        packing.pack_pieces(table(spark, [(length,)], "length int"), 10)


def test_empty_corpus_returns_no_chunks(spark, tokenizer_folder):
    assert packing.build_packing_report(create_corpus_df(spark, [])).isEmpty()


def test_sample_is_packed_with_little_padding(spark, sample_tables, byte_ids):
    packed_df = packing.packed_pieces(spark, sample_tables.folder)
    chunks = pieces_of(
        read_table_rows(sample_tables.folder, "documents", "doc_id", "text"),
        byte_ids,
        1024,
    )
    expected = [
        (*chunk_fields, zlib.crc32(token_ids), doc_tokens)
        for *chunk_fields, token_ids, doc_tokens in chunks
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert np.mean(get_sequence_lengths(packed_df, 1024)) > 0.99 * 1024

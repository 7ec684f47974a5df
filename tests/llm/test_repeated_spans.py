"""Test suffix arrays and repeated span removal against brute-force implementations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordloom.llm.repeated_spans import remove_repeated_spans, repeated_span_removal
from recordloom.llm.suffix_array import compute_lcp_array, sort_suffixes
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows


def compute_expected_rows(documents, min_length):
    texts = [(text or "").encode() for _, text in documents]
    window_hashes = [
        [
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(documents, texts, window_hashes):
        repeat_mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + min_length] = b"x" * min_length
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], retained_bytes


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff")).map(bytes) | st.binary(),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = sort_suffixes(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert compute_lcp_array(data, suffixes, depth).tolist() == expected


def test_suffix_sorts_before_its_extension_with_zero_bytes():
    assert sort_suffixes(np.array([0, 1, 0, 1], np.uint8), 3).tolist() == [2, 0, 3, 1]


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_edge_case_and_empty_corpora(spark, documents):
    assert_rows(
        remove_repeated_spans(create_corpus_df(spark, documents)),
        compute_expected_rows(documents, 400),
    )


def test_repeated_span_must_reach_min_length_within_one_document(spark):
    passage = generate_text(200, 1).encode("ascii", "ignore").decode()
    min_length_span = passage[:400]
    short_span = passage[400:799]
    split_span = passage[800:1200]
    texts = [
        f"<{min_length_span}>",
        f"[{min_length_span}]",
        f"<{short_span}>",
        f"[{short_span}]",
    ]
    texts += [split_span, split_span[:200], split_span[200:]]
    result_df = remove_repeated_spans(create_corpus_df(spark, enumerate(texts))).select(
        "doc_id", "removed"
    )
    assert_rows(
        result_df, [(n, [(1, 401)] if n < 2 else []) for n in range(len(texts))]
    )


def test_detects_overlapping_repeats_in_short_periodic_text(spark):
    documents = [
        (n, (generate_text(n, n) * 200)[: 380 + 9 * n]) for n in range(1, 40)
    ] + [(0, "z" * 401)]
    assert_rows(
        remove_repeated_spans(create_corpus_df(spark, documents)),
        compute_expected_rows(documents, 400),
    )


@pytest.mark.parametrize("length", [1, 9, 16])
def test_binary_alphabet_with_hot_anchors_matches_brute_force(spark, length):
    rng = random.Random(length)
    documents = [
        (n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(40)
    ]
    result_df = remove_repeated_spans(
        create_corpus_df(spark, documents), length, segments_per_part=8
    )
    assert_rows(result_df, compute_expected_rows(documents, length))


def test_finds_rare_repeats_across_partitions_of_hot_anchor(spark, tiny_tasks):
    shared_text = generate_text(42, "shorter than a repeat")
    documents = [
        (n, f"{generate_text(25, n % 70)} {shared_text} {generate_text(25, -(n % 61))}")
        for n in range(100)
    ]
    documents += [(None, generate_text(100, "copied"))] * 50
    result_df = remove_repeated_spans(
        create_corpus_df(spark, documents), segments_per_part=8
    )
    assert_rows(result_df, compute_expected_rows(documents, 400))


def test_sample_matches_brute_force(spark, sample_tables):
    documents = read_table_rows(sample_tables.folder, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in compute_expected_rows(
            documents, 400
        )
    ]
    assert_rows(repeated_span_removal(spark, sample_tables.folder), expected)

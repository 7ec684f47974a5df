"""Tests that the encoders produce the same token IDs as the reference library."""

from __future__ import annotations

import json

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from recordloom.llm.tokenizer import Tokenizer, pack_ids
from tests.llm.corpora import make_edge_case_documents

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    " ",
    "\x1f",
    "'s",
    "'",
    "é",
    "12",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode(byte_bpe):
    return byte_bpe.encoder()


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join))
def test_token_ids_match_reference_for_arbitrary_text(encode, byte_ids, text):
    assert encode(text) == pack_ids(byte_ids(text))


def test_pretokenization_matches_reference_across_code_points(encode, byte_ids):
    for start in (*range(0, 0xD800, 64), *range(0xE000, 0x34000, 64)):
        text = " ".join(
            f"a{c}'s 1{c}\n\n{c}" for c in map(chr, range(start, start + 64))
        )
        assert encode(text) == pack_ids(byte_ids(text))


def test_token_ids_match_reference_for_edge_cases_and_long_runs(encode, byte_ids):
    long_runs = [" " * 50_000 + "x", "\n" * 50_000, "ab" * 25_000]
    for text in (*long_runs, *(text or "" for _, text in make_edge_case_documents())):
        assert encode(text) == pack_ids(byte_ids(text))


def test_respects_merge_order_that_differs_from_token_id_order(byte_bpe):
    config = json.loads(byte_bpe.content)
    config["model"]["merges"].reverse()
    reordered_json = json.dumps(config)
    text = "the other interesting thing"
    expected = tokenizers.Tokenizer.from_str(reordered_json).encode(text).ids
    assert Tokenizer("tokenizers", reordered_json.encode()).encoder()(text) == pack_ids(
        expected
    )


def test_rejects_unsupported_tokenizer_file(tokenizer_folder):
    with pytest.raises(ValueError, match="neither"):
        Tokenizer.from_file("byte_bpe_50k.tiktoken", tokenizer_folder)

"""Fixtures for the public tokenizers and their libraries' reference encoders."""

from __future__ import annotations

import os

import pytest
import sentencepiece
import tokenizers

from recordloom.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def byte_bpe(tokenizer_folder) -> Tokenizer:
    return Tokenizer.from_file("byte_bpe_50k.json", tokenizer_folder)


@pytest.fixture(scope="session")
def piece_bpe(tokenizer_folder) -> Tokenizer:
    return Tokenizer.from_file("piece_bpe_32k.model", tokenizer_folder)


@pytest.fixture(scope="session")
def byte_ids(byte_bpe):
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(byte_bpe.content)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def piece_ids(piece_bpe):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=piece_bpe.content
    )
    return lambda text: reference_tokenizer.encode(text or "")

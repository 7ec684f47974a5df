"""Load public tokenizers from a file once and broadcast them to Spark tasks."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

# Token ids are serialized to binary values with this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# Pre-tokenization regex for byte-level BPE. The non-capturing group needs no backtracking.
_BYTE_LEVEL_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_INVISIBLE_BYTES = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))
# tiktoken is slow on longer runs that contain no spaces or only whitespace.
_LONG_RUN_THRESHOLD = 2_000

Encoder = Callable[[str], bytes]
_Ranks = tuple[dict[bytes, int], dict[str, int]]


@dataclass(frozen=True)
class Tokenizer:
    """A serialized ``tokenizers`` (.json) or ``sentencepiece`` (.model) tokenizer."""

    library: str
    content: bytes

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything that determines token ids: file, library and library version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()[:32]

    def for_tasks(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the tokenizer and return an encoder factory to call inside each task."""
        broadcast = spark.sparkContext.broadcast(
            (self.library, self.content, self._ranks)
        )
        return lambda: _build_encoder(*broadcast.value)

    def encoder(self) -> Encoder:
        """Return an encoder that applies no extra special tokens, padding or truncation."""
        return _build_encoder(self.library, self.content, self._ranks)

    @cached_property
    def _ranks(self) -> _Ranks | None:
        """The vocabulary and added tokens if tiktoken would produce the same ids, else None."""
        if self.library != "tokenizers" or not _is_rank_ordered_bpe(self.content):
            return None
        config = json.loads(self.content)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = {
            token.translate(_INVISIBLE_BYTES).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        return vocabulary, added_tokens


def pack_ids(ids: list[int]) -> bytes:
    """Serialize token ids to bytes."""
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _build_encoder(library: str, content: bytes, ranks: _Ranks | None) -> Encoder:
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: pack_ids(processor.encode(text))

    @cache
    def load_tokenizer() -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(text: str) -> bytes:
        return pack_ids(load_tokenizer().encode(text, add_special_tokens=False).ids)

    return _build_tiktoken_encoder(*ranks, otherwise=encode) if ranks else encode


def _build_tiktoken_encoder(
    vocabulary: dict[bytes, int], added_tokens: dict[str, int], otherwise: Encoder
) -> Encoder:
    """Build a tiktoken encoder that produces the same ids several times faster."""
    encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=vocabulary,
        special_tokens=added_tokens,
    )

    def encode(text: str) -> bytes:
        chunks = (
            text[stop - _LONG_RUN_THRESHOLD : stop]
            for stop in range(_LONG_RUN_THRESHOLD, len(text), _LONG_RUN_THRESHOLD)
        )
        if any(token in text for token in added_tokens) or any(
            " " not in chunk or chunk.isspace() for chunk in chunks
        ):
            return otherwise(text)
        return (
            encoding.encode_to_numpy(text, disallowed_special=())
            .astype(TOKEN_ID_DTYPE)
            .tobytes()
        )

    return encode


def _is_rank_ordered_bpe(content: bytes) -> bool:
    """Check for plain byte-level BPE that always merges the lowest-id token next.

    This holds if ids increase in merge order and each token's text encodes to that single token.
    Any adjacent pair that concatenates to a token is then exactly the pair in its merge rule.
    """
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if not (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix")))
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    ):
        return False
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    multi_char_tokens = {token for token in model["vocab"] if len(token) > 1}
    tokenize = tokenizers.Tokenizer.from_buffer(content).model.tokenize
    return (
        set(merged_tokens)
        == multi_char_tokens - {token["content"] for token in config["added_tokens"]}
        and all(a < b for a, b in pairwise(map(model["vocab"].get, merged_tokens)))
        and all(len(tokens) == 1 for tokens in map(tokenize, merged_tokens))
    )

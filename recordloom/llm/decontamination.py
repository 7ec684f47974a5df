"""Detect and drop documents that contain an exact or approximate match of a benchmark item.

The corpus is never shuffled. The item index is broadcast, and each task hashes the windows of its
own documents and verifies candidate matches locally. A benchmark whose estimated index size is too
large for one broadcast is split into shards, which are searched one at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm.batches import map_rows
from recordloom.llm.cgk import ItemIndex, MatchConfig, hash_normalized_words
from recordloom.llm.corpus import (
    add_row_key,
    read_corpus_table,
    get_column_type,
    sanitized_text,
    join_findings,
)
from recordloom.operators.skew import balanced_join
from recordloom.workspace import release_staged, stage

# Estimated index size: a fixed cost for each item's keys, plus a cost per byte of its text.
_INDEX_BYTES_PER_ITEM = 8_000
_INDEX_BYTES_PER_BYTE = 4
_WORDS_PER_SEARCH = 1 << 20


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = 128 << 20,
) -> DataFrame:
    """Return one row per document row and benchmark item (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``item_id``, ``item_words``, ``n_edits`` (the minimum word-level
    edit distance) and ``end_word`` (the document's word count up to the end of the first best
    match). Case and punctuation are ignored. Null and empty texts on either side never match. Ids
    may be null or duplicated; duplicate items are reported once, duplicate documents once per row.
    Texts and items are never truncated, other columns are ignored, and the result is empty if
    either input is empty.
    """
    items = benchmark.select(
        "item_id", F.md5(sanitized_text()).alias("item")
    ).distinct()
    leaks = _find_matches(add_row_key(documents), benchmark, config, index_bytes)
    return balanced_join(leaks, items, ["item"]).select(
        "row.doc_id", "item_id", "item_words", "n_edits", "end_word"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = 128 << 20,
) -> DataFrame:
    """Return the documents that have no :func:`find_leaks` match, preserving all columns."""
    rows = add_row_key(documents)
    leaks = _find_matches(rows, benchmark, config, index_bytes)
    with_leak_counts = join_findings(
        rows.select("row", "document"), leaks.groupBy("row").count()
    )
    return with_leak_counts.filter("count IS NULL").select("document.*")


def add_passages(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return each item plus, under the same id, its minimal line spans of at least ``min_words``.

    Use this to search texts that have had lines removed: a leaked item often contains frequent
    lines, so only fragments of it remain after line deduplication.
    """

    def extract_passages(items: Iterator[tuple]) -> Iterator[tuple]:
        for item_id, text in items:
            lines = text.split("\n")
            word_offsets = np.cumsum(
                [0, *(len(hash_normalized_words(line)) for line in lines)]
            )
            stops = np.searchsorted(word_offsets, word_offsets[:-1] + min_words)
            spans = {
                stop: start for start, stop in enumerate(stops) if stop <= len(lines)
            }
            passages = {
                text,
                *("\n".join(lines[start:stop]) for stop, start in spans.items()),
            }
            yield from ((item_id, passage) for passage in passages)

    schema = f"item_id {get_column_type(benchmark, 'item_id')}, text string"
    return map_rows(
        benchmark.select("item_id", sanitized_text()), extract_passages, schema
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all benchmark leaks in the documents table."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(*tables)


def _find_matches(
    rows: DataFrame, benchmark: DataFrame, config: MatchConfig, index_bytes: int
) -> DataFrame:
    """Match each ``row`` against the distinct benchmark texts, keyed by MD5 digest in ``item``."""
    estimated_bytes = (
        F.octet_length("text") * _INDEX_BYTES_PER_BYTE + _INDEX_BYTES_PER_ITEM
    )
    texts, metrics = stage(
        benchmark.select(sanitized_text()).distinct(), n_bytes=F.sum(estimated_bytes)
    )
    n_shards = (metrics["n_bytes"] or 0) // index_bytes + 1
    shard_matches = []
    for shard in range(n_shards):
        shard_texts = texts.filter(F.pmod(F.xxhash64("text"), F.lit(n_shards)) == shard)
        item_rows = shard_texts.select(F.md5("text"), "text").collect()
        items = {digest: hash_normalized_words(text) for digest, text in item_rows}
        item_metadata = [(digest, len(words)) for digest, words in items.items()]
        index = ItemIndex(list(items.values()), config)
        broadcast_index = rows.sparkSession.sparkContext.broadcast(
            (item_metadata, cloudpickle.dumps(index))
        )
        shard_matches.append(stage(_search_index(rows, broadcast_index))[0])
        broadcast_index.unpersist()
    release_staged(texts)
    return reduce(DataFrame.union, shard_matches)


def _search_index(rows: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    def search_windows(texts: Iterator[tuple]) -> Iterator[tuple]:
        item_metadata = broadcast_index.value[0]
        index = pickle.loads(broadcast_index.value[1])
        for keys, word_hashes in _batch_texts(texts):
            for text_idx, item_idx, n_edits, end_word in index.search(word_hashes):
                yield keys[text_idx], *item_metadata[item_idx], n_edits, end_word

    columns = "item string, item_words long, n_edits long, end_word long"
    schema = f"row {get_column_type(rows, 'row')}, {columns}"
    return map_rows(rows.select("row", sanitized_text()), search_windows, schema)


def _batch_texts(texts: Iterator[tuple]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Yield keys and word hashes of whole texts, batched to amortize NumPy call overhead."""
    keys, batch_hashes, n_words = [], [], 0
    for key, text in texts:
        if len(word_hashes := hash_normalized_words(text)):
            keys.append(key)
            batch_hashes.append(word_hashes)
            n_words += len(word_hashes)
        if n_words >= _WORDS_PER_SEARCH:
            yield keys, batch_hashes
            keys, batch_hashes, n_words = [], [], 0
    if keys:
        yield keys, batch_hashes

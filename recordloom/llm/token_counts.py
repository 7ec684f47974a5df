"""Token counting with a content-hash cache, so each text is encoded only once per tokenizer."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm.batches import map_rows
from recordloom.llm.corpus import read_corpus_table, text_or_empty
from recordloom.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from recordloom.operators.bloom import BloomFilter
from recordloom.operators.skew import salted_join
from recordloom.sinks import filesystem
from recordloom.sources.tables import create_small_dataframe
from recordloom.workspace import (
    new_scratch_path,
    release_staged,
    stage,
    stage_and_count,
)

_CACHE_KEY_COLUMNS = ["tokenizer_digest", "content_digest"]
_CACHE_SCHEMA = "tokenizer_digest string, content_digest binary, n_tokens long"
_ADDED, _MERGED = "counts-", "merged-"
# Stored in each compacted folder; lists the folders it supersedes.
_REPLACES_FILE = "_replaces.json"
_CACHED_OR_REPEATED = "n_tokens IS NOT NULL OR n_copies > 1"


class TokenCountCache:
    """An append-only cache of token counts, keyed by tokenizer version and content digest.

    Appends are atomic. Concurrent runs can share the folder; if two of them add the same text,
    their entries are identical.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer) -> None:
        self._spark = spark
        self._tokenizer = tokenizer
        self._version = tokenizer.version
        self._folder = f"{folder}/{self._version}"

    def entries(self) -> DataFrame:
        """Return the cached counts for this tokenizer version."""
        return self._read(self._folder_names()[0])

    def compact(self) -> None:
        """Compact the cache into one deduplicated folder. Concurrent appends are safe."""
        active_folders, _ = self._folder_names()
        if len(active_folders) > 1:
            self._append(self._read(active_folders).distinct(), replaces=active_folders)

    def unused_folders(self) -> list[str]:
        """List folders superseded by compaction, safe to delete while no job uses the cache."""
        return [f"{self._folder}/{name}" for name in self._folder_names()[1]]

    def count(
        self,
        documents: DataFrame,
        normalise: Callable[[Column], Column] = F.make_valid_utf8,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the cache-hit flag ``cached`` per row.

        Each text is hashed and tokenized in full after applying ``normalise``, which by default
        only repairs invalid UTF-8. Null text is treated as empty and has no tokens. Every row gets
        a result regardless of text length, including duplicates and rows with a null id. Other
        columns are ignored, and empty input produces empty output.
        """
        text = normalise(text_or_empty())
        texts = documents.select(
            F.lit(self._version).alias("tokenizer_digest"),
            F.unhex(F.sha2(text, 256)).alias("content_digest"),
            "doc_id",
            F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            text.alias("text"),
        )
        digests, n_rows = stage_and_count(texts.drop("text"))
        key_stats, metrics = stage(
            self._look_up(digests, n_rows),
            n_missed=F.count_if(F.isnull("n_tokens")),
            n_known=F.count_if(F.expr(_CACHED_OR_REPEATED)),
        )
        counts = key_stats.filter("n_tokens IS NOT NULL").selectExpr(
            *_CACHE_KEY_COLUMNS, "n_tokens", "true AS cached"
        )
        if metrics["n_missed"]:
            new_counts = self._add_misses(
                texts.select(*_CACHE_KEY_COLUMNS, "text"), key_stats, metrics["n_known"]
            )
            counts = counts.unionByName(new_counts.withColumn("cached", F.lit(False)))
        return salted_join(digests, counts, _CACHE_KEY_COLUMNS, n_rows).drop(
            *_CACHE_KEY_COLUMNS
        )

    def _look_up(self, digests: DataFrame, n_rows: int) -> DataFrame:
        """Return each distinct key with ``n_copies`` and ``n_tokens`` (null on a cache miss)."""
        cached = BloomFilter(digests, _CACHE_KEY_COLUMNS, n_rows).passing(
            self.entries()
        )
        cached = cached.groupBy(_CACHE_KEY_COLUMNS).agg(
            F.min("n_tokens").alias("n_tokens")
        )
        return (
            digests.groupBy(_CACHE_KEY_COLUMNS)
            .agg(F.count("*").alias("n_copies"))
            .join(cached, _CACHE_KEY_COLUMNS, "left")
        )

    def _add_misses(
        self, texts: DataFrame, key_stats: DataFrame, n_cached_or_repeated: int
    ) -> DataFrame:
        """Encode and cache each miss once. Nearly all texts without duplicates skip the shuffle."""
        cached_or_repeated = BloomFilter(
            key_stats.filter(_CACHED_OR_REPEATED),
            _CACHE_KEY_COLUMNS,
            n_cached_or_repeated,
        )
        candidate_keys, n_candidates = stage_and_count(
            cached_or_repeated.passing(key_stats.filter("n_tokens IS NULL"))
        )
        candidate_texts = BloomFilter(
            candidate_keys, _CACHE_KEY_COLUMNS, n_candidates
        ).passing(texts)
        deduplicated = candidate_texts.dropDuplicates(_CACHE_KEY_COLUMNS).join(
            candidate_keys, _CACHE_KEY_COLUMNS, "semi"
        )
        new_counts = self._append(
            self._encode(cached_or_repeated.failing(texts).unionByName(deduplicated))
        )
        release_staged(candidate_keys)
        return new_counts

    def _encode(self, texts: DataFrame) -> DataFrame:
        encoder_factory = self._tokenizer.for_tasks(self._spark)

        def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
            encode = encoder_factory()
            for version, digest, text in rows:
                yield version, digest, len(encode(text)) // TOKEN_ID_DTYPE.itemsize

        return map_rows(texts, count_tokens, _CACHE_SCHEMA)

    def _append(self, counts: DataFrame, replaces: Sequence[str] = ()) -> DataFrame:
        name = f"{_MERGED if replaces else _ADDED}{uuid.uuid4().hex}"
        with filesystem.draft_folder(self._spark, self._folder) as temp_dir:
            counts.write.parquet(temp_dir)
            if replaces:
                filesystem.write_json(
                    self._spark, f"{temp_dir}/{_REPLACES_FILE}", replaces
                )
            filesystem.move(self._spark, temp_dir, f"{self._folder}/{name}")
        return self._read([name])

    def _folder_names(self) -> tuple[list[str], list[str]]:
        """Return the names of the active folders and of those superseded by compaction."""
        listing = filesystem.list_names(self._spark, self._folder)
        names = {name for name in listing if name.startswith((_ADDED, _MERGED))}
        manifest_paths = (
            f"{self._folder}/{name}/{_REPLACES_FILE}"
            for name in names
            if name.startswith(_MERGED)
        )
        replaced = {
            name
            for path in manifest_paths
            for name in filesystem.read_json(self._spark, path)
        }
        return sorted(names - replaced), sorted(names & replaced)

    def _read(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return create_small_dataframe(self._spark, [], _CACHE_SCHEMA)
        paths = (f"{self._folder}/{name}" for name in names)
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(*paths)


def document_token_counts(
    spark: SparkSession, data_dir: str, cache: str | None = None, limit: int = 4_096
) -> DataFrame:
    """Return each document's byte and token counts, flagging those over ``limit`` tokens."""
    tokenizer = Tokenizer.from_file("piece_bpe_32k.model")
    count_cache = TokenCountCache(
        spark, cache or new_scratch_path(spark, "token-counts"), tokenizer
    )
    counts = count_cache.count(read_corpus_table(spark, data_dir, "documents"))
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")

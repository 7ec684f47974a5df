"""Text similarity self-joins that avoid an all-pairs comparison.

Both joins take an ``item`` identifier and a ``text`` to compare, and return item pairs with
``left < right``. Texts are deduplicated before comparison. Only texts that share a signature become
candidate pairs, and each candidate is then verified with the exact metric.
"""

from __future__ import annotations

import json
import math
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordloom.operators.bloom import BloomFilter
from recordloom.operators.prefix_filter import (
    separate_by_bucket_size,
    split_large_buckets,
)
from recordloom.operators.skew import HotKeys, lookup_join, salted_join
from recordloom.workspace import checkpoint_counted

# MinHash bucket entries per task. Sorting this many twice takes about 300 MB.
_ENTRIES_PER_TASK = 2_000_000
# Name signatures per task. Sorting this many, with their texts and items, takes about 20 MB.
_SIGNATURES_PER_TASK = 60_000


def find_edit_distance_pairs(
    df: DataFrame, max_edits: int, large_block_threshold: int = 5_000
) -> DataFrame:
    """Return all same-block pairs at most ``max_edits`` apart, with ``block`` and ``distance``.

    Each edit affects at most one segment of a text, so ``n`` of ``max_edits + n`` segments stay
    intact (Li, Deng, Wang and Feng, "Pass-Join", 2011). Most blocks need only single-segment
    signatures and are each processed in one task. Blocks with more than ``large_block_threshold``
    items use more expensive three-segment signatures, which are shuffled across all tasks. An item
    with a null block or text is paired only with its exact duplicates.
    """
    items, n_items = checkpoint_counted(df.select("item", "block", "text"))
    block_sizes = items.groupBy("block").agg(F.count("*").alias("crowd"))
    items = lookup_join(
        items,
        block_sizes.filter(f"crowd > {large_block_threshold}"),
        ["block"],
        "left",
        n_items,
    )
    is_regular = F.expr("crowd IS NULL AND block IS NOT NULL AND text IS NOT NULL")
    block_pairs = _find_pairs_by_block(items.filter(is_regular), n_items, max_edits, 1)
    signature_pairs = _find_pairs_by_signature(items.filter(~is_regular), max_edits, 3)
    return block_pairs.unionByName(signature_pairs)


def find_trigram_pairs(
    df: DataFrame, threshold: float, recall: float = 0.999, band_length: int = 6
) -> DataFrame:
    """Return pairs whose trigram sets have a Jaccard ``similarity`` of at least ``threshold``.

    Candidates come from MinHash LSH. A pair exactly at the threshold is found with probability
    ``recall``, more similar pairs with higher probability, and identical sets always. Whether a
    pair is found depends only on its two texts. Large buckets are split by a lossless prefix filter.
    """
    eligible_df = df.filter(F.length("text") >= 3)
    items, n_items = checkpoint_counted(
        eligible_df.select("item", F.col("text").alias("value"))
    )
    n_bands = math.ceil(
        math.log(1 - recall) / math.log(1 - min(threshold, 0.999) ** band_length)
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, math.ceil(n_items * n_bands / _ENTRIES_PER_TASK))

    trigrams = F.array_distinct(
        F.regexp_extract_all("value", F.lit("(?s)(?=(...))."), 1)
    )
    values = items.groupBy("value").count().repartition(n_partitions, "value")
    values = values.withColumn("trigrams", trigrams)
    sketch = _minhash_signature(
        F.transform("trigrams", lambda t: F.hash(t)), n_bands, band_length
    )
    values, n_values = checkpoint_counted(
        values.withColumns({"sketch": sketch, "id": F.monotonically_increasing_id()})
    )

    entries = values.selectExpr(
        "explode(sketch.bands) AS bucket",
        "id",
        "size(trigrams) AS n",
        "sketch.low",
        "sketch.high",
    )
    tokens = values.selectExpr("id", "trigrams AS tokens")
    small_buckets, large_buckets = separate_by_bucket_size(entries, n_values * n_bands)
    large_buckets, n_large_entries = split_large_buckets(
        *checkpoint_counted(large_buckets), tokens, threshold
    )
    # Small buckets need no salting, so both sides of the self-join can reuse the same shuffle.
    small_buckets = _drop_singleton_buckets(small_buckets, n_partitions).repartition(
        n_partitions, "bucket"
    )
    small_pairs = _with_other_prefix(small_buckets).join(
        small_buckets.hint("merge"), "bucket"
    )
    large_pairs = _join_on_signature(
        _with_other_prefix(large_buckets),
        large_buckets.filter("indexed"),
        "bucket",
        n_large_entries,
    )
    candidates = _filter_candidate_pairs(small_pairs, threshold).union(
        _filter_candidate_pairs(large_pairs, threshold)
    )

    trigram_sets = values.select("id", "value", "trigrams").hint("merge")
    other_sets = trigram_sets.toDF("other_id", "other", "other_trigrams")
    joined = candidates.distinct().join(trigram_sets, "id").join(other_sets, "other_id")
    n_shared = F.size(F.array_intersect("trigrams", "other_trigrams"))
    score = n_shared / (F.size("trigrams") + F.size("other_trigrams") - n_shared)
    matches = joined.filter(score >= threshold).select(
        "value", "other", score.alias("score")
    )
    pairs = _expand_to_item_pairs(
        items, n_items, matches.unionByName(_pair_exact_duplicates(values, 1.0))
    )
    return pairs.selectExpr("left", "right", "score AS similarity")


def _pair_exact_duplicates(values: DataFrame, score: float) -> DataFrame:
    """Return a self-pair for each value shared by multiple items."""
    duplicates = values.filter("count > 1")
    return duplicates.select(
        "value", F.col("value").alias("other"), F.lit(score).alias("score")
    )


def _expand_to_item_pairs(
    items: DataFrame, n_items: int, value_pairs: DataFrame
) -> DataFrame:
    """Expand pairs of matching values into pairs of the items that have those values."""
    hot_keys = HotKeys(items, ["value"], n_items, many_to_many=True)
    with_items = hot_keys.join(items, value_pairs, ["value"])
    item_pairs = hot_keys.join(
        items.selectExpr("value AS other", "item AS partner"), with_items, ["other"]
    )
    return item_pairs.filter("value != other OR item < partner").selectExpr(
        "least(item, partner) AS left",
        "greatest(item, partner) AS right",
        "value",
        "score",
    )


def _join_on_signature(
    left: DataFrame, right: DataFrame, key: str, n_left: int
) -> DataFrame:
    """Sort-merge join on a signature. Spark ignores that each text has dozens and would broadcast."""
    return salted_join(left, right.hint("merge"), [key], n_left, many_to_many=True)


def _find_pairs_by_block(
    items: DataFrame, n_items: int, max_edits: int, n_intact: int
) -> DataFrame:
    """Find item pairs at most ``max_edits`` apart, in blocks of bounded size.

    Each item is shuffled once, by block, and is then carried along with its text. The partition
    count is explicit because Spark's sizing would ignore the generated signatures and pairs.
    """
    edit_outcomes = _enumerate_edit_outcomes(max_edits, n_intact)
    n_cores = items.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_cores, math.ceil(n_items * len(edit_outcomes) / _SIGNATURES_PER_TASK)
    )
    texts = items.repartition(n_partitions, "block").groupBy("block", "text")
    # The struct preserves null items, and sorting keeps the output deterministic on task retry.
    texts = texts.agg(
        F.sort_array(F.collect_list(F.struct("item")))["item"].alias("items")
    )
    values = texts.selectExpr("block", "struct(block, text, items) AS value")

    signatures = _compute_signatures(values, edit_outcomes, max_edits + n_intact)
    unedited_values = F.collect_list(F.when(F.col("unedited"), F.col("value")))
    candidates = signatures.withColumn(
        "others", unedited_values.over(Window.partitionBy("signature", "block"))
    )
    candidates = candidates.selectExpr("value", "explode(others) AS other")
    candidates = candidates.filter("value.text != other.text OR size(value.items) > 1")
    matches = (
        _filter_by_edit_distance(candidates, max_edits)
        .repartition(n_partitions, "value", "other")
        .distinct()
    )

    with_items = matches.selectExpr(
        "explode(value.items) AS item",
        "other.items AS partners",
        "value.block",
        "score AS distance",
    )
    item_pairs = with_items.withColumn("partner", F.explode("partners"))
    return item_pairs.filter("distance > 0 OR item < partner").selectExpr(
        "least(item, partner) AS left",
        "greatest(item, partner) AS right",
        "block",
        "distance",
    )


def _find_pairs_by_signature(
    items: DataFrame, max_edits: int, n_intact: int
) -> DataFrame:
    """Like :func:`_find_pairs_by_block` for any block size; shuffles a text once per signature."""
    items, n_items = checkpoint_counted(
        items.selectExpr("item", "struct(block, text) AS value")
    )
    values, n_values = checkpoint_counted(items.groupBy("value").count())
    texts = values.select("value", "value.block").filter("block IS NOT NULL")

    n_segments = max_edits + n_intact
    unedited_outcomes = [
        (0, intact, (0,) * n_intact)
        for intact in combinations(range(n_segments), n_intact)
    ]
    edit_outcomes = _enumerate_edit_outcomes(max_edits, n_intact)
    index_df = _compute_signatures(texts, unedited_outcomes, n_segments).selectExpr(
        "value AS other", "signature"
    )
    probe_df = _compute_signatures(texts, edit_outcomes, n_segments).select(
        "value", "signature"
    )
    candidates = _join_on_signature(
        probe_df, index_df, "signature", n_values * len(edit_outcomes)
    )
    matches = _filter_by_edit_distance(
        candidates.filter("value.text != other.text"), max_edits
    ).distinct()

    pairs = _expand_to_item_pairs(
        items, n_items, matches.unionByName(_pair_exact_duplicates(values, 0))
    )
    return pairs.selectExpr("left", "right", "value.block", "score AS distance")


def _filter_by_edit_distance(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Keep candidate pairs at most ``max_edits`` apart. The longer text is the probe side."""
    ordered_pairs = candidates.filter(
        "length(value.text) > length(other.text) OR value.text >= other.text"
    )
    distance = F.levenshtein("value.text", "other.text", max_edits).alias("score")
    scored = ordered_pairs.filter("value.block = other.block").select(
        "value", "other", distance
    )
    return scored.filter("score >= 0")


def _enumerate_edit_outcomes(
    max_edits: int, n_intact: int
) -> list[tuple[int, tuple, tuple]]:
    """List the possible edit outcomes as (length increase, intact segments, segment shifts)."""
    segments = range(max_edits + n_intact)
    outcomes = set()
    for edited in combinations_with_replacement(segments, max_edits):
        intact = tuple(segment for segment in segments if segment not in edited)[
            :n_intact
        ]
        for deltas in product((-1, 0, 1), repeat=max_edits):
            shifts = tuple(
                sum(d for i, d in zip(edited, deltas) if i < segment)
                for segment in intact
            )
            if sum(deltas) >= 0:
                outcomes.add((sum(deltas), intact, shifts))
    return sorted(outcomes)


def _compute_signatures(
    texts: DataFrame, outcomes: list[tuple], n_segments: int
) -> DataFrame:
    """Hash the block, original length and intact segments for each value and edit outcome.

    Signatures of the unmodified text are flagged as ``unedited``.
    """
    outcomes_json = json.dumps(
        [dict(zip(("growth", "kept", "moves"), outcome)) for outcome in outcomes]
    )
    schema = "array<struct<growth: int, kept: array<int>, moves: array<int>>>"
    text = F.col("value.text")
    intact = F.col("kept")
    shifts = F.col("moves")
    length = F.length(text) - F.col("growth")

    def extract_segment(i: int) -> Column:
        start, stop = (
            F.floor((intact[i] + offset) * length / n_segments) for offset in (0, 1)
        )
        return F.substring(
            text, (start + shifts[i] + 1).cast("int"), (stop - start).cast("int")
        )

    segments = map(extract_segment, range(len(outcomes[0][1])))
    signature = F.xxhash64("value.block", length, intact, *segments).alias("signature")
    is_unedited = F.expr(
        "growth = 0 AND array_min(moves) = 0 AND array_max(moves) = 0 AS unedited"
    )
    with_outcomes = texts.select(
        "value", "block", F.inline(F.from_json(F.lit(outcomes_json), schema))
    )
    return with_outcomes.select("value", "block", signature, is_unedited)


def _drop_singleton_buckets(entries: DataFrame, n_partitions: int) -> DataFrame:
    """Drop nearly all single-entry buckets with a Bloom filter, shuffling only the bucket keys."""
    bucket_sizes = (
        entries.select("bucket")
        .repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .count()
    )
    shared_buckets, n_shared = checkpoint_counted(
        bucket_sizes.filter("count > 1").select("bucket")
    )
    return BloomFilter(shared_buckets, ["bucket"], n_shared).passing(entries)


def _with_other_prefix(entries: DataFrame) -> DataFrame:
    return entries.toDF(
        *(c if c == "bucket" else f"other_{c}" for c in entries.columns)
    )


def _filter_candidate_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the id pairs that share a bucket, pruning those whose parity bits rule out a match.

    Each differing bit implies a trigram present in only one of the two sets (Sandes, Teodoro and
    Melo, "Bitmap filter", 2020). This removes most false positives before any shuffle.
    """
    hamming_distance = F.expr(
        "bit_count(low ^ other_low) + bit_count(high ^ other_high)"
    )
    total_size = F.col("n") + F.col("other_n")
    upper_bound = (total_size - hamming_distance) / (total_size + hamming_distance)
    candidates = pairs.filter("n < other_n OR n = other_n AND id < other_id").filter(
        upper_bound >= threshold
    )
    return candidates.select("id", "other_id")


def _minhash_signature(hashes: Column, n_bands: int, band_length: int) -> Column:
    """Compute one key per MinHash band and 128 parity bits from a non-empty set of hashes."""
    shape = (n_bands, band_length)
    multipliers = (
        np.random.default_rng(1).integers(1 << 32, size=shape, dtype=np.uint32) | 1
    )

    def compute_sketches(hash_sets: pa.Array) -> pa.Array:
        flat_hashes = hash_sets.flatten().to_numpy().view(np.uint32)
        starts = hash_sets.offsets.to_numpy()[:-1] - hash_sets.offsets[0].as_py()
        keys = np.ones((n_bands, len(hash_sets)), np.uint64)
        for key, band in zip(keys, multipliers):
            for multiplier in band:
                key *= multiplier
                key += np.minimum.reduceat(flat_hashes * multiplier, starts)
        offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * n_bands
        bands = pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

        bits = np.uint64(1) << flat_hashes % 64
        word_index = flat_hashes // 64 % 2
        parity = (
            np.bitwise_xor.reduceat(bits * (word_index == i), starts) for i in (0, 1)
        )
        words = (word.view(np.int64) for word in parity)
        return pa.StructArray.from_arrays([bands, *words], ["bands", "low", "high"])

    return F.arrow_udf(
        compute_sketches, "bands array<bigint>, low bigint, high bigint"
    )(hashes)

"""Partition a table into contiguous key ranges for batch processing."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.operators.ordered import count_before, scan_in_order
from recordloom.workspace import release_staged, stage

_SAMPLES_PER_RANGE = 64


def filter_key_range(
    df: DataFrame, key: str, lower: object, upper: object = None
) -> DataFrame:
    """Return the rows where ``lower < key <= upper``; a bound of None is ignored."""
    if lower is not None:
        df = df.filter(F.col(key) > lower)
    return df if upper is None else df.filter(F.col(key) <= upper)


def compute_range_bounds(df: DataFrame, key: str, n_ranges: int) -> list:
    """Return inclusive upper bounds of up to ``n_ranges`` similar-sized ranges covering all rows.

    Split points are quantiles of a fixed-size key sample, so the key may be any orderable type.
    """
    bucket = F.pmod(F.hash(key), F.lit(n_ranges * _SAMPLES_PER_RANGE))
    bucket_stats = (
        df.groupBy(bucket).agg(F.min_by(key, F.xxhash64(key)), F.max(key)).collect()
    )
    if not bucket_stats:
        return []
    _buckets, sampled_keys, max_keys = zip(*bucket_stats)
    sampled_keys = sorted(sampled_keys)
    splits = {
        sampled_keys[(len(sampled_keys) - 1) * i // n_ranges]
        for i in range(1, n_ranges)
    }
    return sorted(splits | {max(max_keys)})


def compute_balanced_ranges(df: DataFrame, n_ranges: int) -> list[dict]:
    """Partition rows with a unique ``key`` into non-empty ranges of roughly equal ``weight``.

    Each range has ``start`` and ``stop`` (None if unbounded), ``n_rows`` and ``weight``, and exceeds
    its target weight by at most one row. With fewer rows than ranges, each row is its own range.
    """
    if n_ranges < 1:
        raise ValueError("there must be one range at least")
    aggs = {"rank": count_before(), "before": count_before(F.col("weight"))}
    ranked = scan_in_order(df.withColumn("all", F.lit(0)), ["all"], ["key"], **aggs)
    ranked, totals = stage(ranked, weight=F.sum("weight"))
    n_rows = totals["n_rows"]
    total_weight = totals["weight"]
    n_ranges = min(n_ranges, totals["n_rows"])
    bucket = F.expr(f"before * {n_ranges}BD DIV {total_weight or 1}")
    bucket_sizes = dict(ranked.groupBy(bucket).count().collect())

    # A high-weight row can span several buckets, so clamp the split points to avoid empty ranges.
    start_ranks, offset = [-1], 0
    for i in range(n_ranges):
        start_ranks.append(min(max(offset, start_ranks[-1] + 1), n_rows - n_ranges + i))
        offset += bucket_sizes.get(i, 0)
    splits = (
        ranked.filter(F.col("rank").isin(start_ranks[2:]))
        .select("rank", "key", "before")
        .collect()
    )
    release_staged(ranked)
    bounds = (
        [(0, None, 0), *sorted(splits), (n_rows, None, total_weight)] if n_rows else []
    )
    return [
        {
            "start": start,
            "stop": stop,
            "n_rows": stop_rank - start_rank,
            "weight": stop_weight - start_weight,
        }
        for (start_rank, start, start_weight), (
            stop_rank,
            stop,
            stop_weight,
        ) in pairwise(bounds)
    ]

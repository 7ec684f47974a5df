"""Deduplicate to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the record with the greatest ``order_by`` values for each key; nulls sort first.

    ``aggs`` are additional aggregates over all rows of the key, and replace columns of the same
    name. Uses an aggregation instead of a window, so each task shuffles only one row per key
    regardless of how many it reads.
    """
    value_cols = [name for name in df.columns if name not in keys and name not in aggs]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_newest")
    grouped = df.groupBy(*keys).agg(latest, *(agg.alias(n) for n, agg in aggs.items()))
    return grouped.select(*keys, "_newest.*", *aggs)

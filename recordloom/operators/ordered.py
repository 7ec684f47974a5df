"""Window functions over ordered groups of any size.

A standard window sorts each group in a single task. Here, large groups are range-partitioned into
chunks that are sorted independently, each with a summary of the preceding and following chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recordloom.operators.skew import get_rows_per_task
from recordloom.workspace import checkpoint, checkpoint_counted

_MAX_CHUNKS = 4_096
_SAMPLES_PER_CHUNK = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A per-row input expression, its window function, and the aggregate summarizing a chunk."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]


def previous_non_null(value: Column) -> RunningAggregate:
    """Build a running aggregate for the last non-null value in the group's preceding rows."""
    return RunningAggregate(
        value,
        lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda values, sort_key: F.max_by(values, F.when(values.isNotNull(), sort_key)),
    )


def next_value(value: Column) -> RunningAggregate:
    """Build a running aggregate for the value in the group's next row."""
    return RunningAggregate(
        value, lambda values, window: F.lead(values).over(window), F.min_by
    )


def count_before(weight: Column | int = 1) -> RunningAggregate:
    """Build a running count of the group's preceding rows, weighted by ``weight``."""
    return RunningAggregate(
        F.lit(weight).cast("bigint"),
        lambda weights, window: F.coalesce(
            F.sum(weights).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        lambda weights, _sort_key: F.sum(weights),
    )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, computed per key in ascending ``order_by`` order."""
    df, n_rows = checkpoint_counted(df)
    return _scan(
        df, keys, order_by, aggs, _compute_split_points(df, keys, order_by, n_rows)
    )


def scan_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state: Sequence[str],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Keep the first row of each run of equal ``state`` values, then add running aggregates.

    Comparison is null-safe. Both scans share split points, and also a shuffle if no group is large.
    """
    df, n_rows = checkpoint_counted(df)
    splits = _compute_split_points(df, keys, order_by, n_rows)
    current_state = F.struct(*state)
    lagged = _scan(
        df, keys, order_by, {"_state_before": previous_non_null(current_state)}, splits
    )
    starts = lagged.filter(~current_state.eqNullSafe(F.col("_state_before"))).drop(
        "_state_before"
    )
    return _scan(
        starts if splits is None else checkpoint(starts), keys, order_by, aggs, splits
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
    splits: DataFrame | None,
) -> DataFrame:
    def apply_window(
        input_df: DataFrame,
        group_by: Sequence[str],
        sort_by: Sequence[str],
        values: dict[str, Column],
    ) -> DataFrame:
        # Values often duplicate existing columns, so add them only after the shuffle and sort.
        ordered = (
            input_df.repartition(*group_by)
            .sortWithinPartitions(*group_by, *sort_by)
            .withColumns(values)
        )
        window = Window.partitionBy(*group_by).orderBy(*sort_by)
        return ordered.withColumns(
            {n: agg.over(F.col(n), window) for n, agg in aggs.items()}
        )

    if splits is None:
        return apply_window(
            df, keys, order_by, {name: agg.value for name, agg in aggs.items()}
        )

    sort_key = F.struct(*order_by)
    chunked = (
        df.withColumn("_key", F.xxhash64(*keys))
        .join(F.broadcast(splits), "_key", "left")
        .select(
            *df.columns, _find_chunk_index(F.col("_cuts"), sort_key).alias("_chunk")
        )
    )
    summaries = (
        chunked.filter("_chunk IS NOT NULL")
        .groupBy(*keys, "_chunk")
        .agg(
            *(
                agg.summary(agg.value, sort_key).alias(name)
                for name, agg in aggs.items()
            )
        )
    )
    context = F.struct(*aggs).alias("_around")
    sides = F.explode(F.lit([-1, 1])).alias("_side")
    boundary_rows = apply_window(summaries, keys, ["_chunk"], {}).select(
        *keys, "_chunk", context, sides
    )
    padded = chunked.withColumn("_side", F.lit(0)).unionByName(boundary_rows, True)
    values = {
        name: F.when(F.col("_side") == 0, agg.value).otherwise(F.col("_around")[name])
        for name, agg in aggs.items()
    }
    windowed = apply_window(padded, [*keys, "_chunk"], ["_side", *order_by], values)
    return windowed.filter("_side = 0").drop("_chunk", "_side", "_around")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_rows: int
) -> DataFrame | None:
    """Return sorted split points for each large group, up to about 4,096 in total."""
    rows_per_chunk = max(get_rows_per_task(df.sparkSession), n_rows // _MAX_CHUNKS)
    if n_rows <= rows_per_chunk:
        return None
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, rows_per_chunk)
    sort_keys = df.select(
        F.xxhash64(*keys).alias("_key"), F.struct(*order_by).alias("_place")
    )
    rank = F.row_number().over(Window.partitionBy("_key").orderBy("_place"))
    sample = sort_keys.sample(samples_per_chunk / rows_per_chunk, seed=1).withColumn(
        "_rank", rank
    )
    quantiles = sample.filter(F.col("_rank") % samples_per_chunk == 0)
    splits, n_large_groups = checkpoint_counted(
        quantiles.groupBy("_key").agg(
            F.sort_array(F.collect_list("_place")).alias("_cuts")
        )
    )
    return splits if n_large_groups else None


def _find_chunk_index(splits: Column, sort_key: Column) -> Column:
    """Count the sorted split points below ``sort_key`` by binary search; null if ``splits`` is."""
    strides = F.lit([1 << bit for bit in reversed(range(_MAX_CHUNKS.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.try_element_at(splits, next_index) < sort_key, next_index
        ).otherwise(index)

    return F.when(splits.isNotNull(), F.aggregate(strides, F.lit(0), advance))

"""Merge time periods into spans, and range-join days to the periods that contain them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordloom.operators.skew import balanced_join, salted_join
from recordloom.workspace import checkpoint_counted

# Keys with more periods than this are joined on tiles (date bins) instead of checking every period.
SMALL_PERIOD_COUNT = 32

# The days of years 1 to 9999 are the leaves of a segment tree of this height. Each node is a tile,
# indexed as in a binary heap: the parent of tile n is n // 2.
_TREE_HEIGHT = 22
_EPOCH_LEAF = (1 << _TREE_HEIGHT) + 719_162
_FULL_RANGE_TILE = 0


def merge_spans(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
    **aggs: Column,
) -> DataFrame:
    """Merge each key's periods that start within ``max_gap`` of an earlier period's end.

    Returns the keys, ``start_col``, ``end_col``, the ``aggs`` over each span's rows, and the end of
    the previous span as ``previous_end``. Each key's periods are sorted in a single task, so
    pre-aggregate them if a key can have many.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.col("_reached").isNull() | (
        F.col(start_col) > F.col("_reached") + max_gap
    )
    return (
        df.withColumn("_reached", prev_max_end)
        .withColumn(
            "_span", F.max(F.when(is_span_start, F.col(start_col))).over(window)
        )
        .groupBy(*keys, "_span")
        .agg(
            F.max(end_col).alias(end_col),
            *(agg.alias(name) for name, agg in aggs.items()),
            F.max(F.when(is_span_start, F.col("_reached"))).alias("previous_end"),
        )
        .withColumnRenamed("_span", start_col)
    )


def join_days_to_periods(
    days: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each ``day`` to the periods with the same key where ``first_day <= day <= last_day``.

    The cost scales with the number of matches, not with the cross product of days and periods.
    """
    days, periods = _assign_tiles(days, periods, keys)
    joined = balanced_join(days, periods, [*keys, "_tile"])
    return joined.filter("day BETWEEN first_day AND last_day").drop("_tile")


def aggregate_periods_by_day(
    days: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Aggregate the named columns over the periods containing each distinct ``day``, per key.

    Each function must be able to re-aggregate its own results, like ``sum`` and ``min``. Periods
    are pre-aggregated per tile to avoid joining a day to every period that contains it.
    """
    days, periods = _assign_tiles(days.select(*keys, "day").distinct(), periods, keys)
    aggs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    is_untiled = F.col("_tile") == _FULL_RANGE_TILE
    bounds = (
        F.when(is_untiled, F.col(name)).alias(name)
        for name in ("first_day", "last_day")
    )
    per_tile = periods.groupBy(*keys, "_tile", *bounds).agg(*aggs)
    joined = days.join(per_tile, [*keys, "_tile"])
    in_period = ~is_untiled | F.col("day").between(
        F.col("first_day"), F.col("last_day")
    )
    return joined.filter(in_period).groupBy(*keys, "day").agg(*aggs)


def _assign_tiles(
    days: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_tile`` join key so a day shares exactly one tile with each period containing it."""
    key_flags = periods.groupBy(*keys).agg(
        (F.count("*") > SMALL_PERIOD_COUNT).alias("_crowded")
    )
    hot_keys, n_hot_keys = checkpoint_counted(key_flags.filter("_crowded"))
    full_range_tile = F.lit(_FULL_RANGE_TILE)

    def add_tiles(df: DataFrame, get_tiles: Callable[[], Column]) -> DataFrame:
        if not n_hot_keys:
            return df.withColumn("_tile", full_range_tile)
        df, n_rows = checkpoint_counted(df)
        tiles = F.when(F.col("_crowded"), get_tiles()).otherwise(
            F.array(full_range_tile)
        )
        flagged = salted_join(df, hot_keys, keys, n_rows, "left")
        return flagged.select(*df.columns, F.explode(tiles).alias("_tile"))

    return add_tiles(days, _tiles_containing_day), add_tiles(
        periods, _tiles_covering_period
    )


def _tiles_containing_day() -> Column:
    return F.transform(
        _levels(), lambda level: _ancestor_tile(_leaf_tile("day"), level)
    )


def _tiles_covering_period() -> Column:
    """Return the minimal set of tiles that exactly covers the period, at most two per level."""

    def get_boundary_tiles(level: Column) -> Column:
        start = _ancestor_tile(_leaf_tile("first_day") - 1, level) + 1
        stop = _ancestor_tile(_leaf_tile("last_day") + 1, level)
        return F.array(
            F.when((start < stop) & (start % 2 == 1), start),
            F.when((start < stop) & (stop % 2 == 1), stop - 1),
        )

    return F.array_compact(F.flatten(F.transform(_levels(), get_boundary_tiles)))


def _levels() -> Column:
    return F.sequence(F.lit(0), F.lit(_TREE_HEIGHT))


def _leaf_tile(date_col: str) -> Column:
    return F.unix_date(date_col) + _EPOCH_LEAF


def _ancestor_tile(tile: Column, n_levels: Column) -> Column:
    return F.call_function("shiftright", tile, n_levels)

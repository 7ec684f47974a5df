"""Joins that keep partitions balanced when the join keys are skewed.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
and only by input size. Most joins here have an aggregate on one side or fan out their rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.workspace import (
    checkpoint_counted,
    checkpoint_concurrently,
    checkpoint_measured,
)

log = logging.getLogger(__name__)

# Session config for the maximum number of rows of one key that a single task may process.
ROWS_PER_TASK = "spark.recordloom.rowsPerTask"
# Session config for the maximum measured size at which a lookup table is broadcast.
BROADCAST_BYTES = "spark.recordloom.broadcastBytes"

_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4_096
_SAMPLES_PER_SALT = 20
_MIN_HOT_KEY_ROWS = 250
# Rows fan out in a many-to-many join, so each task gets fewer input rows.
_MANY_TO_MANY_COST = 25
# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 64


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "25000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of data that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(128 << 20)))


def estimate_broadcast_size(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns))) + _ROW_OVERHEAD_BYTES
    return F.coalesce(F.sum(row_bytes), F.lit(0))


class HotKeys:
    """Detects the hot keys in a table of ``n_rows`` rows and salts them in joins.

    Hot keys are estimated from a sample, which affects only partitioning and never the join
    result. Only a key hash and a salt count are broadcast, for at most 10,000 keys.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        n_rows: int,
        many_to_many: bool = False,
    ) -> None:
        rows_per_task = get_rows_per_task(df.sparkSession)
        if many_to_many:
            rows_per_task = max(1, rows_per_task // _MANY_TO_MANY_COST)
        self._many_to_many = many_to_many
        self._salts = None
        if n_rows > rows_per_task:
            # With many partitions, a smaller key also causes skew if it exceeds the average size.
            avg_rows = n_rows // int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            self._salts = _estimate_salt_counts(
                df, keys, min(rows_per_task, max(avg_rows, _MIN_HOT_KEY_ROWS))
            )

    def __bool__(self) -> bool:
        return self._salts is not None

    def salt(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        keys: Sequence[str],
        salt_col: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the skewed side's hot keys in ``salt_col``; replicate the other side's per salt.

        The salt is a hash of the row, so it is deterministic on task retry. Rows must be distinct.
        """
        n_salts = F.coalesce("_n_salts", F.lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            hashed = df.withColumn("_key", F.xxhash64(*keys))
            with_salt_counts = hashed.join(F.broadcast(self._salts), "_key", "left")
            return with_salt_counts.select(*df.columns, salt.alias(salt_col))

        return (
            add_salt(skewed_df, F.pmod(F.xxhash64(*skewed_df.columns), n_salts)),
            add_salt(other_df, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        )

    def join(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run an inner, left, semi or anti join where ``left`` is the skewed side."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a salted join cannot be a {how} join")
        if not self:
            return left.join(right, list(keys), how)
        left, right = self.salt(left, right, keys, "_salt")
        join_keys = [*keys, "_salt"]
        if self._many_to_many:
            left = _repartition_for_join(left, join_keys)
            right = _repartition_for_join(right, join_keys)
        return left.join(right, join_keys, how).drop("_salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_left: int,
    how: str = "inner",
    many_to_many: bool = False,
) -> DataFrame:
    """Join with the hot keys of ``left`` salted. Sampling a large ``left`` costs an extra scan."""
    return HotKeys(left, keys, n_left, many_to_many).join(left, right, keys, how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is usually, but not always, small.

    If its measured size is small enough, the lookup table is broadcast to avoid shuffling ``df``;
    otherwise the join is salted. Pass ``n_rows`` if ``df`` is cheap to read twice.
    """
    spark = df.sparkSession
    if n_rows is not None and n_rows <= get_rows_per_task(spark):
        return df.join(lookup_df, list(keys), how)
    lookup_df, metrics = checkpoint_measured(
        lookup_df, n_bytes=estimate_broadcast_size(lookup_df)
    )
    if metrics["n_bytes"] <= get_broadcast_threshold(spark):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    if n_rows is None:
        df, n_rows = checkpoint_counted(df)
    return salted_join(df, lookup_df.hint("merge"), keys, n_rows, how)


def balanced_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner join where either or both sides may have skewed keys."""
    (left, n_left), (right, n_right) = checkpoint_concurrently(left, right)
    left_hot_keys = HotKeys(left, keys, n_left, many_to_many=True)
    right_hot_keys = HotKeys(right, keys, n_right, many_to_many=True)
    if not right_hot_keys:
        return left_hot_keys.join(left, right, keys)
    right, left = right_hot_keys.salt(right, left, keys, "_right_salt")
    join_keys = [*keys, "_right_salt"]
    if left_hot_keys:
        left, right = left_hot_keys.salt(left, right, keys, "_left_salt")
        join_keys.append("_left_salt")
    joined = _repartition_for_join(left, join_keys).join(
        _repartition_for_join(right, join_keys), join_keys
    )
    return joined.drop("_left_salt", "_right_salt")


def _estimate_salt_counts(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    """Return the hash and salt count of each key estimated to exceed ``rows_per_salt`` rows."""
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    n_salts = F.least(
        F.ceil(F.count("*") / (fraction * rows_per_salt)), F.lit(_MAX_SALTS)
    )
    sample = df.select(F.xxhash64(*keys).alias("_key")).sample(fraction, seed=1)
    hot_keys = (
        sample.groupBy("_key").agg(n_salts.alias("_n_salts")).filter("_n_salts > 1")
    )
    top_keys = hot_keys.orderBy(F.desc("_n_salts")).limit(_MAX_HOT_KEYS)
    salt_counts, metrics = checkpoint_measured(top_keys, most=F.max("_n_salts"))
    if metrics["n_rows"] == _MAX_HOT_KEYS:
        log.warning(
            "only the %d busiest values of %s are split over tasks", _MAX_HOT_KEYS, keys
        )
    if metrics["most"] == _MAX_SALTS:
        log.warning(
            "the busiest values of %s are split over only %d tasks", keys, _MAX_SALTS
        )
    return salt_counts if metrics["n_rows"] else None


def _repartition_for_join(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Make the join's shuffle explicit so that AQE does not coalesce its small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *join_keys
    )

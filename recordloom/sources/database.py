"""JDBC reader for database tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """Connection settings: the JDBC URL and Spark JDBC options such as ``user`` and ``password``.

    Both may contain credentials, so they are excluded from ``repr``.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    fetch_size: int = 10_000


def read_database_table(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_column: str | None = None,
    n_partitions: int = 10,
) -> DataFrame:
    """Read a table over JDBC, split into ``n_partitions`` ranges of a numeric or date column.

    Bounds are queried from the database. Without a partition column, the read uses one connection,
    which only suits small tables. ``table`` and the column are interpolated into SQL unescaped.
    """
    options = {
        "url": database.url,
        "fetchsize": str(database.fetch_size),
        **database.options,
    }

    def read_jdbc(**extra_options: object) -> DataFrame:
        return spark.read.format("jdbc").options(**{**options, **extra_options}).load()

    if partition_column is None:
        return read_jdbc(dbtable=table)
    bounds_query = f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}"
    lower_bound, upper_bound = read_jdbc(query=bounds_query).head()
    if lower_bound is None:
        return read_jdbc(dbtable=table)
    return read_jdbc(
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=_format_partition_bound(lower_bound),
        upperBound=_format_partition_bound(upper_bound),
        numPartitions=n_partitions,
    )


def _format_partition_bound(value) -> str:
    """Format a bound as an integer or date for Spark. Bounds set the stride and do not filter rows."""
    return str(value if hasattr(value, "isoformat") else int(value))

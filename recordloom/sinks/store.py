"""Merge-on-read Parquet tables maintained by incremental and streaming jobs.

Updates never rewrite a table. Each batch appends a delta directory that readers merge with the
others, so write volume scales with batch size rather than table size. A directory becomes visible
once a ledger entry references it: an interrupted job leaves the previous version readable, and
commits are atomic across all tables in a store. A store supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordloom.operators.skew import lookup_join, get_rows_per_task
from recordloom.sinks.filesystem import list_names
from recordloom.sinks.ledger import Ledger
from recordloom.workspace import checkpoint_measured, run_concurrently, observe_metrics

Transform = Callable[[DataFrame], DataFrame]

_SIGN_COLUMN = "_sign"
# Push lookup keys down as an IN filter when there are few enough to collect and still skip pages.
_MAX_LISTED_KEYS = 10_000
_ROWS_PER_PAGE = 2_000


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    ``combine`` merges rows for the same logical record, and must give the same result regardless
    of how they are batched. By default, rows are simply appended.

    Tables used for lookups set a ``key`` column and, optionally, a ``time`` column to bound them.
    Data is range-partitioned and sorted by both, so scans can skip most Parquet pages.
    """

    name: str
    schema: str | StructType
    combine: Transform = _identity
    key: str | None = None
    time: str | None = None


Changes = Mapping[Table, DataFrame]


def retractable_table(name: str, schema: str, **sort_cols: str) -> Table:
    """Define a table that supports retractions. Build changes with :func:`build_replacement_delta`."""
    return Table(
        name, f"{schema}, {_SIGN_COLUMN} bigint", _consolidate_deltas, **sort_cols
    )


def build_replacement_delta(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build a delta for a retractable table that deletes ``old_df`` and inserts ``new_df``."""
    return old_df.withColumn(_SIGN_COLUMN, F.lit(-1)).unionByName(
        new_df.withColumn(_SIGN_COLUMN, F.lit(1))
    )


def _consolidate_deltas(rows: DataFrame) -> DataFrame:
    columns = [name for name in rows.columns if name != _SIGN_COLUMN]
    return (
        rows.groupBy(*columns)
        .agg(F.sum(_SIGN_COLUMN).alias(_SIGN_COLUMN))
        .filter(F.col(_SIGN_COLUMN) != 0)
    )


def _ends_at_or_after(table: Table, since: Column) -> Column:
    """Return a predicate for rows ending at or after ``since``. A null time means open-ended."""
    return (
        F.isnull(table.time) | (F.col(table.time) >= since)
        if table.time
        else F.lit(True)
    )


def _with_scan_filter(
    table: Table, keys_df: DataFrame, n_rows: int
) -> tuple[DataFrame, Column]:
    """Checkpoint the lookup keys and return them with a pushdown predicate for the table scan."""
    bounds = {"low": F.min(table.key), "high": F.max(table.key)}
    if table.time:
        bounds["since"] = F.unix_micros(F.min("since"))
    keys_df, stats = checkpoint_measured(keys_df, **bounds)
    key_predicate = F.col(table.key).between(stats["low"], stats["high"])
    if stats["n_rows"] <= min(_MAX_LISTED_KEYS, n_rows // _ROWS_PER_PAGE):
        key_predicate = F.col(table.key).isin(
            [key for (key,) in keys_df.select(table.key).collect()]
        )
    return keys_df, key_predicate & _ends_at_or_after(
        table, F.timestamp_micros(F.lit(stats.get("since") or 0))
    )


class Store:
    """A set of tables under one directory, as of the latest commit."""

    def __init__(self, spark: SparkSession, folder: str, max_folders: int = 16) -> None:
        self.spark = spark
        self.folder = folder
        self._max_folders = max_folders
        self._ledger = Ledger(spark, f"{folder}/commits")
        commits = self._ledger.finished()
        initial_state = {"number": 0, "progress": {}, "tables": {}}
        self._state = self._ledger.facts(commits[-1]) if commits else initial_state

    @property
    def progress(self) -> Mapping:
        """The job progress metadata accumulated across commits."""
        return self._state["progress"]

    def holds(self, table: Table) -> bool:
        """Return whether any batch, even an empty one, has been committed to the table."""
        return table.name in self._state["tables"]

    def read(self, table: Table, key_filter: Transform = _identity) -> DataFrame:
        """Return the table's current rows, applying ``key_filter`` before they are merged."""
        parts = self._parts(table)
        rows = key_filter(self._scan(table, parts))
        return (table.combine(rows) if len(parts) > 1 else rows).drop(_SIGN_COLUMN)

    def look_up(
        self, table: Table, keys_df: DataFrame, post_filter: Transform = _identity
    ) -> DataFrame:
        """Return current rows for the given keys. Small lookups scan little data and avoid a shuffle.

        ``keys_df`` has one row per key. If the table has a ``time`` column, it also needs ``since``;
        earlier rows are excluded. ``post_filter`` can use its other columns to exclude more rows.
        """
        n_rows = sum(part["n_rows"] for part in self._parts(table))
        scan_predicate = F.lit(True)
        if n_rows > get_rows_per_task(self.spark):
            keys_df, scan_predicate = _with_scan_filter(table, keys_df, n_rows)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            matched_df = lookup_join(
                rows.filter(scan_predicate), keys_df, [table.key], n_rows=n_rows
            )
            return post_filter(
                matched_df.filter(_ends_at_or_after(table, F.col("since")))
            ).select(rows.columns)

        return self.read(table, filter_by_keys)

    def commit(self, changes: Changes, **progress: object) -> None:
        """Atomically merge the changes into their tables and record job progress."""
        merge_tasks = (
            partial(self._merge, table, rows) for table, rows in changes.items()
        )
        tables = self._state["tables"] | dict(
            run_concurrently(self.spark, *merge_tasks)
        )
        version = self._state["number"] + 1
        state = {
            "number": version,
            "progress": {**self.progress, **progress},
            "tables": tables,
        }
        self._ledger.record(f"{version:012d}", state)
        self._state = state

    def unused_folders(self) -> list[str]:
        """List directories orphaned by compaction or interrupted jobs. Purge only when the store is idle."""
        return [
            f"{self.folder}/{table_name}/{dir_name}"
            for table_name, parts in self._state["tables"].items()
            for dir_name in list_names(self.spark, f"{self.folder}/{table_name}")
            if all(dir_name != part["folder"] for part in parts)
        ]

    def _parts(self, table: Table) -> list[dict]:
        return self._state["tables"].get(table.name, [])

    def _merge(self, table: Table, rows: DataFrame) -> tuple[str, list[dict]]:
        return table.name, self._compact(
            table, self._parts(table) + self._write(table, rows)
        )

    def _scan(self, table: Table, parts: list[dict]) -> DataFrame:
        paths = [f"{self.folder}/{table.name}/{part['folder']}" for part in parts]
        if not paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _write(self, table: Table, rows: DataFrame) -> list[dict]:
        dir_name = uuid.uuid4().hex
        rows = table.combine(rows)
        if sort_cols := [column for column in (table.key, table.time) if column]:
            rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        observed_df, observation = observe_metrics(rows)
        writer = observed_df.write.option(
            "parquet.page.row.count.limit", _ROWS_PER_PAGE
        )
        writer.parquet(f"{self.folder}/{table.name}/{dir_name}")
        n_rows = observation.get["n_rows"]
        return [{"folder": dir_name, "n_rows": n_rows}] if n_rows else []

    def _compact(self, table: Table, parts: list[dict]) -> list[dict]:
        """Compact the newest directories into one, skipping older ones larger than all later ones combined."""
        if len(parts) <= self._max_folders:
            return parts
        row_counts = [part["n_rows"] for part in parts]
        candidate_starts = (
            i
            for i, n_rows in enumerate(row_counts)
            if n_rows <= sum(row_counts[i + 1 :])
        )
        start = next(candidate_starts, len(parts) - 2)
        return parts[:start] + self._write(table, self._scan(table, parts[start:]))

"""Scans of keyed tables, which store one row per key or one row per cell version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.functions.text import decode_utf8


@dataclass(frozen=True)
class Scan:
    """Row filters for a keyed table. All bounds are optional and pushed down to the file scan.

    ``start <= rowkey < stop`` compares bytewise, not numerically. ``since <= cell_ts < until``
    filters on the write timestamp. Both ranges are half-open, so adjacent scans do not overlap.
    ``drop_status`` excludes rows with exactly that status; rows with a null status are kept.
    """

    start: str | None = None
    stop: str | None = None
    since: datetime | None = None
    until: datetime | None = None
    drop_status: str | None = None


FULL_TABLE_SCAN = Scan()


def scan_records(
    df: DataFrame, scan: Scan = FULL_TABLE_SCAN, columns: Sequence[str] | None = None
) -> DataFrame:
    """Apply the scan filters, select ``rowkey`` and ``columns``, and decode binary as UTF-8."""
    for name, lower, upper in (
        ("rowkey", scan.start, scan.stop),
        ("cell_ts", scan.since, scan.until),
    ):
        if lower is not None:
            df = df.filter(F.col(name) >= lower)
        if upper is not None:
            df = df.filter(F.col(name) < upper)
    if scan.drop_status is not None:
        df = df.filter(~F.col("status").eqNullSafe(scan.drop_status))
    if columns is not None:
        df = df.select(*dict.fromkeys(["rowkey", *columns]))
    binary_columns = [name for name, data_type in df.dtypes if data_type == "binary"]
    return df.withColumns({name: decode_utf8(df[name]) for name in binary_columns})


def cell_versions(
    cells: DataFrame, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Return all versions of a family's given columns as ``rowkey, col_name, cell_ts, value``."""
    filtered_df = cells.filter(
        (F.col("col_family") == family) & F.col("col_name").isin(*qualifiers)
    )
    value = decode_utf8(F.col("cell_bytes")).alias("value")
    return filtered_df.select("rowkey", "col_name", "cell_ts", value)


def get_latest_cells(
    cells: DataFrame, family: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per key with each column's latest version as ``struct<cell_ts, value>``.

    ``columns`` maps output names to column qualifiers in the family. Older versions are dropped
    before the shuffle, so hot keys do not cause skew.
    """
    version = F.struct("cell_ts", "value")
    latest_exprs = (
        F.max(F.when(F.col("col_name") == qualifier, version)).alias(name)
        for name, qualifier in columns.items()
    )
    return (
        cell_versions(cells, family, list(columns.values()))
        .groupBy("rowkey")
        .agg(*latest_exprs)
    )


def rows_from_cells(
    cells: DataFrame, family: str, columns: Sequence[str], scan: Scan = FULL_TABLE_SCAN
) -> DataFrame:
    """Pivot cells to one row per key, with each column's latest value within the scan bounds."""
    scanned_df = scan_records(cells, replace(scan, drop_status=None))
    latest_df = get_latest_cells(scanned_df, family, {name: name for name in columns})
    latest_ts = F.array_max(F.array(*(latest_df[name]["cell_ts"] for name in columns)))
    value_columns = (latest_df[name]["value"].alias(name) for name in columns)
    return latest_df.select("rowkey", latest_ts.alias("cell_ts"), *value_columns)

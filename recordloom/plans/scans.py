"""Raw scans of the keyed tables, for replays and debugging."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.text import byte_length
from recordloom.operators.ranges import compute_balanced_ranges
from recordloom.records import party, provider
from recordloom.sinks.files import write_parquet
from recordloom.sources.keyed import Scan, get_latest_cells, scan_records
from recordloom.sources.tables import read_table, create_small_dataframe
from recordloom.workspace import run_concurrently, new_scratch_path

_DOCUMENT_COLUMNS = {
    "party_records": party.DOCUMENT,
    "provider_records": provider.DOCUMENT,
}
_SCAN_PLAN_SCHEMA = (
    "source_table string, range_no int, start_key string, stop_key string, n_rows bigint, "
    "n_bytes bigint, table_rows bigint, table_bytes bigint"
)

APRIL_TO_SEPTEMBER_LOADS_SQL = """
SELECT rowkey, raw_msg, cell_ts, sender_id
FROM provider_records
WHERE rowkey >= '1711929600000' AND rowkey < '1727740800000'
"""


def provider_key_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "1711929600000",
    stop: str | None = "1727740800000",
    columns: Sequence[str] = ("raw_msg", "cell_ts", "sender_id"),
) -> DataFrame:
    """Read the raw provider messages in a row-key range.

    Keys are prefixed with their load time in epoch milliseconds, so a key range selects a load
    period (April to September 2024 by default). A bound that is None or empty is ignored.
    """
    scan = Scan(start or None, stop or None)
    return scan_records(read_table(spark, data_dir, "provider_records"), scan, columns)


def cell_column_scan(
    spark: SparkSession,
    data_dir: str,
    family: str = party.CELL_FAMILY,
    status_column: str = party.STATUS_CELL,
    document_column: str = party.DOCUMENT_CELL,
) -> DataFrame:
    """Pivot the party cell log to one row per key with its latest status and latest document."""
    cells = read_table(spark, data_dir, "party_cells")
    latest = get_latest_cells(
        cells, family, {"status": status_column, "document": document_column}
    )
    return latest.selectExpr(
        "rowkey",
        "status.value AS status",
        "document.value AS raw_xml",
        "status.cell_ts AS status_ts",
        "document.cell_ts AS xml_ts",
    )


def key_range_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tables: Sequence[str] = tuple(_DOCUMENT_COLUMNS),
    n_ranges: int = 16,
) -> DataFrame:
    """Split each keyed table into row-key ranges of similar byte size, for balanced exports.

    Pass a range's ``start_key`` and ``stop_key`` to an export as its start and stop bounds.
    """
    if unknown := set(tables) - set(_DOCUMENT_COLUMNS):
        raise ValueError(f"not among the keyed tables: {sorted(unknown)}")

    def plan_ranges(name: str) -> list[dict]:
        row_bytes = byte_length("rowkey") + F.zeroifnull(
            byte_length(_DOCUMENT_COLUMNS[name])
        )
        sizes = (
            read_table(spark, data_dir, name)
            .select("rowkey", row_bytes)
            .toDF("key", "weight")
        )
        ranges = compute_balanced_ranges(sizes, n_ranges)
        n_rows, n_bytes = (
            sum(r[metric] for r in ranges) for metric in ("n_rows", "weight")
        )
        return [
            {
                "source_table": name,
                "range_no": range_no,
                "start_key": key_range["start"],
                "stop_key": key_range["stop"],
                "n_rows": key_range["n_rows"],
                "n_bytes": key_range["weight"],
                "table_rows": n_rows,
                "table_bytes": n_bytes,
            }
            for range_no, key_range in enumerate(ranges, 1)
        ]

    plans = run_concurrently(
        spark, *(partial(plan_ranges, name) for name in dict.fromkeys(tables))
    )
    plan_df = create_small_dataframe(spark, chain(*plans), _SCAN_PLAN_SCHEMA).coalesce(
        1
    )
    return write_parquet(
        plan_df, f"{output or new_scratch_path(spark, 'ranges')}/records"
    ).rows

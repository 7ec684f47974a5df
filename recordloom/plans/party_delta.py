"""Incremental party export, so that consumers can apply changes instead of doing a full reload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.arrays import names_where
from recordloom.operators.bloom import BloomFilter
from recordloom.operators.documents import parse_documents
from recordloom.records import party
from recordloom.records.exported import RecordSpec, party_extended_record
from recordloom.sinks.files import write_parquet
from recordloom.sources.keyed import get_latest_cells
from recordloom.sources.tables import read_table
from recordloom.workspace import checkpoint_counted, new_scratch_path


def compute_record_changes(
    snapshot: DataFrame, cells: DataFrame, spec: RecordSpec
) -> DataFrame:
    """Diff the export of live parties before and after applying the cell log to the snapshot.

    ``change`` is ``insert``, ``update`` or ``delete``. Rows carry the new field values, or the last
    exported values for a delete; updates list their ``changed_fields``. A Bloom filter prunes the
    snapshot to parties with logged writes, which are parsed before any join. Only the latest
    logged document for each party is parsed.
    """
    columns = {"new_status": party.STATUS_CELL, "new_document": party.DOCUMENT_CELL}
    updates, n_updates = checkpoint_counted(
        get_latest_cells(cells, party.CELL_FAMILY, columns)
    )
    candidates = BloomFilter(updates, ["rowkey"], n_updates).passing(snapshot)
    existing = _with_record(candidates, party.DOCUMENT, spec).select(
        "rowkey",
        _version(F.col("status"), F.isnotnull("status")).alias("old_status"),
        _version(F.col("record"), F.isnotnull(party.DOCUMENT)).alias("old_record"),
    )
    incoming = _with_record(
        updates.select("rowkey", "new_status", "new_document.*"), "value", spec
    )
    new_record = _version(F.col("record"), F.isnotnull("value")).alias("new_record")
    joined = incoming.select("rowkey", "new_status", new_record).join(
        existing, "rowkey", "left"
    )
    compared = joined.select(
        "rowkey",
        _record_if_live(F.col("old_status"), F.col("old_record")).alias("before"),
        _record_if_live(_latest_version("status"), _latest_version("record")).alias(
            "after"
        ),
    )

    before, after = F.col("before"), F.col("after")
    change = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_fields = names_where(
        {name: before[name] != after[name] for name in spec.fields}
    )
    return compared.filter(~before.eqNullSafe(after)).select(
        "rowkey",
        change.alias("change"),
        changed_fields.alias("changed_fields"),
        *(F.coalesce(after[name], before[name]).alias(name) for name in spec.fields),
    )


def party_delta_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export to Parquet only the party records that the cell log inserts, updates or deletes."""
    snapshot, cells = (
        read_table(spark, data_dir, n) for n in ("party_records", "party_cells")
    )
    changes = compute_record_changes(snapshot, cells, party_extended_record())
    return write_parquet(
        changes, f"{output or new_scratch_path(spark, 'delta')}/records"
    ).rows


def _with_record(df: DataFrame, column: str, spec: RecordSpec) -> DataFrame:
    fields = F.struct(*(value.alias(name) for name, value in spec.fields.items()))
    parsed = parse_documents(df, column, spec.layout)
    return parsed.withColumn("record", F.when(F.col("readable"), fields))


def _version(value: Column, exists: Column) -> Column:
    return F.when(exists, F.struct("cell_ts", value.alias("value")))


def _latest_version(name: str) -> Column:
    """Return the latest version by ``cell_ts``, preferring the cell log on a tie."""
    old = F.col(f"old_{name}")
    new = F.col(f"new_{name}")
    return F.when(new.isNull() | (old["cell_ts"] > new["cell_ts"]), old).otherwise(new)


def _record_if_live(status: Column, record: Column) -> Column:
    return F.when(~status["value"].eqNullSafe(party.DELETED), record["value"])

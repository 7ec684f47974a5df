"""Erase deleted parties from stored copies of the tables that reference them.

The rows to remove are identified once, before any table changes, and saved to an audit table. Each
table is then rewritten using only the audit, so a run interrupted between tables can resume even
if the rows used to identify the deleted parties have already been erased.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.operators.bloom import BloomFilter
from recordloom.operators.documents import parse_readable_documents
from recordloom.operators.skew import lookup_join
from recordloom.records import party, service
from recordloom.sinks.files import replace_table
from recordloom.sinks.ledger import Ledger
from recordloom.sources.keyed import cell_versions
from recordloom.sources.tables import read_table
from recordloom.sources.text import with_fields
from recordloom.workspace import checkpoint, run_concurrently, new_scratch_path

# Per-table SQL expression for the record key used in the audit.
RECORD_KEYS = {
    "party_records": "rowkey",
    "party_cells": "rowkey",
    "match_reviews": "string(review_id)",
    "pipe_rows": "concat(file_name, ':', line_no)",
}
_AUDIT_SCHEMA = "source_table string, record_key string, n_removed bigint"


def party_erasure_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Erase deleted parties from copies of four tables, and return an audit of the removed rows.

    The copies are written to ``<output>/tables`` and the audit to ``<output>/audit``. Rerun with
    the same output to resume an interrupted run. The erasure is permanent only after you purge
    ``<output>/tables/_replaced``, which holds the previous versions of the copies.
    """
    output = output or new_scratch_path(spark, "erasure")
    copies = f"{output}/tables"
    ledger = Ledger(spark, f"{output}/steps")

    def copy_table(name: str) -> int:
        return replace_table(
            read_table(spark, data_dir, name), copies, f"{name}.parquet"
        ).n_rows

    if "decided" not in ledger.finished():
        row_counts = run_concurrently(
            spark, *(partial(copy_table, name) for name in RECORD_KEYS)
        )
        replace_table(_rows_to_remove(spark, copies), output, "audit")
        ledger.record("decided", dict(zip(RECORD_KEYS, row_counts)))
    audit = spark.read.schema(_AUDIT_SCHEMA).parquet(f"{output}/audit")
    for name, n_input in ledger.facts("decided").items():
        if name not in ledger.finished():
            ledger.record(name, _erase_rows(copies, name, audit, n_input))
    return audit


def _erase_rows(
    copies: str, name: str, audit: DataFrame, n_input: int
) -> dict[str, int]:
    """Rewrite a table copy without the audited rows, provided that the row counts reconcile."""
    audit_entries = audit.filter(F.col("source_table") == name)
    n_keys, n_removed = audit_entries.agg(
        F.count("*"), F.zeroifnull(F.sum("n_removed"))
    ).first()
    df = _with_record_key(read_table(audit.sparkSession, copies, name), name)
    join_keys = ["record_key"]
    bloom_filter = BloomFilter(audit_entries, join_keys, n_keys)
    false_positives = lookup_join(
        bloom_filter.passing(df), audit_entries.select(join_keys), join_keys, "anti"
    )
    remaining = bloom_filter.failing(df).unionByName(false_positives).drop("record_key")
    result = replace_table(
        remaining, copies, f"{name}.parquet", n_expected=n_input - n_removed
    )
    return {"n_input": n_input, "n_removed": n_removed, "n_remaining": result.n_rows}


def _rows_to_remove(spark: SparkSession, copies: str) -> DataFrame:
    records, cells, reviews, lines = (
        read_table(spark, copies, name) for name in RECORD_KEYS
    )
    erased_keys = checkpoint(_erased_parties(records, cells))
    review_rowkeys = F.explode(F.array("left_rowkey", "right_rowkey")).alias("rowkey")

    def filter_to_erased(df: DataFrame) -> DataFrame:
        return lookup_join(df, erased_keys, ["rowkey"], "semi")

    removal_dfs = (
        filter_to_erased(records.select("rowkey")),
        filter_to_erased(cells.select("rowkey", "cell_ts")),
        filter_to_erased(reviews.select("review_id", review_rowkeys))
        .select("review_id")
        .distinct(),
        lookup_join(
            _extract_member_keys(lines),
            _exclusive_source_keys(records, erased_keys),
            list(party.SOURCE_KEY),
            "semi",
        ),
    )
    audit_dfs = (
        _with_record_key(df, name).select(
            F.lit(name).alias("source_table"), "record_key"
        )
        for name, df in zip(RECORD_KEYS, removal_dfs)
    )
    entries = reduce(DataFrame.union, audit_dfs).groupBy("source_table", "record_key")
    return entries.agg(F.count("*").alias("n_removed"))


def _erased_parties(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the row keys whose latest status is deleted. The cell log wins timestamp ties."""
    snapshot = records.filter("status IS NOT NULL")
    status_cells = cell_versions(cells, party.CELL_FAMILY, [party.STATUS_CELL])
    statuses = snapshot.selectExpr(
        "rowkey", "cell_ts", "false AS logged", "status"
    ).union(status_cells.selectExpr("rowkey", "cell_ts", "true", "value"))
    latest_status = F.max(F.struct("cell_ts", "logged", "status"))["status"].alias(
        "status"
    )
    parties = statuses.groupBy("rowkey").agg(latest_status)
    return parties.filter(F.col("status") == party.DELETED).select("rowkey")


def _exclusive_source_keys(records: DataFrame, erased_keys: DataFrame) -> DataFrame:
    """Return the source keys referenced only by erased parties."""
    documents = records.select("rowkey", party.DOCUMENT)
    parties = parse_readable_documents(
        documents, party.DOCUMENT, party.layout("source_keys")
    )
    flagged = lookup_join(
        parties, erased_keys.withColumn("erased", F.lit(True)), ["rowkey"], "left"
    )
    references = flagged.select(F.inline(party.complete_keys("source_keys")), "erased")
    source_keys = references.groupBy(*party.SOURCE_KEY).agg(
        F.every(F.isnotnull("erased")).alias("own")
    )
    return source_keys.filter("own").drop("own")


def _extract_member_keys(lines: DataFrame) -> DataFrame:
    """Return the position and member source key of each line with the expected field count."""
    system_index, member_index = (
        service.FIELDS.index(name) for name in ("member_system", "member_id")
    )
    valid_lines = with_fields(lines).filter(F.size("fields") == service.WIDTH)
    return valid_lines.selectExpr(
        *service.LINE_ORDER,
        f"fields[{system_index}] AS source_system",
        f"fields[{member_index}] AS source_id",
    )


def _with_record_key(df: DataFrame, table: str) -> DataFrame:
    return df.withColumn("record_key", F.expr(RECORD_KEYS[table]))

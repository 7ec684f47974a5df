"""Update snapshots incrementally from change logs instead of re-extracting them."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.operators.documents import parse_documents
from recordloom.operators.latest import get_latest_records
from recordloom.operators.ranges import filter_key_range, compute_range_bounds
from recordloom.records import party
from recordloom.sinks.store import Store, Table
from recordloom.sources.keyed import get_latest_cells
from recordloom.sources.tables import SCHEMAS, read_table
from recordloom.workspace import checkpoint, new_scratch_path

_PARTY_FIELDS = ("entity_id", "first_name", "last_name", "ssn")
_REMEMBERED_RANGES = 64

# Each version struct starts with its ordering fields, so max() selects the latest version.
PARTIES = Table(
    "parties",
    "rowkey string, status struct<cell_ts: timestamp, logged: boolean, status: string>, "
    "document struct<cell_ts: timestamp, logged: boolean, readable: boolean, entity_id: string, "
    "first_name: string, last_name: string, ssn: string>",
    lambda df: df.groupBy("rowkey").agg(
        F.max("status").alias("status"), F.max("document").alias("document")
    ),
)

# Deleted rows are kept as tombstones so that a late-arriving older update cannot restore them.
OPPORTUNITIES = Table(
    "opportunities",
    f"{SCHEMAS['opportunities']}, last_change_id bigint, deleted boolean",
    lambda df: get_latest_records(df, ["opportunity_id"], ["last_change_id"]),
)

CHANGED_OPPORTUNITIES_SQL = """
SELECT * EXCLUDE (change_id, change_op), change_id AS last_change_id
FROM (SELECT * FROM opportunities UNION ALL BY NAME SELECT * FROM opportunity_changes)
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY change_id DESC NULLS LAST) = 1
    AND change_op IS DISTINCT FROM 'D'
"""


def store_party_snapshot(store: Store, records: DataFrame) -> None:
    """Initialize the parties table from the snapshot, unless the table already exists."""
    if not store.holds(PARTIES):
        snapshot = records.withColumn("status_ts", F.col("cell_ts"))
        store.commit({PARTIES: _party_versions(snapshot, logged=False)})


def merge_party_cells(store: Store, cells: DataFrame) -> None:
    """Merge cell writes. The latest version wins; on a tie, the log overrides the snapshot."""
    columns = {"status": party.STATUS_CELL, "document": party.DOCUMENT_CELL}
    updates = checkpoint(
        get_latest_cells(cells, party.CELL_FAMILY, columns)
    ).selectExpr(
        "rowkey",
        "status.value AS status",
        "status.cell_ts AS status_ts",
        f"document.value AS {party.DOCUMENT}",
        "document.cell_ts",
    )
    store.commit({PARTIES: _party_versions(updates, logged=True)})


def read_parties(store: Store) -> DataFrame:
    """Return the stored parties, excluding deleted ones."""
    parties = store.read(PARTIES).filter(
        ~F.col("status.status").eqNullSafe(party.DELETED)
    )
    return parties.select(
        "rowkey",
        "status.status",
        F.greatest("status.cell_ts", "document.cell_ts").alias("updated_at"),
        F.col("document.readable").eqNullSafe(True).alias("readable"),
        *(f"document.{name}" for name in _PARTY_FIELDS),
    )


def party_cell_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the party snapshot from the log of cell writes.

    Status and document are resolved independently. If the latest document is unreadable, the
    party's fields are null; there is no fallback to an older document.
    """
    store = Store(spark, output or new_scratch_path(spark, "parties"))
    store_party_snapshot(store, read_table(spark, data_dir, "party_records"))
    merge_party_cells(store, read_table(spark, data_dir, "party_cells"))
    return read_parties(store)


def snapshot_to_opportunity_rows(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to the stored table's schema, versioned as older than any change."""
    return snapshot.selectExpr(
        "*", "bigint(NULL) AS last_change_id", "false AS deleted"
    )


def changes_to_opportunity_rows(changes: DataFrame) -> DataFrame:
    """Convert change log rows to the stored table's schema."""
    versioned = changes.selectExpr(
        "*", "change_id AS last_change_id", "change_op = 'D' AS deleted"
    )
    return versioned.drop("change_id", "change_op")


def merge_opportunity_changes(
    store: Store, changes: DataFrame, **progress: object
) -> None:
    """Apply one batch of changes. Batches may overlap, be replayed or arrive out of order."""
    store.commit({OPPORTUNITIES: changes_to_opportunity_rows(changes)}, **progress)


def read_opportunities(store: Store) -> DataFrame:
    """Return the stored opportunities, excluding deleted ones."""
    return store.read(OPPORTUNITIES).filter("NOT deleted").drop("deleted")


def apply_pending_changes(store: Store, changes: DataFrame, n_batches: int) -> None:
    """Apply the unprocessed changes from a growing change log to the store.

    New changes are batched by change id range. To handle late-arriving changes, the store tracks
    each range's row count, and a range is reapplied if it has grown. The oldest ranges are merged
    to limit the number tracked.
    """
    applied_counts = dict(store.progress.get("batches", []))
    for oldest_bound, next_bound in pairwise(
        sorted(applied_counts)[:-_REMEMBERED_RANGES]
    ):
        applied_counts[next_bound] += applied_counts.pop(oldest_bound)
    new_changes = filter_key_range(
        changes, "change_id", max(applied_counts, default=None)
    )
    upper_bounds = sorted(applied_counts) + compute_range_bounds(
        new_changes, "change_id", n_batches
    )
    batch_index = F.size(
        F.filter(F.lit(upper_bounds), lambda bound: bound < F.col("change_id"))
    )
    batch_counts = dict(changes.groupBy(batch_index).count().collect())
    for i, (lower, upper) in enumerate(pairwise([None, *upper_bounds])):
        if i in batch_counts and batch_counts[i] != applied_counts.get(upper):
            applied_counts[upper] = batch_counts[i]
            batch = filter_key_range(changes, "change_id", lower, upper)
            merge_opportunity_changes(
                store, batch, batches=list(applied_counts.items())
            )


def opportunity_change_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Apply the sales table's new inserts, updates and deletes to a stored copy, and return it."""
    store = Store(spark, output or new_scratch_path(spark, "opportunities"))
    if not store.holds(OPPORTUNITIES):
        snapshot = read_table(spark, data_dir, "opportunities")
        store.commit({OPPORTUNITIES: snapshot_to_opportunity_rows(snapshot)})
    apply_pending_changes(
        store, read_table(spark, data_dir, "opportunity_changes"), n_batches
    )
    return read_opportunities(store)


def _party_versions(df: DataFrame, logged: bool) -> DataFrame:
    has_status = F.isnotnull("status")
    has_document = F.isnotnull(party.DOCUMENT)
    layout = party.layout(*_PARTY_FIELDS)
    parsed = parse_documents(
        df.filter(has_status | has_document), party.DOCUMENT, layout
    )
    is_logged = F.lit(logged).alias("logged")
    status = F.struct(F.col("status_ts").alias("cell_ts"), is_logged, "status")
    document = F.struct("cell_ts", is_logged, "readable", *_PARTY_FIELDS)
    return parsed.select(
        "rowkey",
        F.when(has_status, status).alias("status"),
        F.when(has_document, document).alias("document"),
    )

"""Version history of party documents, as-of joined to the status in effect at write time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordloom.operators.documents import validate_and_split_documents
from recordloom.operators.latest import get_latest_records
from recordloom.operators.ordered import previous_non_null, scan_in_order
from recordloom.records import party
from recordloom.sinks.store import Changes, Store, Table
from recordloom.sources.keyed import cell_versions
from recordloom.streaming.runner import stream_to_store

_FIELDS = ("entity_id", "first_name", "last_name", "zip")

# A late status can only increase a version's status_ts, so keep the row with the latest one.
VERSIONS = Table(
    "versions",
    "rowkey string, cell_ts timestamp, entity_id string, first_name string, last_name string, "
    "zip string, status string, status_ts timestamp",
    lambda df: get_latest_records(df, ["rowkey", "cell_ts"], ["status_ts"]),
    key="rowkey",
    time="cell_ts",
)
STATUSES = Table(
    "statuses",
    "rowkey string, cell_ts timestamp, status string",
    lambda df: df.distinct(),
    key="rowkey",
)
QUARANTINE = Table(
    "quarantine",
    "rowkey string, cell_ts timestamp, raw_xml string, reason string",
    lambda df: df.distinct(),
)


def keep_party_versions(
    cells: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each party document version with its status, regardless of cell arrival order."""
    return stream_to_store(cells, output, _version_changes, every)


def read_party_versions(spark: SparkSession, output: str) -> DataFrame:
    """Read the parsed versions, each with its as-of status based on the data received so far."""
    return Store(spark, output).read(VERSIONS)


def _version_changes(store: Store, cells: DataFrame) -> Changes:
    def get_column_versions(qualifier: str, alias: str) -> DataFrame:
        versions = cell_versions(cells, party.CELL_FAMILY, [qualifier])
        return versions.select("rowkey", "cell_ts", F.col("value").alias(alias))

    statuses = get_column_versions(party.STATUS_CELL, "status")
    documents = get_column_versions(party.DOCUMENT_CELL, party.DOCUMENT)
    validation = validate_and_split_documents(
        documents, party.DOCUMENT, party.layout(*_FIELDS)
    )

    # New documents need the stored statuses, and new statuses may correct stored versions.
    stored_statuses = store.look_up(
        STATUSES,
        _earliest_timestamp_per_key(validation.accepted),
        _statuses_effective_since,
    )
    stored_versions = store.look_up(VERSIONS, _earliest_timestamp_per_key(statuses))
    versions = stored_versions.unionByName(
        validation.accepted, allowMissingColumns=True
    )
    return {
        VERSIONS: _join_statuses_as_of(versions, stored_statuses.unionByName(statuses)),
        STATUSES: statuses,
        QUARANTINE: validation.rejected,
    }


def _earliest_timestamp_per_key(cells: DataFrame) -> DataFrame:
    return cells.groupBy("rowkey").agg(F.min("cell_ts").alias("since"))


def _statuses_effective_since(statuses: DataFrame) -> DataFrame:
    """Return each key's latest status at or before ``since``, plus all later statuses."""
    clamped_df = statuses.withColumn("begins", F.greatest("cell_ts", "since"))
    return get_latest_records(clamped_df, ["rowkey", "begins"], ["cell_ts"])


def _join_statuses_as_of(versions: DataFrame, statuses: DataFrame) -> DataFrame:
    """As-of join versions to statuses, omitting versions whose status is already up to date."""
    status_events_df = statuses.selectExpr(
        "rowkey", "cell_ts", "struct(status, cell_ts AS status_ts) AS written"
    )
    timeline_df = versions.unionByName(
        status_events_df, allowMissingColumns=True
    ).distinct()
    joined_df = scan_in_order(
        timeline_df.withColumn("is_document", F.isnull("written")),
        ["rowkey"],
        ["cell_ts", "is_document"],
        in_force=previous_non_null(F.col("written")),
    )
    upserts_df = joined_df.filter(
        "is_document AND (status_ts IS NULL OR in_force.status_ts > status_ts)"
    )
    return upserts_df.select("rowkey", "cell_ts", *_FIELDS, "in_force.*")

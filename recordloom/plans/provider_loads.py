"""Incremental loads for the provider tables.

Row keys are prefixed with their load time, so the last merged key acts as a high-water mark.
Late-arriving and redelivered messages produce the same tables as in-order, single delivery.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.functions.arrays import sorted_distinct_values
from recordloom.functions.text import default_if_null
from recordloom.operators.documents import validate_and_split_documents
from recordloom.operators.latest import get_latest_records
from recordloom.operators.ordered import count_before, next_value, scan_runs
from recordloom.operators.ranges import filter_key_range, compute_range_bounds
from recordloom.records import provider
from recordloom.sinks.store import (
    Changes,
    Store,
    Table,
    retractable_table,
    build_replacement_delta,
)
from recordloom.sources.tables import read_table
from recordloom.workspace import checkpoint, new_scratch_path, releasing_stages, stage

_STATE_FIELDS = ("first_name", "last_name", "npi_id", "organization_ids")
_STATE_SCHEMA = (
    "first_name string, last_name string, npi_id string, organization_ids array<string>"
)

PROVIDERS = Table(
    "providers",
    "entity_id string, rowkey string, cell_ts timestamp, first_name string, middle_name string, "
    "last_name string, birth_date string, ssn string, npi_id string, n_roles int, "
    "first_seen timestamp",
    lambda df: get_latest_records(
        df, ["entity_id"], provider.MESSAGE_ORDER, first_seen=F.min("first_seen")
    ),
)
QUARANTINE = Table(
    "quarantine",
    "rowkey string, cell_ts timestamp, raw_msg string, reason string",
    lambda df: df.distinct(),
)

# Retain the state at every timestamp, because a late-arriving message can split a version in two.
STATES = Table(
    "states",
    f"entity_id string, cell_ts timestamp, rowkey string, {_STATE_SCHEMA}",
    lambda df: get_latest_records(df, ["entity_id", "cell_ts"], ["rowkey"]),
    key="entity_id",
    time="cell_ts",
)
VERSIONS = retractable_table(
    "versions",
    f"entity_id string, version_no int, valid_from timestamp, valid_to timestamp, {_STATE_SCHEMA}",
    key="entity_id",
    time="valid_to",
)


def merge_new_loads(
    store: Store,
    messages: DataFrame,
    get_changes: Callable[[Store, DataFrame], Changes],
    n_loads: int,
) -> None:
    """Split the messages past the high-water mark into batches and commit each batch's changes."""
    last_key = store.progress.get("last_rowkey")
    bounds = compute_range_bounds(
        filter_key_range(messages, "rowkey", last_key), "rowkey", n_loads
    )
    for lower_bound, upper_bound in pairwise([last_key, *bounds]):
        load = filter_key_range(messages, "rowkey", lower_bound, upper_bound)
        with releasing_stages():
            store.commit(get_changes(store, load), last_rowkey=upper_bound)


def current_provider_changes(_store: Store, load: DataFrame) -> Changes:
    """Return a batch's upserts for the current providers table and its rows to quarantine."""
    validated = validate_and_split_documents(
        load.select("rowkey", "cell_ts", provider.DOCUMENT),
        provider.DOCUMENT,
        provider.layout(*provider.IDENTITY_FIELDS, n_roles=xml.count(provider.ROLE)),
        faults={"no_id": default_if_null("entity_id") == ""},
        keep=stage,
    )
    providers = validated.accepted.fillna("").withColumn("first_seen", F.col("cell_ts"))
    return {PROVIDERS: providers, QUARANTINE: validated.rejected}


def history_changes(store: Store, load: DataFrame) -> Changes:
    """Return a batch's provider states and the resulting corrections to the version history."""
    roles = provider.roles("organization_id")
    messages = provider.identified_messages(
        load, "first_name", "last_name", "npi_id", roles=roles
    )
    with_ids = messages.withColumn(
        "organization_ids", sorted_distinct_values("roles.organization_id")
    )
    new_states = checkpoint(with_ids.drop("roles").fillna(""))
    min_timestamps = new_states.groupBy("entity_id").agg(
        F.min("cell_ts").alias("since")
    )
    # Versions that ended before the batch's earliest message never need to be recomputed.
    affected_versions = checkpoint(store.look_up(VERSIONS, min_timestamps))
    stored_states = store.look_up(STATES, min_timestamps)
    new_versions = _build_version_history(
        stored_states.unionByName(new_states), affected_versions
    )
    return {
        STATES: new_states,
        VERSIONS: build_replacement_delta(affected_versions, new_versions),
    }


def provider_incremental_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert new messages into the current providers table and return the updated table."""
    store = Store(spark, output or new_scratch_path(spark, "providers"))
    messages = read_table(spark, data_dir, "provider_records")
    merge_new_loads(store, messages, current_provider_changes, n_loads)
    return store.read(PROVIDERS)


def provider_history_build(
    spark: SparkSession, data_dir: str, output: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Merge new messages into the SCD Type 2 history of names, NPIs and organizations.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    """
    store = Store(spark, output or new_scratch_path(spark, "history"))
    messages = read_table(spark, data_dir, "provider_records")
    merge_new_loads(store, messages, history_changes, n_loads)
    return store.read(VERSIONS)


def _build_version_history(
    states: DataFrame, affected_versions: DataFrame
) -> DataFrame:
    """Build versions from ``states``, continuing from each provider's first affected version."""
    first = get_latest_records(
        affected_versions.withColumn("age", -F.col("version_no")),
        ["entity_id"],
        ["age"],
    )
    # The seed row's weight counts all versions up to and including it. Its row key is null, so a
    # state with the same timestamp takes precedence.
    seed = first.selectExpr(
        "entity_id", "valid_from AS cell_ts", *_STATE_FIELDS, "version_no AS weight"
    )
    timeline = STATES.combine(
        states.withColumn("weight", F.lit(1)).unionByName(seed, True)
    )
    scan_exprs = {
        "n_before": count_before(F.col("weight")),
        "valid_to": next_value(F.col("cell_ts")),
    }
    versions = scan_runs(
        timeline.drop("rowkey"), ["entity_id"], ["cell_ts"], _STATE_FIELDS, **scan_exprs
    )
    return versions.selectExpr(
        "entity_id",
        "int(n_before + weight) AS version_no",
        "cell_ts AS valid_from",
        "valid_to",
        *_STATE_FIELDS,
    )

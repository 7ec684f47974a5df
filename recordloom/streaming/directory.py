"""Incrementally maintained directory of providers and the organizations where they practise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordloom.functions.arrays import sorted_distinct_values
from recordloom.records import provider
from recordloom.sinks.store import (
    Changes,
    Store,
    retractable_table,
    build_replacement_delta,
)
from recordloom.streaming.runner import stream_to_store
from recordloom.workspace import checkpoint

# A provider without organizations keeps a tombstone row with a null organization_id. It records
# the latest message's timestamp, so that an older message cannot restore retracted entries.
DIRECTORY = retractable_table(
    "directory",
    "entity_id string, organization_id string, n_roles int, last_name string, npi_id string, "
    "as_of timestamp, rowkey string",
    key="entity_id",
)


def keep_directory(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one directory entry per organization in each provider's latest message."""
    return stream_to_store(messages, output, _directory_changes, every)


def read_directory(spark: SparkSession, output: str) -> DataFrame:
    """Read the current directory, excluding tombstone rows."""
    return (
        Store(spark, output)
        .read(DIRECTORY)
        .filter("organization_id IS NOT NULL")
        .drop("rowkey")
    )


def _directory_changes(store: Store, batch: DataFrame) -> Changes:
    incoming_df = checkpoint(_entries(batch))
    stored_df = checkpoint(
        store.look_up(DIRECTORY, incoming_df.select("entity_id").distinct())
    )
    # Each window partition has entries from at most two messages: one stored and one incoming.
    latest_first = Window.partitionBy("entity_id").orderBy(
        F.desc("as_of"), F.desc("rowkey")
    )
    ranked_df = stored_df.unionByName(incoming_df).withColumn(
        "rank", F.rank().over(latest_first)
    )
    return {
        DIRECTORY: build_replacement_delta(
            stored_df, ranked_df.filter("rank = 1").drop("rank").distinct()
        )
    }


def _entries(batch: DataFrame) -> DataFrame:
    roles = provider.roles("organization_id")
    providers = provider.current_messages(
        batch, "last_name", "npi_id", roles=roles
    ).fillna("")
    org_ids = F.col("roles.organization_id")
    n_roles = F.size(
        F.filter(org_ids, lambda org_id: org_id == F.col("organization_id"))
    )
    return providers.withColumn(
        "organization_id", F.explode_outer(sorted_distinct_values(org_ids))
    ).select(
        "entity_id",
        "organization_id",
        n_roles.alias("n_roles"),
        "last_name",
        "npi_id",
        F.col("cell_ts").alias("as_of"),
        "rowkey",
    )

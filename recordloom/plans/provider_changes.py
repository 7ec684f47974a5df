"""Provider change detection between points in time and between consecutive messages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.functions.arrays import names_where, sorted_distinct_values
from recordloom.operators.ordered import previous_non_null, scan_in_order
from recordloom.records import provider
from recordloom.sources.tables import read_table


def provider_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Return providers added, or whose identity or organizations changed, since ``as_of``."""
    messages = provider.identified_messages(
        read_table(spark, data_dir, "provider_records"),
        *provider.IDENTITY_FIELDS,
        roles=provider.roles("organization_id"),
    )
    state = F.struct(*provider.IDENTITY_FIELDS, "organizations")
    sort_key = F.struct(*provider.MESSAGE_ORDER)
    snapshots = (
        messages.fillna("")
        .withColumn("organizations", sorted_distinct_values("roles.organization_id"))
        .groupBy("entity_id")
        .agg(
            F.max_by(state, sort_key).alias("now"),
            F.max_by(state, F.when(F.col("cell_ts") < as_of, sort_key)).alias(
                "earlier"
            ),
        )
    )
    after, before = F.col("now"), F.col("earlier")
    previous_orgs = F.coalesce(before["organizations"], F.array())
    changed_fields = names_where(
        {name: after[name] != before[name] for name in provider.IDENTITY_FIELDS}
    )
    return snapshots.filter(~after.eqNullSafe(before)).select(
        "entity_id",
        F.when(before.isNull(), "added").otherwise("changed").alias("change"),
        changed_fields.alias("changed_fields"),
        F.array_except(after["organizations"], previous_orgs).alias("joined"),
        F.array_except(previous_orgs, after["organizations"]).alias("departed"),
    )


def provider_changed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of the XML paths that each message added, removed or changed.

    Paths are compared by their lists of leaf text values within the provider element, so headers,
    envelopes, namespace prefixes and indentation are ignored. Each list's length and hash are
    shuffled instead of its values.
    """
    records = read_table(spark, data_dir, "provider_records")
    messages = provider.identified_messages(
        records, paths=xml.texts_by_path(provider.PROVIDER)
    )
    summaries = messages.withColumns(
        {
            "paths": F.map_keys("paths"),
            "lengths": F.transform(F.map_values("paths"), F.size),
            "digests": F.transform(
                F.map_entries("paths"), lambda entry: F.xxhash64(entry)
            ),
        }
    )
    current = F.struct("rowkey", "paths", "lengths", "digests")
    previous = F.col("previous")
    with_previous = scan_in_order(
        summaries,
        ["entity_id"],
        provider.MESSAGE_ORDER,
        previous=previous_non_null(current),
    )

    def pair_lengths(_path: Column, before: Column, after: Column) -> Column:
        return F.struct(
            F.zeroifnull(before).alias("n_before"), F.zeroifnull(after).alias("n_after")
        )

    old_paths = _differing_paths(previous, current)
    new_paths = _differing_paths(current, previous)
    paths = F.explode(F.map_zip_with(old_paths, new_paths, pair_lengths))
    changes = with_previous.select(
        "rowkey", "entity_id", "previous", paths.alias("path", "lengths")
    )
    change = (
        F.when(F.col("lengths.n_before") == 0, "added")
        .when(F.col("lengths.n_after") == 0, "removed")
        .otherwise("changed")
    )
    return changes.select(
        "rowkey",
        F.substr("path", F.lit(2)).alias("xml_path"),
        "entity_id",
        F.col("previous.rowkey").alias("previous_rowkey"),
        change.alias("change"),
        "lengths.*",
    )


def _differing_paths(message: Column, other: Column) -> Column:
    """Return a path-to-length map of the paths in ``message`` that ``other`` lacks or differs on.

    Each digest covers a path and its content, which avoids name lookups for the many unchanged paths.
    """

    def lookup_entry(digest: Column) -> Column:
        index = F.array_position(message["digests"], digest) - 1
        return F.struct(message["paths"][index], message["lengths"][index])

    unmatched_digests = F.array_except(message["digests"], other["digests"])
    return F.map_from_entries(F.transform(unmatched_digests, lookup_entry))

"""Organization reports derived from providers' current roles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.arrays import sorted_distinct_values
from recordloom.operators.graph import compute_hop_distances
from recordloom.records import provider
from recordloom.sinks.files import write_parquet
from recordloom.sources.tables import read_table
from recordloom.workspace import checkpoint, new_scratch_path


def organization_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per organization with its most frequent name, size, states and tax ids."""
    fields = ("organization_id", "organization_name", "zip_part1", "state")
    records = read_table(spark, data_dir, "provider_records")
    roles = provider.current_roles(records, *fields, "tax_type", "tax_id")
    attributes = roles.filter("organization_id != ''").selectExpr(
        *fields, "entity_id", "if(tax_type = 'TIN', tax_id, NULL) AS tin"
    )
    # Pre-aggregate by value to spread very large organizations across tasks and avoid skew.
    unpivoted = attributes.unpivot("organization_id", None, "field", "value").filter(
        "value != ''"
    )
    value_counts = unpivoted.groupBy("organization_id", "field", "value").count()

    def when_field(field: str, value: Column) -> Column:
        return F.when(F.col("field") == field, value)

    value = F.col("value")
    frequency_order = F.struct(F.negative("count"), "value")
    roster = value_counts.groupBy("organization_id").agg(
        F.min_by(value, when_field("organization_name", frequency_order)).alias(
            "organization_name"
        ),
        F.count(when_field("entity_id", value)).alias("n_providers"),
        F.sum(when_field("entity_id", F.col("count"))).alias("n_roles"),
        F.count(when_field("zip_part1", value)).alias("n_zips"),
        F.sort_array(F.collect_list(when_field("state", value))).alias("states"),
        F.sort_array(F.collect_list(when_field("tin", value))).alias("tins"),
    )
    return write_parquet(
        roster, f"{output or new_scratch_path(spark, 'organizations')}/records"
    ).rows


def organization_network_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organization's hop distance to the largest one through shared providers.

    ``via_id`` is the next organization on the path. ``hops`` and ``via_id`` are null if unreachable.
    """
    providers = provider.current_messages(
        read_table(spark, data_dir, "provider_records"),
        roles=provider.roles("organization_id"),
    )
    provider_orgs = providers.select(
        "entity_id", sorted_distinct_values("roles.organization_id").alias("nodes")
    )
    memberships = checkpoint(
        provider_orgs.selectExpr(
            "explode(nodes) AS node", "entity_id AS group", "size(nodes) > 1 AS ties"
        )
    )
    organizations = memberships.groupBy("node").count()
    largest_org = organizations.orderBy(F.desc("count"), "node").limit(1)
    distances = compute_hop_distances(
        largest_org, memberships.filter("ties").drop("ties")
    )
    return organizations.join(distances, "node", "left").selectExpr(
        "node AS organization_id", "hops", "via AS via_id"
    )

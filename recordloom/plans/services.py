"""Load the billed services feed into typed tables and resolve it to master persons and providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.operators.intervals import aggregate_periods_by_day
from recordloom.operators.latest import get_latest_records
from recordloom.operators.skew import salted_join
from recordloom.plans.identifiers import (
    SOURCE_ID,
    merge_identifier_periods,
    identifier_periods,
)
from recordloom.records import party, service
from recordloom.sinks.files import replace_table
from recordloom.sources.tables import read_table
from recordloom.workspace import (
    checkpoint,
    checkpoint_concurrently,
    run_concurrently,
    new_scratch_path,
)

MEMBER_KEY = ("member_system", "member_id")

CORRECTED_SERVICES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY service_id) AS n_versions
FROM ({service.VALID_SERVICES_SQL})
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY file_name DESC, line_no DESC) = 1
"""


def get_latest_services(lines: DataFrame) -> DataFrame:
    """Return the latest valid line for each service ID, with its count of valid versions."""
    valid = service.parse_valid_services(lines)
    return get_latest_records(
        valid, ["service_id"], service.LINE_ORDER, n_versions=F.count("*")
    )


def get_member_owners(party_records: DataFrame, *fields: str) -> DataFrame:
    """Return the ``entity_id`` and ``fields`` of the party that owns each member key."""
    owners = party.resolve_source_key_owners(party_records, *fields).drop("rowkey")
    return owners.withColumnsRenamed(dict(zip(party.SOURCE_KEY, MEMBER_KEY)))


def service_feed_typed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest valid version of each service into a typed table partitioned by month.

    Overwrites ``<output>/records``, and ``<output>/quarantine`` with the invalid lines.
    """
    output = output or new_scratch_path(spark, "services")
    lines = read_table(spark, data_dir, "pipe_rows")
    latest = get_latest_services(lines).withColumn(
        "month_start", F.trunc("service_date", "month")
    )
    # Rebalance to avoid small files while still splitting oversized month partitions.
    by_month = latest.hint("rebalance", "month_start")
    table, _quarantine = run_concurrently(
        spark,
        lambda: replace_table(by_month, output, "records", "month_start"),
        lambda: replace_table(
            service.find_invalid_services(lines), output, "quarantine"
        ),
    )
    return table.rows.drop("month_start")


def service_member_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate services by person and month across source systems.

    Services whose member ID matches no party are grouped under a null ``entity_id``.
    """
    services = get_latest_services(read_table(spark, data_dir, "pipe_rows"))
    # Pre-aggregate to one row per member and month so high-volume members do not skew the join.
    per_member = services.groupBy(
        *MEMBER_KEY, F.trunc("service_date", "month").alias("month_start")
    ).agg(F.count("*").alias("n_services"), F.sum("amount").alias("amount_sum"))
    owners = get_member_owners(read_table(spark, data_dir, "party_records"))
    return (
        per_member.join(owners, list(MEMBER_KEY), "left")
        .groupBy("entity_id", "month_start")
        .agg(
            F.sum("n_services").alias("n_services"),
            F.count_distinct("member_system").alias("n_systems"),
            F.sum("amount_sum").cast("decimal(22,2)").alias("amount_sum"),
        )
    )


def service_provider_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each valid service line to the provider who owned its source ID on the service date.

    The outcome is ``matched``, ``ambiguous`` (the owner with the latest start date is returned),
    ``out_of_period`` or ``unknown``.
    """
    valid = service.parse_valid_services(
        read_table(spark, data_dir, "pipe_rows")
    ).selectExpr(
        *service.LINE_ORDER,
        "service_id",
        "provider_system AS source_name",
        "provider_id AS source_id",
        "service_date AS day",
    )
    id_periods = identifier_periods(read_table(spark, data_dir, "provider_records"))
    (services, n_services), (periods, _) = checkpoint_concurrently(valid, id_periods)
    daily_owners = aggregate_periods_by_day(
        services,
        _build_ownership_periods(periods),
        SOURCE_ID,
        n_providers=F.sum,
        claim=F.min,
    )
    n_providers = F.col("n_providers")
    outcome = (
        F.when(n_providers > 1, "ambiguous")
        .when(n_providers == 1, "matched")
        .when(n_providers == 0, "out_of_period")
        .otherwise("unknown")
    )
    return salted_join(
        services, daily_owners, [*SOURCE_ID, "day"], n_services, "left"
    ).select(
        *service.LINE_ORDER,
        "service_id",
        F.col("day").alias("service_date"),
        "claim.entity_id",
        F.zeroifnull(n_providers).cast("int").alias("n_providers"),
        outcome.alias("outcome"),
    )


def _build_ownership_periods(periods: DataFrame) -> DataFrame:
    """Union three sets of periods that, aggregated by day, determine the ownership of an ID.

    Merged periods count each provider once. Original periods carry a ``claim`` whose minimum has
    the latest start date. A sentinel period covering all dates marks the ID as known.
    """
    bounds = ("first_day", "last_day")
    counts = merge_identifier_periods(periods).selectExpr(
        *SOURCE_ID, *bounds, "1 AS n_providers"
    )
    candidates = periods.selectExpr(
        *SOURCE_ID,
        *bounds,
        "struct(-unix_date(first_day) AS earliness, entity_id) AS claim",
    )
    known_ids = periods.select(*SOURCE_ID).distinct()
    sentinels = known_ids.selectExpr(
        "*",
        "DATE '0001-01-01' AS first_day",
        "DATE '9999-12-31' AS last_day",
        "0 AS n_providers",
    )
    return checkpoint(
        counts.unionByName(sentinels).unionByName(candidates, allowMissingColumns=True)
    )

"""Provider ids from source systems: latest values, validity periods and ownership conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.functions.dates import strict_date
from recordloom.operators.intervals import join_days_to_periods, merge_spans
from recordloom.operators.latest import get_latest_records
from recordloom.records import provider
from recordloom.sources.tables import read_table
from recordloom.workspace import checkpoint

SOURCE_ID = ("source_name", "source_id")

_COMPLETE_ID_FILTER = "source_name != '' AND source_id != ''"


def identifier_periods(records: DataFrame) -> DataFrame:
    """Return the inclusive validity period of each id in each provider's current message.

    An entry must have its own source name, id and start date. Periods without a valid cancel date
    are open-ended; those that end before they start are dropped.
    """
    providers = provider.current_messages(records, identifiers=provider.IDENTIFIERS)
    entries = providers.select("entity_id", F.inline("identifiers")).filter(
        _COMPLETE_ID_FILTER
    )
    max_date = F.expr("DATE '9999-12-31'")
    return entries.select(
        "entity_id",
        *SOURCE_ID,
        strict_date(F.col("start_date")).alias("first_day"),
        F.coalesce(strict_date(F.col("cancel_date")), max_date).alias("last_day"),
    ).filter("first_day <= last_day")


def merge_identifier_periods(periods: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent periods per provider and id.

    Each group comes from a single message, which bounds its size.
    """
    keys = ["entity_id", *SOURCE_ID]
    n_periods = F.count("*").cast("int")
    return merge_spans(
        periods, keys, "first_day", "last_day", F.lit(1), n_periods=n_periods
    )


def provider_identifier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous coverage spans per provider and id, with the gap in days before each."""
    spans = merge_identifier_periods(
        identifier_periods(read_table(spark, data_dir, "provider_records"))
    )
    gap_days = F.datediff("first_day", "previous_end") - 1
    return spans.withColumn("gap_days", gap_days).drop("previous_end")


def provider_identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider pairs that share an id at the same time, with first and last overlap dates."""
    periods = identifier_periods(read_table(spark, data_dir, "provider_records"))
    spans = checkpoint(merge_identifier_periods(periods).select(*periods.columns))
    # Two spans overlap if and only if one starts within the other.
    starts = spans.selectExpr(
        *SOURCE_ID, "first_day AS day", "last_day AS until", "entity_id AS newcomer"
    )
    overlaps = join_days_to_periods(starts, spans, SOURCE_ID).filter(
        "newcomer != entity_id"
    )
    return overlaps.groupBy(
        *SOURCE_ID,
        F.least("entity_id", "newcomer").alias("entity_a"),
        F.greatest("entity_id", "newcomer").alias("entity_b"),
    ).agg(
        F.min("day").alias("first_day"),
        F.max(F.least("last_day", "until")).alias("last_day"),
    )


def provider_latest_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each provider's latest role-level id per source system, across all its messages.

    Selects the latest start date, breaking ties by newest message, then by earliest entry.
    """
    messages = provider.identified_messages(
        read_table(spark, data_dir, "provider_records"),
        entries=xml.struct_array(
            provider.ROLE + provider.ROLE_IDENTIFIER, provider.IDENTIFIER
        ),
    )
    entries = messages.select("*", F.posexplode("entries").alias("at", "entry")).select(
        "entity_id",
        *provider.MESSAGE_ORDER,
        "entry.source_name",
        "entry.source_id",
        strict_date(F.col("entry.start_date")).alias("start_date"),
        F.negative("at").alias("earliness"),
    )
    latest_ids = get_latest_records(
        entries.filter(f"{_COMPLETE_ID_FILTER} AND start_date IS NOT NULL"),
        ["entity_id", "source_name"],
        ["start_date", *provider.MESSAGE_ORDER, "earliness"],
        n_ids=F.count_distinct("source_id"),
    )
    return latest_ids.selectExpr(
        "entity_id",
        "source_name",
        "source_name AS source_code",
        "source_id",
        "start_date",
        "rowkey",
        "n_ids",
    ).replace(provider.SOURCE_CODES, subset=["source_code"])

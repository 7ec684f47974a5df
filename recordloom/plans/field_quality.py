"""Data quality checks for field completeness, validity and consistency in readable documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.dates import utc_month
from recordloom.functions.identity import npi_status, ssn_status
from recordloom.functions.text import comparable, trim_to_null, default_if_null, trimmed
from recordloom.operators.documents import parse_readable_documents
from recordloom.operators.skew import lookup_join, salted_join
from recordloom.records import party, provider
from recordloom.sources.tables import read_table
from recordloom.workspace import checkpoint_counted

_MEASURED_ROLE_FIELDS = (
    "organization_id",
    "organization_name",
    "tax_id",
    "address_line_1",
    "city",
    "state",
    "county",
    "country",
    "latitude",
    "longitude",
)
_QUALITY_CHECK_FIELDS = (*party.NAME_FIELDS, "ssn", "address_line_1", "city", "zip")


def provider_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, empty, blank and populated values for each provider field by month.

    Default values in the exports mask these differences. Message fields are counted once per
    message and role fields once per role.
    """
    records = read_table(spark, data_dir, "provider_records")
    observed = provider.field_observations(
        records, provider.IDENTITY_FIELDS, _MEASURED_ROLE_FIELDS
    )
    value = F.col("field_value")
    is_filled = value.rlike(r"[^\x00-\x20]")
    return observed.groupBy(
        utc_month("cell_ts").alias("month_start"), "field_name"
    ).agg(
        F.count_if(value.isNull()).alias("n_absent"),
        F.count_if(value == "").alias("n_empty"),
        F.count_if((value != "") & ~is_filled).alias("n_blank"),
        F.count_if(is_filled).alias("n_filled"),
        (F.count_if(is_filled) / F.count("*")).alias("filled_share"),
    )


def provider_id_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each provider's current NPI and SSN, and count others with the same valid NPI."""
    records = read_table(spark, data_dir, "provider_records")
    providers = provider.current_messages(records, "npi_id", "ssn")
    validated, n_providers = checkpoint_counted(
        providers.withColumn("npi_id", trim_to_null("npi_id")).select(
            "entity_id",
            "npi_id",
            npi_status(F.col("npi_id")).alias("npi_status"),
            ssn_status("ssn").alias("ssn_status"),
        )
    )
    duplicates = (
        validated.filter("npi_status = 'ok'")
        .groupBy("npi_id")
        .count()
        .filter("count > 1")
    )
    return salted_join(
        validated, duplicates, ["npi_id"], n_providers, "left"
    ).selectExpr(
        *validated.columns,
        "if(npi_status = 'ok', coalesce(count - 1, 0), NULL) AS n_same_npi",
    )


def practice_address_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate current practice addresses against postal data and include the reference values."""
    records = read_table(spark, data_dir, "provider_records")
    roles = provider.current_roles(records, "zip_part1", "city", "state", "county")
    postal_lookup = read_table(spark, data_dir, "postal_areas").selectExpr(
        "zip",
        "city AS postal_city",
        "state_code AS postal_state",
        "county_code AS postal_county",
    )

    def is_mismatch(field: str) -> Column:
        return comparable(field) != F.lower(trimmed(f"postal_{field}"))

    status = F.when(F.isnull("zip"), "no_zip").when(
        F.isnull("postal_state"), "unknown_zip"
    )
    for field in ("state", "county", "city"):
        status = status.when(is_mismatch(field), f"wrong_{field}")
    addresses = roles.withColumn("zip", trim_to_null("zip_part1"))
    return lookup_join(addresses, postal_lookup, ["zip"], "left").select(
        "entity_id",
        "role_no",
        "zip",
        status.otherwise("ok").alias("verdict"),
        "postal_city",
        "postal_state",
        "postal_county",
    )


def provider_carry_over_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that the golden export forward-fills from earlier entries.

    A missing role organization name or identifier field inherits the previous value, which may
    belong to another organization or system. Entries are numbered from 1 in document order.
    Forward-filled empty strings are harmless and are excluded.
    """
    messages = provider.readable_messages(
        read_table(spark, data_dir, "provider_records"),
        roles=provider.roles("organization_name"),
        identifiers=provider.IDENTIFIERS,
    )
    columns = (
        "roles.organization_name",
        *(f"identifiers.{name}" for name in provider.IDENTIFIER),
    )
    keys = ["rowkey", "entity_id"]
    fields = messages.select(*keys, *columns).unpivot(
        keys, None, "field_name", "entries"
    )

    # Each non-null value is forward-filled until the next non-null entry.
    positions = F.array_compact(
        F.transform("entries", lambda v, i: F.when(v.isNotNull(), i + 1))
    )
    bounds = F.array_append(positions, F.size("entries") + 1)

    def build_fill_range(source_position: Column, index: Column) -> Column:
        return F.struct(
            source_position.alias("from_entry_no"),
            F.get("bounds", index + 1).alias("next_no"),
            F.get("entries", source_position - 1).alias("carried_value"),
        )

    fill_ranges = fields.withColumn("bounds", bounds).select(
        "*", F.inline(F.transform("bounds", build_fill_range))
    )
    return fill_ranges.filter(
        "carried_value != '' AND next_no > from_entry_no + 1"
    ).selectExpr(
        *keys,
        "field_name",
        "explode(sequence(from_entry_no + 1, next_no - 1)) AS entry_no",
        "from_entry_no",
        "carried_value",
    )


def party_qualifier_any_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse party fields regardless of qualifier order and flag mismatches with the exports.

    The exports read a value only if it follows its qualifier; ``differs`` flags the affected rows.
    """
    documents = read_table(spark, data_dir, "party_records").select(
        "rowkey", party.DOCUMENT
    )
    export_layout = {
        f"exported_{n}": field
        for n, field in party.layout(*_QUALITY_CHECK_FIELDS).items()
    }
    layout = {**party.layout(*_QUALITY_CHECK_FIELDS, any_order=True), **export_layout}
    parties = parse_readable_documents(documents, party.DOCUMENT, layout)
    filled = parties.select(
        "rowkey", *(default_if_null(name).alias(name) for name in layout)
    )
    differs = F.array(*_QUALITY_CHECK_FIELDS) != F.array(*export_layout)
    return filled.select("rowkey", *_QUALITY_CHECK_FIELDS, differs.alias("differs"))

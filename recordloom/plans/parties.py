"""Tables derived from live party records, i.e. those that are parseable and not deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.arrays import names_where
from recordloom.functions.geo import parse_coordinates
from recordloom.functions.identity import usable_birth_date, normalize_ssn, zip5
from recordloom.functions.text import (
    comparable,
    trim_to_null,
    null_if_empty,
    default_if_null,
)
from recordloom.operators.documents import validate_documents
from recordloom.records import party
from recordloom.sinks.files import overwrite_with_rejects, replace_table, write_parquet
from recordloom.sources.keyed import Scan, scan_records
from recordloom.sources.tables import read_table
from recordloom.workspace import checkpoint, new_scratch_path

# Maps each data quality issue to the column that triggers it when null.
_ISSUE_COLUMNS = {
    "entity_id": "entity_id",
    "birth_date": "birth_date",
    "ssn": "ssn_last4",
    "zip": "zip5",
    "point": "latitude",
}


def party_typed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a typed party table for analysts, with blanks as nulls and SSNs masked.

    ``issues`` lists the missing or invalid fields. Overwrites ``<output>/records``. The quarantine
    table stores only row keys and reasons, since a raw document would expose the full SSN.
    """
    output = output or new_scratch_path(spark, "typed-parties")
    records = read_table(spark, data_dir, "party_records")
    active_records = scan_records(
        records, Scan(drop_status=party.DELETED), [party.DOCUMENT]
    )
    text_fields = ("entity_id", "first_name", "last_name")
    layout = party.layout(
        *text_fields, "birth_date", "ssn", "state", "zip", "latitude", "longitude"
    )
    validated = validate_documents(active_records, party.DOCUMENT, layout)
    reject = F.struct("rowkey", F.col("_reason").alias("reason"))
    point = parse_coordinates(F.col("latitude"), F.col("longitude"))
    typed = validated.withColumn("point", point).select(
        "rowkey",
        *(trim_to_null(name).alias(name) for name in text_fields),
        usable_birth_date("birth_date").alias("birth_date"),
        F.substring(normalize_ssn("ssn"), -4, 4).alias("ssn_last4"),
        trim_to_null("state").alias("state"),
        zip5("zip").alias("zip5"),
        "point.*",
        F.when(F.isnotnull("_reason"), reject).alias("_reject"),
    )
    issues = names_where(
        {issue: F.isnull(column) for issue, column in _ISSUE_COLUMNS.items()}
    )
    flagged = typed.withColumn("issues", issues)
    return overwrite_with_rejects(
        flagged, "_reject", output, ("records", "quarantine")
    )[0].rows


def party_crosswalk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a crosswalk from each source system ID to the master entity of its latest party.

    ``n_entities`` greater than 1 indicates a conflict. Overwrites ``<output>/records``.
    """
    crosswalk = party.resolve_source_key_owners(
        read_table(spark, data_dir, "party_records"),
        n_parties=F.count("*"),
        n_entities=F.count_distinct("entity_id"),
    )
    return replace_table(
        crosswalk, output or new_scratch_path(spark, "crosswalk"), "records"
    ).rows


def party_ssn_survivorship(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    members_apart: bool = False,
) -> DataFrame:
    """Merge parties by SSN and write one golden record per SSN.

    Survivorship rules: the latest non-blank value of each name field, the most frequent birth
    date, and all address fields from the latest record that has a street.

    Only the ``rowkeys`` array grows with group size. If a placeholder SSN makes it too large for
    one row, ``members_apart`` stores a count instead and writes the keys to ``<output>/members``.
    """
    output = output or new_scratch_path(spark, "survivors")
    address_fields = ("address_line_1", "city", "zip")
    records = read_table(spark, data_dir, "party_records")
    parties = party.live_parties(
        records, "ssn", "birth_date", *party.NAME_FIELDS, *address_fields
    )
    cleaned = parties.withColumns(
        {
            "ssn": normalize_ssn("ssn"),
            "birth_date": usable_birth_date("birth_date"),
            **{
                name: trim_to_null(name)
                for name in (*party.NAME_FIELDS, *address_fields)
            },
        }
    ).filter("ssn IS NOT NULL")
    members_agg = F.sort_array(F.collect_list("rowkey")).alias("rowkeys")
    if members_apart:
        cleaned = checkpoint(cleaned)
        members_agg = F.count("*").alias("n_parties")
        write_parquet(cleaned.select("ssn", "rowkey"), f"{output}/members")

    def get_latest(value: Column | str, required_column: str) -> Column:
        return F.max_by(
            value, F.when(F.isnotnull(required_column), F.struct(*party.RECORD_ORDER))
        )

    persons = cleaned.groupBy("ssn").agg(
        members_agg,
        *(
            get_latest(name, required_column=name).alias(name)
            for name in party.NAME_FIELDS
        ),
        F.mode("birth_date", deterministic=True).alias("birth_date"),
        get_latest(F.struct(*address_fields), required_column="address_line_1").alias(
            "address"
        ),
    )
    golden_records = persons.select("*", "address.*").drop("address")
    return write_parquet(golden_records, f"{output}/records").rows


def party_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parties into households by mailing address and pick the oldest as the addressee."""
    fields = (
        "entity_id",
        "last_name",
        "birth_date",
        "address_line_1",
        "address_line_2",
        "zip",
    )
    residents = party.live_parties(
        read_table(spark, data_dir, "party_records"), *fields
    ).select(
        "rowkey",
        zip5("zip").alias("zip5"),
        comparable("address_line_1").alias("address_line_1"),
        default_if_null(comparable("address_line_2")).alias("address_line_2"),
        null_if_empty("entity_id").alias("entity_id"),
        comparable("last_name").alias("last_name"),
        usable_birth_date("birth_date").alias("born"),
    )
    addressee_order = F.struct(F.isnull("born"), "born", "rowkey")
    return (
        residents.dropna(subset=["zip5", "address_line_1"])
        .groupBy("zip5", "address_line_1", "address_line_2")
        .agg(
            F.count("*").alias("n_parties"),
            F.count_distinct("entity_id").alias("n_entities"),
            F.sort_array(F.collect_set("last_name")).alias("last_names"),
            F.min_by("rowkey", addressee_order).alias("addressee_rowkey"),
        )
    )

"""Flatten repeated XML elements into relational tables, with nulls for missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.operators.documents import validate_documents
from recordloom.records import party, provider
from recordloom.sinks.files import write_with_rejects, write_parquet
from recordloom.sinks.filesystem import require_path_absent
from recordloom.sources.tables import read_table
from recordloom.workspace import new_scratch_path


def provider_role_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per role in each provider message, without inherited values.

    ``carried_name`` is the organization name that the nested exports assign to the role.
    """
    records = read_table(spark, data_dir, "provider_records")
    fields = list(provider.ROLE_PATHS)
    fields.insert(fields.index("organization_name") + 1, "carried_name")
    messages = provider.readable_messages(records, roles=provider.roles(*fields))
    roles = messages.select(
        "rowkey", "entity_id", F.posexplode("roles").alias("at", "role")
    )
    flattened = roles.selectExpr(
        "rowkey", "at + 1 AS role_no", "entity_id", *(f"role.{name}" for name in fields)
    ).fillna("", ["carried_name"])
    return write_parquet(
        flattened, f"{output or new_scratch_path(spark, 'roles')}/records"
    ).rows


def provider_identifier_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per effective-dated identifier of a provider (``role_no`` 0) or its roles."""
    messages = provider.readable_messages(
        read_table(spark, data_dir, "provider_records"),
        identifiers=provider.IDENTIFIERS,
        roles=provider.roles("identifiers"),
    )
    id_arrays = F.concat(F.array("identifiers"), "roles.identifiers")
    flattened = (
        messages.select(
            "rowkey", "entity_id", F.posexplode(id_arrays).alias("role_no", "entries")
        )
        .select(
            "rowkey",
            "entity_id",
            "role_no",
            F.posexplode("entries").alias("at", "entry"),
        )
        .selectExpr("rowkey", "role_no", "at + 1 AS entry_no", "entity_id", "entry.*")
    )
    return write_parquet(
        flattened, f"{output or new_scratch_path(spark, 'identifiers')}/records"
    ).rows


def xml_leaf_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shred the party documents into paths and values, so that any element can be queried."""
    output = output or new_scratch_path(spark, "leaves")
    require_path_absent(spark, output)
    documents = read_table(spark, data_dir, "party_records").select(
        "rowkey", party.DOCUMENT
    )
    validated = validate_documents(documents, party.DOCUMENT, {"leaves": xml.leaves()})
    reject = F.struct(*documents.columns, F.col("_reason").alias("reason"))
    flagged = validated.withColumn("_reject", F.when(F.isnotnull("_reason"), reject))
    leaves = flagged.select(
        "rowkey", "_reject", F.posexplode_outer("leaves").alias("at", "leaf")
    )
    flattened = leaves.selectExpr("rowkey", "at + 1 AS leaf_no", "leaf.*", "_reject")
    return write_with_rejects(flattened, "_reject", output, ("records", "quarantine"))[
        0
    ].rows

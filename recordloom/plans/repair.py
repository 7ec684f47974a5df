"""Repair quarantined documents that have only XML formatting errors.

Repairs never add, drop or infer a value. Truncated or incorrectly nested documents remain
unparseable, because closing their tags would make a partial record look complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.functions.arrays import names_where
from recordloom.functions.text import trimmed
from recordloom.plans.feed_quality import quarantine_documents
from recordloom.sinks.files import write_parquet
from recordloom.workspace import new_scratch_path

_QUOTED = "\"[^\"]*\"|'[^']*'"
_DOCTYPE = (
    r"\A((?:<\?xml[^>]*>)?\s*)"
    rf"<!DOCTYPE(?:{_QUOTED}|[^\[>])*+(?:\[(?:{_QUOTED}|[^\]])*+\]\s*)?>"
)
_XML_TOKEN = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<|[^<]+"
_BARE_AMPERSAND = r"(?U)&(?!#?[\w.:-]+;)"


def _strip_doctype(document: Column) -> Column:
    """Remove the DOCTYPE without expanding its entities; documents using them stay unparseable."""
    return F.regexp_replace(document, _DOCTYPE, "$1")


def _escape_bare_ampersands(document: Column) -> Column:
    """Escape bare ampersands, except in CDATA sections and comments, where they are valid."""

    def escape(token: Column) -> Column:
        escaped = F.regexp_replace(token, _BARE_AMPERSAND, "&amp;")
        return F.when(token.startswith("<"), token).otherwise(escaped)

    return F.array_join(
        F.transform(F.regexp_extract_all(document, F.lit(_XML_TOKEN), 0), escape), ""
    )


# Repair functions by name, in the order they are applied.
REPAIRS = {
    "padding": trimmed,
    "doctype": _strip_doctype,
    "ampersand": _escape_bare_ampersands,
}


def repair_documents(df: DataFrame, column: str) -> DataFrame:
    """Repair the documents in any quarantine table so that its rows can be reprocessed.

    ``repairs`` lists the repairs that changed the text. ``remaining_error`` is null if the document
    now parses; otherwise it holds the parse error and the original document is kept.
    """
    repaired = df.withColumn("_mended", F.col(column))
    for name, repair in REPAIRS.items():
        repaired = repaired.withColumn("_next", repair(F.col("_mended"))).withColumns(
            {f"_{name}": F.col("_next") != F.col("_mended"), "_mended": F.col("_next")}
        )
    validated = repaired.withColumn("remaining_error", xml.error("_mended"))
    document = F.when(F.isnull("remaining_error"), F.col("_mended")).otherwise(
        F.col(column)
    )
    repairs = names_where({name: F.col(f"_{name}") for name in REPAIRS}).alias(
        "repairs"
    )
    return validated.withColumn(column, document).select(
        *df.columns, repairs, "remaining_error"
    )


def document_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair unparseable documents where possible and report which ones must be resent.

    Writes the original documents to ``quarantine`` and the repair results to ``records``.
    """
    output = output or new_scratch_path(spark, "repairs")
    rejected = quarantine_documents(spark, data_dir, output)
    repaired = repair_documents(rejected.drop("n_bytes", "detail"), "document")
    outcome = F.when(F.isnull("remaining_error"), "repaired").otherwise("send_again")
    write_result = write_parquet(
        repaired.withColumn("outcome", outcome), f"{output}/records"
    )
    return write_result.rows.drop("document")

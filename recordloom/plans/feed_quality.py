"""Data quality checks for feed completeness, readability and timeliness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.functions.arrays import names_where
from recordloom.functions.text import byte_length, null_if_empty, default_if_null
from recordloom.operators.documents import (
    parse_documents,
    parse_readable_documents,
    repartition_if_small,
    unreadable_reason,
)
from recordloom.operators.latest import get_latest_records
from recordloom.operators.ordered import previous_non_null, scan_in_order
from recordloom.records import party, provider
from recordloom.records.exported import provider_line_layout
from recordloom.sinks.files import write_parquet
from recordloom.sinks.ledger import write_report
from recordloom.sources.tables import read_table
from recordloom.sources.text import xml_lines
from recordloom.workspace import new_scratch_path, observe_metrics

_RECONCILED_FIELDS = ("first_name", "middle_name", "last_name", "birth_date")

SEQUENCE_GAPS_SQL = r"""
SELECT load_key, lane, previous + 1 AS first_missing, number - 1 AS last_missing,
       number - previous - 1 AS n_missing
FROM (SELECT *, lag(number, 1, 0) OVER (PARTITION BY load_key, lane ORDER BY number) AS previous
      FROM (SELECT rowkey[1:13] AS load_key, rowkey[15:16] AS lane,
                   CAST(rowkey[18:] AS BIGINT) AS number
            FROM provider_records
            WHERE regexp_full_match(rowkey, '\d{13}-\d{2}-\d{12}')))
WHERE number - previous > 1
"""


def document_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the three XML feeds and list the unreadable documents with their reject reasons.

    The rejected documents are written to ``quarantine`` and per-table counts to ``report.json``.
    """
    output = output or new_scratch_path(spark, "quarantine")
    return quarantine_documents(spark, data_dir, output).drop("document")


def quarantine_documents(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the feeds' unreadable documents and per-table counts; return the quarantined rows."""
    feeds = _documents_by_table(spark, data_dir)
    labelled = (
        df.select(F.lit(name).alias("source_table"), "*") for name, df in feeds.items()
    )
    validated = repartition_if_small(reduce(DataFrame.union, labelled)).withColumn(
        "detail", xml.error("document")
    )

    def count_documents(table_name: str) -> Column:
        is_from_table = F.col("source_table") == table_name
        return F.array(
            F.count_if(is_from_table), F.count_if(is_from_table & F.isnotnull("detail"))
        )

    validated, metrics = observe_metrics(
        validated, **{name: count_documents(name) for name in feeds}
    )
    rejected = validated.filter("detail IS NOT NULL").select(
        "source_table",
        "record_key",
        unreadable_reason(F.col("document")).alias("reason"),
        byte_length("document").alias("n_bytes"),
        "detail",
        "document",
    )
    written = write_parquet(rejected, f"{output}/quarantine")
    counts = {
        name: dict(zip(("n_checked", "n_rejected"), metrics.get[name]))
        for name in feeds
    }
    write_report(spark, output, counts)
    return written.rows


def sender_feed_scorecard(
    spark: SparkSession, data_dir: str, late_hours: int = 24
) -> DataFrame:
    """Count each sender's messages that are unreadable, missing an id, duplicated or late."""
    records = read_table(spark, data_dir, "provider_records")
    messages = parse_documents(records, provider.DOCUMENT, provider.layout())
    loaded_millis = F.regexp_extract("rowkey", r"\A\d{13}", 0).try_cast("bigint")
    delay_micros = loaded_millis * 1_000 - F.unix_micros("cell_ts")
    # Detect duplicates by hash to avoid shuffling full documents.
    message_metrics = messages.select(
        "sender_id",
        "cell_ts",
        "readable",
        null_if_empty("entity_id").alias("entity_id"),
        F.unhex(F.sha2(provider.DOCUMENT, 256)).alias("digest"),
        (delay_micros > late_hours * 3_600_000_000).alias("late"),
    )
    return message_metrics.groupBy("sender_id").agg(
        F.count("*").alias("n_messages"),
        F.count_if(~F.col("readable")).alias("n_unreadable"),
        F.count_if(F.col("readable") & F.isnull("entity_id")).alias("n_without_id"),
        (F.count("digest") - F.count_distinct("digest")).alias("n_repeats"),
        F.count_if("late").alias("n_late"),
        F.count_distinct("entity_id").alias("n_providers"),
        F.max("cell_ts").alias("last_message"),
    )


def provider_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing provider messages from sequence number gaps within each load and lane."""
    records = read_table(spark, data_dir, "provider_records")
    parsed_keys = records.filter(
        F.col("rowkey").rlike(r"\A\d{13}-\d{2}-\d{12}\z")
    ).selectExpr(
        "left(rowkey, 13) AS load_key",
        "substring(rowkey, 15, 2) AS lane",
        "bigint(right(rowkey, 12)) AS number",
    )
    with_previous = scan_in_order(
        parsed_keys,
        ["load_key", "lane"],
        ["number"],
        previous=previous_non_null(F.col("number")),
    )
    return with_previous.selectExpr(
        "load_key",
        "lane",
        "coalesce(previous, 0) + 1 AS first_missing",
        "number - 1 AS last_missing",
        "number - coalesce(previous, 0) - 1 AS n_missing",
    ).filter("n_missing > 0")


def provider_lines_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each provider's last line in the files with its current message in the table."""
    records = read_table(spark, data_dir, "provider_records")
    lines = xml_lines(read_table(spark, data_dir, "provider_lines"))
    parsed = parse_readable_documents(
        lines, "line_text", provider_line_layout(*_RECONCILED_FIELDS)
    )
    file_records = get_latest_records(
        parsed.filter("entity_id != ''"), ["entity_id"], ["file_name", "line_no"]
    )
    table_records = provider.current_messages(records, *_RECONCILED_FIELDS)

    is_matched = F.isnotnull("rowkey") & F.isnotnull("file_name")
    mismatched_fields = names_where(
        {
            name: is_matched
            & (default_if_null(f"stored.{name}") != default_if_null(f"filed.{name}"))
            for name in _RECONCILED_FIELDS
        }
    )
    outcome = (
        F.when(F.isnull("rowkey"), "file_only")
        .when(F.isnull("file_name"), "table_only")
        .when(F.size("differing") > 0, "differs")
        .otherwise("same")
    )
    joined = table_records.alias("stored").join(
        file_records.alias("filed"), "entity_id", "full"
    )
    return joined.withColumn("differing", mismatched_fields).select(
        "entity_id",
        outcome.alias("outcome"),
        "differing",
        "rowkey",
        "file_name",
        "line_no",
    )


def _documents_by_table(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    xml_columns = {
        "party_records": party.DOCUMENT,
        "provider_records": provider.DOCUMENT,
    }
    feeds = {
        n: read_table(spark, data_dir, n).select("rowkey", c)
        for n, c in xml_columns.items()
    }
    lines = xml_lines(read_table(spark, data_dir, "provider_lines"))
    feeds["provider_lines"] = lines.select(
        F.concat_ws(":", "file_name", "line_no"), "line_text"
    )
    return {name: df.toDF("record_key", "document") for name, df in feeds.items()}

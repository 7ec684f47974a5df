"""Streaming ingestion of provider line files, with an audit table of per-file counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordloom.functions.text import null_if_empty
from recordloom.operators.documents import validate_and_split_documents
from recordloom.records.exported import provider_line_layout
from recordloom.sinks.store import Changes, Store, Table
from recordloom.sources.landing import collect_paths
from recordloom.sources.text import read_named_lines, xml_lines
from recordloom.streaming.runner import stream_to_store

RECORDS = Table(
    "records",
    "file_name string, entity_id string, first_name string, middle_name string, last_name string, "
    "birth_date string",
)
QUARANTINE = Table("quarantine", "file_name string, line_text string, reason string")
FILES = Table(
    "files",
    "file_name string, n_lines bigint, n_written bigint, n_rejected bigint, n_providers bigint",
)


def keep_line_records(
    files: DataFrame, output: str, every: str | None = None, line_end: str | None = None
) -> StreamingQuery:
    """Append records from incoming line files and quarantine lines that cannot be parsed."""

    def build_changes(store: Store, batch: DataFrame) -> Changes:
        paths = collect_paths(batch)
        return (
            _file_changes(read_named_lines(store.spark, paths, line_end))
            if paths
            else {}
        )

    return stream_to_store(files, output, build_changes, every)


def read_file_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read per-file counts of total, written and rejected lines and of distinct providers."""
    return Store(spark, output).read(FILES)


def _file_changes(lines: DataFrame) -> Changes:
    layout = provider_line_layout(
        "first_name", "middle_name", "last_name", "birth_date"
    )
    validation = validate_and_split_documents(xml_lines(lines), "line_text", layout)
    all_lines_df = validation.accepted.unionByName(
        validation.rejected, allowMissingColumns=True
    )
    file_stats_df = all_lines_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.isnull("reason")).alias("n_written"),
        F.count("reason").alias("n_rejected"),
        F.count_distinct(null_if_empty("entity_id")).alias("n_providers"),
    )
    return {
        RECORDS: validation.accepted,
        QUARANTINE: validation.rejected,
        FILES: file_stats_df,
    }

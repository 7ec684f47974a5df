"""Helpers for reading corpus tables and joining per-document findings back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.operators.bloom import BloomFilter
from recordloom.operators.skew import get_broadcast_threshold, estimate_broadcast_size
from recordloom.sources.tables import table_path
from recordloom.workspace import stage


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def add_row_key(documents: DataFrame) -> DataFrame:
    """Select a ``row`` key, ``doc_id``, ``text`` and a ``document`` struct of all input columns.

    Unlike the id, the key is never null and distinguishes different texts with the same id. Keys
    sort by id, nulls last.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("variant"),
    )
    document_struct = F.struct("*").alias("document")
    return documents.select(
        row_key.alias("row"), "doc_id", text_or_empty(), document_struct
    )


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join the findings on ``row``, avoiding a shuffle of documents that have none.

    The findings are eagerly staged and measured. If they are small enough to broadcast, no
    documents are shuffled.
    """
    findings, stats = stage(findings, n_bytes=estimate_broadcast_size(findings))
    if stats["n_bytes"] <= get_broadcast_threshold(documents.sparkSession):
        return documents.join(F.broadcast(findings), "row", "left")
    bloom_filter = BloomFilter(findings, ["row"], stats["n_rows"])
    joined = bloom_filter.passing(documents).join(findings.hint("merge"), "row", "left")
    return joined.unionByName(bloom_filter.failing(documents), allowMissingColumns=True)


def join_texts(keys: DataFrame, n_keys: int, documents: DataFrame) -> DataFrame:
    """Join a DataFrame of ``row`` keys to each document's ``text`` and row count, ``n_copies``."""
    texts = BloomFilter(keys, ["row"], n_keys).passing(documents.select("row", "text"))
    # Stored keys have nullable fields. Cast now, as a cast in the join would add another shuffle.
    texts = texts.withColumn(
        "row", F.col("row").cast(get_column_type(keys, "row"))
    ).groupBy("row")
    deduplicated = texts.agg(
        F.first("text").alias("text"), F.count("*").alias("n_copies")
    )
    return keys.join(deduplicated, "row")


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as it appears in a schema string."""
    return df.schema[column].dataType.simpleString()

"""Parse and validate a column of XML documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.functions import xml
from recordloom.functions.text import trimmed
from recordloom.workspace import checkpoint_measured

# Spark's approximate minimum file split size, and the smallest input that justifies a task.
_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 64 << 10


@dataclass(frozen=True)
class ValidationResult:
    """Accepted and rejected rows. Reading both does not recompute the validation."""

    accepted: DataFrame
    rejected: DataFrame
    n_accepted: int
    n_rejected: int


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores; large inputs are not shuffled.

    XML compresses so well that a table with one or two file splits can still be expensive to parse.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    # Check the size estimate first: it is free, whereas counting partitions can trigger a shuffle.
    n_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if n_bytes > n_cores * _SPLIT_BYTES:
        return df
    n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks) if n_tasks >= 2 * df.rdd.getNumPartitions() > 0 else df
    )


def parse_documents(df: DataFrame, xml_col: str, layout: xml.Layout) -> DataFrame:
    """Parse ``xml_col``, adding the layout's fields and a ``readable`` flag to each scanned row."""
    parsed = repartition_if_small(df).withColumn("_fields", xml.select(xml_col, layout))
    return parsed.selectExpr("*", "_fields IS NOT NULL AS readable", "_fields.*").drop(
        "_fields"
    )


def parse_readable_documents(
    df: DataFrame, xml_col: str, layout: xml.Layout
) -> DataFrame:
    """Return the rows that parse successfully, replacing ``xml_col`` with the layout's fields."""
    return (
        parse_documents(df, xml_col, layout)
        .filter("readable")
        .drop("readable", xml_col)
    )


def unreadable_reason(document: Column) -> Column:
    """Return the rejection reason for a document that is known to have failed parsing."""
    return (
        F.when(document.isNull(), "missing")
        .when(trimmed(document) == "", "blank")
        .when(document.contains("<!DOCTYPE"), "doctype")
        .otherwise("malformed")
    )


def validate_documents(
    df: DataFrame,
    xml_col: str,
    layout: xml.Layout,
    strict: bool = False,
    faults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the layout's fields and a rejection ``_reason``; only rejected rows keep their raw XML.

    A row is rejected if it cannot be parsed or matches a named condition in ``faults``. With
    ``strict``, the first rejected row fails the job with an error that includes its key.
    """
    other_cols = [name for name in df.columns if name != xml_col]
    reason = F.when(~F.col("readable"), unreadable_reason(F.col(xml_col)))
    for name, condition in (faults or {}).items():
        reason = reason.when(condition, name)
    if strict:
        message = F.concat_ws(" ", F.lit("rejected document:"), reason, *other_cols[:1])
        reason = F.when(reason.isNotNull(), F.raise_error(message)).cast("string")
    validated = (
        parse_documents(df, xml_col, layout)
        .withColumn("_reason", reason)
        .drop("readable")
    )
    return validated.withColumn(
        xml_col, F.when(F.col("_reason").isNotNull(), F.col(xml_col))
    )


def validate_and_split_documents(
    df: DataFrame,
    xml_col: str,
    layout: xml.Layout,
    strict: bool = False,
    faults: Mapping[str, Column] | None = None,
    keep: Callable[..., tuple[DataFrame, dict]] = checkpoint_measured,
) -> ValidationResult:
    """Run :func:`validate_documents` once and split the result into accepted and rejected rows.

    Accepted rows have the layout's fields in place of the document. Rejected rows are unchanged
    except for an added ``reason``. Both read the table materialized by ``keep``. Multi-pass jobs
    should use ``workspace.stage``, whose tables are compressed and can be released after each pass.
    """
    validated = validate_documents(df, xml_col, layout, strict, faults)
    validated, counts = keep(validated, n_bad=F.count("_reason"))
    rejected = validated.filter("_reason IS NOT NULL")
    return ValidationResult(
        accepted=validated.filter("_reason IS NULL").drop("_reason", xml_col),
        rejected=rejected.select(*df.columns, F.col("_reason").alias("reason")),
        n_accepted=counts["n_rows"] - counts["n_bad"],
        n_rejected=counts["n_bad"],
    )

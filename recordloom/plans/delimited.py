"""Convert headerless delimited text to Parquet and report the rejected lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.delimited import SEPARATOR
from recordloom.functions.text import null_if_empty
from recordloom.records import service
from recordloom.sinks.files import WriteResult, replace_table, write_parquet
from recordloom.sources.tables import read_table
from recordloom.sources.text import first_line_width, read_lines, with_fields
from recordloom.workspace import new_scratch_path

log = logging.getLogger(__name__)

WRONG_WIDTH_LINES_SQL = f"""
SELECT file_name, line_no, line_text, CAST(len(fields) AS INTEGER) AS n_fields,
       CASE WHEN len(fields) = 0 THEN 'empty' WHEN len(fields) < 8 THEN 'too_few'
            ELSE 'too_many' END AS reason
FROM ({service.SPLIT_LINES_SQL})
WHERE len(fields) <> 8
"""


def split_columns(
    lines: DataFrame, width: int, separator: str = SEPARATOR
) -> DataFrame:
    """Split lines with exactly ``width`` fields into string columns ``_c0``, ``_c1``, etc.

    Other lines are dropped, and empty fields become null.
    """
    valid_lines = with_fields(lines, separator).filter(F.size("fields") == width)
    return valid_lines.select(
        *(null_if_empty(F.get("fields", i)).alias(f"_c{i}") for i in range(width))
    )


def wrong_width_lines(
    lines: DataFrame, width: int, separator: str = SEPARATOR
) -> DataFrame:
    """Return the lines that :func:`split_columns` drops, with ``n_fields`` and a ``reason``."""
    n_fields = F.size("fields")
    reason = (
        F.when(n_fields == 0, "empty")
        .when(n_fields < width, "too_few")
        .otherwise("too_many")
    )
    invalid_lines = with_fields(lines, separator).filter(n_fields != width)
    return invalid_lines.select(
        *lines.columns, n_fields.alias("n_fields"), reason.alias("reason")
    )


def convert_lines(
    lines: DataFrame, output: str, width: int, separator: str = SEPARATOR
) -> WriteResult:
    """Write lines with ``width`` fields to ``<output>/parquet``, overwriting existing output."""
    return replace_table(split_columns(lines, width, separator), output, "parquet")


def convert_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    width: int | None = None,
    separator: str = SEPARATOR,
    line_separator: str | None = None,
) -> DataFrame:
    """Convert a directory of delimited files, show the first rows and return the written table.

    If ``width`` is omitted, it is inferred from the first line.
    """
    width = width or first_line_width(spark, folder, separator, line_separator)
    lines = read_lines(spark, folder, line_separator)
    log.info("%s: %d input partitions", folder, lines.rdd.getNumPartitions())
    result = convert_lines(lines, output, width, separator)
    log.info("%s: %d rows of %d columns", result.path, result.n_rows, width)
    result.rows.show(20)
    return result.rows


def delimited_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report service lines with the wrong field count so that the sender can fix them.

    Writes the lines to ``rejects`` and per-file accepted and rejected counts to ``file_counts``.
    """
    output = output or new_scratch_path(spark, "rejects")
    lines = read_table(spark, data_dir, "pipe_rows")
    is_valid = F.size("fields") == service.WIDTH
    counts = (
        with_fields(lines)
        .groupBy("file_name")
        .agg(
            F.count_if(is_valid).alias("n_accepted"),
            F.count_if(~is_valid).alias("n_rejected"),
        )
    )
    file_counts = write_parquet(counts, f"{output}/file_counts")
    rejects = write_parquet(
        wrong_width_lines(lines, service.WIDTH), f"{output}/rejects"
    )
    log.info(
        "%d lines rejected; the counts per file are in %s",
        rejects.n_rows,
        file_counts.path,
    )
    return rejects.rows

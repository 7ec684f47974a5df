"""Readers for folders of text files: plain lines, XML lines and delimited records."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordloom.functions.delimited import SEPARATOR, split_fields, split_escaped_line
from recordloom.functions.text import trimmed


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read lines as ``line_text``. Split on LF, CR LF and CR unless ``line_end`` is given."""
    return read_named_lines(spark, folder, line_end).select("line_text")


def read_named_lines(
    spark: SparkSession, files: str | Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read ``file_name`` and ``line_text`` from a folder or a list of literal file paths."""
    paths = files if isinstance(files, str) else [_escape_glob(file) for file in files]
    lines = spark.read.text(paths, lineSep=line_end)
    # Spark URI-encodes the file name. Escape "+" so that url_decode does not turn it into a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line_text"))


def xml_lines(lines: DataFrame) -> DataFrame:
    """Trim the padding from lines that each contain one XML document."""
    return lines.withColumn("line_text", trimmed("line_text"))


def with_fields(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Add a ``fields`` array column by splitting each delimited line."""
    fields = split_fields(F.col("line_text"), separator)
    # A one-row generator keeps later filters from repeating the split for each field they use.
    return lines.withColumn("fields", F.explode(F.array(fields)))


def first_line_width(
    spark: SparkSession,
    folder: str,
    separator: str = SEPARATOR,
    line_end: str | None = None,
) -> int:
    """Return the field count of the first non-empty line, reading files in name order."""
    line = F.col("line_text")
    for uri in sorted(read_lines(spark, folder).inputFiles()):
        lines = read_named_lines(spark, [unquote(uri)], line_end).filter(line != "")
        first_row = lines.select(F.size(split_fields(line, separator))).head()
        if first_row:
            return first_row[0]
    raise ValueError(f"{folder} holds no line to take the width from")


def read_escaped_text(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read files written by :func:`recordloom.sinks.files.write_escaped_text`."""
    lines = read_lines(spark, folder).select(
        split_escaped_line("line_text").alias("fields")
    )
    fields = F.col("fields")
    return lines.select(
        *(
            fields[i].cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        )
    )


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

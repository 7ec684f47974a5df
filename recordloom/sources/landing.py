"""Streaming sources for landing folders. Files must be complete on arrival and are ingested once.

If a file name contains a glob character, as in ``feed[1].xml``, Spark 4.1 reads the other files
in its batch twice. Both sources here prevent those duplicates from reaching a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from recordloom.sources.tables import SCHEMAS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default Spark ignores files over a week older than the newest one, which can skip moved files.
_MAX_FILE_AGE = "36500d"

# Paths are collected to the driver, so cap the batch size; other files wait for the next batch.
_FILES_PER_BATCH = 10_000

# The glob characters * ? [ \ ] { } in URI-encoded form.
_GLOB_CHAR_PATTERN = r"\*|%3F|%5[BCD]|%7[BD]"


def watch_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a standard table from a Parquet folder, failing on glob characters in file names."""
    df = (
        _build_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(folder)
    )
    file_name = F.col("_metadata.file_name")
    glob_error = F.raise_error(
        F.concat(F.lit("a pattern character in the file name "), file_name)
    )
    return df.filter(
        F.when(file_name.rlike(_GLOB_CHAR_PATTERN), glob_error).otherwise(True)
    )


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each new file's ``path`` without reading its content. Any file name is allowed."""
    reader = _build_stream_reader(spark, files_per_batch or _FILES_PER_BATCH)
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(folder)
        .select("path")
    )


def collect_paths(batch: DataFrame) -> list[str]:
    """Return the sorted, distinct paths in a micro-batch from :func:`watch_files`."""
    return sorted({path for (path,) in batch.collect()})


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )

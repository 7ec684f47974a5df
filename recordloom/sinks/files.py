"""Text and Parquet writers.

Spark's overwrite mode deletes the existing table before writing, so a failed job loses the data.
These writers stage the new table first and then move it into place. The previous version is never
deleted: it is backed up under ``_replaced`` for the directory's owner to restore or purge.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from recordloom.functions.delimited import join_escaped_fields, join_fields
from recordloom.sinks import filesystem
from recordloom.workspace import observe_metrics

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class WriteResult:
    """The result of a Parquet write: source DataFrame, output path and number of rows written."""

    source: DataFrame
    path: str
    n_rows: int

    @cached_property
    def rows(self) -> DataFrame:
        """The table read back from storage, in the source's column order."""
        df = self.source.sparkSession.read.schema(self.source.schema).parquet(self.path)
        return (
            df if df.columns == self.source.columns else df.select(self.source.columns)
        )


def write_pipe_text(rows: DataFrame, fields: Sequence[str], path: str) -> int:
    """Write the fields as unquoted pipe-delimited text and return the row count."""
    lines_df, observation = observe_metrics(rows.select(join_fields(fields)))
    lines_df.write.text(path)
    return observation.get["n_rows"]


def write_escaped_text(rows: DataFrame, path: str) -> int:
    """Write pipe-delimited text with lossless escaping and return the row count."""
    fields = [rows[name].cast("string") for name in rows.columns]
    lines_df, observation = observe_metrics(rows.select(join_escaped_fields(fields)))
    lines_df.write.text(path)
    return observation.get["n_rows"]


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> WriteResult:
    """Write a new Parquet table. Fails if the path exists."""
    observed_df, observation = observe_metrics(rows)
    observed_df.write.parquet(path, partitionBy=partition_by)
    return WriteResult(rows, path, observation.get["n_rows"])


def write_with_rejects(
    rows: DataFrame, reject_col: str, folder: str, table_names: tuple[str, str]
) -> tuple[WriteResult, WriteResult]:
    """Atomically write accepted and rejected rows to two tables in a new directory, in one pass.

    Rows where the struct column ``reject_col`` is null go to the first table, without that column.
    For rejected rows, which are expected to be rare, the struct's fields go to the second table.
    """
    spark = rows.sparkSession
    accepted_df = rows.drop(reject_col)
    reject_schema = rows.schema[reject_col].dataType
    # A write has a single schema. To keep the accepted table's schema, serialize rejects as JSON
    # into one of its string columns. Reject strings are cast to binary to round-trip losslessly.
    payload_col = next(
        (name for name, dtype in accepted_df.dtypes if dtype == "string"), reject_col
    )
    binary_schema = StructType(
        [_string_field_to_binary(field) for field in reject_schema]
    )
    reject_json = F.to_json(rows[reject_col].cast(binary_schema), _TIMESTAMP_OPTIONS)
    fallback_cols = [rows[payload_col]] if payload_col != reject_col else []
    combined_df = rows.withColumn("_rejected", rows[reject_col].isNotNull())
    combined_df = combined_df.withColumn(
        payload_col, F.coalesce(reject_json, *fallback_cols)
    )
    combined_df = combined_df.select(
        *dict.fromkeys([*accepted_df.columns, payload_col, "_rejected"])
    )

    with filesystem.draft_folder(
        spark, filesystem.parent(spark, folder)
    ) as staging_dir:
        result = write_parquet(combined_df, f"{staging_dir}/both", "_rejected")
        parsed = (
            F.from_json(payload_col, binary_schema, _TIMESTAMP_OPTIONS)
            .cast(reject_schema.toNullable())
            .alias(reject_col)
        )
        rejected_df = (
            result.rows.filter("_rejected").select(parsed).select(f"{reject_col}.*")
        )
        rejected_result = write_parquet(
            rejected_df, f"{staging_dir}/tables/{table_names[1]}"
        )
        if n_accepted := result.n_rows - rejected_result.n_rows:
            filesystem.move(
                spark,
                f"{staging_dir}/both/_rejected=false",
                f"{staging_dir}/tables/{table_names[0]}",
            )
            filesystem.touch(spark, f"{staging_dir}/tables/{table_names[0]}/_SUCCESS")
        else:
            accepted_df.limit(0).write.parquet(f"{staging_dir}/tables/{table_names[0]}")
        filesystem.move(spark, f"{staging_dir}/tables", folder)
    accepted_result = WriteResult(accepted_df, f"{folder}/{table_names[0]}", n_accepted)
    return accepted_result, replace(rejected_result, path=f"{folder}/{table_names[1]}")


def replace_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: str | None = None,
    n_expected: int | None = None,
) -> WriteResult:
    """Overwrite the Parquet table at ``folder/name``.

    If ``n_expected`` is set and the row count differs, raise and leave the existing table intact.
    """
    spark = rows.sparkSession
    table_path = f"{folder}/{name}"
    with filesystem.draft_folder(spark, folder) as staging_dir:
        result = write_parquet(rows, staging_dir, partition_by)
        if n_expected not in (None, result.n_rows):
            raise RuntimeError(
                f"{table_path} should have {n_expected} rows, not {result.n_rows}"
            )
        _replace_path(spark, staging_dir, table_path, _new_backup_path(folder, name))
    return replace(result, path=table_path)


def overwrite_with_rejects(
    rows: DataFrame, reject_col: str, folder: str, table_names: tuple[str, str]
) -> tuple[WriteResult, ...]:
    """Like :func:`write_with_rejects`, but overwrite the named tables if they already exist."""
    spark = rows.sparkSession
    with filesystem.draft_folder(spark, folder) as staging_dir:
        results = write_with_rejects(rows, reject_col, staging_dir, table_names)
        for name in reversed(table_names):
            _replace_path(
                spark,
                f"{staging_dir}/{name}",
                f"{folder}/{name}",
                _new_backup_path(folder, name),
            )
    return tuple(
        replace(result, path=f"{folder}/{name}")
        for result, name in zip(results, table_names)
    )


def replace_partitions(
    rows: DataFrame, folder: str, name: str, partition_by: str, values: Iterable[object]
) -> WriteResult:
    """Overwrite the table's partitions found in ``rows``, and clear any others in ``values``."""
    spark = rows.sparkSession
    table_path = f"{folder}/{name}"
    backup_path = _new_backup_path(folder, name)
    if not filesystem.exists(spark, table_path):
        return replace_table(rows, folder, name, partition_by)
    with filesystem.draft_folder(spark, folder) as staging_dir:
        result = write_parquet(rows, staging_dir, partition_by)
        for value in {
            *map(str, values),
            *list_partition_values(spark, staging_dir, partition_by),
        }:
            partition = f"{partition_by}={value}"
            _replace_path(
                spark,
                f"{staging_dir}/{partition}",
                f"{table_path}/{partition}",
                f"{backup_path}/{partition}",
            )
    return replace(result, path=table_path)


def list_partition_values(
    spark: SparkSession, table_path: str, partition_by: str
) -> list[str]:
    """Return a table's partition values as they appear in its directory names."""
    split_names = (
        name.partition("=") for name in filesystem.list_names(spark, table_path)
    )
    return [value for column, _, value in split_names if column == partition_by]


def _string_field_to_binary(field: StructField) -> StructField:
    return (
        StructField(field.name, BinaryType())
        if field.dataType == StringType()
        else field
    )


def _new_backup_path(folder: str, name: str) -> str:
    return f"{folder}/_replaced/{name}-{uuid.uuid4().hex}"


def _replace_path(
    spark: SparkSession, staged_path: str, target_path: str, backup_path: str
) -> None:
    if filesystem.exists(spark, target_path):
        filesystem.move(spark, target_path, backup_path)
    if filesystem.exists(spark, staged_path):
        filesystem.move(spark, staged_path, target_path)

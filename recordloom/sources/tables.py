"""Standard input tables, stored as one Parquet file or folder per table in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
_OPPORTUNITY_SCHEMA = (
    "opportunity_id bigint, account_id bigint, product_cd string, channel_cd string, "
    "est_members int, amount decimal(14,2), status_cd string, status_reason_cd string, "
    "created_at timestamp, updated_at timestamp, notes string"
)

SCHEMAS = {
    "party_records": "rowkey string, status string, raw_xml string, cell_ts timestamp",
    "party_cells": (
        "rowkey string, col_family string, col_name string, cell_ts timestamp, cell_bytes binary"
    ),
    "provider_records": "rowkey string, raw_msg string, cell_ts timestamp, sender_id bigint",
    "provider_lines": _LINES_SCHEMA,
    "pipe_rows": _LINES_SCHEMA,
    "opportunities": _OPPORTUNITY_SCHEMA,
    "opportunity_changes": f"change_id bigint, change_op string, {_OPPORTUNITY_SCHEMA}",
    "match_reviews": (
        "review_id bigint, left_rowkey string, right_rowkey string, is_match boolean, "
        "reviewed_at timestamp"
    ),
    "postal_areas": (
        "zip string, city string, state_code string, county_code string, residents int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as a job's control totals."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )

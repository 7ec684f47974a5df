"""Parsing and validation for the pipe-delimited feed of billed services, one service per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.functions.dates import strict_date
from recordloom.functions.text import null_if_empty
from recordloom.sources.text import with_fields

FIELDS = (
    "service_id",
    "member_system",
    "member_id",
    "provider_system",
    "provider_id",
    "service_date",
    "amount",
    "note",
)
WIDTH = len(FIELDS)

# Ordering columns for deduplication: the last line for a service id supersedes earlier ones.
LINE_ORDER = ("file_name", "line_no")

# Equivalent parsing and validation rules in DuckDB SQL, used by the service jobs' SQL statements.
SPLIT_LINES_SQL = r"""
SELECT *, CASE WHEN line_text = '' THEN [] ELSE [
    regexp_replace(field, '^"([^"]*)"$', '\1')
    FOR field IN regexp_extract_all(line_text || '|', '("[^"]*"|[^|]*)\|', 1)
] END AS fields
FROM pipe_rows
"""
VALID_SERVICES_SQL = rf"""
SELECT fields[1] AS service_id, nullif(fields[2], '') AS member_system,
       nullif(fields[3], '') AS member_id, nullif(fields[4], '') AS provider_system,
       nullif(fields[5], '') AS provider_id, TRY_CAST(fields[6] AS DATE) AS service_date,
       TRY_CAST(fields[7] AS DECIMAL(12, 2)) AS amount, nullif(fields[8], '') AS note,
       file_name, line_no
FROM ({SPLIT_LINES_SQL})
WHERE len(fields) = 8 AND fields[1] <> ''
  AND regexp_full_match(fields[6], '\d{{4}}-\d\d-\d\d') AND year(TRY_CAST(fields[6] AS DATE)) > 0
  AND regexp_full_match(fields[7], '-?\d{{1,10}}(\.\d{{1,2}})?')
"""


def parse_valid_services(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into typed columns (null if empty), with file name and line number."""
    return (
        _validate_lines(lines_df).filter("reason IS NULL").select(*FIELDS, *LINE_ORDER)
    )


def find_invalid_services(lines_df: DataFrame) -> DataFrame:
    """Return invalid lines unchanged, with the first failed validation check as ``reason``."""
    return (
        _validate_lines(lines_df)
        .filter("reason IS NOT NULL")
        .select(*lines_df.columns, "reason")
    )


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    field_cols = {
        name: null_if_empty(F.get("fields", index)) for index, name in enumerate(FIELDS)
    }
    parsed_df = with_fields(lines_df).withColumns(field_cols)
    amount = F.col("amount")
    is_valid_amount = amount.rlike(r"\A-?\d{1,10}(\.\d{1,2})?\z")
    typed_df = parsed_df.withColumns(
        {
            "service_date": strict_date(F.col("service_date")),
            "amount": F.when(is_valid_amount, amount.try_cast("decimal(12,2)")),
        }
    )
    reason = F.when(F.size("fields") != WIDTH, "width")
    for required_col in ("service_id", "service_date", "amount"):
        reason = reason.when(F.col(required_col).isNull(), required_col)
    return typed_df.withColumn("reason", reason)

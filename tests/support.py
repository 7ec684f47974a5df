"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from recordloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_timestamp(text: str) -> datetime:
    """Parse ``MM-dd`` or ``MM-dd HH:mm`` as a UTC timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=UTC)


def xml_element(tag: str, /, *content: str, **children: str) -> str:
    """Build an XML element containing raw ``content``, then one child per keyword argument."""
    child_elements = (xml_element(name, inner) for name, inner in children.items())
    return f"<{tag}>{''.join([*content, *child_elements])}</{tag}>"


def message(entity_id: str, /, *content: str, **children: str) -> str:
    """Build a provider XML message with the given content in its ``professional`` element."""
    id_element = xml_element(
        "providerIDObj", enterpriseID=xml_element("value", entity_id)
    )
    provider = xml_element(
        "provider", id_element, xml_element("professional", *content, **children)
    )
    return xml_element("ProvMasterMsg", body=provider)


def write_parquet_file(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows of a standard table as one Parquet file."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all standard tables. Omitted tables are empty, and short rows are padded with nulls."""
    for table in SCHEMAS:
        write_parquet_file(
            folder / f"{table}.parquet", table, rows_by_table.get(table, ())
        )
    return str(folder)


def read_text_output(folder: Path) -> str:
    """Read and concatenate the text part files in a Spark output directory."""
    return "".join(file.read_bytes().decode() for file in sorted(folder.glob("part-*")))


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the mtime of every file under a directory, to check that none were modified."""
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def get_physical_plan(result: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def iter_plan_nodes(result: DataFrame) -> Iterator:
    """Yield the nodes of the current physical plan, including those inside AQE query stages."""
    stack = [result._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))


def count_scanned_rows(result: DataFrame) -> int:
    """Run the query and return the total output row count of its Parquet scans."""
    result.collect()
    scans = (
        node
        for node in iter_plan_nodes(result)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def sum_shuffle_metric(result: DataFrame, metric: str) -> int:
    """Run the query and sum the given metric across its shuffle exchanges."""
    result.collect()
    exchanges = (
        node for node in iter_plan_nodes(result) if node.nodeName() == "Exchange"
    )
    return sum(exchange.metrics().apply(metric).value() for exchange in exchanges)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result as tuples, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalize_value(row) for row in table.to_pylist()]


def assert_rows(result: DataFrame | pa.Table, expected_rows: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual = Counter(rows_of(result))
    expected = Counter(map(_normalize_value, expected_rows))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert actual == expected, (
        f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:2]}"
    )


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that the result's columns and rows match a DuckDB query over tables in ``folder``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    expected = pa.table(connection.sql(sql))
    assert result.schema.names == expected.column_names
    assert_rows(result, rows_of(expected))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return round(value + 1e-10, 7)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return value

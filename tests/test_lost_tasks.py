"""Test jobs whose tasks fail partway through and are retried, as happens on executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from recordloom.plans import exports, extracts
from recordloom.records import exported, provider
from recordloom.sinks.store import Store, Table
from recordloom.sources.tables import SCHEMAS, read_table
from tests.brute_force import exports as expected_exports
from tests.support import assert_rows, rows_of


@pytest.fixture
def unreliable(spark, sample_tables, tmp_path):
    """Yield a table reader that fails each task's first attempt after emitting its rows."""
    failure_marker = tmp_path / "died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise InterruptedError

    def read_with_failures(name: str) -> DataFrame:
        df = read_table(spark, sample_tables.folder, name)
        return df.mapInArrow(fail_first_attempt, df.schema)

    yield read_with_failures
    assert failure_marker.exists()


def test_export_writes_and_counts_records_exactly_once(unreliable, sample_tables):
    df = unreliable("provider_records")
    record = exported.provider_golden_record()
    result = exports.export_table(df, provider.DOCUMENT, record, None, "parquet")
    assert_rows(result.records, expected_exports.provider_golden_export(sample_tables))
    assert result.n_scanned == len(sample_tables.all_messages)


def test_extract_writes_and_counts_rows_exactly_once(
    spark, unreliable, sample_tables, tmp_path
):
    result = extracts.extract_table(unreliable("opportunities"), str(tmp_path / "copy"))
    source_rows = rows_of(read_table(spark, sample_tables.folder, "opportunities"))
    assert_rows(result.rows, source_rows)
    assert result.n_rows == len(source_rows)


def test_commit_appends_rows_exactly_once(spark, unreliable, sample_tables, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    lines_table = Table("lines", SCHEMAS["pipe_rows"])
    store.commit({lines_table: unreliable("pipe_rows")})
    assert_rows(
        store.read(lines_table),
        rows_of(read_table(spark, sample_tables.folder, "pipe_rows")),
    )

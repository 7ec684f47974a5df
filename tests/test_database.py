"""Tests for JDBC extracts, using an in-memory Derby database embedded in the Spark JVM."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest

from recordloom import cli
from recordloom.plans import extracts
from recordloom.sources.database import Database, read_database_table
from tests.support import assert_rows, get_physical_plan

DEALS = [(7 * n, ["PRICE", "", None][n % 3], Decimal(n) / 4) for n in range(30)]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> Database:
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark.sparkContext.setSystemProperty("derby.stream.error.file", str(log_path))
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    execute_sql = connection.createStatement().execute
    for table in ("DEALS", "NO_DEALS"):
        execute_sql(
            f"CREATE TABLE {table} (ID BIGINT, REASON VARCHAR(10), AMOUNT DECIMAL(14, 2))"
        )
    for key, reason, amount in DEALS:
        reason_literal = "NULL" if reason is None else f"'{reason}'"
        execute_sql(f"INSERT INTO DEALS VALUES ({key}, {reason_literal}, {amount})")
    connection.close()
    return Database(url)


def test_partition_column_enables_parallel_read(spark, database):
    df = read_database_table(spark, database, "DEALS", "ID", n_partitions=3)
    assert df.rdd.getNumPartitions() == 3
    assert_rows(df, DEALS)
    assert_rows(read_database_table(spark, database, "DEALS"), DEALS)
    assert_rows(read_database_table(spark, database, "NO_DEALS", "ID"), [])


def test_extract_copies_full_table_and_rejects_overwrite(spark, database, tmp_path):
    source_df = read_database_table(spark, database, "DEALS", "ID")
    output_dir = str(tmp_path / "out")
    extract = extracts.extract_table(source_df, output_dir)
    assert_rows(extract.rows, DEALS)
    assert extract.rows.dtypes == source_df.dtypes
    expected_counts = [("PRICE", 10, 30), ("", 10, 30), (None, 10, 30)]
    assert_rows(extracts.count_rows_by_value(extract, "REASON"), expected_counts)
    with pytest.raises(FileExistsError):
        extracts.extract_table(source_df, output_dir)


def test_slice_predicate_is_pushed_down(spark, database):
    slice_plan = extracts.SlicePlan("ID", n_slices=10, low=0, high=199)
    physical_plan = get_physical_plan(
        read_database_table(spark, database, "DEALS").filter(slice_plan.covering([3]))
    )
    assert "GreaterThanOrEqual(ID,60)" in physical_plan
    assert "LessThan(ID,80)" in physical_plan


def test_cli_reads_connection_config_from_file(spark, database, tmp_path, capsys):
    (tmp_path / "connection").write_text(f"# the test database\nurl = {database.url}\n")
    source_args = [
        "--connection",
        str(tmp_path / "connection"),
        "--table",
        "DEALS",
        "--key",
        "ID",
    ]
    cli.main(
        ["extract", *source_args, f"--output={tmp_path}/whole", "--count-by=REASON"],
        spark,
    )
    assert "PRICE" in capsys.readouterr().out
    cli.main(
        [
            "extract-slices",
            *source_args,
            f"--output={tmp_path}/sliced",
            "--amount=AMOUNT",
        ],
        spark,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/sliced/records").drop("slice_no"), DEALS
    )


def test_repr_omits_credentials():
    # The URL and password are dummy values.
    database = Database(
        "jdbc:example://db.invalid?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)

"""End-to-end CLI tests, from argument parsing to output files."""

from __future__ import annotations

import json

import pytest

from recordloom import catalog, cli
from recordloom.streaming import line_files, status_counts
from tests.support import (
    assert_rows,
    utc_timestamp,
    xml_element,
    message,
    read_text_output,
    write_parquet_file,
    write_tables,
)


@pytest.mark.parametrize(
    "argv", [[], ["convert", "only-one-folder"], ["run", "no_such_job"]]
)
def test_invalid_arguments_print_usage(argv, capsys):
    with pytest.raises(SystemExit):
        cli.main(argv)
    assert "usage: recordloom" in capsys.readouterr().err


def test_run_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in catalog.JOBS)


def test_export_reads_cell_table_using_config_file(spark, tmp_path):
    def make_cell(
        row_key: str, family: str, qualifier: str, day: str, value: str
    ) -> tuple:
        return row_key, family, qualifier, utc_timestamp(day), value.encode()

    cells = [
        make_cell("1", "ri", "rawXml", "01-01", xml_element("EntityId", "old")),
        make_cell("1", "ri", "rawXml", "02-01", xml_element("EntityId", "wanted")),
        make_cell("1", "ri", "rawXml", "03-01", xml_element("EntityId", "too new")),
        make_cell("1", "au", "status", "01-01", "Deleted"),
        make_cell("2", "ri", "rawXml", "01-01", xml_element("EntityId", "deleted")),
        make_cell("2", "ri", "status", "01-01", "Deleted"),
        make_cell(
            "3", "ri", "rawXml", "01-01", xml_element("EntityId", "out of range")
        ),
    ]
    write_parquet_file(tmp_path / "cells", "party_cells", cells)
    (tmp_path / "job").write_text(
        f"# nightly\ntable={tmp_path}/cells\nfamily=ri\ncolumn=rawXml\n\nstop=3\n"
        f"until=2024-03-01\ndrop-status=Deleted\nstrict\noutput={tmp_path}/out\n"
    )
    cli.main(["export", "party", f"@{tmp_path}/job"], spark)
    assert read_text_output(tmp_path / "out" / "records") == "wanted||||2999-01-01|\n"


def test_mapped_export_reads_mapping_from_json(spark, tmp_path):
    write_parquet_file(
        tmp_path / "table", "provider_records", [("1", message("P1", gender="F"))]
    )
    mapping = [
        {"column": "gender", "path": "//gender"},
        {"column": "absent", "path": "/absent", "default": "-"},
    ]
    (tmp_path / "mapping").write_text(json.dumps(mapping))
    options = [f"--{name}={tmp_path}/{name}" for name in ("table", "mapping", "output")]
    cli.main(["export", "mapped", *options], spark)
    assert_rows(spark.read.parquet(f"{tmp_path}/output/records"), [("1", "F", "-")])


def test_export_reads_from_configured_data_source(spark, tmp_path):
    source_df = spark.createDataFrame(
        [("1", b"<EntityId>E1</EntityId>")], ["rowkey", "raw_xml"]
    )
    source_df.write.orc(f"{tmp_path}/table")
    (tmp_path / "source").write_text(
        f"format=orc\npath={tmp_path}/table\nmergeSchema=true\n"
    )
    cli.main(
        ["export", "party", f"--source={tmp_path}/source", f"--output={tmp_path}/out"],
        spark,
    )
    assert read_text_output(tmp_path / "out" / "records") == "E1||||2999-01-01|\n"


def test_text_files_are_exported_streamed_and_converted(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.xml").write_text(f"  {message('P;1')}\t\n")
    cli.main(["export-lines", f"{tmp_path}/in", f"{tmp_path}/lines"], spark)
    assert read_text_output(tmp_path / "lines" / "records") == "P;1|||||\n"

    options = [f"--landing={tmp_path}/in", f"--output={tmp_path}/kept"]
    cli.main(["stream", "line-files", *options], spark)
    assert_rows(
        line_files.read_file_ledger(spark, f"{tmp_path}/kept"), [("a.xml", 1, 1, 0, 1)]
    )

    cli.main(
        ["convert", f"{tmp_path}/in", f"{tmp_path}/converted", "--separator=;"], spark
    )
    assert spark.read.parquet(f"{tmp_path}/converted/parquet").columns == ["_c0", "_c1"]


def test_run_accepts_job_parameters_as_options(spark, tmp_path):
    rows = [
        ("1", "a", utc_timestamp("01-01"), 7),
        ("2", "b", utc_timestamp("01-01"), 8),
    ]
    data_dir = write_tables(tmp_path, provider_records=rows)
    options = [
        "--start=",
        "--stop=2",
        "--columns",
        "sender_id",
        f"--save={tmp_path}/saved",
    ]
    cli.main(
        ["run", "provider_key_range_scan", "--data-dir", data_dir, *options], spark
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/saved"), [("1", 7)])


def test_sql_queries_named_table_and_leaves_no_temp_view(spark, tmp_path, capsys):
    write_parquet_file(tmp_path / "table", "opportunities", [(1,), (2,)])
    query = "--query=SELECT sum(opportunity_id) AS total FROM deals"
    cli.main(["sql", f"--table={tmp_path}/table", "--name=deals", query], spark)
    assert "|    3|" in capsys.readouterr().out
    assert not spark.catalog.dropTempView("deals")


def test_stream_reads_static_tables_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, opportunities=[(1,), (2,)])
    write_parquet_file(
        tmp_path / "landing" / "a.parquet", "opportunity_changes", [(1, "D", 2)]
    )
    options = [f"--{name}={tmp_path}/{name}" for name in ("landing", "output", "save")]
    cli.main(["stream", "status-counts", "--data-dir", data_dir, *options], spark)
    assert_rows(
        status_counts.read_status_counts(spark, f"{tmp_path}/output"), [(None, 1, None)]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/save"), [(None, 1, None)])


def test_reads_config_and_mapping_from_hadoop_filesystem(spark, tmp_path):
    # Use a ViewFS mount so that only Hadoop can resolve the URIs.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.jobs.link./in", tmp_path.as_uri()
    )
    write_parquet_file(
        tmp_path / "table",
        "provider_records",
        [("1", message("a"), utc_timestamp("01-01"))],
    )
    (tmp_path / "mapping").write_text(json.dumps([{"column": "id", "path": "//value"}]))
    (tmp_path / "job").write_text(
        f"table={tmp_path}/table\nmapping=viewfs://jobs/in/mapping\noutput={tmp_path}/out\n"
    )
    cli.main(["export", "mapped", "@viewfs://jobs/in/job"], spark)
    assert_rows(spark.read.parquet(f"{tmp_path}/out/records"), [("1", "a")])
    with pytest.raises(SystemExit):
        cli.main(["export", "mapped", "@viewfs://jobs/in/missing"], spark)

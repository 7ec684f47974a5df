"""Test export output, reports and error handling. The malformed documents are synthetic."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recordloom.plans import (
    delimited,
    exports,
    feed_quality,
    layouts,
    mapped,
    parties,
    services,
)
from recordloom.plans.mapped import MappedColumn
from recordloom.plans.validation import xml_layout_validation
from recordloom.records import exported
from recordloom.sources.keyed import Scan
from recordloom.sources.tables import read_table
from tests.brute_force import exports as expected_exports
from tests.brute_force import feeds as expected_feeds
from tests.support import (
    assert_rows,
    utc_timestamp,
    xml_element,
    message,
    rows_of,
    read_text_output,
    write_tables,
)

PARTIES = [
    ("1", "Active", xml_element("p", EntityId="a|b"), utc_timestamp("01-01")),
    ("10", None, xml_element("p", EntityId="c"), utc_timestamp("02-01")),
    ("2", "Active", "<p>cut off", utc_timestamp("03-01")),
    ("3", "Deleted", None, utc_timestamp("04-01")),
]


@pytest.fixture
def export(spark, tmp_path):
    df = read_table(
        spark, write_tables(tmp_path, party_records=PARTIES), "party_records"
    )

    def run_export(**options) -> exports.ExportResult:
        record = exported.party_record()
        output = str(tmp_path / "out")
        return exports.export_table(df, "raw_xml", record, output, "text", **options)

    return run_export


def test_lines_are_written_unquoted_and_bad_rows_quarantined(spark, export, tmp_path):
    result = export()
    lines = read_text_output(tmp_path / "out" / "records").splitlines()
    assert sorted(lines) == ["a|b||||2999-01-01|", "c||||2999-01-01|"]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_rows(
        quarantine_df, [("2", "<p>cut off", "malformed"), ("3", None, "missing")]
    )
    counts = {"n_scanned": 4, "n_dropped": 0, "n_rejected": 2, "n_written": 2}
    assert (
        json.loads((tmp_path / "out" / "report.json").read_text())
        == result.counts
        == counts
    )


def test_dropped_rows_are_counted_but_not_parsed(export):
    counts = export(scan=Scan(drop_status="Deleted")).counts
    assert counts == {"n_scanned": 4, "n_dropped": 1, "n_rejected": 1, "n_written": 2}


def test_key_ranges_are_lexicographic_and_half_open(export):
    result = export(scan=Scan(start="10", stop="2"), strict=True)
    assert_rows(result.records.select("rowkey"), [("10",)])


def test_strict_mode_raises_with_rowkey_and_writes_nothing(export, tmp_path):
    with pytest.raises(PySparkException, match="malformed.*2"):
        export(scan=Scan(until=utc_timestamp("04-01")), strict=True)
    assert not (tmp_path / "out").exists()


def test_export_raises_if_output_exists(export, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        export()


def test_binary_cells_are_decoded(spark):
    df = spark.createDataFrame(
        [("1", b"<EntityId>\xff</EntityId>")], ["rowkey", "cell"]
    )
    result = exports.export_table(df, "cell", exported.party_record(), None, "parquet")
    assert result.records.first().entity_id == "�"


def test_line_files_export_as_expected(spark, tables, tmp_path):
    text = "".join(f"{line.line_text}\n" for line in tables.lines)
    (tmp_path / "lines.xml").write_bytes(text.encode())
    input_path = str(tmp_path / "lines.xml")
    output = str(tmp_path / "out")
    result = exports.export_provider_line_files(
        spark, input_path, output, line_end="\n"
    )
    expected = list(expected_exports.provider_lines_export(tables))
    assert_rows(result.records, expected)
    actual_text = read_text_output(tmp_path / "out" / "records")
    expected_text = "".join(f"{r[-1]}\n" for r in expected)
    assert Counter(actual_text.split("\n")) == Counter(expected_text.split("\n"))


def test_text_roundtrip_raises_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    folder = write_tables(
        tmp_path, provider_records=[("1", message("P1"), utc_timestamp("01-01"))]
    )
    original_read = exports.read_escaped_text
    monkeypatch.setattr(
        exports, "read_escaped_text", lambda *args: original_read(*args).limit(0)
    )
    with pytest.raises(RuntimeError, match="wrote 1 records as text but read 0"):
        exports.provider_text_roundtrip(spark, folder)


def test_mapping_allows_any_column_name_except_rowkey(spark, tmp_path):
    folder = write_tables(
        tmp_path, provider_records=[("1", message("P1", a="x"), utc_timestamp("01-01"))]
    )
    mapping = [MappedColumn(name, "//a") for name in ("readable", "reason", "select")]
    assert_rows(
        mapped.xml_mapped_extract(spark, folder, mapping=mapping),
        [("1", "x", "x", "x")],
    )
    with pytest.raises(ValueError, match="RowKey"):
        mapped.xml_mapped_extract(
            spark, folder, mapping=[MappedColumn("RowKey", "//a")]
        )


@pytest.mark.parametrize(
    "entries",
    [
        [],
        [("a", "//a"), ("A", "//b")],
        [("a b", "//a")],
        [("a", "a")],
        [("a", "")],
        [("a", "//a", "second")],
        [("a", "//a", "all", "")],
        [("a", "//a", "first", 0)],
    ],
)
def test_invalid_mapping_raises_before_reading_data(spark, entries):
    with pytest.raises(ValueError):
        mapped.xml_mapped_extract(
            spark, "nowhere", mapping=[MappedColumn(*e) for e in entries]
        )


def test_inferred_schema_preserves_all_leaves(spark, tables):
    def collect_leaves(value) -> list[str]:
        if isinstance(value, dict):
            node_text = value.pop("_text", None)
            return collect_leaves(list(value.values())) or collect_leaves(node_text)
        if isinstance(value, list):
            return [leaf for item in value for leaf in collect_leaves(item)]
        return [] if value is None else [value]

    converted_df = layouts.xml_inferred_parquet(spark, tables.folder)
    json_rows = converted_df.selectExpr("rowkey", "to_json(document)").collect()
    actual = {
        key: Counter(collect_leaves(json.loads(document)))
        for key, document in json_rows
    }
    assert actual == {
        m.rowkey: Counter(leaf.text for leaf in m.top.leaves) for m in tables.messages
    }


def test_delimited_conversion_is_idempotent(spark, tables, tmp_path, capsys):
    text = "".join(f"{line.line_text}\n" for line in tables.rows("pipe_rows"))
    (tmp_path / "feed.txt").write_bytes(text.encode())
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "keep.txt").write_text("not ours")
    for _ in range(2):
        df = delimited.convert_folder(
            spark, f"{tmp_path}/feed.txt", f"{tmp_path}/out", 8
        )
        assert_rows(df, expected_feeds.converted_lines(tables))
    names = sorted(path.name for path in (tmp_path / "out").iterdir())
    assert names == ["_replaced", "keep.txt", "parquet"]
    assert "_c7" in capsys.readouterr().out


def test_column_count_is_inferred_from_first_line_of_first_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a [1].txt").write_bytes(b"\r\n01|\r\n")
    (tmp_path / "in" / "b.txt").write_bytes(b"a|much|longer line\nx|y\n")
    df = delimited.convert_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows(df, [("01", None), ("x", "y")])


def test_reject_counts_account_for_every_line(spark, odd_tables, tmp_path):
    rejects_df = delimited.delimited_rejects(spark, odd_tables.folder, str(tmp_path))
    line_counts = Counter(line.file_name for line in odd_tables.rows("pipe_rows"))
    reject_counts = Counter(row[0] for row in rows_of(rejects_df))
    counts_df = spark.read.parquet(str(tmp_path / "file_counts"))
    assert_rows(
        counts_df,
        [
            (name, line_counts[name] - reject_counts[name], reject_counts[name])
            for name in line_counts
        ],
    )


def test_document_quarantine_writes_rejected_documents_and_counts(spark, tmp_path):
    output = tmp_path / "out"
    folder = write_tables(tmp_path, party_records=PARTIES)
    feed_quality.document_quarantine(spark, folder, str(output))
    quarantine_df = spark.read.parquet(str(output / "quarantine")).select(
        "record_key", "document"
    )
    assert_rows(quarantine_df, [("2", "<p>cut off"), ("3", None)])
    counts = json.loads((output / "report.json").read_text())
    assert counts["party_records"] == {"n_checked": 4, "n_rejected": 2}
    assert counts["provider_lines"] == {"n_checked": 0, "n_rejected": 0}


def test_party_typed_load_overwrites_output_and_masks_ssns(spark, odd_tables, tmp_path):
    first_run_rows = rows_of(
        parties.party_typed_load(spark, odd_tables.folder, str(tmp_path))
    )
    assert_rows(
        parties.party_typed_load(spark, odd_tables.folder, str(tmp_path)),
        first_run_rows,
    )
    output_text = repr(
        [rows_of(pq.read_table(file)) for file in tmp_path.rglob("part-*")]
    )
    assert "0001" in output_text
    assert not any(
        ssn in output_text for ssn in ("900000001", "900-00-0001", "900000002")
    )


def test_correction_moves_service_to_new_month_partition(spark, tmp_path):
    output = tmp_path / "out"
    lines = [("a", 1, "V1|||||2024-01-31|1|"), ("a", 2, "V1|||||soon|2|")]
    services.service_feed_typed_load(
        spark, write_tables(tmp_path, pipe_rows=lines), str(output)
    )
    assert [path.name for path in output.glob("records/month*")] == [
        "month_start=2024-01-01"
    ]

    lines.append(("b", 1, "V1|||||2024-02-01|3|"))
    services.service_feed_typed_load(
        spark, write_tables(tmp_path, pipe_rows=lines), str(output)
    )
    assert [path.name for path in output.glob("records/month*")] == [
        "month_start=2024-02-01"
    ]
    assert_rows(
        spark.read.parquet(str(output / "quarantine")), [(*lines[1], "service_date")]
    )


@pytest.mark.parametrize("rows", [PARTIES, PARTIES[:2], PARTIES[2:], []])
def test_parquet_export_preserves_both_schemas_without_checkpointing(
    spark, tmp_path, monkeypatch, rows
):
    df = read_table(spark, write_tables(tmp_path, party_records=rows), "party_records")
    df = df.withColumn("cell_ts", F.expr("cell_ts + INTERVAL 1 MICROSECOND"))
    record = exported.party_record()
    output = tmp_path / "out"
    monkeypatch.setattr(type(df), "checkpoint", None)
    exports.export_table(
        df, "raw_xml", record, str(output), "parquet", keep=["cell_ts"]
    )

    records = pq.read_table(output / "records")
    assert records.column_names == ["rowkey", "cell_ts", *record.fields]
    assert_rows(
        records.select(["rowkey"]), rows_of(df.filter("rowkey < '2'").select("rowkey"))
    )
    reason_expr = "if(raw_xml IS NULL, 'missing', 'malformed')"
    rejects_df = df.filter("rowkey >= '2'").selectExpr(
        "rowkey", "cell_ts", "raw_xml", reason_expr
    )
    assert_rows(spark.read.parquet(f"{output}/quarantine"), rows_of(rejects_df))
    assert not list(tmp_path.glob("_draft*"))


def test_strict_parquet_export_cleans_up_on_failure(spark, tmp_path):
    df = read_table(
        spark, write_tables(tmp_path / "in", party_records=PARTIES), "party_records"
    )
    record = exported.party_record()
    output = str(tmp_path / "out")
    with pytest.raises(PySparkException, match="rejected document"):
        exports.export_table(df, "raw_xml", record, output, "parquet", strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_rejected_line_includes_source_file_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day 1.txt").write_text(f"{message('a')}\n<cut\n")
    exports.export_provider_line_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    quarantine = pq.read_table(tmp_path / "out" / "quarantine")
    assert_rows(quarantine, [("day 1.txt", "<cut", "malformed")])


def test_inferred_schema_preserves_leaves_of_deep_and_wide_messages(spark, tmp_path):
    def collect_leaves(value) -> list[str]:
        if isinstance(value, tuple):
            return [text for item in value for text in collect_leaves(item)]
        return [value] if value and value.startswith("leaf") else []

    deep_xml = "".join(f"<d>leaf{n}</d><d>" for n in range(80)) + "leaf80" + "</d>" * 80
    wide_xml = xml_element("wide", **{f"e{n}": f"leaf{n}" for n in range(100, 5_101)})
    documents = [
        xml_element("deep", deep_xml),
        wide_xml,
        *(message(f"leaf{n}") for n in range(81, 100)),
    ]
    records = [
        (str(n), document, utc_timestamp("01-01"))
        for n, document in enumerate(documents)
    ]
    folder = write_tables(tmp_path, provider_records=records)
    converted_df = layouts.xml_inferred_parquet(spark, folder)
    actual = collect_leaves(tuple(rows_of(converted_df.select("document"))))
    assert sorted(actual) == sorted(f"leaf{n}" for n in range(5_101))


def test_validation_writes_valid_messages_and_reports_each_violation(spark, tmp_path):
    records = [
        ("1", "<x:p><a/><!-- c --><c/><c/></x:p>", utc_timestamp("01-01"), 7),
        (
            "2",
            "<m><p><c/><b/><b/><z/><z/></p><p/><e><a/></e></m>",
            utc_timestamp("01-02"),
            None,
        ),
        ("3", "<p>cut", utc_timestamp("01-03"), None),
    ]
    folder = write_tables(tmp_path, provider_records=records)
    output = tmp_path / "out"
    violations_df = xml_layout_validation(
        spark, folder, str(output), ["p (a, b?, c*)", "e ()"]
    )
    expected = [("a", "missing", 2), ("b", "repeated", 1), ("b", "misplaced", 1)]
    expected.append(("z", "unknown", 1))
    assert_rows(
        violations_df,
        [("2", "e", "a", "unknown", 1), *(("2", "p", *row) for row in expected)],
    )
    assert_rows(spark.read.parquet(f"{output}/records"), records[:1])
    quarantine_df = spark.read.parquet(f"{output}/quarantine").withColumn(
        "faults", F.array_size("faults")
    )
    assert_rows(
        quarantine_df, [(*records[1], "layout", 6), (*records[2], "malformed", None)]
    )
    report = json.loads((output / "report.json").read_text())
    assert report == {"n_conforming": 1, "n_faulty": 1, "n_unreadable": 1}
    with pytest.raises(ValueError, match="not a rule"):
        xml_layout_validation(spark, folder, rules=["p (a, a)"])

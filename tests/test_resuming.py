"""Tests for job recovery, idempotent reruns and out-of-order input."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recordloom.plans import change_logs, erasure, extracts, nightly, provider_loads
from recordloom.plans.backfill import Backfill, provider_backfill
from recordloom.sinks.files import replace_table
from recordloom.sinks.store import (
    Store,
    Table,
    retractable_table,
    build_replacement_delta,
)
from recordloom.sources.tables import read_table
from tests.brute_force import feeds, parties, providers
from tests.support import (
    assert_matches_sql,
    assert_rows,
    utc_timestamp,
    xml_element,
    get_file_mtimes,
    message,
    rows_of,
    count_scanned_rows,
    write_tables,
)

NUMBERS_TABLE = Table("numbers", "id bigint")
MAX_ID_TABLE = Table("largest", "id bigint", lambda df: df.agg(F.max("id").alias("id")))
EDITABLE_TABLE = retractable_table("editable", "id bigint")


def stop(*_args):
    raise InterruptedError


def failing(spark):
    return spark.range(1).select(F.raise_error("stopped").cast("bigint").alias("id"))


def test_replace_table_preserves_old_data_on_success_and_failure(spark, tmp_path):
    replace_table(spark.range(1), str(tmp_path), "table")
    with pytest.raises(PySparkException):
        replace_table(failing(spark), str(tmp_path), "table")
    assert [path.name for path in tmp_path.iterdir()] == ["table"]

    assert_rows(replace_table(spark.range(5, 6), str(tmp_path), "table").rows, [(5,)])
    assert_rows(spark.read.parquet(f"{tmp_path}/_replaced/table-*"), [(0,)])


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit({NUMBERS_TABLE: spark.range(2), MAX_ID_TABLE: spark.range(2)}, step=1)
    with pytest.raises(PySparkException):
        store.commit(
            {NUMBERS_TABLE: spark.range(5, 7), MAX_ID_TABLE: failing(spark)}, step=2
        )

    reopened = Store(spark, str(tmp_path))
    assert_rows(reopened.read(NUMBERS_TABLE), [(0,), (1,)])
    assert reopened.progress == {"step": 1}
    assert reopened.unused_folders()


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit({NUMBERS_TABLE: spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit({NUMBERS_TABLE: spark.range(2)})


def test_compaction_preserves_data_and_limits_folder_count(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_folders=2)
    store.commit(
        {
            EDITABLE_TABLE: build_replacement_delta(
                store.read(EDITABLE_TABLE), spark.range(20)
            )
        }
    )
    for n in range(5):
        row_df = spark.range(n, n + 1, numPartitions=1)
        delta_df = build_replacement_delta(row_df, row_df.selectExpr("id + 20 AS id"))
        store.commit(
            {NUMBERS_TABLE: row_df, MAX_ID_TABLE: row_df, EDITABLE_TABLE: delta_df}
        )
    assert_rows(store.read(NUMBERS_TABLE), [(n,) for n in range(5)])
    assert_rows(store.read(MAX_ID_TABLE), [(4,)])
    assert_rows(store.read(EDITABLE_TABLE), [(n,) for n in range(5, 25)])
    assert (
        len(
            {
                file.rpartition("/")[0]
                for file in store.read(EDITABLE_TABLE).inputFiles()
            }
        )
        == 2
    )


def test_nightly_run_skips_completed_jobs(spark, odd_tables, tmp_path, monkeypatch):
    convert = nightly.JOBS["pipe_rows"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(nightly.JOBS, "pipe_rows", lambda *args: stop(convert(*args)))
        nightly.nightly_extract_run(spark, odd_tables.folder, str(tmp_path))

    for job_name in ("party_records", "provider_records", "provider_lines"):
        monkeypatch.setitem(nightly.JOBS, job_name, stop)
    report_df = nightly.nightly_extract_run(spark, odd_tables.folder, str(tmp_path))
    assert_rows(report_df, feeds.nightly_extract_run(odd_tables))
    converted_df = spark.read.parquet(
        str(tmp_path / "pipe_rows" / "attempt-2" / "parquet")
    )
    assert_rows(converted_df, feeds.converted_lines(odd_tables))


def test_nightly_run_fails_on_row_count_mismatch(spark, odd_tables, monkeypatch):
    extract = nightly.JOBS["opportunities"]
    lossy_jobs = {"opportunities": lambda *args: replace(extract(*args), n_written=1)}
    monkeypatch.setattr(nightly, "JOBS", lossy_jobs)
    with pytest.raises(RuntimeError, match="opportunities has 63 rows"):
        nightly.nightly_extract_run(spark, odd_tables.folder)


def test_backfill_reprocesses_only_unfinished_months(spark, odd_tables, tmp_path):
    backfill = Backfill(
        read_table(spark, odd_tables.folder, "provider_records"), str(tmp_path)
    )
    finished_month, unfinished_month, *_ = backfill.unfinished_months()
    backfill.finish(
        {
            finished_month: backfill.write([finished_month, unfinished_month])[
                finished_month
            ]
        }
    )
    mtimes = get_file_mtimes(tmp_path / "records" / f"month_start={finished_month}")

    manifest_df = provider_backfill(
        spark, odd_tables.folder, str(tmp_path), months_per_pass=12
    )
    assert_rows(manifest_df, providers.provider_backfill(odd_tables))
    assert (
        mtimes
        and get_file_mtimes(tmp_path / "records" / f"month_start={finished_month}")
        == mtimes
    )
    written_df = spark.read.parquet(str(tmp_path / "records")).select("rowkey")
    assert_rows(written_df, [(message.rowkey,) for message in odd_tables.messages])


def test_retry_rewrites_only_the_slice_that_failed_validation(
    spark, odd_tables, tmp_path, monkeypatch
):
    original_write = extracts.replace_partitions

    def write_with_missing_row(df, *args):
        return original_write(df.filter("opportunity_id != 0"), *args)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=r"slices \[5\]"
    ):
        patch.setattr(extracts, "replace_partitions", write_with_missing_row)
        extracts.opportunity_sliced_extract(spark, odd_tables.folder, str(tmp_path))
    mtimes = get_file_mtimes(tmp_path / "records")

    totals_df = extracts.opportunity_sliced_extract(
        spark, odd_tables.folder, str(tmp_path)
    )
    assert_matches_sql(totals_df, extracts.SLICE_TOTALS_SQL, odd_tables.folder)
    rewritten_files = get_file_mtimes(tmp_path / "records").items() - mtimes.items()
    assert {file.parent.name for file, _ in rewritten_files} == {"slice_no=5"}
    extracted_df = spark.read.parquet(str(tmp_path / "records")).drop("slice_no")
    assert_rows(
        extracted_df, rows_of(read_table(spark, odd_tables.folder, "opportunities"))
    )
    with pytest.raises(ValueError, match="other settings"):
        extracts.opportunity_sliced_extract(
            spark, odd_tables.folder, str(tmp_path), n_slices=4
        )


def test_upsert_reads_only_new_loads(spark, odd_tables, tmp_path):
    messages_df = read_table(spark, odd_tables.folder, "provider_records")
    load_sizes = []

    def fail_on_second_merge(store, load_df):
        load_sizes.append(load_df.count())
        return (
            stop()
            if len(load_sizes) == 2
            else provider_loads.current_provider_changes(store, load_df)
        )

    with pytest.raises(InterruptedError):
        store = Store(spark, str(tmp_path))
        provider_loads.merge_new_loads(store, messages_df, fail_on_second_merge, 3)
    store = Store(spark, str(tmp_path))
    provider_loads.merge_new_loads(store, messages_df, fail_on_second_merge, 1)
    provider_loads.merge_new_loads(store, messages_df, stop, 3)

    assert load_sizes[0] + load_sizes[2] == len(odd_tables.all_messages)
    current_df = store.read(provider_loads.PROVIDERS)
    assert_rows(current_df, providers.provider_incremental_upsert(odd_tables))
    rejected_df = store.read(provider_loads.QUARANTINE).select("rowkey")
    assert_rows(
        rejected_df, [(m.rowkey,) for m in odd_tables.all_messages if not m.entity_id]
    )


@pytest.mark.parametrize(
    ("changes", "table", "expected"),
    [
        (
            provider_loads.current_provider_changes,
            provider_loads.PROVIDERS,
            providers.provider_incremental_upsert,
        ),
        (
            provider_loads.history_changes,
            provider_loads.VERSIONS,
            providers.provider_history_build,
        ),
    ],
)
def test_loads_are_idempotent_and_order_independent(
    spark, odd_tables, tmp_path, changes, table, expected
):
    store = Store(spark, str(tmp_path))
    messages_df = read_table(spark, odd_tables.folder, "provider_records")
    for load_filter in ("rowkey >= '172'", "rowkey < '172'", "rowkey >= '172'"):
        store.commit(changes(store, messages_df.filter(load_filter)))
    assert_rows(store.read(table), expected(odd_tables))


def test_late_message_rebuilds_only_versions_from_its_timestamp_onward(spark, tmp_path):
    store = Store(spark, str(tmp_path / "history"))

    def build_history_changes(load_id: int, names_by_day: dict[str, str]):
        rows = [
            (
                f"{load_id}-{day}",
                message("P", name=xml_element("lastName", name)),
                utc_timestamp(day),
            )
            for day, name in names_by_day.items()
        ]
        folder = write_tables(tmp_path / str(load_id), provider_records=rows)
        return provider_loads.history_changes(
            store, read_table(spark, folder, "provider_records")
        )

    store.commit(
        build_history_changes(
            1, {"01-01": "a", "02-01": "b", "03-01": "c", "04-01": "d", "05-01": "e"}
        )
    )
    late_changes = build_history_changes(2, {"04-01": "c"})
    assert_rows(late_changes[provider_loads.VERSIONS].agg(F.min("version_no")), [(3,)])
    store.commit(late_changes)
    versions_df = store.read(provider_loads.VERSIONS).select(
        "version_no", "last_name", "valid_to"
    )
    expected_valid_to = [
        utc_timestamp("02-01"),
        utc_timestamp("03-01"),
        utc_timestamp("05-01"),
        None,
    ]
    assert_rows(versions_df, zip([1, 2, 3, 4], "abce", expected_valid_to))


def test_cell_merge_is_idempotent(spark, odd_tables, tmp_path):
    change_logs.party_cell_merge(spark, odd_tables.folder, str(tmp_path))
    rerun_df = change_logs.party_cell_merge(spark, odd_tables.folder, str(tmp_path))
    assert_rows(rerun_df, parties.party_cell_merge(odd_tables))


def test_change_batches_are_applied_once_and_replay_is_idempotent(
    spark, odd_tables, tmp_path
):
    change_logs.opportunity_change_merge(spark, odd_tables.folder, str(tmp_path))
    mtimes = get_file_mtimes(tmp_path)
    change_logs.opportunity_change_merge(spark, odd_tables.folder, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes

    store = Store(spark, str(tmp_path))
    stale_df = read_table(spark, odd_tables.folder, "opportunity_changes").filter(
        "change_id < 70"
    )
    change_logs.merge_opportunity_changes(store, stale_df)
    merged_df = change_logs.read_opportunities(store)
    assert_matches_sql(
        merged_df, change_logs.CHANGED_OPPORTUNITIES_SQL, odd_tables.folder
    )


def test_late_change_reprocesses_only_its_batch(spark, tmp_path):
    def merge_and_count_commits(change_ids: list[int]):
        folder = write_tables(
            tmp_path, opportunity_changes=[(n, "I", n) for n in change_ids]
        )
        merged_df = change_logs.opportunity_change_merge(
            spark, folder, f"{tmp_path}/out", n_batches=3
        )
        assert_rows(merged_df.select("opportunity_id"), [(n,) for n in change_ids])
        return len(list(tmp_path.glob("out/commits/*.json")))

    on_time_ids = list(range(0, 60, 2))
    n_commits = merge_and_count_commits(on_time_ids)
    assert merge_and_count_commits([*on_time_ids, 31]) == n_commits + 1
    assert merge_and_count_commits([*on_time_ids, 31, 99]) == n_commits + 2


def test_compacted_batch_ranges_still_detect_late_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_logs, "_REMEMBERED_RANGES", 1)
    on_time_ids = list(range(0, 60, 2))
    for change_ids in (on_time_ids, [*on_time_ids, 1]):
        folder = write_tables(
            tmp_path, opportunity_changes=[(n, "I", n) for n in change_ids]
        )
        merged_df = change_logs.opportunity_change_merge(
            spark, folder, f"{tmp_path}/out", n_batches=4
        )
        assert_rows(merged_df.select("opportunity_id"), [(n,) for n in change_ids])
    batch_sizes = [
        size for _, size in Store(spark, f"{tmp_path}/out").progress["batches"]
    ]
    assert (len(batch_sizes), sum(batch_sizes)) == (2, 31)


def test_restarted_backfill_removes_stale_output(spark, tmp_path):
    # The malformed document is synthetic test data.
    valid = ("1", message("a"), utc_timestamp("01-05"))
    malformed = ("2", "<cut", utc_timestamp("01-06"))
    output_dir = str(tmp_path / "out")
    removed = ("3", message("c"), utc_timestamp("02-01"))
    folder = write_tables(
        tmp_path / "before", provider_records=[valid, malformed, removed]
    )
    backfill = Backfill(read_table(spark, folder, "provider_records"), output_dir)
    backfill.write(backfill.unfinished_months())

    repaired = ("2", message("b"), utc_timestamp("01-06"))
    folder = write_tables(tmp_path / "after", provider_records=[valid, repaired])
    manifest_df = provider_backfill(spark, folder, output_dir)
    assert_rows(manifest_df.select("n_written", "n_rejected"), [(2, 0)])
    assert_rows(
        spark.read.parquet(f"{output_dir}/records").select("rowkey"), [("1",), ("2",)]
    )
    assert not list((tmp_path / "out" / "quarantine").rglob("*.parquet"))


def test_retry_clears_slice_that_became_empty(spark, tmp_path, monkeypatch):
    source_df = spark.range(4).withColumn("amount", F.lit(1))
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(extracts, "_control_totals", stop)
        extracts.extract_in_slices(source_df, output_dir, "id", "amount", 2)

    extracts.extract_in_slices(
        source_df.filter("id < 2"), output_dir, "id", "amount", 2
    )
    assert_rows(spark.read.parquet(f"{output_dir}/records").select("id"), [(0,), (1,)])


def test_selective_lookup_avoids_full_table_scan(spark, tmp_path):
    history_table = Table(
        "history", "key bigint, moment timestamp", key="key", time="moment"
    )
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id % 100000) AS key", "timestamp_seconds(id) AS moment"
    )
    store = Store(spark, str(tmp_path))
    keys = [-1, *range(5, 100_000, 8_000)]
    store.commit({history_table: df})

    since = F.timestamp_seconds(F.lit(590_000))
    lookup_keys_df = (
        df.filter(F.col("key").isin(keys))
        .select("key", since.alias("since"))
        .distinct()
    )
    result_df = store.look_up(history_table, lookup_keys_df)
    assert_rows(
        result_df,
        rows_of(df.filter(F.col("key").isin(keys) & (F.col("moment") >= since))),
    )
    assert 0 < count_scanned_rows(result_df) < 40_000


def test_erasure_fails_on_row_count_mismatch_and_can_resume(
    spark, sample_tables, tmp_path, monkeypatch
):
    def replace_with_missing_review(df, folder, name, n_expected=None):
        if name == "match_reviews.parquet" and n_expected:
            df = df.limit(n_expected - 1)
        return replace_table(df, folder, name, n_expected=n_expected)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="should have"
    ):
        patch.setattr(erasure, "replace_table", replace_with_missing_review)
        erasure.party_erasure_run(spark, sample_tables.folder, str(tmp_path))
    mtimes = get_file_mtimes(tmp_path / "tables" / "party_records.parquet")

    audit_df = erasure.party_erasure_run(spark, sample_tables.folder, str(tmp_path))
    assert_rows(audit_df, feeds.party_erasure_run(sample_tables))
    assert get_file_mtimes(tmp_path / "tables" / "party_records.parquet") == mtimes
    flagged_rows = list(feeds.flag_rows_for_erasure(sample_tables))
    for name in erasure.RECORD_KEYS:
        retained_rows = [
            vars(row)
            for row, table, _, is_erased in flagged_rows
            if table == name and not is_erased
        ]
        assert len(retained_rows) < len(sample_tables.rows(name))
        assert_rows(read_table(spark, f"{tmp_path}/tables", name), retained_rows)

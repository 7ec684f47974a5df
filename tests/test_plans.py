"""Test physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest

from recordloom import workspace
from recordloom.operators import similarity
from recordloom.plans import (
    backfill,
    exports,
    feed_quality,
    field_quality,
    identifiers,
    models,
    parties,
    party_delta,
    provider_changes,
    provider_loads,
    scans,
)
from recordloom.records import exported, provider
from recordloom.sinks.filesystem import list_names
from recordloom.sources.keyed import Scan, scan_records
from recordloom.sources.tables import read_table
from tests.support import utc_timestamp, iter_plan_nodes, get_physical_plan


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_key_range_is_pushed_down_and_columns_are_pruned(spark, sample_tables):
    df = scans.provider_key_range_scan(
        spark, sample_tables.folder, "1", "2", ["sender_id"]
    )
    plan = get_physical_plan(df)
    assert "GreaterThanOrEqual(rowkey,1), LessThan(rowkey,2)" in plan
    assert "ReadSchema: struct<rowkey:string,sender_id:bigint>" in plan


def test_time_range_is_pushed_down(spark, sample_tables):
    df = read_table(spark, sample_tables.folder, "provider_records")
    assert "GreaterThanOrEqual(cell_ts" in get_physical_plan(
        scan_records(df, Scan(since=utc_timestamp("07-01")))
    )


def test_large_table_export_has_no_shuffle(spark):
    documents_df = spark.range(10**9).selectExpr("string(id) AS document")
    record = exported.provider_golden_record()
    plan = get_physical_plan(exports.extract_records(documents_df, "document", record))
    assert (
        count_operators(plan, "Exchange"),
        count_operators(plan, "ArrowEvalPython"),
    ) == (0, 1)


@pytest.mark.parametrize(
    "job",
    [
        parties.party_households,
        feed_quality.sender_feed_scorecard,
        field_quality.provider_field_completeness,
        field_quality.practice_address_validation,
        identifiers.provider_latest_source_ids,
        identifiers.provider_identifier_coverage,
    ],
)
def test_documents_are_parsed_once(spark, sample_tables, job):
    assert (
        count_operators(
            get_physical_plan(job(spark, sample_tables.folder)), "ArrowEvalPython"
        )
        == 1
    )


def test_typed_load_overwrites_both_tables_without_checkpointing(
    spark, odd_tables, empty_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    assert parties.party_typed_load(spark, empty_tables.folder, str(tmp_path)).isEmpty()
    assert not parties.party_typed_load(
        spark, odd_tables.folder, str(tmp_path)
    ).isEmpty()
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine_df.columns == ["rowkey", "reason"] and not quarantine_df.isEmpty()
    assert len(list(tmp_path.glob("_replaced/*"))) == 2 and not list(
        tmp_path.glob("_draft*")
    )


@pytest.mark.parametrize(
    "job", [backfill.provider_backfill, provider_loads.provider_incremental_upsert]
)
def test_multi_pass_jobs_leave_no_files_in_checkpoint_dir(
    spark, odd_tables, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    entries_before = list_names(spark, workspace.get_checkpoint_dir(spark))
    assert not job(spark, odd_tables.folder, str(tmp_path)).isEmpty()
    assert list_names(spark, workspace.get_checkpoint_dir(spark)) == entries_before


def test_superseded_messages_are_dropped_before_shuffle(spark, sample_tables):
    df = read_table(spark, sample_tables.folder, "provider_records")
    plan = get_physical_plan(provider.current_messages(df, "npi_id"))
    assert "partial_max_by" in plan
    assert count_operators(plan, "Window") == 0


def test_signatures_are_not_broadcast_based_on_input_size(spark):
    texts_df = spark.range(9).selectExpr(
        "id AS item", "1 AS block", "concat('text ', id) AS text"
    )
    for pairs_df in (
        similarity.find_trigram_pairs(texts_df, 0.7),
        similarity.find_edit_distance_pairs(texts_df, 2),
    ):
        assert re.search(
            r"SortMergeJoin\s+Left keys .*\b(bucket|signature)#",
            get_physical_plan(pairs_df),
        )


def test_scratch_paths_use_configured_checkpoint_dir(spark, monkeypatch):
    workspace.get_checkpoint_dir(spark)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda *_args: "hdfs://cluster/shared/"
    )
    assert workspace.new_scratch_path(spark, "job").startswith(
        "hdfs://cluster/shared/job-"
    )


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(spark)


@pytest.mark.parametrize(
    "job",
    [
        party_delta.party_delta_export,
        models.party_match_model,
        provider_changes.provider_changed_paths,
    ],
)
def test_no_join_or_window_shuffles_documents(
    spark, odd_tables, tiny_tasks, monkeypatch, job
):
    shuffle_schemas = []
    dataframe_cls = type(spark.range(0))

    def spy(method):
        def wrapper(df, *args):
            for node in iter_plan_nodes(df):
                if node.simpleString(100).startswith("Exchange hashpartitioning"):
                    shuffle_schemas.append(node.schema().catalogString())
            return method(df, *args)

        return wrapper

    monkeypatch.setattr(dataframe_cls, "observe", spy(dataframe_cls.observe))
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy(dataframe_cls.checkpoint))
    workspace.checkpoint(job(spark, odd_tables.folder))
    assert shuffle_schemas and not re.search(
        r"raw_xml|raw_msg|map<string,array<string>>", str(shuffle_schemas)
    )

"""End-to-end tests of the corpus pipeline stages on sample, edge-case and empty tables."""

from __future__ import annotations

from itertools import pairwise

import pytest

import corpus_pipeline
from recordloom.sinks.filesystem import exists
from recordloom.sinks.ledger import Ledger
from recordloom.workspace import stage
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    table,
)
from tests.llm.groups import get_min_id, cluster_near_duplicates
from tests.support import assert_rows, rows_of


def collect_filter_outputs(spark, documents_df, folder):
    stage_dfs = [documents_df]
    for _, transform in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], folder))[0])
        assert stage_dfs[-1].dtypes == documents_df.dtypes
        assert stage_dfs[-1].filter("NOT n_chars <=> length(text)").isEmpty()
    return [rows_of(df.select("doc_id", "text")) for df in stage_dfs]


def assert_documents_packed(spark, folder, documents, encode):
    first_chunks_df = (
        corpus_pipeline.run(spark, folder)
        .filter("start = 0")
        .select("doc_id", "doc_tokens")
    )
    assert_rows(
        first_chunks_df, [(doc_id, len(encode(text)) + 1) for doc_id, text in documents]
    )


def test_sample_is_quality_filtered_deduplicated_and_decontaminated(
    spark, sample_tables, byte_ids
):
    folder = sample_tables.folder
    outputs = collect_filter_outputs(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    _, quality_filtered, line_deduped, near_deduped, decontaminated = map(dict, outputs)

    labels = read_table_rows(folder, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in quality_filtered) == label for doc_id, label in labels
    ) > 0.98 * len(labels)
    assert (
        line_deduped.keys() == quality_filtered.keys()
        and line_deduped != quality_filtered
    )
    assert near_deduped.keys() == {
        get_min_id(outputs[2], cluster)
        for cluster in cluster_near_duplicates(outputs[2])
    }
    benchmark_items = [item for (item,) in read_table_rows(folder, "benchmark", "text")]
    contaminated_ids = {
        doc_id
        for doc_id, text in near_deduped.items()
        if any(item in text for item in benchmark_items)
    }
    assert (
        contaminated_ids
        and decontaminated.keys() == near_deduped.keys() - contaminated_ids
    )
    assert_documents_packed(spark, folder, outputs[-1], byte_ids)


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_edge_case_and_empty_tables(spark, tmp_path, byte_ids, documents):
    rows = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in documents
    ]
    tables = {
        "documents": table(spark, rows, "doc_id long, text string, n_chars long"),
        "labels": table(spark, [(None, None), (4, 1)], "doc_id long, quality int"),
        "benchmark": table(
            spark,
            [(None, None), (1, generate_text(70, "a"))],
            "item_id long, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    outputs = collect_filter_outputs(spark, tables["documents"], str(tmp_path))
    n_dropped = [len(before) - len(after) for before, after in pairwise(outputs)]
    assert n_dropped == ([0, 0, 4, 1] if documents else [0, 0, 0, 0])
    assert_documents_packed(spark, str(tmp_path), outputs[-1], byte_ids)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def filter_and_stage(_spark, df, _folder):
        staged_dfs.append(stage(df.filter("doc_id = 1"))[0])
        return staged_dfs[-1]

    def raise_interrupted(*_args):
        raise InterruptedError

    staged_dfs = []
    folders = (str(tmp_path), f"{tmp_path}/out")
    spark.range(3).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", filter_and_stage), ("b", raise_interrupted)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, *folders)
    assert not exists(spark, staged_dfs[0].inputFiles()[0])

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", raise_interrupted), ("b", filter_and_stage)]
    )
    assert_rows(corpus_pipeline.run(spark, *folders), [(1,)])
    assert Ledger(spark, f"{tmp_path}/out/_stages").facts("b")["n_rows"] == 1

    spark.range(2).toDF("doc_id").write.parquet(f"{tmp_path}/other/documents.parquet")
    with pytest.raises(ValueError, match="other tables"):
        corpus_pipeline.run(spark, f"{tmp_path}/other", f"{tmp_path}/out")

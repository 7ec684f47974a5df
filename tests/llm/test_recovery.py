"""Test that results are unchanged when tasks are retried and broadcasting is disabled."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from recordloom.llm.decontamination import drop_contaminated
from recordloom.llm.line_dedup import LineDedupConfig, deduplicate_lines
from recordloom.llm.near_duplicates import drop_near_duplicates
from recordloom.llm.packing import build_packing_report
from recordloom.llm.token_counts import TokenCountCache
from recordloom.llm.tokenizer import Tokenizer
from recordloom.llm.training_order import concatenate_documents, write_in_training_order
from recordloom.llm.warc import read_warc, write_warc
from tests.llm.corpora import create_corpus_df, make_edge_case_documents
from tests.support import assert_rows, rows_of


def shards(documents, folder):
    sequences = concatenate_documents(
        documents, Tokenizer.from_file("byte_bpe_50k.json")
    )
    written_shards = write_in_training_order(
        sequences, folder, "key", slots_per_shard=20, n_passes=2
    )
    return written_shards.table(documents.sparkSession)


def archives(documents, folder):
    write_warc(
        documents.selectExpr("doc_id AS page_id", "'' AS url", "text AS html"), folder
    )
    return read_warc(documents.sparkSession, folder).drop("archive", "date")


def counts(documents, folder):
    tokenizer = Tokenizer.from_file("piece_bpe_32k.model")
    return TokenCountCache(documents.sparkSession, folder, tokenizer).count(documents)


def cleaned_and_packed(documents, _folder):
    line_deduped_df = deduplicate_lines(
        documents, LineDedupConfig(min_documents=2)
    ).select("doc_id", "text")
    benchmark_df = documents.filter("doc_id = 7").selectExpr(
        "doc_id AS item_id", "text"
    )
    return build_packing_report(
        drop_contaminated(drop_near_duplicates(line_deduped_df), benchmark_df)
    )


@pytest.mark.parametrize("job", [shards, archives, counts, cleaned_and_packed])
def test_task_retries_do_not_change_results(
    spark, tmp_path, monkeypatch, request, tokenizer_folder, job
):
    # Synthetic document containing invalid UTF-8 bytes.
    malformed_df = spark.sql(
        "SELECT 99L AS doc_id, concat(repeat('ka ', 20), string(X'FFC3')) AS text"
    )
    input_df = create_corpus_df(spark, make_edge_case_documents()).unionByName(
        malformed_df, allowMissingColumns=True
    )
    input_df.write.parquet(f"{tmp_path}/documents")
    documents = spark.read.parquet(f"{tmp_path}/documents")
    expected = rows_of(job(documents, f"{tmp_path}/calm"))

    failure_marker = tmp_path / "died"
    original_map_in_arrow = type(documents).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise InterruptedError

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(documents), "mapInArrow", flaky_map_in_arrow)
    request.getfixturevalue("tiny_tasks")
    assert_rows(job(documents, f"{tmp_path}/troubled"), expected)
    assert failure_marker.exists()

"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four preserve the columns of
``documents``. They accept null, empty and very long texts, null and duplicate ids, extra columns
and empty tables; see the operators in ``recordloom.llm`` for how each case is handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm.corpus import read_corpus_table
from recordloom.llm.decontamination import drop_contaminated, add_passages
from recordloom.llm.line_dedup import deduplicate_lines
from recordloom.llm.near_duplicates import drop_near_duplicates
from recordloom.llm.packing import build_packing_report
from recordloom.llm.quality import fit_quality_model, read_training_labels
from recordloom.session import build_session
from recordloom.sinks.files import replace_table
from recordloom.sinks.ledger import Ledger
from recordloom.workspace import new_scratch_path, releasing_stages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the labels. No-op without labels."""
    return fit_quality_model(docs, read_training_labels(spark, sf_dir)).keep_good(docs)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Rows with none are left unchanged."""
    cleaned = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withField("n_chars", n_chars)
    document = F.when(F.col("n_dropped") > 0, cleaned).otherwise(F.col("document"))
    return (
        deduplicate_lines(docs).select(document.alias("document")).select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, or what remains of one after line dedup."""
    return drop_contaminated(
        docs, add_passages(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 1,024-token sequences and return one row per document chunk."""
    return build_packing_report(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_frequent_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is written as Parquet under ``output`` (by default a new directory in the
    shared scratch location) and read back as the next stage's input. Pass the same directory to
    resume an interrupted run. The ``_stages`` ledger records each stage's row count and source
    table path; resuming with a different source path raises ``ValueError``.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    ledger = Ledger(spark, f"{output}/_stages")
    source_dir = str(sf_dir).rstrip("/")
    for name, stage_fn in STAGES:
        if name not in ledger.finished():
            with releasing_stages():
                write_result = replace_table(
                    stage_fn(spark, docs, sf_dir), output, name
                )
            ledger.record(name, {"tables": source_dir, "n_rows": write_result.n_rows})
        elif (recorded_dir := ledger.facts(name)["tables"]) != source_dir:
            raise ValueError(
                f"{output} holds the results of other tables: {recorded_dir}"
            )
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for each stage's result; give it again to resume"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()

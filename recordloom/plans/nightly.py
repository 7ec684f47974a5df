"""Resumable nightly batch that writes five extracts to one directory and reconciles row counts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recordloom.plans.delimited import convert_lines, wrong_width_lines
from recordloom.plans.exports import (
    PARTY_EXPORT_RANGE,
    ExportResult,
    export_provider_lines,
    export_table,
)
from recordloom.plans.extracts import extract_table, count_rows_by_value
from recordloom.records import exported, party, provider, service
from recordloom.sinks.files import write_parquet
from recordloom.sinks.filesystem import list_names
from recordloom.sinks.ledger import Ledger
from recordloom.sources.tables import read_table, create_small_dataframe
from recordloom.workspace import run_concurrently, new_scratch_path

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "source_table string, n_input bigint, n_skipped bigint, n_rejected bigint, n_written bigint"


def _export_parties(table: DataFrame, output: str) -> ExportResult:
    record_spec = exported.party_record()
    scan_range = PARTY_EXPORT_RANGE
    result = export_table(
        table, party.DOCUMENT, record_spec, output, "text", scan=scan_range
    )
    out_of_range = table.filter(
        (table["rowkey"] < scan_range.start) | (table["rowkey"] >= scan_range.stop)
    )
    return replace(result, n_dropped=out_of_range.count())


def _export_providers(table: DataFrame, output: str) -> ExportResult:
    record_spec = exported.provider_golden_record()
    return export_table(table, provider.DOCUMENT, record_spec, output, "parquet")


def _convert_services(lines: DataFrame, output: str) -> ExportResult:
    converted = convert_lines(lines, output, service.WIDTH)
    rejected = write_parquet(
        wrong_width_lines(lines, service.WIDTH), f"{output}/quarantine"
    )
    return ExportResult(converted.rows, converted.n_rows, rejected.n_rows)


def _extract_opportunities(table: DataFrame, output: str) -> ExportResult:
    extracted = extract_table(table, output)
    write_parquet(
        count_rows_by_value(extracted, "status_reason_cd"), f"{output}/status_counts"
    )
    return ExportResult(extracted.rows, extracted.n_rows)


# Extract jobs keyed by source table.
JOBS: dict[str, Callable[[DataFrame, str], ExportResult]] = {
    "party_records": _export_parties,
    "provider_records": _export_providers,
    "provider_lines": export_provider_lines,
    "pipe_rows": _convert_services,
    "opportunities": _extract_opportunities,
}


def nightly_extract_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the five extracts and account for every input row as skipped, rejected or written.

    Jobs run concurrently, and a failed job does not block the others. A rerun with the same
    ``output`` runs only the unfinished jobs. Each attempt writes to its own directory, and
    ``<output>/finished`` records the successful attempt.
    """
    output = output or new_scratch_path(spark, "nightly")
    ledger = Ledger(spark, f"{output}/finished")
    if finished := ledger.finished():
        log.info("finished earlier: %s", ", ".join(finished))

    def run_and_record(name: str) -> None:
        ledger.record(name, _run_job(name, read_table(spark, data_dir, name), output))

    run_concurrently(
        spark, *(partial(run_and_record, name) for name in JOBS if name not in finished)
    )
    return create_small_dataframe(
        spark,
        ({"source_table": name, **ledger.facts(name)} for name in JOBS),
        _REPORT_SCHEMA,
    )


def _run_job(name: str, table: DataFrame, output: str) -> dict:
    n_previous_attempts = len(list_names(table.sparkSession, f"{output}/{name}"))
    attempt_dir = f"{name}/attempt-{n_previous_attempts + 1}"
    n_input = table.count()
    result = JOBS[name](table, f"{output}/{attempt_dir}")
    if result.n_scanned != n_input:
        raise RuntimeError(
            f"{name} has {n_input} rows, but its job reports: {result.counts}"
        )
    return {
        "folder": attempt_dir,
        "n_input": n_input,
        "n_skipped": result.n_dropped,
        "n_rejected": result.n_rejected,
        "n_written": result.n_written,
    }

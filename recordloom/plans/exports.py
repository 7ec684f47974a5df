"""Export jobs that convert each XML document to one flat or nested record.

Each export parses a document once and needs no shuffle. It writes to a new output folder, with the
result in ``records``, unreadable rows in ``quarantine`` and the counts in ``report.json``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.delimited import join_fields
from recordloom.operators.documents import (
    validate_documents,
    parse_readable_documents,
    validate_and_split_documents,
)
from recordloom.records import exported, party, provider
from recordloom.records.exported import RecordSpec
from recordloom.sinks.files import (
    write_with_rejects,
    write_escaped_text,
    write_parquet,
    write_pipe_text,
)
from recordloom.sinks.filesystem import require_path_absent
from recordloom.sinks.ledger import write_report
from recordloom.sources.keyed import FULL_TABLE_SCAN, Scan, scan_records
from recordloom.sources.tables import read_table
from recordloom.sources.text import read_escaped_text, read_named_lines, xml_lines
from recordloom.workspace import run_concurrently, new_scratch_path

FORMATS = ("text", "parquet")

# Row key range covered by the nightly party export.
PARTY_EXPORT_RANGE = Scan(start="1", stop="110900230")


@dataclass(frozen=True)
class ExportResult:
    """Exported records, with counts of written, rejected and dropped rows."""

    records: DataFrame
    n_written: int
    n_rejected: int = 0
    n_dropped: int = 0

    @property
    def n_scanned(self) -> int:
        """Total number of rows scanned."""
        return self.n_written + self.n_rejected + self.n_dropped

    @property
    def counts(self) -> dict[str, int]:
        """Row counts keyed by metric name."""
        names = ("n_scanned", "n_dropped", "n_rejected", "n_written")
        return {name: getattr(self, name) for name in names}


def extract_records(df: DataFrame, column: str, spec: RecordSpec) -> DataFrame:
    """Parse each readable document into a record, keeping the other columns. Writes no output."""
    return spec.build(parse_readable_documents(df, column, spec.layout))


def export_documents(
    df: DataFrame,
    column: str,
    spec: RecordSpec,
    output: str,
    file_format: str,
    strict: bool = False,
) -> ExportResult:
    """Write one record per document in ``column``. Fails if ``output`` exists.

    Text output contains only the record fields; Parquet also includes the other input columns.
    With ``strict``, an unreadable document fails the job before anything is written.
    """
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {file_format!r}")
    passthrough_columns = {name.lower() for name in df.columns if name != column}
    if conflicts := [
        name for name in spec.fields if name.lower() in passthrough_columns
    ]:
        raise ValueError(f"the rows already have columns named {conflicts}")
    require_path_absent(df.sparkSession, output)
    if file_format == "parquet":
        return _export_parquet(df, column, spec, output, strict)
    return _export_text(df, column, spec, output, strict)


def export_table(
    table: DataFrame,
    column: str,
    spec: RecordSpec,
    output: str | None,
    file_format: str,
    *,
    scan: Scan = FULL_TABLE_SCAN,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> ExportResult:
    """Scan a keyed table and export its documents, with ``rowkey`` and the ``keep`` columns."""
    output = output or new_scratch_path(table.sparkSession, "export")
    scanned = scan_records(table, scan, [*keep, column])
    result = export_documents(scanned, column, spec, output, file_format, strict)
    if scan.drop_status is not None:
        in_range = scan_records(table, replace(scan, drop_status=None), ["status"])
        n_dropped = in_range.filter(F.col("status") == scan.drop_status).count()
        result = replace(result, n_dropped=n_dropped)
    write_report(table.sparkSession, output, result.counts)
    return result


def export_provider_lines(
    lines: DataFrame, output: str, strict: bool = False
) -> ExportResult:
    """Export six identity fields as text from input with one provider message per line."""
    spec = exported.provider_line_record()
    result = export_documents(
        xml_lines(lines), "line_text", spec, output, "text", strict
    )
    write_report(lines.sparkSession, output, result.counts)
    return result


def export_provider_line_files(
    spark: SparkSession,
    folder: str,
    output: str,
    strict: bool = False,
    line_end: str | None = None,
) -> ExportResult:
    """Run :func:`export_provider_lines` on a folder of text files. Rejects keep their file name."""
    result = export_provider_lines(
        read_named_lines(spark, folder, line_end), output, strict
    )
    return replace(result, records=result.records.drop("file_name"))


def party_text_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export six identity fields of each party in the nightly key range as pipe-delimited text."""
    table = read_table(spark, data_dir, "party_records")
    spec = exported.party_record()
    scan = PARTY_EXPORT_RANGE
    return export_table(table, party.DOCUMENT, spec, output, "text", scan=scan).records


def party_extended_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each party's identity, mailing address and source keys as pipe-delimited text."""
    table = read_table(spark, data_dir, "party_records")
    spec = exported.party_extended_record()
    return export_table(table, party.DOCUMENT, spec, output, "text").records


def party_live_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export six identity fields of each party, filtering out deleted parties before parsing."""
    table = read_table(spark, data_dir, "party_records")
    spec = exported.party_record()
    scan = Scan(drop_status=party.DELETED)
    result = export_table(
        table, party.DOCUMENT, spec, output, "text", scan=scan, keep=["status"]
    )
    return result.records.drop("text_line")


def provider_flat_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export fourteen identity and address fields of each message as pipe-delimited text."""
    table = read_table(spark, data_dir, "provider_records")
    spec = exported.provider_flat_record()
    return export_table(table, provider.DOCUMENT, spec, output, "text").records


def provider_nested_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each message to Parquet with its addresses and latest keys from two source systems."""
    table = read_table(spark, data_dir, "provider_records")
    spec = exported.provider_nested_record()
    return export_table(table, provider.DOCUMENT, spec, output, "parquet").records


def provider_golden_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each message to Parquet with its NPI, organizations, tax ids and dated identifiers."""
    table = read_table(spark, data_dir, "provider_records")
    spec = exported.provider_golden_record()
    return export_table(table, provider.DOCUMENT, spec, output, "parquet").records


def provider_time_range_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = datetime(2024, 7, 1, tzinfo=UTC),
    until: datetime = datetime(2024, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Incrementally export identity fields to Parquet for messages created in a time range."""
    table = read_table(spark, data_dir, "provider_records")
    spec = exported.provider_identity_record()
    scan = Scan(since=since, until=until)
    return export_table(
        table, provider.DOCUMENT, spec, output, "parquet", scan=scan, keep=["cell_ts"]
    ).records


def provider_text_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write flat provider records as escaped text, then read them back and convert to Parquet.

    ``unsafe`` flags the records that the unescaped export would corrupt.
    """
    output = output or new_scratch_path(spark, "handover")
    require_path_absent(spark, output)
    messages = read_table(spark, data_dir, "provider_records").select(
        "rowkey", provider.DOCUMENT
    )
    spec = exported.provider_flat_record()
    flat_records = extract_records(messages, provider.DOCUMENT, spec)
    n_lines = write_escaped_text(flat_records, f"{output}/text")

    reloaded = read_escaped_text(spark, f"{output}/text", flat_records.schema)
    needs_escaping = F.concat(*spec.fields).rlike(r"[|\n\r]")
    converted = write_parquet(
        reloaded.withColumn("unsafe", needs_escaping), f"{output}/records"
    )
    if converted.n_rows != n_lines:
        raise RuntimeError(
            f"wrote {n_lines} records as text but read {converted.n_rows} back"
        )
    return converted.rows


def _export_parquet(
    df: DataFrame, column: str, spec: RecordSpec, output: str, strict: bool
) -> ExportResult:
    """Write records and rejects directly to Parquet, with no intermediate materialization."""
    validated = validate_documents(df, column, spec.layout, strict)
    reject = F.struct(*df.columns, F.col("_reason").alias("reason"))
    flagged = validated.withColumn("_reject", F.when(F.isnotnull("_reason"), reject))
    projected = spec.build(flagged.drop(column, "_reason"))
    records, rejects = write_with_rejects(
        projected, "_reject", output, ("records", "quarantine")
    )
    return ExportResult(records.rows, records.n_rows, rejects.n_rows)


def _export_text(
    df: DataFrame, column: str, spec: RecordSpec, output: str, strict: bool
) -> ExportResult:
    """Write text from a checkpoint of the flat records, since unquoted text cannot be read back."""
    validated = validate_and_split_documents(df, column, spec.layout, strict)
    records = spec.build(validated.accepted)
    fields = list(spec.fields)
    n_written, rejects = run_concurrently(
        df.sparkSession,
        lambda: write_pipe_text(records, fields, f"{output}/records"),
        lambda: write_parquet(validated.rejected, f"{output}/quarantine"),
    )
    lines = records.withColumn("text_line", join_fields(fields))
    return ExportResult(lines, n_written, rejects.n_rows)

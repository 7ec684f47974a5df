"""Backfill the full provider history into monthly partitions."""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.functions.dates import utc_month
from recordloom.operators.documents import validate_and_split_documents
from recordloom.records import provider
from recordloom.sinks.files import list_partition_values, replace_partitions
from recordloom.sinks.ledger import Ledger
from recordloom.sources.tables import read_table, create_small_dataframe
from recordloom.workspace import (
    run_concurrently,
    new_scratch_path,
    releasing_stages,
    stage,
)

log = logging.getLogger(__name__)

_MONTH = "month_start"
_MANIFEST_SCHEMA = (
    "month_start date, n_written bigint, n_rejected bigint, n_roles bigint, "
    "min_rowkey string, max_rowkey string"
)


class Backfill:
    """Writes each message's identity and roles to ``<output>/records``, partitioned by UTC month.

    A month is complete once it is recorded in the manifest. A restart skips completed months and
    overwrites any partial output from the others.
    """

    def __init__(self, messages: DataFrame, output: str) -> None:
        self._messages = messages.select("rowkey", "cell_ts", provider.DOCUMENT)
        self._output = output
        self._manifest = Ledger(messages.sparkSession, f"{output}/manifest")

    def run(self, months_per_pass: int) -> DataFrame:
        """Process the pending months and return the manifest.

        Larger passes need fewer scans but lose more work on failure.
        """
        for months in batched(self.unfinished_months(), months_per_pass):
            with releasing_stages():
                self.finish(self.write(months))
        return self.manifest()

    def unfinished_months(self) -> list[date]:
        """Return months not in the manifest that have messages or output from a previous run."""
        spark = self._messages.sparkSession
        months_df = self._messages.select(utc_month("cell_ts"))
        months = {month.isoformat() for (month,) in months_df.distinct().collect()}
        for name in ("records", "quarantine"):
            months.update(
                list_partition_values(spark, f"{self._output}/{name}", _MONTH)
            )
        return sorted(map(date.fromisoformat, months - set(self._manifest.finished())))

    def write(self, months: Sequence[date]) -> dict[date, dict]:
        """Write the records and rejects for the given months, and return per-month totals."""
        messages = self._messages.filter(reduce(operator.or_, map(_in_month, months)))
        roles = provider.roles(*provider.ROLE_PATHS)
        validated = validate_and_split_documents(
            messages.withColumn(_MONTH, utc_month("cell_ts")),
            provider.DOCUMENT,
            provider.layout(*provider.IDENTITY_FIELDS, roles=roles),
            keep=stage,
        )
        overwrite = partial(
            replace_partitions, folder=self._output, partition_by=_MONTH, values=months
        )
        records, rejects = run_concurrently(
            messages.sparkSession,
            lambda: overwrite(validated.accepted, name="records"),
            lambda: overwrite(validated.rejected, name="quarantine"),
        )
        totals = _compute_monthly_totals(records.rows, rejects.rows, months)
        n_stored = sum(
            metrics["n_written"] + metrics["n_rejected"] for metrics in totals.values()
        )
        n_read = validated.n_accepted + validated.n_rejected
        if n_stored != n_read:
            raise RuntimeError(
                f"read {n_read} messages, but their months' folders hold {n_stored}"
            )
        return totals

    def finish(self, totals: dict[date, dict]) -> None:
        """Mark the written months as complete in the manifest."""
        for month, metrics in sorted(totals.items()):
            self._manifest.record(month.isoformat(), metrics)
            log.info("%s finished: %s", month, metrics)

    def manifest(self) -> DataFrame:
        """Return one row of totals per completed month."""
        rows = (
            {_MONTH: date.fromisoformat(month), **self._manifest.facts(month)}
            for month in self._manifest.finished()
        )
        return create_small_dataframe(
            self._messages.sparkSession, rows, _MANIFEST_SCHEMA
        )


def provider_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months_per_pass: int = 4,
) -> DataFrame:
    """Backfill all provider messages into monthly partitions, or resume an interrupted backfill."""
    messages = read_table(spark, data_dir, "provider_records")
    return Backfill(messages, output or new_scratch_path(spark, "backfill")).run(
        months_per_pass
    )


def _in_month(month: date) -> Column:
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    stop = (start + timedelta(days=31)).replace(day=1)
    return (F.col("cell_ts") >= start) & (F.col("cell_ts") < stop)


def _compute_monthly_totals(
    records: DataFrame, rejects: DataFrame, months: Sequence[date]
) -> dict[date, dict]:
    written = records.select(_MONTH, "rowkey", F.size("roles").alias("n_roles"))
    combined = written.unionByName(rejects.select(_MONTH), allowMissingColumns=True)
    metrics = F.struct(
        F.count("rowkey").alias("n_written"),
        F.count_if(F.isnull("rowkey")).alias("n_rejected"),
        F.coalesce(F.sum("n_roles"), F.lit(0)).alias("n_roles"),
        F.min("rowkey").alias("min_rowkey"),
        F.max("rowkey").alias("max_rowkey"),
    )
    monthly_totals = (
        combined.filter(F.col(_MONTH).isin(*months)).groupBy(_MONTH).agg(metrics)
    )
    return {month: row.asDict() for month, row in monthly_totals.collect()}

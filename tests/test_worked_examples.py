"""Tests for jobs with SQL equivalents, using small inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from recordloom.plans import feed_quality, opportunities
from recordloom.sources.landing import watch_table
from recordloom.sources.tables import read_table
from recordloom.streaming import status_counts
from tests.support import assert_rows, utc_timestamp, write_parquet_file, write_tables


def opportunity(
    opportunity_id, reason, amount=None, account_id=None, created=None, updated=None
) -> tuple:
    decimal_amount = amount and Decimal(amount)
    timestamps = (day and utc_timestamp(day) for day in (created, updated))
    return (
        opportunity_id,
        account_id,
        None,
        None,
        None,
        decimal_amount,
        None,
        reason,
        *timestamps,
    )


def test_report_includes_monthly_rows_subtotals_and_grand_total(spark, tmp_path):
    rows = [
        opportunity(1, "PRICE", "1.50", 7, "01-31 23:59"),
        opportunity(2, "PRICE", "2.00", 7, "02-01"),
        opportunity(3, "PRICE", None, 8, "02-20"),
        opportunity(4, "", "4.00", None, "02-20"),
        opportunity(5, None, None, 7),
    ]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_rows(
        opportunities.opportunity_sql_report(
            spark, write_tables(tmp_path, opportunities=rows)
        ),
        [
            ("month", "PRICE", january, 1, 1, Decimal("1.50")),
            ("month", "PRICE", february, 2, 2, Decimal("2.00")),
            ("month", "", february, 1, 0, Decimal("4.00")),
            ("month", None, None, 1, 1, None),
            ("reason", "PRICE", None, 3, 2, Decimal("3.50")),
            ("reason", "", None, 1, 0, Decimal("4.00")),
            ("reason", None, None, 1, 1, None),
            ("total", None, None, 5, 2, Decimal("7.50")),
        ],
    )


def test_status_duration_spans_first_row_to_next_transition(spark, tmp_path):
    snapshot = [opportunity(1, "A", updated="07-01"), opportunity(2, None)]
    changes = [
        (3, "U", *opportunity(1, "B", updated="07-05")),
        (1, "U", *opportunity(1, "A", updated="07-02")),
        (3, "U", *opportunity(1, "B", updated="07-05")),
        (4, "D", *opportunity(1, None, updated="07-09")),
        (5, "U", *opportunity(2, "A", updated="07-10")),
        (6, "U", *opportunity(2, "B", updated="07-11")),
        (7, "I", *opportunity(3, "B", updated="07-12")),
    ]
    folder = write_tables(tmp_path, opportunities=snapshot, opportunity_changes=changes)
    transitions_df = opportunities.opportunity_status_transitions(spark, folder)
    assert_rows(transitions_df, [("A", "B", 2, 2, 2.5), (None, "A", 1, 1, None)])


def test_sequence_gap_detection_starts_at_one_per_lane(spark, tmp_path):
    load_id = "0000000000001"
    sequences_by_lane = {"01": [3, 4, 6, 10], "02": [1, 2]}
    keys = [
        f"{load_id}-{lane}-{n:012d}"
        for lane in sequences_by_lane
        for n in sequences_by_lane[lane]
    ]
    records = [(key,) for key in (*keys, f"{load_id}-02-9", "other")]
    folder = write_tables(tmp_path, provider_records=records)
    gaps_df = feed_quality.provider_sequence_gaps(spark, folder)
    assert_rows(
        gaps_df,
        [(load_id, "01", 1, 2, 2), (load_id, "01", 5, 5, 1), (load_id, "01", 7, 9, 3)],
    )


def test_status_counts_apply_updates_and_deletes_and_ignore_stale_changes(
    spark, tmp_path
):
    snapshot = [
        opportunity(1, "A", "1.00"),
        opportunity(2, "B", "2.00"),
        opportunity(3, None),
    ]
    batches = [
        [(2, "U", *opportunity(1, "", "5.00")), (4, "D", *opportunity(2, None))],
        [
            (1, "U", *opportunity(1, "B", "9.00")),
            (3, "U", *opportunity(2, "A", "9.00")),
        ],
        [(5, "I", *opportunity(4, "", "0.25")), (5, "I", *opportunity(4, "", "0.25"))],
    ]
    snapshot_df = read_table(
        spark, write_tables(tmp_path, opportunities=snapshot), "opportunities"
    )
    for batch_id, changes in enumerate(batches):
        write_parquet_file(
            tmp_path / "landing" / f"{batch_id}.parquet", "opportunity_changes", changes
        )
        stream_df = watch_table(spark, str(tmp_path / "landing"), "opportunity_changes")
        status_counts.keep_status_counts(
            stream_df, snapshot_df, f"{tmp_path}/out"
        ).awaitTermination()
    counts_df = status_counts.read_status_counts(spark, f"{tmp_path}/out")
    assert_rows(counts_df, [("", 2, Decimal("5.25")), (None, 1, None)])

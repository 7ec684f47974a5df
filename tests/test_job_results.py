"""Compare every job that has an exact result with its brute-force or SQL reference on all datasets."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from recordloom.plans import (
    backfill,
    change_logs,
    delimited,
    erasure,
    exports,
    extracts,
    feed_quality,
    field_quality,
    geography,
    identifiers,
    layouts,
    mapped,
    matching,
    nightly,
    opportunities,
    organizations,
    parties,
    party_delta,
    provider_changes,
    provider_loads,
    scans,
    services,
    unnest,
    validation,
)
from recordloom.sources.tables import read_table
from tests.brute_force import exports as expected_exports
from tests.brute_force import feeds as expected_feeds
from tests.brute_force import parties as expected_parties
from tests.brute_force import providers as expected_providers
from tests.support import assert_matches_sql, assert_rows

# Each reference module defines a function with the same name as each job listed under it.
BRUTE_FORCE_JOBS_BY_MODULE = {
    expected_exports: [
        exports.party_text_export,
        exports.party_extended_export,
        exports.party_live_export,
        party_delta.party_delta_export,
        exports.provider_flat_export,
        exports.provider_nested_export,
        exports.provider_golden_export,
        exports.provider_time_range_export,
        exports.provider_text_roundtrip,
        field_quality.provider_carry_over_audit,
        mapped.xml_mapped_extract,
        unnest.provider_role_rows,
        unnest.provider_identifier_rows,
        unnest.xml_leaf_rows,
    ],
    expected_parties: [
        scans.cell_column_scan,
        change_logs.party_cell_merge,
        field_quality.party_qualifier_any_order,
        parties.party_typed_load,
        parties.party_crosswalk,
        parties.party_ssn_survivorship,
        parties.party_households,
        matching.party_duplicate_candidates,
        matching.party_provider_match,
        matching.party_identity_clusters,
        matching.party_merge_survivors,
        geography.party_nearest_practice,
    ],
    expected_providers: [
        provider_loads.provider_incremental_upsert,
        provider_loads.provider_history_build,
        backfill.provider_backfill,
        provider_changes.provider_snapshot_diff,
        provider_changes.provider_changed_paths,
        field_quality.provider_field_completeness,
        field_quality.provider_id_validation,
        field_quality.practice_address_validation,
        identifiers.provider_latest_source_ids,
        identifiers.provider_identifier_coverage,
        identifiers.provider_identifier_conflicts,
        organizations.organization_roster,
        organizations.organization_network_hops,
        geography.county_provider_supply,
    ],
    expected_feeds: [
        nightly.nightly_extract_run,
        services.service_member_totals,
        services.service_provider_resolution,
        feed_quality.sender_feed_scorecard,
        feed_quality.provider_lines_reconcile,
        layouts.xml_path_profile,
        layouts.xml_layout_drift,
        validation.xml_layout_validation,
        erasure.party_erasure_run,
    ],
}
REFERENCE_IMPL_BY_JOB = {
    job: getattr(module, job.__name__)
    for module, jobs in BRUTE_FORCE_JOBS_BY_MODULE.items()
    for job in jobs
}

REFERENCE_SQL_BY_JOB = {
    extracts.opportunity_extract: extracts.ROWS_PER_STATUS_REASON_SQL,
    extracts.opportunity_sliced_extract: extracts.SLICE_TOTALS_SQL,
    change_logs.opportunity_change_merge: change_logs.CHANGED_OPPORTUNITIES_SQL,
    opportunities.opportunity_sql_report: opportunities.AMOUNT_BY_REASON_AND_MONTH_SQL,
    opportunities.opportunity_status_transitions: opportunities.STATUS_TRANSITIONS_SQL,
    services.service_feed_typed_load: services.CORRECTED_SERVICES_SQL,
    delimited.delimited_rejects: delimited.WRONG_WIDTH_LINES_SQL,
    scans.provider_key_range_scan: scans.APRIL_TO_SEPTEMBER_LOADS_SQL,
    feed_quality.provider_sequence_gaps: feed_quality.SEQUENCE_GAPS_SQL,
}


@pytest.fixture(scope="module")
def runs() -> dict[tuple, Future]:
    return {}


@pytest.fixture
def result(spark, tables, job, runs, request):
    """Return the job's output. The first test on each dataset runs all selected jobs concurrently."""

    def run_job(selected_job):
        return selected_job(spark, tables.folder).toArrow()

    if (tables, job) not in runs:
        tests = (
            test for test in request.session.items if "result" in test.fixturenames
        )
        with ThreadPoolExecutor(4) as pool:
            for selected_job in dict.fromkeys(
                test.callspec.params["job"] for test in tests
            ):
                runs[tables, selected_job] = pool.submit(run_job, selected_job)
    return runs[tables, job].result()


@pytest.mark.parametrize("job", REFERENCE_IMPL_BY_JOB)
def test_job_matches_brute_force(tables, job, result):
    assert_rows(result, REFERENCE_IMPL_BY_JOB[job](tables))


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(tables, job, result):
    assert_matches_sql(result, REFERENCE_SQL_BY_JOB[job], tables.folder)


@pytest.mark.parametrize("job", REFERENCE_IMPL_BY_JOB)
def test_expected_rows_are_not_empty_for_edge_case_tables(odd_tables, job):
    assert list(REFERENCE_IMPL_BY_JOB[job](odd_tables))


def test_quarantine_lists_every_unparseable_document_with_error_detail(spark, tables):
    quarantine_df = feed_quality.document_quarantine(spark, tables.folder)
    assert_rows(
        quarantine_df.drop("detail"), expected_feeds.unreadable_documents(tables)
    )
    assert quarantine_df.filter("detail IS NULL OR detail = ''").isEmpty()


def test_survivorship_can_write_members_to_separate_table(spark, odd_tables, tmp_path):
    survivors_df = parties.party_ssn_survivorship(
        spark, odd_tables.folder, str(tmp_path), True
    )
    expected = list(expected_parties.party_ssn_survivorship(odd_tables))
    assert_rows(
        survivors_df, [(ssn, len(keys), *fields) for ssn, keys, *fields in expected]
    )
    expected_members = [(ssn, key) for ssn, keys, *_ in expected for key in keys]
    assert_rows(spark.read.parquet(str(tmp_path / "members")), expected_members)


def test_column_profile_matches_brute_force(spark, tables):
    dtypes = read_table(spark, tables.folder, "opportunities").dtypes
    profile_df = opportunities.opportunity_column_profile(spark, tables.folder)
    assert_rows(profile_df, expected_feeds.profile_columns(tables, dtypes))

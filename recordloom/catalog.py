"""Registry of the batch jobs (by category) and streaming jobs (by name) exposed by the CLI."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordloom.plans import (
    backfill,
    change_logs,
    delimited,
    erasure,
    estimates,
    exports,
    extracts,
    feed_quality,
    field_quality,
    geography,
    identifiers,
    layouts,
    linkage,
    mapped,
    matching,
    models,
    nightly,
    opportunities,
    organizations,
    parties,
    party_delta,
    provider_changes,
    provider_loads,
    repair,
    scans,
    services,
    unnest,
    validation,
)
from recordloom.streaming.dedup import keep_unique_messages, read_unique_messages
from recordloom.streaming.directory import keep_directory, read_directory
from recordloom.streaming.feed_health import keep_hourly_health, read_hourly_health
from recordloom.streaming.line_files import keep_line_records, read_file_ledger
from recordloom.streaming.party_versions import keep_party_versions, read_party_versions
from recordloom.streaming.services import keep_enriched_services, read_enriched_services
from recordloom.streaming.sessions import keep_sessions, read_sessions
from recordloom.streaming.status_counts import keep_status_counts, read_status_counts

EXTRACTS = (
    nightly.nightly_extract_run,
    exports.party_text_export,
    exports.party_extended_export,
    exports.party_live_export,
    party_delta.party_delta_export,
    exports.provider_flat_export,
    exports.provider_nested_export,
    exports.provider_golden_export,
    exports.provider_time_range_export,
    exports.provider_text_roundtrip,
    mapped.xml_mapped_extract,
    layouts.xml_inferred_parquet,
    unnest.xml_leaf_rows,
    unnest.provider_role_rows,
    unnest.provider_identifier_rows,
    scans.key_range_plan,
    scans.provider_key_range_scan,
    scans.cell_column_scan,
    estimates.provider_message_sample,
    extracts.opportunity_extract,
    extracts.opportunity_sliced_extract,
)

MAINTAINED_TABLES = (
    provider_loads.provider_incremental_upsert,
    provider_loads.provider_history_build,
    backfill.provider_backfill,
    change_logs.party_cell_merge,
    change_logs.opportunity_change_merge,
    erasure.party_erasure_run,
    parties.party_typed_load,
    parties.party_crosswalk,
    organizations.organization_roster,
    services.service_feed_typed_load,
)

QUALITY_CHECKS = (
    feed_quality.document_quarantine,
    repair.document_repair,
    feed_quality.sender_feed_scorecard,
    feed_quality.provider_sequence_gaps,
    feed_quality.provider_lines_reconcile,
    delimited.delimited_rejects,
    layouts.xml_path_profile,
    layouts.xml_layout_drift,
    validation.xml_layout_validation,
    field_quality.provider_field_completeness,
    field_quality.provider_id_validation,
    field_quality.practice_address_validation,
    field_quality.party_qualifier_any_order,
    field_quality.provider_carry_over_audit,
    identifiers.provider_identifier_conflicts,
    estimates.approx_document_size_quantiles,
    estimates.approx_frequent_identifiers,
    opportunities.opportunity_column_profile,
)

MATCHING = (
    parties.party_ssn_survivorship,
    parties.party_households,
    matching.party_duplicate_candidates,
    matching.party_similar_records,
    matching.party_identity_clusters,
    matching.party_merge_survivors,
    matching.party_provider_match,
    linkage.party_provider_linkage_model,
    models.party_match_model,
    services.service_provider_resolution,
)

REPORTS = (
    provider_changes.provider_snapshot_diff,
    provider_changes.provider_changed_paths,
    identifiers.provider_latest_source_ids,
    identifiers.provider_identifier_coverage,
    organizations.organization_network_hops,
    geography.county_provider_supply,
    geography.party_nearest_practice,
    geography.practice_service_areas,
    estimates.approx_distinct_providers,
    services.service_member_totals,
    opportunities.opportunity_sql_report,
    opportunities.opportunity_status_transitions,
    models.opportunity_win_model,
)

JOBS = (*EXTRACTS, *MAINTAINED_TABLES, *QUALITY_CHECKS, *MATCHING, *REPORTS)


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job that maintains a table, paired with the reader for that table.

    ``arriving`` names the standard table used as the streaming source, or is None for text files.
    ``fixed`` names the static tables that are also passed to the job.
    """

    keep: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    arriving: str | None
    fixed: tuple[str, ...] = ()


STREAMS = {
    "provider-directory": StreamSpec(
        keep_directory, read_directory, "provider_records"
    ),
    "message-dedup": StreamSpec(
        keep_unique_messages, read_unique_messages, "provider_records"
    ),
    "feed-health": StreamSpec(
        keep_hourly_health, read_hourly_health, "provider_records"
    ),
    "sender-sessions": StreamSpec(keep_sessions, read_sessions, "provider_records"),
    "party-versions": StreamSpec(
        keep_party_versions, read_party_versions, "party_cells"
    ),
    "line-files": StreamSpec(keep_line_records, read_file_ledger, None),
    "services": StreamSpec(
        keep_enriched_services, read_enriched_services, "pipe_rows", ("party_records",)
    ),
    "status-counts": StreamSpec(
        keep_status_counts,
        read_status_counts,
        "opportunity_changes",
        ("opportunities",),
    ),
}

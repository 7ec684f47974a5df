"""Streaming validation of billed services and enrichment from the party master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordloom.operators.skew import lookup_join
from recordloom.plans.services import MEMBER_KEY, get_member_owners
from recordloom.records import service
from recordloom.sinks.store import Changes, Store, Table
from recordloom.sources.tables import SCHEMAS
from recordloom.streaming.runner import stream_to_store
from recordloom.workspace import checkpoint_counted, stage

SERVICES = Table(
    "services",
    "file_name string, line_no bigint, service_id string, service_date date, amount decimal(12,2), "
    "entity_id string, member_state string",
)
QUARANTINE = Table("quarantine", f"{SCHEMAS['pipe_rows']}, reason string")


def keep_enriched_services(
    lines: DataFrame, party_records: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each valid service line with its member's entity ID and state; quarantine the rest.

    The party master is parsed once, when the stream starts. Lines with no matching member are kept.
    """
    owners_df, owner_metrics = stage(get_member_owners(party_records, "state"))
    service_columns = (*service.LINE_ORDER, "service_id", "service_date", "amount")

    def build_changes(_store: Store, batch: DataFrame) -> Changes:
        valid_df = service.parse_valid_services(batch).select(
            *service_columns, *MEMBER_KEY
        )
        valid_df, n_valid = checkpoint_counted(valid_df)
        # Broadcast a small batch's member keys to filter the party master without shuffling it.
        member_keys_df = valid_df.select(*MEMBER_KEY).distinct()
        matched_owners_df = lookup_join(
            owners_df, member_keys_df, MEMBER_KEY, "semi", owner_metrics["n_rows"]
        )
        enriched_df = lookup_join(
            valid_df, matched_owners_df, MEMBER_KEY, "left", n_valid
        )
        return {
            SERVICES: enriched_df.selectExpr(
                *service_columns, "entity_id", "state AS member_state"
            ),
            QUARANTINE: service.find_invalid_services(batch),
        }

    return stream_to_store(lines, output, build_changes, every)


def read_enriched_services(spark: SparkSession, output: str) -> DataFrame:
    """Read the enriched service lines written so far."""
    return Store(spark, output).read(SERVICES)

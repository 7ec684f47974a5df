"""Sessionization of messages by sending office, to reveal bulk edits and senders stuck in a loop.

Spark's session windows either drop late rows or emit every session in every batch. Here each batch
rewrites only the stored sessions it can affect, regardless of their age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordloom.functions.text import byte_length
from recordloom.operators.intervals import merge_spans
from recordloom.records import provider
from recordloom.sinks.store import (
    Changes,
    Store,
    retractable_table,
    build_replacement_delta,
)
from recordloom.streaming.runner import stream_to_store
from recordloom.workspace import checkpoint

# Maximum inactivity gap within a session (inclusive).
SESSION_GAP = "30 minutes"

SESSIONS = retractable_table(
    "sessions",
    "sender_id bigint, session_start timestamp, session_end timestamp, n_messages bigint, "
    "n_bytes bigint",
    key="sender_id",
    time="session_end",
)

SENDER_SESSIONS_SQL = """
SELECT sender_id, min(cell_ts) AS session_start, max(cell_ts) AS session_end,
       count(*) AS n_messages, CAST(coalesce(sum(strlen(raw_msg)), 0) AS BIGINT) AS n_bytes
FROM (SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY sender_id ORDER BY cell_ts)
                AS session_no
      FROM (SELECT *, epoch_us(cell_ts)
                      - lag(epoch_us(cell_ts)) OVER (PARTITION BY sender_id ORDER BY cell_ts) pause
            FROM provider_records
            WHERE sender_id IS NOT NULL))
GROUP BY sender_id, session_no
"""


def keep_sessions(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each sender's sessions. A late message can extend a session or merge two."""
    return stream_to_store(
        messages.filter("sender_id IS NOT NULL"), output, _session_changes, every
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored sessions, including each sender's open session."""
    return Store(spark, output).read(SESSIONS)


def _session_changes(store: Store, batch: DataFrame) -> Changes:
    gap = F.expr(f"INTERVAL {SESSION_GAP}")
    # Messages in the same gap-sized tumbling window share a session. Pre-aggregating them reduces
    # even the busiest sender to two rows per hour.
    windowed_df = batch.groupBy("sender_id", F.window("cell_ts", SESSION_GAP)).agg(
        F.min("cell_ts").alias("session_start"),
        F.max("cell_ts").alias("session_end"),
        F.count("*").alias("n_messages"),
        F.zeroifnull(F.sum(byte_length(provider.DOCUMENT))).alias("n_bytes"),
    )
    partial_sessions_df = checkpoint(windowed_df.drop("window"))
    bounds_df = partial_sessions_df.groupBy("sender_id").agg(
        (F.min("session_start") - gap).alias("since"),
        (F.max("session_end") + gap).alias("until"),
    )
    overlapping_df = store.look_up(
        SESSIONS, bounds_df, lambda df: df.filter("session_start <= until")
    )
    stored_df = checkpoint(overlapping_df)
    merged_df = merge_spans(
        stored_df.unionByName(partial_sessions_df),
        ["sender_id"],
        "session_start",
        "session_end",
        gap,
        n_messages=F.sum("n_messages"),
        n_bytes=F.sum("n_bytes"),
    )
    return {
        SESSIONS: build_replacement_delta(stored_df, merged_df.drop("previous_end"))
    }

"""Hourly volume and error metrics for the provider feed, aggregated by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordloom.functions.text import byte_length, default_if_null
from recordloom.operators.documents import parse_documents
from recordloom.operators.latest import get_latest_records
from recordloom.records import provider
from recordloom.sinks.store import Store, Table
from recordloom.streaming.runner import stream_to_store, stream_settings

# An hour's message count only increases, so the row with the highest count is the latest.
HOURS = Table(
    "hours",
    "hour_start timestamp, n_messages bigint, n_unreadable bigint, n_without_id bigint, "
    "n_bytes bigint, alert boolean",
    lambda df: get_latest_records(df, ["hour_start"], ["n_messages"]),
)

# Alert when an hour's error rate exceeds 1 divided by this value.
_ERROR_THRESHOLD_DENOMINATOR = 10

# The state is one row per hour regardless of volume, so a few partitions are enough.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def keep_hourly_health(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain metrics per UTC hour. There is no watermark, so late messages update their hour."""
    parsed_df = parse_documents(messages, provider.DOCUMENT, provider.layout())
    is_readable = F.col("readable")
    metrics = {
        "n_messages": F.count("*"),
        "n_unreadable": F.count_if(~is_readable),
        "n_without_id": F.count_if(is_readable & (default_if_null("entity_id") == "")),
        "n_bytes": F.zeroifnull(F.sum(byte_length(provider.DOCUMENT))),
    }
    hourly_df = parsed_df.groupBy(F.window("cell_ts", "1 hour")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    health_df = hourly_df.selectExpr(
        "window.start AS hour_start",
        *metrics,
        f"{_ERROR_THRESHOLD_DENOMINATOR} * (n_unreadable + n_without_id) > n_messages AS alert",
    )
    with stream_settings(messages.sparkSession, _SMALL_STATE_CONF):
        return stream_to_store(
            health_df, output, lambda _store, batch: {HOURS: batch}, every, "update"
        )


def read_hourly_health(spark: SparkSession, output: str) -> DataFrame:
    """Read the current hourly metrics."""
    return Store(spark, output).read(HOURS)

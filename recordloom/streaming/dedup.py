"""Streaming deduplication of provider messages, regardless of how late duplicates arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordloom.operators.documents import parse_readable_documents
from recordloom.records import provider
from recordloom.streaming.runner import start, stream_settings

_SCHEMA = "msg_sha256 string, cell_ts timestamp, message_id string, entity_id string, rowkey string"
_DEDUP_KEYS = ["msg_sha256", "cell_ts"]

# Duplicates can arrive months apart, so state is never evicted; RocksDB keeps it off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def keep_unique_messages(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends parseable messages, deduplicated by content and ``cell_ts``."""
    content_hash = F.sha2(provider.DOCUMENT, 256).alias("msg_sha256")
    hashed_df = messages.select(content_hash, "cell_ts", "rowkey", provider.DOCUMENT)
    parsed_df = parse_readable_documents(
        hashed_df, provider.DOCUMENT, provider.layout("message_id")
    )
    deduplicated_df = _deduplicate_arrow_batches(parsed_df, _DEDUP_KEYS).dropDuplicates(
        _DEDUP_KEYS
    )
    writer = deduplicated_df.writeStream.format("parquet").option(
        "path", f"{output}/messages"
    )
    with stream_settings(messages.sparkSession, _ROCKSDB_STATE_CONF):
        return start(writer, output, every)


def read_unique_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated messages written so far."""
    return spark.read.schema(_SCHEMA).parquet(f"{output}/messages")


def _deduplicate_arrow_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Streaming ``dropDuplicates`` has no partial aggregation, so without this step every duplicate
    from a sender stuck in a loop would be shuffled to the same task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "at", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("at", "min")]
            )
            yield batch.take(first_indices["at_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)

"""Helpers for starting streaming queries that can be safely stopped and resumed at any time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recordloom.sinks.filesystem import exists
from recordloom.sinks.store import Changes, Store


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start or resume a streaming query checkpointed in ``<output>/checkpoint``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes
    all available data and then stops, which suits scheduled runs.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", _checkpoint_path(output)
    ).start()


def stream_to_store(
    df: DataFrame,
    output: str,
    build_changes: Callable[[Store, DataFrame], Changes],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Commit each micro-batch's changes to the store in ``output`` exactly once.

    Spark may replay the last batch after a restart. The batch ID is committed together with the
    changes, so batches that were already committed are skipped.
    """
    spark = df.sparkSession
    checkpoint_dir = _checkpoint_path(output)
    if "batch_id" in Store(spark, output).progress and not exists(
        spark, checkpoint_dir
    ):
        raise FileNotFoundError(
            f"without {checkpoint_dir}, new batches would be taken for old ones"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, output)
        if batch_id > store.progress.get("batch_id", -1):
            store.commit(build_changes(store, batch), batch_id=batch_id)
        else:
            # Upstream stateful operators only advance their state if the batch is consumed.
            batch.write.format("noop").mode("append").save()

    return start(
        df.writeStream.outputMode(output_mode).foreachBatch(commit_batch), output, every
    )


@contextmanager
def stream_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Streams started in the block copy them at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _checkpoint_path(output: str) -> str:
    return f"{output}/checkpoint"

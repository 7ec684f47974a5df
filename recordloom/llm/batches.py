"""Helpers for functions that run over Arrow batches in a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_BATCH = 4_096
_BYTES_PER_BATCH = 4 << 20
_ROWS_PER_SLICE = 256


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the session says otherwise, let Spark send Python a few megabytes at a time.

    Its default of 64 MB suits narrow rows. With whole texts, the copies of such batches in the JVM
    and in the workers take up a gigabyte outside an executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BYTES_PER_BATCH)


def map_rows(
    rows: DataFrame, convert: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``convert`` as tuples, with only a few of them in memory."""
    collect = make_batcher(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = chain.from_iterable(map(tuples, batches))
        # An empty partition is spared whatever ``convert`` loads first.
        for first in values:
            yield from collect(convert(chain([first], values)))

    run.__name__ = convert.__name__
    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    convert: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``convert`` to many whole groups at a time; the caller bounds a group's size.

    It gets a batch and the bounds of the groups in it. Keys must not be null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            unfinished.append(batch)
            # The batches of a long group are put together only once, when it has ended.
            if any(batch[key][-1] != unfinished[0][key][0] for key in keys):
                batch = pa.concat_batches(unfinished)
                starts = _find_group_starts(batch, keys)
                unfinished = [batch.slice(starts[-1])]
                yield from convert(batch.slice(0, starts[-1]), starts)
        if unfinished:
            batch = pa.concat_batches(unfinished)
            yield from convert(batch, np.array([0, len(batch)]))

    run.__name__ = convert.__name__
    limit_arrow_batch_size(rows.sparkSession)
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch as Python values."""
    for start in range(0, len(batch), _ROWS_PER_SLICE):
        columns = batch.slice(start, _ROWS_PER_SLICE).columns
        yield from zip(*(column.to_pylist() for column in columns))


def make_batcher(schema: str) -> Callable[[Iterable[tuple]], Iterator[pa.RecordBatch]]:
    """A function that gathers tuples into batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    item_bytes = {
        column: 8 if pa.types.is_list(kind) else 1
        for column, kind in enumerate(arrow_schema.types)
        if pa.types.is_list(kind) or kind in (pa.string(), pa.binary())
    }

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*rows), arrow_schema.types)), arrow_schema
        )

    def collect(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        held, n_bytes = [], 0
        for row in rows:
            held.append(row)
            for column, width in item_bytes.items():
                n_bytes += 0 if row[column] is None else width * len(row[column])
            if len(held) == _ROWS_PER_BATCH or n_bytes >= _BYTES_PER_BATCH:
                yield as_batch(held)
                held, n_bytes = [], 0
        if held:
            yield as_batch(held)

    return collect


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, each of which weighs less than ``limit`` without its last item."""
    if len(weights):
        cuts = np.flatnonzero(np.diff((np.cumsum(weights) - weights) // limit)) + 1
        bounds = [0, *cuts.tolist(), len(weights)]
        yield from map(slice, bounds, bounds[1:])


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    first = np.arange(len(batch)) == 0
    for key in keys:
        first[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(first)

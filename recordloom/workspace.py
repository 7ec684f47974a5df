"""Checkpointing and staging of intermediate results in shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordloom.sinks.filesystem import ScratchFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_staging_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("staged folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only local mode may do without one."""
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_dir
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="recordloom-")
    if not current_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_measured(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and evaluate aggregates over them in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return checkpoint(observed_df), observation.get


def checkpoint_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_measured(rows)
    return checkpointed_df, metrics["n_rows"]


def checkpoint_concurrently(*dfs: DataFrame) -> list[tuple[DataFrame, int]]:
    """Checkpoint and count independent DataFrames concurrently."""
    actions = (partial(checkpoint_counted, df) for df in dfs)
    return run_concurrently(dfs[0].sparkSession, *actions)


def stage(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`checkpoint_measured`, but materialize to a compressed Parquet table.

    Use this for large results and iterative self-joins. A checkpoint inherits its plan's size
    estimate, which a self-join squares on every iteration, whereas a written table reports its
    actual size.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_checkpoint_dir(spark), "stage")
    _scoped_folders.get([]).append(folder)
    observed_df, observation = observe_metrics(rows, **metrics)
    with _shuffle_cleanup_enabled(spark):
        observed_df.write.parquet(folder.path, compression="zstd")
    staged_df = spark.read.schema(rows.schema).parquet(folder.path)
    _staging_folders[staged_df] = folder
    return staged_df, observation.get


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and count them in the same pass."""
    staged_df, metrics = stage(rows)
    return staged_df, metrics["n_rows"]


def release_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`stage`, which must not be read again."""
    for staged_df in staged_dfs:
        _staging_folders.pop(staged_df).remove()


@contextmanager
def releasing_stages() -> Iterator[None]:
    """On exit, delete every table that this thread staged inside the block."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``n_rows`` and ``metrics`` as the rows are written."""
    observation = Observation()
    metric_exprs = (
        expr.alias(name) for name, expr in {"n_rows": F.count("*"), **metrics}.items()
    )
    return rows.observe(observation, *metric_exprs), observation


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs do not leave cores idle."""
    # Resolve the checkpoint directory first, so actions do not each create one in local mode.
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at query end rather than at GC, unless already configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)

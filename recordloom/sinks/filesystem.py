"""Hadoop FileSystem helpers for directories and small metadata files on any storage Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def parent(spark: SparkSession, path: str) -> str:
    """Return the path's parent directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise if the path exists, so a job can fail fast before doing any work."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or directory. Fails if the destination exists."""
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, destination)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{destination} is taken; is another run writing there?")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the path exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write a JSON file atomically. Fails if the path exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content, indent=1).encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_json(spark: SparkSession, path: str):
    """Read and parse a file written by :func:`write_json`."""
    return json.loads(read_text(spark, path))


class ScratchFolder:
    """A temporary directory with a generated unique name. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{purpose}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging path, and delete it and any remaining contents on exit."""
    staging_dir = ScratchFolder(spark, parent, "_draft")
    try:
        yield staging_dir.path
    finally:
        staging_dir.remove()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Streaming binary file I/O for tasks, on any file system that Arrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from recordloom.sinks import filesystem


def resolve_new_output_path(spark: SparkSession, folder: str) -> str:
    """Check that ``folder`` does not exist and return its fully qualified URI for the executors."""
    filesystem.require_path_absent(spark, folder)
    return filesystem.qualified(spark, folder)


@contextmanager
def create(address: str) -> Iterator[pa.NativeFile]:
    """Stream to a temporary file and move it into place on success. Task retries overwrite it."""
    arrow_fs, path = fs.FileSystem.from_uri(address)
    folder, name = posixpath.split(path)
    arrow_fs.create_dir(folder)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    stream = arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        arrow_fs.delete_file(temp_path)
        raise
    arrow_fs.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file as a seekable binary input stream."""
    arrow_fs, path = fs.FileSystem.from_uri(address)
    return arrow_fs.open_input_file(path)

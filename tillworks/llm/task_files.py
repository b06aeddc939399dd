"""Read and write binary files directly from Spark tasks, on any file system that PyArrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tillworks.sources.files import Folder


def resolve_output_folder(spark: SparkSession, location: str) -> str:
    """Return the fully qualified output path. The folder must be missing or empty, so nothing is overwritten."""
    folder = Folder(spark, location)
    if folder.last_name("*") is not None:
        raise FileExistsError(f"{folder.location} is not empty")
    return folder.location


def task_file_name(file_idx: int, suffix: str) -> str:
    """Return the name of the current task's file at index ``file_idx``. Names sort by partition, then by index."""
    return f"shard-{TaskContext.get().partitionId():07d}-{file_idx:05d}{suffix}"


@contextmanager
def creating(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``location`` once it is complete.

    A failed task leaves at most a hidden temporary file, and its retry overwrites any files that it completed.
    """
    file_system, path = _resolve(location)
    parent, name = posixpath.split(path)
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve(location)
    return file_system.open_input_file(path)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    # Hadoop returns unescaped paths, so percent-encode them before parsing as a URI.
    return fs.FileSystem.from_uri(quote(location, safe=":/@"))

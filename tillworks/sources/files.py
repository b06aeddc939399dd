"""File operations missing from the DataFrame API, for any file system configured on the cluster."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to the directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(location))
        self._file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._file_system.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._file_system.getContentSummary(self._resolve(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the base name of each entry matching a glob pattern, in path order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._file_system.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def promote(self, temp_name: str, name: str) -> None:
        """Rename a completed temporary file or directory to its final name, which must not exist yet."""
        target = self._resolve(name)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target):
            raise FileExistsError(self.path(name))
        if not self._file_system.rename(self._resolve(temp_name), target):
            raise OSError(
                f"could not rename {self.path(temp_name)} to {self.path(name)}"
            )

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))

    def _glob(self, pattern: str):
        return self._file_system.globStatus(self._resolve(pattern)) or []


class ScratchFolder(Folder):
    """A temporary directory that is created with a random name and is therefore safe to delete.

    It is deleted on application exit, or earlier by calling ``remove``.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/tillworks-scratch-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.location)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


class FileState(NamedTuple):
    """The latest modification time and a digest of all files, used to detect append-only changes."""

    newest: int
    digest: int


def literal_path(path: str) -> str:
    """Escape glob metacharacters so the pattern matches only this path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_table_files(*tables: DataFrame) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of the tables' input files without reading content."""
    paths = {
        literal_path(unquote(file)) for table in tables for file in table.inputFiles()
    }
    return (
        tables[0]
        .sparkSession.read.format("binaryFile")
        .load(sorted(paths))
        .drop("content")
    )


def compute_files_digest(*tables: DataFrame) -> int:
    """Return a digest that changes when an input file is added, removed or rewritten, or 0 if there are no files."""
    return list_table_files(*tables).agg(F.bit_xor(_file_hash())).first()[0] or 0


def get_files_added_since(
    table: DataFrame, previous_state: FileState | None
) -> tuple[list[str] | None, FileState]:
    """Return the files added to a table since ``previous_state``, along with its current state.

    The list is None unless the change is known to be append-only.
    """
    modified_at = F.unix_micros("modificationTime")
    is_old = modified_at <= previous_state.newest if previous_state else F.lit(True)
    change_aggs = [
        F.bit_xor(F.when(is_old, _file_hash())),
        F.collect_list(F.when(~is_old, F.col("path"))),
    ]
    max_modified_at, digest, old_files_digest, added_paths = (
        list_table_files(table)
        .agg(F.max(modified_at), F.bit_xor(_file_hash()), *change_aggs)
        .first()
    )
    return (
        added_paths
        if previous_state and old_files_digest == previous_state.digest
        else None
    ), FileState(max_modified_at or 0, digest or 0)


def _file_hash() -> Column:
    return F.xxhash64("path", "length", "modificationTime")

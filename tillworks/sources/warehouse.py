"""Atomic commits across multiple Parquet tables.

Spark commits one folder at a time, but a payment must appear in two tables at once, and a restarted
job must know what it has already committed. So every write goes to a new folder, and a small versioned
manifest lists the folders that make up each table::

    <root>/<table>/write=<id>/[<partition>=<value>/]part-*.parquet
    <root>/_versions/00000007.json

Renaming the manifest into place is the only step visible to readers. A job that fails earlier leaves only
unreferenced folders. Nothing is overwritten or deleted, so earlier versions stay readable.
A warehouse supports a single writer job at a time.
"""

from __future__ import annotations

import copy
import dataclasses
import json
import re
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillworks.operators.mutations import apply_amendments, conform_to_schema
from tillworks.plans.concurrency import run_concurrently
from tillworks.plans.staging import new_shared_folder
from tillworks.sources.csv_files import read_csv, write_csv
from tillworks.sources.files import Folder
from tillworks.sources.key_layout import KEY_RANGE_COLUMN, KeyLayout
from tillworks.sources.layouts import rebalance_for_write

Seeds = Mapping[str, DataFrame] | None

# Name suffix of the table that holds newer versions of a base table's rows; see ``upserts``.
AMENDMENTS = "_amendments"

_SOUND = "sound"


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """One table's entry in a version manifest."""

    columns: dict[str, Any]
    folders: Sequence[str] = ()
    partition_by: str | None = None
    layout: KeyLayout | None = None
    is_csv: bool = False
    # The table was created empty by a job that had no seed for it. A later job may provide one.
    awaits_seed: bool = False

    @classmethod
    def from_entry(
        cls, layout: dict[str, Any] | None = None, **fields: Any
    ) -> StoredTable:
        return cls(layout=layout and KeyLayout(**layout), **fields)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def writes(self) -> set[str]:
        return {folder.split("/")[0] for folder in self.folders}

    def holding(self, folders: Sequence[str]) -> StoredTable:
        return dataclasses.replace(self, folders=folders)

    def added_after(self, version: int) -> StoredTable:
        """Return an entry with only the folders written after ``version``, excluding the table's first write."""
        added = [
            folder
            for folder in self.folders
            if folder.split("/")[0] != self.folders[0].split("/")[0]
        ]
        return self.holding(
            [
                folder
                for folder in added
                if int(re.match(r"write=v(\d+)", folder)[1]) > version
            ]
        )


def _version_file(version: int) -> str:
    return f"_versions/{version:08d}.json"


class Snapshot:
    """The tables at one version, plus the ``marks`` metadata in which jobs record what that version includes.

    ``views`` maps names to SQL queries. Views reference a table as ``{table}`` and are read like tables.
    ``seeds`` maps table names to initial rows. Reads include a seed's rows even before they are persisted.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, version: int, seeds: Seeds = None
    ) -> None:
        manifest = (
            json.loads(root.read_text(_version_file(version)))
            if version
            else {"tables": {}, "marks": {}}
        )
        self.spark = spark
        self.version = version
        self.marks: dict[str, Any] = manifest["marks"]
        self.tables = {
            name: StoredTable.from_entry(**entry)
            for name, entry in manifest["tables"].items()
        }
        self.views: dict[str, str] = manifest.get("views", {})
        self._root = root
        self._seeds = seeds or {}

    def has(self, name: str) -> bool:
        return name in self.tables

    def has_files(self, name: str) -> bool:
        """Return whether the table has any data folders. If not, it is guaranteed to have no stored rows."""
        return self.has(name) and bool(self.tables[name].folders)

    def layout(self, name: str) -> KeyLayout | None:
        """Return the table's key layout, or None unless all of its rows are stored in one."""
        return (
            self.tables[name].layout
            if self.has(name) and not self._lacks_seed(name)
            else None
        )

    def read(self, name: str, where: Column | None = None) -> DataFrame:
        """Read a table or view, optionally filtered. For an amended table, ``where`` may only use key columns."""
        rows = (
            self._unamended(name)
            if where is None
            else self._unamended(name).where(where)
        )
        if self.has(amendments_table := name + AMENDMENTS):
            return apply_amendments(
                rows,
                self.read(amendments_table, where),
                self.marks[amendments_table]["keys"],
            )
        return rows

    def read_bucketed(
        self, name: str, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a bucketed table, or some of its folders, exposing buckets, sort order and ranges to the planner."""
        table = (
            self.tables[name] if folders is None else self.tables[name].holding(folders)
        )
        if not table.folders:
            return self._read(name, table).withColumn(KEY_RANGE_COLUMN, F.lit(0))
        return table.layout.scan(
            self.spark, self._root.path(name), table.schema, table.folders
        )

    def without_amendments(self, name: str) -> Snapshot:
        """Return a copy of this snapshot that reads only the table's base files, including superseded rows."""
        snapshot = copy.copy(self)
        snapshot.tables = dict(self.tables)
        snapshot.tables.pop(name + AMENDMENTS, None)
        return snapshot

    def create_views(self) -> None:
        """Register every table and view under its name as a session-scoped temp view for ``spark.sql``."""
        for name in [*self.tables, *self.views]:
            self.read(name).createOrReplaceTempView(name)

    def locations(self, name: str) -> list[str]:
        """Return a table's folder paths for external readers. Compact an amended table first."""
        return self._locations(name, self.tables[name])

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(
            self._root.size(f"{name}/{folder}") for folder in self.tables[name].folders
        )

    def _unamended(self, name: str) -> DataFrame:
        if query := self.views.get(name):
            return self.spark.sql(
                query,
                **{table: self.read(table) for table in re.findall(r"{(\w+)}", query)},
            )
        if self._lacks_seed(name):
            seed = self._seeds[name]
            if not self.has(name):
                return seed
            return self._read(name, self.tables[name]).unionByName(
                seed, allowMissingColumns=True
            )
        if not self.has(name):
            raise LookupError(
                f"no table {name!r} in version {self.version} of {self._root.location}"
            )
        return self._read(name, self.tables[name])

    def _lacks_seed(self, name: str) -> bool:
        return name in self._seeds and (
            not self.has(name) or self.tables[name].awaits_seed
        )

    def _locations(self, name: str, table: StoredTable) -> list[str]:
        return [self._root.path(f"{name}/{folder}") for folder in table.folders]

    def _read(self, name: str, table: StoredTable) -> DataFrame:
        schema = table.schema
        locations = self._locations(name, table)
        if not locations:
            return self.spark.range(0).select(
                [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        if table.is_csv:
            return read_csv(self.spark, locations, schema).select(schema.names)
        reader = self.spark.read.schema(schema)
        if table.partition_by is None:
            return reader.parquet(*locations)
        return (
            reader.option("basePath", self._root.path(name))
            .parquet(*locations)
            .select(schema.names)
        )


class Transaction(Snapshot):
    """The next, uncommitted version. Reads see its own writes, and it may be shared between threads."""

    def __init__(
        self, spark: SparkSession, root: Folder, version: int, seeds: Seeds = None
    ) -> None:
        super().__init__(spark, root, version, seeds)
        self._locks: dict[str, threading.Lock] = {}
        self._opening_listing = self._listing()

    def has_written(self, name: str) -> bool:
        """Return whether this transaction has added files to a table. Amendments count as a separate table."""
        return self.has(name) and bool(self._own_part(name).folders)

    def read_written(self, name: str) -> DataFrame:
        """Read only the rows that this transaction has written to a table."""
        return self._read(name, self._own_part(name))

    def create(
        self,
        name: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
        layout: KeyLayout | None = None,
    ) -> None:
        """Create a table if absent and persist any pending seed. Without a seed it starts empty, with ``schema``."""
        with self._lock(name):
            seed = self._seeds[name] if self._lacks_seed(name) else None
            if not self.has(name):
                declared_schema = schema if seed is None else seed.schema
                if declared_schema is None:
                    raise LookupError(
                        f"table {name!r} is not stored and has neither a seed nor a schema"
                    )
                table_schema = (
                    StructType.fromDDL(declared_schema)
                    if isinstance(declared_schema, str)
                    else declared_schema
                )
                self.tables[name] = StoredTable(
                    table_schema.jsonValue(), (), partition_by, layout, awaits_seed=True
                )
            if seed is not None:
                table = self.tables[name]
                folders = [
                    *self._write(
                        name, table, conform_to_schema(seed, table.schema)
                    ).folders,
                    *table.folders,
                ]
                self.tables[name] = dataclasses.replace(
                    table, folders=folders, awaits_seed=False
                )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        layout: KeyLayout | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, and return them read back from storage."""
        self.tables[name] = self._write(
            name, StoredTable(rows.schema.jsonValue(), (), partition_by, layout), rows
        )
        self.tables.pop(name + AMENDMENTS, None)
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = [partial(self.replace, name, rows) for name, rows in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def replace_with_sound(
        self, name: str, rows: DataFrame, error_column: str
    ) -> DataFrame:
        """Overwrite the table with the valid rows, whose ``error_column`` is null, and return the invalid rows.

        A single write partitions the rows by validity, so an expensive input is computed only once.
        """
        flagged = rows.withColumn(_SOUND, F.isnull(error_column))
        written = self._write(
            name, StoredTable(flagged.schema.jsonValue(), (), _SOUND), flagged
        )
        valid_folders = [
            folder for folder in written.folders if folder.endswith("=true")
        ]
        self.tables[name] = StoredTable(
            rows.drop(error_column).schema.jsonValue(), valid_folders
        )
        self.tables.pop(name + AMENDMENTS, None)
        return self._read(name, written).where(~F.col(_SOUND)).drop(_SOUND)

    def replace_csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a report as fully quoted CSV with a header."""
        self.tables[name] = self._write(
            name, StoredTable(rows.schema.jsonValue(), is_csv=True), rows
        )
        return self.read(name)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        defaults: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Append rows, creating the table if absent, and return only those rows read back from storage.

        Columns missing from ``rows`` are filled from ``defaults``, or with null. Existing files are not modified.
        """
        self.create(name, rows.schema, partition_by)
        table = self.tables[name]
        added = self._write(
            name, table, conform_to_schema(rows, table.schema, defaults)
        )
        with self._lock(name):
            self.tables[name] = table.holding(
                [*self.tables[name].folders, *added.folders]
            )
        return self._read(name, added)

    def replace_partitions(
        self, name: str, rows: DataFrame, values: Collection[int | str]
    ) -> None:
        """Drop the partitions with these values and append ``rows``, which may belong to any partition."""
        table = self.tables[name]
        replaced_suffixes = tuple(f"/{table.partition_by}={value}" for value in values)
        retained_folders = [
            folder for folder in table.folders if not folder.endswith(replaced_suffixes)
        ]
        added = self._write(name, table, conform_to_schema(rows, table.schema))
        self.tables[name] = table.holding([*retained_folders, *added.folders])

    def merge_recent_writes(self, every: int) -> None:
        """At each ``every``-th version, compact each table's writes since the previous such version into one.

        Compaction is tiered: it also runs at ``every`` squared, cubed and so on. Both the number of writes per
        table and write amplification therefore grow logarithmically with the number of versions. A table's first
        write is never compacted.
        """
        if every < 2:
            raise ValueError("every must be at least 2")
        version, span = self.version + 1, 1
        while version % (span * every) == 0:
            span *= every
        if span == 1:
            return
        for name, table in self.tables.items():
            recent = table.added_after(version - span)
            if len(recent.writes) > 1:
                compacted = self._write(
                    name,
                    table,
                    rebalance_for_write(self._read(name, recent), table.partition_by),
                )
                retained_folders = [
                    folder for folder in table.folders if folder not in recent.folders
                ]
                self.tables[name] = table.holding(
                    [*retained_folders, *compacted.folders]
                )

    def add_column(self, name: str, field: StructField) -> None:
        """Add a nullable column if it is absent. No file is rewritten: existing rows read as null."""
        table = self.tables[name]
        if field.name not in table.schema.names:
            self.tables[name] = dataclasses.replace(
                table, columns=table.schema.add(field).jsonValue()
            )

    def publish(self) -> None:
        """Commit all writes atomically. Raises FileExistsError if another job committed first."""
        manifest = self._listing()
        if manifest != self._opening_listing:
            temp_path = f"_versions/{uuid.uuid4().hex}.draft"
            self._root.create_text(temp_path, manifest)
            self._root.promote(temp_path, _version_file(self.version + 1))

    def _lock(self, name: str) -> threading.Lock:
        return self._locks.setdefault(name, threading.Lock())

    def _own_part(self, name: str) -> StoredTable:
        table = self.tables[name]
        return table.holding(
            [
                folder
                for folder in table.folders
                if folder.startswith(f"write=v{self.version + 1}-")
            ]
        )

    def _listing(self) -> str:
        tables = {
            name: dataclasses.asdict(table) for name, table in self.tables.items()
        }
        return json.dumps(
            {"tables": tables, "views": self.views, "marks": self.marks}, sort_keys=True
        )

    def _write(self, name: str, table: StoredTable, rows: DataFrame) -> StoredTable:
        """Write a new folder in the table's format, and return an entry that lists only this write."""
        folder = f"write=v{self.version + 1}-{uuid.uuid4().hex}"
        location = self._root.path(f"{name}/{folder}")
        if table.is_csv:
            write_csv(rows, location, quote_all=True)
        elif table.layout:
            table.layout.write(rows, location, table.partition_by)
        else:
            rows.write.parquet(location, partitionBy=table.partition_by)
        if (
            partition_column := table.partition_by
            or table.layout
            and table.layout.partition_by
        ) is None:
            return table.holding([folder])
        partitions = self._root.names(f"{name}/{folder}/{partition_column}=*")
        return table.holding([f"{folder}/{partition}" for partition in partitions])


class Warehouse:
    """A folder of versioned tables. ``root`` defaults to a new folder in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Folder(spark, root or new_shared_folder(spark, "warehouse"))

    @property
    def version(self) -> int:
        """The latest version number, or 0 before the first commit."""
        latest_manifest = self.root.last_name("_versions/*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def snapshot(self, version: int | None = None, seeds: Seeds = None) -> Snapshot:
        """Return a snapshot of the given version, defaulting to the latest."""
        return Snapshot(
            self.spark, self.root, self.version if version is None else version, seeds
        )

    def read(self, name: str) -> DataFrame:
        """Read one table at the latest version. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self, seeds: Seeds = None) -> Iterator[Transaction]:
        """Open a transaction for the next version, and commit it if the block exits without an error.

        ``seeds`` provides the initial rows of tables that the warehouse doesn't contain yet. A seed is
        persisted only when its table is first modified, and is ignored from then on.
        """
        transaction = Transaction(self.spark, self.root, self.version, seeds)
        yield transaction
        transaction.publish()

    def unused_folders(self, versions_to_keep: int = 1) -> list[str]:
        """List write folders that no retained version references. They are safe to delete while no job is running."""
        if versions_to_keep < 1:
            raise ValueError("the latest version must be kept")
        latest_version = self.version
        referenced = {
            (name, write)
            for version in range(
                max(1, latest_version - versions_to_keep + 1), latest_version + 1
            )
            for name, table in self.snapshot(version).tables.items()
            for write in table.writes
        }
        all_writes = [
            (name, write)
            for name in self.root.names("*")
            for write in self.root.names(f"{name}/write=*")
        ]
        return [
            self.root.path(f"{name}/{write}")
            for name, write in all_writes
            if (name, write) not in referenced
        ]

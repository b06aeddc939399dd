"""Key-based table layouts that use sorting, bucketing and Bloom filters in place of database indexes.

The layout is stored with the table and applies to every later write, so there is no secondary copy to go stale.
See ``key_reads`` for the reads that take advantage of it.
"""

from __future__ import annotations

import dataclasses
import hashlib
import itertools
import math
import statistics
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.spreading import repartition_by_range_evenly

ROWS_PER_FILE = "spark.tillworks.rowsPerFile"
KEY_RANGE_COLUMN = "key_range"

_DEFAULT_ROWS_PER_FILE = 500_000
_ROW_GROUPS_PER_FILE = 10
_MIN_BUCKETS, _MAX_BUCKETS = 4, 1 << 16
# A table starts with about _RANGES_AT_FIRST key ranges. Beyond _MAX_RANGES they wrap around to earlier partitions,
# so neither growth nor outlier keys can make a write open an unbounded number of files.
_RANGES_AT_FIRST, _MAX_RANGES = 8, 64

_CATALOG_LOCK = threading.Lock()


@dataclasses.dataclass(frozen=True)
class KeyLayout:
    """A layout sorted by ``key``, with small row groups and Bloom filters so that key filters skip most data.

    ``buckets`` also buckets the rows by key: a lookup reads only one bucket's files, and tables with the same
    bucketing join without a shuffle. A bucketed table may set one of two further options. ``range_bits`` partitions
    by ranges of ``2 ** range_bits`` integer keys, which suits sequential ids because new rows touch few partitions.
    ``order`` writes each bucket as a single file sorted by those columns; use it only for keys that can't be skewed.
    """

    key: str
    buckets: int | None = None
    range_bits: int | None = None
    order: Sequence[str] | None = None

    @property
    def partition_by(self) -> str | None:
        return None if self.range_bits is None else KEY_RANGE_COLUMN

    @property
    def key_range(self) -> Column:
        return F.pmod(
            F.shiftright(
                F.coalesce(self.key, F.lit(0)).cast("bigint"), self.range_bits
            ),
            _MAX_RANGES,
        )

    def range_of(self, key: int | None) -> int:
        return ((key or 0) >> self.range_bits) % _MAX_RANGES

    def ranges_between(self, low: int, high: int) -> set[int]:
        """Return the range partitions covering all keys from ``low`` to ``high``, inclusive."""
        range_ids = range(low >> self.range_bits, (high >> self.range_bits) + 1)
        return {range_id % _MAX_RANGES for range_id in range_ids[:_MAX_RANGES]}

    def write(
        self, rows: DataFrame, location: str, partition_by: str | None = None
    ) -> None:
        """Write rows to a new directory. Only unbucketed tables support a custom partition column."""
        spark = rows.sparkSession
        options = self._parquet_options(rows.sparkSession)
        if self.buckets is None:
            sorted_df = rows.sortWithinPartitions(
                *filter(None, [partition_by, self.key])
            )
            sorted_df.write.options(**options).parquet(
                location, partitionBy=partition_by
            )
            return
        writer = (
            self._dealt_out(rows)
            .write.bucketBy(self.buckets, self.key)
            .sortBy(*self.order or [self.key])
        )
        # Bucketed writes must go through the catalog. The table is external, so dropping it keeps the files.
        temp_table = f"tillworks_write_{uuid.uuid4().hex}"
        writer.saveAsTable(
            temp_table,
            "parquet",
            partitionBy=self.partition_by,
            path=location,
            **options,
        )
        spark.sql(f"DROP TABLE {temp_table}")

    def scan(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_dirs: Sequence[str],
    ) -> DataFrame:
        """Read a bucketed table's ``write=<id>[/key_range=<n>]`` directories, exposing its layout to the planner.

        This registers the table in the session catalog with those directories as its partitions.
        """
        partitions = [
            dict(segment.split("=") for segment in directory.split("/"))
            for directory in partition_dirs
        ]
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        table_ddl = (
            f"({columns_ddl}) USING parquet PARTITIONED BY (write string{f', {KEY_RANGE_COLUMN} int' * bool(self.partition_by)}) "
            f"CLUSTERED BY ({self.key}) SORTED BY ({', '.join(self.order or [self.key])}) INTO {self.buckets} BUCKETS"
        )
        table_name = f"tillworks_{hashlib.sha256(f'{location} {table_ddl}'.encode()).hexdigest()[:32]}"
        specs = [
            ", ".join(f"{name} = '{value}'" for name, value in partition.items())
            for partition in partitions
        ]
        with _CATALOG_LOCK:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl} LOCATION :location",
                {"location": location},
            )
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(f'PARTITION ({spec})' for spec in specs)}"
            )
        write_ids = sorted({partition["write"] for partition in partitions})
        return (
            spark.table(table_name).where(F.col("write").isin(write_ids)).drop("write")
        )

    def _dealt_out(self, rows: DataFrame) -> DataFrame:
        if self.order:
            return rows.repartition(self.buckets, self.key)
        # Most files are written by a single task, while a hot key's rows are spread across many tasks.
        partition_exprs = [F.pmod(F.hash(self.key), self.buckets), self.key]
        if self.range_bits is None:
            return repartition_by_range_evenly(rows, partition_exprs)
        return repartition_by_range_evenly(
            rows.withColumn(KEY_RANGE_COLUMN, self.key_range),
            [KEY_RANGE_COLUMN, *partition_exprs],
        )

    def _parquet_options(self, spark: SparkSession) -> dict[str, object]:
        rows_per_group = get_rows_per_row_group(spark)
        return {
            "parquet.block.row.count.limit": rows_per_group,
            f"parquet.bloom.filter.enabled#{self.key}": True,
            # Each filter is probed with every key in a batch, so the false positive rate must be well below 1%.
            f"parquet.bloom.filter.fpp#{self.key}": 1e-5,
            "parquet.bloom.filter.max.bytes": max(12 * rows_per_group, 1 << 13),
            # Parquet keeps the smallest candidate filter that is large enough, so small writes stay small.
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.candidates.number#{self.key}": 7,
        }


def compute_bucket_count(spark: SparkSession, n_rows: float) -> int:
    """Return a power-of-two bucket count targeting at most about ``spark.tillworks.rowsPerFile`` rows per bucket."""
    return min(
        1 << _ceil_log2(max(n_rows / _get_rows_per_file(spark), _MIN_BUCKETS)),
        _MAX_BUCKETS,
    )


def get_rows_per_row_group(spark: SparkSession) -> int:
    """Return the number of rows per Parquet row group, the unit of data skipping for key filters."""
    return math.ceil(_get_rows_per_file(spark) / _ROW_GROUPS_PER_FILE)


def build_range_layout(rows: DataFrame, key: str) -> KeyLayout:
    """Choose the bucket count and range width from the row count and the typical spacing of the integer keys."""
    spark = rows.sparkSession
    n_intervals = 2 * _RANGES_AT_FIRST
    probabilities = [i / n_intervals for i in range(n_intervals + 1)]
    n_rows, quantiles = rows.agg(
        F.count(key), F.approx_percentile(key, probabilities, 1000)
    ).first()
    n_buckets = compute_bucket_count(spark, n_rows / _RANGES_AT_FIRST)
    # The median gap between quantiles is robust to outlier keys and jumps in the sequence.
    key_span = n_intervals * statistics.median(
        high - low for low, high in itertools.pairwise(quantiles or [0, 0])
    )
    range_width = (
        n_buckets * _get_rows_per_file(spark) * max(key_span / max(n_rows, 1), 1)
    )
    return KeyLayout(key, n_buckets, range_bits=min(_ceil_log2(range_width), 63))


def _ceil_log2(size: float) -> int:
    return (math.ceil(size) - 1).bit_length()


def _get_rows_per_file(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_FILE, str(_DEFAULT_ROWS_PER_FILE)))

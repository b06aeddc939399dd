"""Join and repartitioning helpers that mitigate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.plans.staging import stage

MAX_BROADCAST_BYTES = "spark.tillworks.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 32 << 20
_NUMBERS_PER_RUN = 10_000
_SALT = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and the next
    operator doesn't rely on the join's partitioning. A plain join adjacent to an aggregation on the same keys
    meets neither condition. A null-safe join shuffles on its own derived expressions, so it meets both.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join like ``lookup``, salting the join keys with a hash of ``salt_by``. Reads ``rows`` twice.

    Each row of ``table`` is replicated only for the salts that occur with its key, so rare keys stay cheap.
    """
    n_salts = F.lit(get_shuffle_partitions(rows.sparkSession))
    salted_rows = rows.withColumn(
        _SALT, F.pmod(F.xxhash64(*salt_by), n_salts).cast("int")
    )
    salted_table = lookup(salted_rows.select(*keys, _SALT).distinct(), table, keys)
    return lookup(salted_rows, salted_table, [*keys, _SALT], how).drop(_SALT)


def balanced_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup``, broadcasting a small table or else salting by row id to distribute even duplicate rows."""
    if fits_broadcast(table):
        return lookup(rows, F.broadcast(table), keys, how)
    with_row_id = stage(rows.withColumn("_row", F.monotonically_increasing_id()))
    return salted_lookup(with_row_id, table, keys, ["_row"], how).drop("_row")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure the table and add a broadcast hint if it is within ``spark.tillworks.maxBroadcastBytes``."""
    return F.broadcast(table) if fits_broadcast(table) else table


def repartition_by_range_evenly(
    rows: DataFrame, order_by: Sequence[Column | str], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition evenly by ``order_by``, even when many rows share a sort key.

    Ties are broken by input partition id, which is stable across task retries.
    """
    with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
    partition_args = [] if n_partitions is None else [n_partitions]
    return with_partition_id.repartitionByRange(
        *partition_args, *order_by, "_origin"
    ).drop("_origin")


def explode_sequence(rows: DataFrame, stop: Column, name: str) -> DataFrame:
    """Repeat each row with ``name`` from 1 through ``stop``. Only long sequences are shuffled, to balance tasks."""
    short_sequences = rows.where(stop.between(1, _NUMBERS_PER_RUN)).withColumn(
        "_start", F.lit(1)
    )
    chunk_starts = F.explode(F.sequence(F.lit(1), stop, F.lit(_NUMBERS_PER_RUN)))
    chunks = (
        rows.where(stop > _NUMBERS_PER_RUN)
        .withColumn("_start", chunk_starts)
        .repartition(*rows.columns, "_start")
    )
    start = F.col("_start")
    sequence_values = F.explode(
        F.sequence(start, F.least(start + (_NUMBERS_PER_RUN - 1), stop))
    )
    return (
        short_sequences.unionByName(chunks)
        .withColumn(name, sequence_values)
        .drop("_start")
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's JSON-serialized size is within ``spark.tillworks.maxBroadcastBytes``."""
    max_bytes = int(
        table.sparkSession.conf.get(
            MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes

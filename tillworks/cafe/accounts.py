"""Row-count reconciliation for merged reports: each is loaded as a sale, held or quarantined.

Counts are taken from the stored tables after the batch is written, so they reflect the actual result of the merge.
A batch with few cafes recounts only those cafes; the counts of the others are forward-filled on read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.cafe import model
from tillworks.cafe.loading import ACCOUNTED_BATCHES, ACCOUNTS, TENURES
from tillworks.operators.mutations import union_all
from tillworks.sources.key_reads import KeySet
from tillworks.sources.warehouse import Snapshot, Transaction

_LOADED_COUNT_SOURCES = {"n_sales": "sales", "n_tenures": TENURES}
# Maps each count of held or quarantined reports to its source table and filter predicate.
_EXCLUDED_COUNT_SOURCES = {
    "n_unusable": ("rejected_reports", "cafe_name IS NULL OR report_date IS NULL"),
    "n_held": ("held_reports", "report_date IS NOT NULL"),
    "n_surplus": ("rejected_reports", f"reason = '{model.SURPLUS_REPORT}'"),
    "n_invalid_type": ("invalid_type_reports", "type IS NOT NULL"),
}


def write_reconciliation(tx: Transaction, batch_no: int, raw_sales: DataFrame) -> None:
    """Append the reconciliation counts after merging ``raw_sales``, preserving those of earlier batches."""
    reconciled_batches = tx.marks.setdefault(ACCOUNTED_BATCHES, [])
    cafe_names = KeySet(raw_sales.select("cafe_name").distinct())
    restaurant_keys = KeySet(cafe_names.keys.select(model.restaurant_key()))

    def read_batch_cafes(table: str) -> DataFrame:
        return (
            restaurant_keys
            if "restaurant_uuid" in tx.tables[table].schema.names
            else cafe_names
        ).rows(tx, table)

    counts = _count_rows_per_cafe(
        read_batch_cafes
        if batch_no - 1 in reconciled_batches and cafe_names.is_listed
        else tx.read
    )
    tx.append(ACCOUNTS, counts.select(F.lit(batch_no).alias("batch_no"), "*"))
    reconciled_batches.append(batch_no)


def read_reconciliations(snapshot: Snapshot) -> DataFrame:
    """Return one row per reconciled batch and cafe name seen up to that batch, including the null name."""
    reconciled_batches = snapshot.marks.get(ACCOUNTED_BATCHES, [])
    next_batch_no = F.lead("batch_no").over(
        Window.partitionBy("cafe_name").orderBy("batch_no")
    )
    counts = snapshot.read(ACCOUNTS).withColumn(
        "last_no", F.coalesce(next_batch_no - 1, F.lit(max(reconciled_batches)))
    )
    forward_filled = counts.withColumn(
        "batch_no", F.explode(F.sequence("batch_no", "last_no"))
    ).drop("last_no")
    return forward_filled.where(F.col("batch_no").isin(reconciled_batches))


def _count_rows_per_cafe(read: Callable[[str], DataFrame]) -> DataFrame:
    def count_by_key(key: str, sources: dict[str, DataFrame]) -> DataFrame:
        tagged = union_all(
            df.select(key, F.lit(name).alias("kind")) for name, df in sources.items()
        )
        return tagged.groupBy(key).agg(
            *[F.count_if(F.col("kind") == name).alias(name) for name in sources]
        )

    loaded = count_by_key(
        "restaurant_uuid",
        {name: read(table) for name, table in _LOADED_COUNT_SOURCES.items()},
    )
    excluded = count_by_key(
        "cafe_name",
        {
            name: read(table).where(predicate)
            for name, (table, predicate) in _EXCLUDED_COUNT_SOURCES.items()
        },
    )
    return (
        read("restaurants")
        .withColumnRenamed("name", "cafe_name")
        .join(loaded, "restaurant_uuid", "left")
        .join(excluded, "cafe_name", "full")
        .select(
            "cafe_name",
            "restaurant_type",
            *_LOADED_COUNT_SOURCES,
            *_EXCLUDED_COUNT_SOURCES,
        )
        .fillna(0)
    )

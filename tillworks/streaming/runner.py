"""Streaming query runner that commits each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillworks.plans.staging import scratch_scope
from tillworks.sources.warehouse import Seeds, Transaction, Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and compaction settings. By default a stream processes all new files in one batch and stops.

    With ``every_seconds`` it keeps running and polls for new files at that interval. Small micro-batch
    writes are compacted once every ``merge_every`` warehouse versions.
    """

    files_per_batch: int | None = None
    every_seconds: int | None = None
    merge_every: int = 16


CATCH_UP_TRIGGER = TriggerConfig()


def run_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_config: TriggerConfig,
    seeds: Seeds = None,
) -> None:
    """Call ``process_batch`` on each micro-batch of ``rows`` in its own transaction, until the stream ends.

    Spark replays the last batch if it stopped before checkpointing it. The batch ID is committed with the
    batch's writes, so a replay is detected and leaves the warehouse unchanged.
    """
    checkpoint = f"_streams/{name}"
    last_batch_key = f"last_batch:{name}"
    if last_batch_key in warehouse.snapshot().marks and not warehouse.root.exists(
        checkpoint
    ):
        raise RuntimeError(
            f"{warehouse.root.path(checkpoint)} is missing, so the stream would read old files again"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.transaction(seeds) as tx:
            if batch_id > tx.marks.get(last_batch_key, -1):
                process_batch(tx, batch)
                tx.merge_recent_writes(trigger_config.merge_every)
                tx.marks[last_batch_key] = batch_id
            else:
                # Force evaluation of the replayed batch: stream state is only updated when the batch is computed.
                batch.write.format("noop").mode("append").save()

    writer = rows.writeStream.option(
        "checkpointLocation", warehouse.root.path(checkpoint)
    )
    if trigger_config.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_config.every_seconds} seconds"
        )
    query = writer.foreachBatch(commit_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

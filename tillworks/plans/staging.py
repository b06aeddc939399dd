"""Stage intermediate results in the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.files import ScratchFolder

# Stored as a Spark local property so that it propagates to threads started by ``run_concurrently``.
_SCRATCH_FOLDER_KEY = "tillworks.scratchFolder"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for output that outlives the application."""
    return f"{get_shared_folder(spark)}/tillworks-{purpose}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame backed by those files.

    This truncates the lineage, fixes any values that depend on sampling or partition IDs, and gives the
    planner accurate size statistics for choosing the next join strategy. The files are retained until the
    application ends or the enclosing ``scratch_scope`` exits.
    """
    return _write_and_read_back(
        rows, _new_scratch_folder(rows.sparkSession), partition_by
    )


def stage_result(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build_df`` and delete any intermediate results it staged."""
    output_path = _new_scratch_folder(spark)
    with scratch_scope(spark):
        return _write_and_read_back(build_df(), output_path)


def read_staged(staged_dfs: Sequence[DataFrame]) -> DataFrame:
    """Read the union of multiple unpartitioned ``stage`` results in a single scan."""
    paths = {
        unquote(file_uri).rpartition("/")[0]
        for df in staged_dfs
        for file_uri in df.inputFiles()
    }
    return (
        staged_dfs[0]
        .sparkSession.read.schema(staged_dfs[0].schema)
        .parquet(*sorted(paths))
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete files staged within the block on exit, so streaming queries don't accumulate them indefinitely."""
    sc = spark.sparkContext
    scratch_folder = ScratchFolder(spark, get_shared_folder(spark))
    previous_path = sc.getLocalProperty(_SCRATCH_FOLDER_KEY)
    sc.setLocalProperty(_SCRATCH_FOLDER_KEY, scratch_folder.location)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_FOLDER_KEY, previous_path)
        scratch_folder.remove()


def _new_scratch_folder(spark: SparkSession) -> str:
    base_path = (
        spark.sparkContext.getLocalProperty(_SCRATCH_FOLDER_KEY)
        or _create_application_scratch_folder(spark).location
    )
    return f"{base_path}/{uuid.uuid4().hex}"


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@functools.cache
def _create_application_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(spark, get_shared_folder(spark))

"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from functools import partial
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.operators.ordering import MAX_GROUP_ROWS
from tillworks.operators.profiling import Fingerprint, fingerprint
from tillworks.operators.spreading import MAX_BROADCAST_BYTES
from tillworks.plans.concurrency import run_concurrently
from tillworks.sources.files import Folder
from tillworks.sources.key_reads import MAX_LISTED_KEYS
from tillworks.sources.schemas import INPUT_SCHEMAS
from tillworks.sources.warehouse import Warehouse

Record = Mapping[str, object] | Sequence[object]

# Force small tables through the large-table code paths: split groups, shuffle joins and many partitions.
LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS: 40,
    MAX_BROADCAST_BYTES: -1,
    MAX_LISTED_KEYS: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_dir(scale: str) -> str:
    """The folder of the sample tables at one scale, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(ddl: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from dicts or from tuples of the leading columns. Omitted columns are null."""
    schema = StructType.fromDDL(ddl)
    dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_or_ddl: str, records: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame using the named input table's schema or a DDL string."""
    ddl = INPUT_SCHEMAS.get(table_or_ddl, table_or_ddl)
    return spark.createDataFrame(make_arrow_table(ddl, records), ddl)


def add_input_file(data_dir: Path | str, table: str, records: Iterable[Record]) -> Path:
    """Write records to a new Parquet file in an input table's directory and return its path."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(INPUT_SCHEMAS[table], records), file)
    return file


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def sort_rows(rows: Iterable[Sequence[object]]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Float columns are compared last, since they may differ slightly."""

    def sort_key(row: tuple) -> list:
        return [(row[index] is not None, row[index]) for index in column_order]

    tuples = [tuple(row) for row in rows]
    n_columns = len(tuples[0]) if tuples else 0
    column_order = sorted(
        range(n_columns),
        key=lambda index: any(isinstance(row[index], float) for row in tuples),
    )
    return sorted(tuples, key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-7
) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by ``tolerance`` or rounding."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_match = (
                math.isclose(left, right, rel_tol=1e-11, abs_tol=tolerance)
                if both_floats
                else left == right
            )
            assert (
                is_match
            ), f"got {actual_row}, expected {expected_row}; {len(actual)} rows against {len(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def assert_matches_sql(
    df: DataFrame, data_dir: Path | str, sql: str, ordered_by: Sequence[str] = ()
) -> None:
    """Assert that ``df`` matches the DuckDB query's schema and rows, with ``ordered_by`` values in the same order."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == expected_schema
    ), f"{df.schema.simpleString()} != {expected_schema}"
    actual_rows = df.collect()
    expected_rows = expected.to_pylist()
    assert_same_rows(actual_rows, [row.values() for row in expected_rows])
    for column in ordered_by:
        assert [row[column] for row in actual_rows] == [
            row[column] for row in expected_rows
        ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def evaluate(
    spark: SparkSession,
    ddl: str,
    records: Sequence[Sequence[object]],
    expression: Column,
) -> list:
    """Evaluate a column expression on each record and return the values in input order."""
    indexed_df = make_df(
        spark,
        f"record_no int, {ddl}",
        [(index, *record) for index, record in enumerate(records)],
    )
    return [
        row[1]
        for row in sorted(
            indexed_df.select("record_no", expression).collect(), key=lambda row: row[0]
        )
    ]


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        df.collect()
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


def max_task_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the maximum number of shuffle records read by a single task."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    max_rows = 0
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = store.taskList(stage_id, 0, 10_000)
        for index in range(tasks.size()):
            max_rows = max(
                max_rows,
                tasks.apply(index)
                .taskMetrics()
                .get()
                .shuffleReadMetrics()
                .recordsRead(),
            )
    return max_rows


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count the input rows from all its scans, including those in streaming queries."""
    return sum(stage.inputRecords() for stage in _get_stage_metrics(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count the shuffle records it writes."""
    return sum(
        stage.shuffleWriteRecords() for stage in _get_stage_metrics(spark, action)
    )


def _get_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    action()
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = filter(
        None, map(tracker.getJobInfo, range(first_job_id, scheduler.numTotalJobs()))
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_files_scanned(df: DataFrame) -> int:
    """Count the files assigned to a DataFrame's scan tasks. The plan must be a single plain scan."""
    scan = df._jdf.queryExecution().executedPlan()
    scan = scan.executedPlan() if scan.nodeName() == "AdaptiveSparkPlan" else scan
    return sum(
        len(partition.files())
        for partition in scan.collectLeaves().head().inputRDD().partitions()
    )


def count_rows_written(warehouse: Warehouse) -> int:
    """Count the rows written by the latest warehouse version across all tables."""
    files = Path(urlparse(warehouse.root.location).path).glob(
        f"*/write=v{warehouse.version}-*/**/*.parquet"
    )
    return sum(pq.read_metadata(file).num_rows for file in files)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_version(number: int, *, published: bool = False) -> Iterator[None]:
    """Inject and expect a crash just before warehouse version ``number`` commits, or just after if ``published``."""
    original_promote = Folder.promote

    def promote_with_crash(folder: Folder, temp_name: str, name: str) -> None:
        should_crash = name.endswith(f"{number:08d}.json")
        if published or not should_crash:
            original_promote(folder, temp_name, name)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(Folder, "promote", promote_with_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def get_table_fingerprints(warehouse: Warehouse) -> dict[str, Fingerprint]:
    """Return the fingerprint of each committed table, keyed by table name."""
    snapshot = warehouse.snapshot()
    tasks = [partial(fingerprint, snapshot.read(name)) for name in snapshot.tables]
    return dict(zip(snapshot.tables, run_concurrently(warehouse.spark, *tasks)))

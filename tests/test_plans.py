import threading
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import SimulatedCrash
from tillworks.plans.concurrency import run_concurrently
from tillworks.plans.staging import (
    freeing_shuffles,
    scratch_scope,
    get_shared_folder,
    stage,
    stage_result,
)


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    def create_staged_file():
        return Path(urlparse(stage(spark.range(1)).inputFiles()[0]).path)

    existing_file = create_staged_file()
    with scratch_scope(spark):
        scoped_files = [
            create_staged_file(),
            *run_concurrently(spark, create_staged_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert (
        existing_file.exists()
        and create_staged_file().exists()
        and not any(file.exists() for file in scoped_files)
    )


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def action():
        start_barrier.wait()
        return spark.sparkContext.getLocalProperty("team")

    spark.sparkContext.setLocalProperty("team", "payroll")
    try:
        assert run_concurrently(spark, action, action) == ["payroll", "payroll"]
    finally:
        spark.sparkContext.setLocalProperty("team", None)


def test_failure_is_raised_after_other_actions_finish(spark):
    counts = []

    def fail():
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]


def test_freeing_shuffles_deletes_shuffle_files_after_query(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*")
        }

    existing_files = list_shuffle_files()
    with freeing_shuffles(spark):
        staged_df = stage(spark.range(1000).repartition("id"))
    assert len(staged_df.collect()) == 1000
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files
    control_df = spark.range(1000).repartition("id")
    assert control_df.collect() and list_shuffle_files() - existing_files


def test_stage_result_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def compute():
        staged_df = stage(spark.range(3))
        intermediate_files.extend(
            Path(urlparse(file).path) for file in staged_df.inputFiles()
        )
        return staged_df.where("id > 0")

    assert stage_result(spark, compute).count() == 2
    assert intermediate_files and not any(file.exists() for file in intermediate_files)

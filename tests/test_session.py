"""Tests for checkpoint and temporary path resolution, and for concurrent step execution."""

import threading
import time
from types import SimpleNamespace

import pytest

from panelfit.session import (
    PARALLEL_STEPS,
    new_temp_path,
    session_option,
    get_shared_folder,
    run_concurrently,
)
from panelfit.sources.folders import qualified


def make_stub_session(master, options):
    """Return a SparkSession stub with only the attributes needed to resolve the shared folder."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=options, sparkContext=context)


def test_configured_folder_is_used_for_checkpoints_and_temp_files():
    spark = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs://names/shared/"})
    first_path = new_temp_path(spark, "study")
    second_path = new_temp_path(spark, "study")
    assert (
        first_path.startswith("hdfs://names/shared/panelfit/study-")
        and first_path != second_path
    )
    assert spark.sparkContext.getCheckpointDir() == "hdfs://names/shared/"


def test_path_without_scheme_resolves_to_default_filesystem(spark):
    assert qualified("/shared/a") == qualified("file:/shared/a") == "file:///shared/a"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.defaultFS", "hdfs://names:8020/")
    try:
        temp_path = new_temp_path(
            make_stub_session("yarn", {"spark.checkpoint.dir": "/shared"}), "study"
        )
        assert qualified(temp_path).startswith(
            "hdfs://names:8020/shared/panelfit/study-"
        )
        assert [qualified(uri) for uri in ("file:/mounted", "s3a://bucket/a")] == [
            "file:///mounted",
            "s3a://bucket/a",
        ]
        with pytest.raises(ValueError, match="absolute path"):
            qualified("study")
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_local_mode_reuses_one_temp_folder():
    spark = make_stub_session("local[2]", {})
    assert (
        get_shared_folder(spark)
        == get_shared_folder(spark)
        == spark.sparkContext.getCheckpointDir()
    )


def test_concurrent_steps_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def run_count(n_rows):
        barrier.wait()
        return spark.range(n_rows).count(), context.getLocalProperty(
            "spark.scheduler.pool"
        )

    context.setLocalProperty("spark.scheduler.pool", "studies")
    try:
        assert run_concurrently(spark, lambda: run_count(9), lambda: run_count(2)) == [
            (9, "studies"),
            (2, "studies"),
        ]
    finally:
        context.setLocalProperty("spark.scheduler.pool", None)


def test_failure_is_raised_only_after_other_steps_complete(spark):
    barrier = threading.Barrier(2, timeout=60)
    completed = []

    def fail():
        barrier.wait()
        raise OSError("no space")

    def complete_after_delay():
        barrier.wait()
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(OSError, match="no space"):
        run_concurrently(spark, fail, complete_after_delay)
    assert completed


def test_parallelism_of_one_runs_steps_sequentially(spark):
    with session_option(spark, PARALLEL_STEPS.option, "1"):
        assert len(set(run_concurrently(spark, *[threading.get_ident] * 3))) == 1

"""Spark session setup, the shared working directory and configurable size limits."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries. These options reuse generated code and Python workers and cut planning time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ConfigLimit:
    """A tuning threshold read from the Spark config. It affects how a job executes, never which rows it returns."""

    option: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.option, str(self.default)))


GROUP_ROWS = ConfigLimit("spark.panelfit.groupRows", 50_000)
"""Maximum rows per group processed in a single task; larger groups are split across tasks."""

BROADCAST_BYTES = ConfigLimit("spark.panelfit.broadcastBytes", 32 << 20)
"""Maximum measured size of a broadcast join side; larger sides use a shuffle join."""

CHUNK_BYTES = ConfigLimit("spark.panelfit.chunkBytes", 4 << 20)
"""Size of the byte ranges in which text files are read."""

PARALLEL_STEPS = ConfigLimit("spark.panelfit.parallelSteps", 4)
"""Maximum number of independent job steps submitted to Spark concurrently."""


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the options that the jobs are tuned for."""
    builder = SparkSession.builder.appName("panelfit").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="panelfit-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/panelfit/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def get_task_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a step that is compute-heavy relative to its input size."""
    option = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(option, None) is None:
        return cores
    return max(int(spark.conf.get(option)), cores)


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` before an expensive step, but only if it has fewer input files than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(get_task_count(df.sparkSession), key)
        if len(df.inputFiles()) < cores
        else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, using cores that small stages leave idle, and return their results.

    Steps inherit the caller's job group and scheduler pool, and must not change session options. If one fails, running
    steps are awaited, so no writes are in flight when the error is raised.
    """
    # Initialize the shared directory up front so that the steps do not race to create their own.
    get_shared_folder(spark)
    with ThreadPoolExecutor(PARALLEL_STEPS.of(spark)) as pool:
        return list(
            pool.map(
                lambda step: step(),
                [inheritable_thread_target(spark)(step) for step in steps],
            )
        )


@contextmanager
def session_option(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Set a SQL option for the duration of a block."""
    previous = spark.conf.get(option, None)
    spark.conf.set(option, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(option)
        else:
            spark.conf.set(option, previous)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")

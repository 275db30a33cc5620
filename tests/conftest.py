from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelfit.session import BROADCAST_BYTES, CHUNK_BYTES, GROUP_ROWS, build_session
from panelfit.sources.batches import BatchStore
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny jobs, which are faster without checksum files and long plan strings.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.maxPlanStringLength": "20000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
    }
    # Allow one retry per task so tests can simulate task failures on a cluster.
    session = build_session("local[4,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def small_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so small tables have both normal and skewed groups, and files span many chunks."""
    limits = {GROUP_ROWS: 12, CHUNK_BYTES: 256, BROADCAST_BYTES: 600}
    for limit, value in limits.items():
        spark.conf.set(limit.option, value)
    yield
    for limit in limits:
        spark.conf.unset(limit.option)


@pytest.fixture(params=["whole", "split"])
def either_limits(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the default limits and the small limits."""
    if request.param == "split":
        request.getfixturevalue("small_limits")


@pytest.fixture(params=["sample", "odd"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables with default limits and the edge-case tables with small limits."""
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("small_limits")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def stop_after_first_write(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[Callable[[], StreamingQuery]], None]:
    """Return a helper that runs a stream and fails it after its first table write, before Spark commits the batch."""

    def run_until_failure(start_query: Callable[[], StreamingQuery]) -> None:
        original_save = BatchStore._save

        def save_and_fail(*args: object) -> None:
            original_save(*args)
            raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(BatchStore, "_save", save_and_fail)
            start_query().awaitTermination()

    return run_until_failure

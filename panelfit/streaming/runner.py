"""File stream sources, output tables and foreachBatch query startup."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack, suppress
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelfit.session import checkpoint, session_option, get_task_count
from panelfit.sources.batches import BatchStore
from panelfit.sources.folders import Folder

BatchWriter = Callable[[DataFrame, int], None]

# RocksDB keeps state off-heap, and changelog checkpointing uploads only deltas. Session settings take precedence.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Upsert key columns for each streaming output table.
OUTPUT_KEYS = {
    "accepted": [],
    "quarantine": [],
    "observations": ["obs_id"],
    "pass_rates": ["change_day", "thg_category"],
    "longest_runs": ["upc_id"],
    "brand_totals": [],
    "attempts": ["input_path", "attempt"],
    "ready": [],
    "chain_figures": ["path", "pos"],
    "summaries": ["path"],
    "rejected": [],
}

_MEASUREMENT_SCHEMA = "upc_id bigint, t int, dollars double, units double, acv double, avgunitprice double, updated_at timestamp"

OBSERVATION_SCHEMA = f"obs_id bigint, {_MEASUREMENT_SCHEMA}"
FEED_SCHEMA = f"change_id bigint, obs_id bigint, op string, {_MEASUREMENT_SCHEMA}, received_at timestamp"
LINE_SCHEMA = "path string, line_no int, line string"
RUN_LOG_SCHEMA = (
    "run_id bigint, input_path string, attempt int, chain int, rng_key bigint, machine_id bigint, "
    "started_at timestamp, seconds double, exit_code int, message string"
)


def read_file_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files recursively from a directory, including those that arrive with an old modification time."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(Folder(location).uri)


def output(spark: SparkSession, location: str, name: str) -> BatchStore:
    """Return the named output table under a stream's directory."""
    return BatchStore(spark, f"{location}/{name}", OUTPUT_KEYS[name])


def compact_outputs(spark: SparkSession, location: str) -> None:
    """Compact each of a stream's output tables into a single batch. Safe to call while the stream is running."""
    for name in OUTPUT_KEYS:
        if (table := output(spark, location, name)).exists():
            table.compact()


def start_with_feedback(
    stream: DataFrame, write_batch: BatchWriter, location: str, every: str | None
) -> StreamingQuery:
    """Like :func:`start`, for a stream that reads its own output: all files written by one batch are read by the next.

    The ``availableNow`` trigger lists files only once. So without ``every``, micro-batches run back to back and the
    query is stopped when there is no new data.
    """
    query = start(stream, write_batch, location, every or "0 seconds")

    def stop_when_idle() -> None:
        # Failures are still raised to the caller awaiting the query.
        with suppress(StreamingQueryException):
            query.processAllAvailable()
            query.stop()

    if not every:
        Thread(target=stop_when_idle, daemon=True).start()
    return query


def start(
    stream: DataFrame,
    write_batch: BatchWriter,
    location: str,
    every: str | None,
    has_state: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_id)`` with each micro-batch's new or updated rows.

    ``every`` is the trigger interval. Without it, the query processes all available data and stops.

    For stateful streams each batch is materialized exactly once, so state is committed no matter how many times
    ``write_batch`` reads it, if at all. On restart, Spark replays the unfinished batch with the same batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            checkpoint(batch_df.hint("rebalance")) if has_state else batch_df, batch_id
        )

    spark = stream.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    with ExitStack() as stack:
        for option, value in {
            **STATE_STORE_OPTIONS,
            "spark.sql.shuffle.partitions": str(get_task_count(spark)),
        }.items():
            stack.enter_context(
                session_option(spark, option, spark.conf.get(option, None) or value)
            )
        return writer.option(
            "checkpointLocation", f"{Folder(location).uri}/progress"
        ).start()

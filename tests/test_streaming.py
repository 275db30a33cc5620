"""Check that streaming jobs match their batch equivalents despite out-of-order rows and mid-batch restarts."""

import math
import random
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelfit.functions.parameters import is_brand_name
from panelfit.operators.chains import read_chain_draws
from panelfit.operators.panel import is_valid
from panelfit.operators.period_sets import longest_runs
from panelfit.operators.run_log import ATTEMPT_KEYS, get_attempt_status
from panelfit.session import session_option
from panelfit.sources.batches import BatchStore
from panelfit.sources.tables import read_archived_chains, read_table
from panelfit.streaming import runner, sales, sampling
from tests.builders import (
    with_read_counter,
    make_observations,
    make_products,
    make_sales,
)
from tests.compare import assert_same_rows

SCHEMAS = {
    "obs_feed": runner.FEED_SCHEMA,
    "obs_table": runner.OBSERVATION_SCHEMA,
    "chain_runs": runner.RUN_LOG_SCHEMA,
    "chain_lines": runner.LINE_SCHEMA,
}


@pytest.fixture
def stream(spark, odd_dir, tmp_path, stop_after_first_write):
    """Stream a table to a job as three files, interrupting the second. Each run returns an output table reader."""

    def run(table_name, job):
        source_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        inbox = tmp_path / "inbox"
        inbox.mkdir()

        def start_query():
            return job(
                runner.read_file_stream(spark, str(inbox), SCHEMAS[table_name]),
                str(tmp_path / "output"),
            )

        for part in range(3):
            pq.write_table(
                source_table.take(list(range(part, len(source_table), 3))),
                inbox / f"{part}.parquet",
            )
            (
                stop_after_first_write(start_query)
                if part == 1
                else start_query().awaitTermination()
            )
        return lambda name: runner.output(spark, f"{tmp_path}/output", name).read()

    return run


def make_change_event(
    change_id, obs_id, op, day, dollars=1.0, upc_id=1, t=110, delay=timedelta(0)
):
    updated_at = datetime(2022, 1, day, tzinfo=UTC)
    return (
        change_id,
        obs_id,
        op,
        upc_id,
        t,
        dollars,
        1.0,
        1.0,
        1.0,
        updated_at,
        updated_at + delay,
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job on a change feed split into the given micro-batches. Each run returns an output table reader."""

    def run(job, *batches):
        for rows in batches:
            spark.createDataFrame(rows, runner.FEED_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/in")
        job(
            runner.read_file_stream(spark, f"{tmp_path}/in", runner.FEED_SCHEMA, 1),
            f"{tmp_path}/out",
        ).awaitTermination()
        return lambda name: runner.output(spark, f"{tmp_path}/out", name).read()

    return run


def test_changes_are_ingested_exactly_once_and_unmodified(spark, odd_dir, stream):
    read_output = stream("obs_feed", sales.ingest_feed)
    ingested = (
        read_output("accepted").union(read_output("quarantine")).drop("status", "late")
    )
    assert_same_rows(
        ingested.collect(), read_table(spark, odd_dir, "obs_feed").distinct().collect()
    )
    assert read_output("accepted").where("status != 'accepted'").isEmpty()


def test_changes_delayed_over_one_week_are_flagged_late(feed):
    week = timedelta(days=7)
    rows = [
        make_change_event(1, 1, "U", 1, delay=week),
        make_change_event(2, 1, "D", 1, delay=week + timedelta(microseconds=1)),
    ]
    read_output = feed(
        sales.ingest_feed,
        [
            *rows,
            make_change_event(3, None, "u", 1, delay=2 * week),
            make_change_event(4, 1, "u", 1),
        ],
    )
    assert set(read_output("accepted").select("change_id", "late").collect()) == {
        (1, False),
        (2, True),
    }
    assert set(read_output("quarantine").select("status", "late").collect()) == {
        ("no_key", True),
        ("bad_op", False),
    }


def test_only_newer_upsert_restores_deleted_observation(feed):
    first_batch = [
        make_change_event(1, 10, "D", 5),
        make_change_event(2, 20, "D", 5),
        make_change_event(9, 30, "U", 5, 9.0),
    ]
    second_batch = [
        make_change_event(3, 10, "U", 4, 3.0),
        make_change_event(4, 20, "U", 6, 4.0),
        make_change_event(8, 30, "U", 5, 8.0),
    ]
    latest = feed(sales.track_observations, first_batch, second_batch)(
        "observations"
    ).select("obs_id", "dollars", "deleted")
    assert_same_rows(
        latest.collect(), [(10, None, True), (20, 4.0, False), (30, 9.0, False)]
    )


def test_pass_rates_count_each_change_once(spark, odd_dir, stream, small_limits):
    products = read_table(spark, odd_dir, "upc_table")
    read_output = stream(
        "obs_feed",
        lambda changes, output_dir: sales.track_pass_rates(
            changes, products, output_dir
        ),
    )
    upserts = (
        read_table(spark, odd_dir, "obs_feed")
        .distinct()
        .where("op = 'U' AND updated_at IS NOT NULL")
    )
    daily_counts = (
        read_output("pass_rates").groupBy("change_day").agg(F.sum("n_changes"))
    )
    assert_same_rows(
        daily_counts.collect(),
        upserts.groupBy(F.to_date("updated_at")).count().collect(),
    )


def test_pass_rates_match_hand_computed_values(spark, feed):
    products = make_products(spark, [(1, 1, "A"), (2, 1, None)])
    first_batch = [
        make_change_event(1, 1, "U", 1),
        make_change_event(2, 1, "U", 1, 0.0),
        make_change_event(3, 1, "U", 2, upc_id=2),
        make_change_event(4, 1, "D", 1),
    ]
    second_batch = [
        first_batch[0],
        make_change_event(5, 1, "U", 1, t=None),
        make_change_event(6, 1, "U", 1, math.nan),
        make_change_event(7, 1, "U", 2, upc_id=9),
    ]
    read_output = feed(
        lambda changes, output_dir: sales.track_pass_rates(
            changes, products, output_dir
        ),
        first_batch,
        second_batch,
    )
    expected = [
        (date(2022, 1, 1), "A", 4, 1, 0.25),
        (date(2022, 1, 2), "(unknown)", 2, 2, 1.0),
    ]
    assert_same_rows(read_output("pass_rates").collect(), expected)


def make_initial_sales(spark, n_observations):
    """Build a sales snapshot of 10-dollar observations loaded on January 3rd; product n belongs to brand n."""
    initial_sales = make_sales(
        spark,
        [{"upc_id": 1, "t": 110}] * n_observations,
        [(1, 1, "A"), (2, 2, "A")],
        [(1, "x"), (2, "y")],
    )
    loaded_at = F.lit(datetime(2022, 1, 3, tzinfo=UTC))
    return replace(
        initial_sales,
        observations=initial_sales.observations.withColumn("updated_at", loaded_at),
    )


def test_brand_totals_handle_extreme_values_without_overflow_or_precision_loss(
    spark, feed
):
    initial_sales = make_initial_sales(spark, 3)
    first_batch = [
        make_change_event(1, 1, "U", 4, 1e30),
        make_change_event(2, 7, "U", 4, 1e300, upc_id=2),
        make_change_event(3, 2, "D", 2),
    ]
    second_batch = [
        make_change_event(4, 1, "U", 5, 0.25),
        make_change_event(5, 3, "D", 3),
        first_batch[0],
    ]
    read_output = feed(
        lambda changes, output_dir: sales.track_brand_totals(
            changes, initial_sales, output_dir, (109, 160), 10.25
        ),
        first_batch,
        second_batch,
    )
    assert_same_rows(
        read_output("brand_totals").drop("parts").collect(),
        [(1, 2, 10.25, False), (2, 1, 1e300, True)],
    )


def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    rows = [
        make_change_event(100 * batch_id + i, 10_000 + 100 * batch_id + i, "U", 4)
        for batch_id in range(40)
        for i in range(100)
    ]
    feed_df = spark.createDataFrame(rows, runner.FEED_SCHEMA).coalesce(1)
    feed_df.write.option("maxRecordsPerFile", 100).parquet(f"{tmp_path}/in")
    initial_sales = make_initial_sales(spark, 5000)
    scanned_row_counts = []
    original_read = BatchStore.read
    observations, rows_read = with_read_counter(initial_sales.observations)
    initial_sales = replace(initial_sales, observations=observations)

    def read_and_count(table):
        files = (df := original_read(table)).inputFiles()
        scanned_row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in files)
        )
        return df

    monkeypatch.setattr(BatchStore, "read", read_and_count)
    changes = runner.read_file_stream(spark, f"{tmp_path}/in", runner.FEED_SCHEMA, 1)
    with session_option(spark, "spark.sql.shuffle.partitions", "1"):
        query = sales.track_brand_totals(
            changes, initial_sales, f"{tmp_path}/out", (109, 160), 0
        )
        query.awaitTermination()

    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    # Each batch updates state for its own changes and those the previous batch applied; the last has only the latter.
    assert [metrics.numRowsUpdated for metrics in state_metrics] == [5100] + [
        200
    ] * 39 + [100]
    assert (
        len(
            {
                metrics.customMetrics["rocksdbGetCount"]
                for metrics in state_metrics[1:-1]
            }
        )
        == 1
    )
    assert rows_read.value == 5000 and max(scanned_row_counts) < 25
    assert runner.output(spark, f"{tmp_path}/out", "brand_totals").read().first()[
        :3
    ] == (1, 9000, 54_000)


def test_state_is_bounded_to_two_versions_per_observation(
    spark, tmp_path, stop_after_first_write
):
    initial_sales = make_initial_sales(spark, 2)
    rng = random.Random(0)
    output_dir = f"{tmp_path}/out"

    def start_query():
        changes = runner.read_file_stream(
            spark, f"{tmp_path}/in", runner.FEED_SCHEMA, 1
        )
        return sales.track_brand_totals(
            changes, initial_sales, output_dir, (109, 160), 0
        )

    # Every batch is skewed to one observation, which is deleted, restored, moved between brands and sent stale changes.
    latest_changes = [
        ("U", 5, 2),
        ("D", 6, 2),
        ("U", 4, 1),
        ("U", 8, 1),
        ("U", 9, 2),
        ("U", 7, 1),
    ]
    for batch_id, (op, day, upc_id) in enumerate(latest_changes):
        rows = [
            make_change_event(
                1000 * batch_id + i, 1, "U", 4, rng.random(), rng.choice((1, 2))
            )
            for i in range(300)
        ]
        rows += [
            make_change_event(1000 * batch_id + 999, 1, op, day, float(day), upc_id),
            make_change_event(-1, 2, "U", 4, 1.0),
        ]
        spark.createDataFrame(rows, runner.FEED_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/in")
        if batch_id == 0:
            start_query().awaitTermination()
    stop_after_first_write(start_query)
    start_query().awaitTermination()

    table = runner.output(spark, output_dir, "brand_totals")
    history = (
        table.read(batch_id).select("brand_id", "window_dollars").collect()
        for batch_id in range(table.last() + 1)
    )
    assert [totals for totals, _ in groupby(map(dict, history))] == [
        {1: 1, 2: 5},
        {1: 1},
        {1: 9},
        {1: 1, 2: 9},
    ]

    with session_option(spark, *next(iter(runner.STATE_STORE_OPTIONS.items()))):
        state_rows = (
            spark.read.format("statestore").load(f"{output_dir}/progress").collect()
        )
    change_ids_by_obs = {
        row.key.obs_id: [version.change_id for version in row.value]
        for row in state_rows
    }
    assert change_ids_by_obs == {1: [4999, 4999], 2: [-1, -1]}


def test_product_state_scales_with_runs_not_periods(spark, tmp_path):
    def ingest_periods(periods):
        batch_df = make_observations(spark, [{"upc_id": 1, "t": t} for t in periods])
        batch_df.write.mode("append").parquet(f"{tmp_path}/in")
        observations = runner.read_file_stream(
            spark, f"{tmp_path}/in", runner.OBSERVATION_SCHEMA
        )
        sales.track_longest_runs(observations, f"{tmp_path}/out", 13).awaitTermination()
        runner.compact_outputs(spark, f"{tmp_path}/out")
        (row,) = (
            runner.output(spark, f"{tmp_path}/out", "longest_runs").read().collect()
        )
        return row.first_t, row.last_t, row.n_runs, len(row.steps)

    assert ingest_periods(t for t in range(5000) if t != 1000) == (1001, 4999, 2, 4)
    assert ingest_periods([1000]) == (0, 4999, 1, 2)
    assert ingest_periods([3000] * 500) == (0, 3000, 501, 4)


def test_complete_attempts_are_emitted_once(spark, odd_dir, stream):
    read_output = stream("chain_runs", sampling.track_attempts)
    expected = get_attempt_status(read_table(spark, odd_dir, "chain_runs"))
    assert_same_rows(read_output("attempts").collect(), expected.collect())
    assert_same_rows(
        read_output("ready").collect(),
        expected.where("status = 'complete'").select(*ATTEMPT_KEYS).collect(),
    )


def test_chain_progress_handles_draws_arriving_before_header(
    spark, odd_dir, stream, tmp_path
):
    stream("chain_lines", sampling.track_chain_progress)
    progress = sampling.read_chain_progress(spark, f"{tmp_path}/output").where(
        "n_values > 0"
    )
    grouped_draws = (
        read_chain_draws(read_archived_chains(spark, odd_dir), is_brand_name)
        .dropna()
        .groupBy("group_name", "chain", "name")
    )
    expected = grouped_draws.agg(
        *[agg_func("value") for agg_func in (F.count, F.avg, F.min, F.max)]
    )
    assert_same_rows(progress.drop("closed").collect(), expected.collect())

"""Check that splitting skewed groups preserves results and distributes their rows across partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelfit.operators import skew
from panelfit.operators.quantiles import exact_quantiles
from panelfit.operators.skew import broadcast_if_small, lookup_join, running_totals
from panelfit.queries import preparation, results
from panelfit.session import session_option
from tests.compare import assert_same_rows

QUANTILES = {"least": 0.0, "low": 0.1, "median": 0.5, "most": 1.0}


@pytest.fixture(params=[100, 1], ids=["keys listed", "keys in a table"])
def rows(request, spark, small_limits, monkeypatch):
    """Return a DataFrame with skewed groups (tied, constant and all-null values), small groups and a null key."""
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", request.param)
    rng = np.random.default_rng(3)
    groups = {
        "ties": [*rng.integers(40, size=300) / 4, None],
        "flat": [2.5] * 50,
        "void": [None] * 20,
    }
    groups.update({"few": [1, 2, 3, 4], "one": [7], None: [5, 6]})
    values = [
        (key, None if value is None else float(value))
        for key, group in groups.items()
        for value in group
    ]
    ids = rng.permutation(len(values)).tolist()
    return spark.createDataFrame(
        [(*row, i) for row, i in zip(values, ids)], "key string, value double, id int"
    )


def get_query_plan(df, capsys):
    with session_option(df.sparkSession, "spark.sql.maxPlanStringLength", str(1 << 30)):
        df.explain("formatted")
    return capsys.readouterr().out


def test_quantiles_are_exact(rows):
    expected = []
    for key, group in rows.toPandas().groupby("key", dropna=False):
        values = group.value.dropna()
        quantiles = (
            np.quantile(values, list(QUANTILES.values())).tolist()
            if len(values)
            else [None] * len(QUANTILES)
        )
        expected.append((None if pd.isna(key) else key, len(values), *quantiles))
    assert_same_rows(
        exact_quantiles(rows, ["key"], "value", QUANTILES).collect(), expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_pandas_cumsum(rows, keys):
    actual = (
        running_totals(rows, keys, ["id"], {"total": F.col("id") - 100})
        .toPandas()
        .sort_values("id")
    )
    group_keys = actual.key.fillna("") if keys else np.zeros(len(actual))
    assert len(actual) == rows.count()
    assert list(actual.total) == list((actual.id - 100).groupby(group_keys).cumsum())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_skewed_key(spark, rows, how):
    lookup = spark.createDataFrame(
        [("ties", 1), ("few", 2), ("unused" * 200, 3)], "key string, extra int"
    )
    with session_option(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        joined = lookup_join(rows, lookup, ["key"], ["id"], how)
        assert_same_rows(joined.collect(), rows.join(lookup, "key", how).collect())
        partition_ids = (
            joined.withColumn("task", F.spark_partition_id())
            .toPandas()
            .query("key == 'ties'")
            .task
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.6


def test_broadcasts_only_when_measured_size_is_under_threshold(
    spark, small_limits, capsys
):
    left_df, small_df, large_df = (
        spark.createDataFrame([(1, "x" * size)], "id int, text string")
        for size in (1, 100, 1000)
    )
    assert "Broadcast" in get_query_plan(
        left_df.join(broadcast_if_small(small_df), "id"), capsys
    )
    assert "Broadcast" not in get_query_plan(
        left_df.join(broadcast_if_small(large_df), "id"), capsys
    )


def test_upc_checks_plan_has_one_shuffle_pruned_columns_and_no_python_udfs(
    spark, data_dir, capsys
):
    plan = get_query_plan(preparation.upc_checks(spark, data_dir), capsys)
    assert plan.count(") Exchange") == 1
    assert "GreaterThan(dollars,0.0)" in plan
    assert not any(token in plan for token in ("avgunitprice", "Python", "Arrow"))


def test_ranking_applies_partial_limit_before_shuffle(spark, data_dir, capsys):
    assert "row_number(), 5, Partial" in get_query_plan(
        results.top_growing_brands(spark, data_dir), capsys
    )

"""Tests that Bloom filters and bucketing reduce the shuffling of observations without changing results."""

import re

import pytest
from pyspark.sql import functions as F
from panelfit.operators.bloom import bloom_semi_join, bloom_anti_join
from panelfit.session import BROADCAST_BYTES, session_option


@pytest.fixture
def steps_above_buckets(capsys):
    """Return a function that finds a physical plan's bucketed scans and the operators downstream of them."""

    def find_operators(df):
        with session_option(
            df.sparkSession, "spark.sql.maxPlanStringLength", str(1 << 30)
        ):
            df.explain()
        path, operators = [], set()
        for indent, name, details in re.findall(
            r"(?m)^([ :+-]*)(\w+)(.*)", capsys.readouterr().out
        ):
            path = [
                *(node for node in path if node[0] < len(indent)),
                (len(indent), name),
            ]
            if "Bucketed: true" in details:
                operators.update(name for _, name in path)
        return operators

    return find_operators


@pytest.mark.parametrize(
    ("n_keys", "leaked"), [(1000, 0), (10_000, 0.004), (50_000, 0.3)]
)
def test_bloom_semi_join_keeps_matches_and_bounds_false_positives_within_broadcast_limit(
    spark, n_keys, leaked
):
    df = spark.range(200_000).select(F.col("id").cast("int"))
    keys = spark.range(0, 3 * n_keys, 3)
    with session_option(spark, BROADCAST_BYTES.option, "32000"):
        filtered_df = bloom_semi_join(df.withColumn("extra", F.lit(1)), keys)
    actual_ids = set(filtered_df.toArrow()["id"].to_pylist())
    assert filtered_df.columns == ["id", "extra"] and actual_ids >= set(
        range(0, 3 * n_keys, 3)
    )
    assert len(actual_ids) - n_keys <= leaked * (200_000 - n_keys)


def test_bloom_anti_join_is_exact_and_shuffles_only_candidate_matches(spark):
    df = spark.range(200_000).select(
        F.col("id").alias("number"), F.nullifzero(F.col("id") % 100_000).alias("id")
    )
    keys = spark.range(0, 30_000, 3).select(F.nullifzero("id").alias("id"))
    with (
        session_option(spark, BROADCAST_BYTES.option, "32000"),
        session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_option(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        actual = (unmatched_df := bloom_anti_join(df, keys)).toArrow()
    assert actual.column_names == df.columns
    assert sorted(actual["number"].to_pylist()) == [
        n for n in range(200_000) if n % 100_000 not in range(3, 30_000, 3)
    ]
    # Expect the keys, two matching rows per key, and a small overhead for the Bloom filter and its false positives.
    assert (
        30_000
        < count_shuffled_rows(unmatched_df._jdf.queryExecution().executedPlan())
        < 34_000
    )


def count_shuffled_rows(plan):
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )

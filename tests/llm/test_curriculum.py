"""Tests for curriculum planning: per-source targets, sampled sizes and training positions."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelfit.llm.curriculum import (
    assign_schedules,
    plan_curriculum,
    build_training_order,
)
from panelfit.session import session_option
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def make_sized_docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def make_schedules(spark, schedules):
    rows = [
        (source, list(map(float, weights))) for source, weights in schedules.items()
    ]
    return spark.createDataFrame(rows, "source string, schedule array<double>")


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, either_limits
):
    counts = {"B": 10, "a": 60, "é": 100, None: 230}
    docs = make_sized_docs(
        spark,
        [(i, source, 10) for source, count in counts.items() for i in range(count)],
    )
    plan = plan_curriculum(
        docs, assign_schedules(docs, [[5], [2], [1]]), budget_share=1.5, max_epochs=2
    ).collect()
    # With a budget of 6000, B is capped first. Source a's share of the remainder (1450) also exceeds its cap,
    # which leaves 4600 to split 1:5 between the other two sources.
    targets = {"B": 200, "a": 1200, "é": 4600 / 6, None: 4600 * 5 / 6}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        sampled = [row.taken for row in plan if row.source == source]
        assert (
            abs(sum(sampled) - target) <= 5
            and max(sampled) <= 20
            and max(sampled) - min(sampled) <= 10
        )


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    schedules = {"flat": [1, 1], "rising": [0, 2], "late": [0, 0, 4], "falling": [2, 0]}
    inverse_cdfs = {
        "flat": lambda quantile: quantile,
        "rising": math.sqrt,
        "late": lambda quantile: (1 + math.sqrt(quantile)) / 2,
        "falling": lambda quantile: 1 - math.sqrt(1 - quantile),
    }
    docs = make_sized_docs(
        spark, [(i, source, 7) for source in schedules for i in range(200)]
    )
    order = build_training_order(
        plan_curriculum(docs, make_schedules(spark, schedules))
    ).collect()
    for source, inverse_cdf in inverse_cdfs.items():
        positions = [row.position for row in order if row.source == source]
        assert positions == pytest.approx(
            [inverse_cdf((i + 0.5) / 200) for i in range(200)]
        )
    assert [row.position for row in order] == sorted(row.position for row in order)
    assert Counter(row.source for row in order[:300]) == {
        "flat": 100,
        "rising": 50,
        "falling": 150,
    }


def test_plan_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rows = (
        [(i, "a", i % 7) for i in range(90)]
        + [(1, "a", 1)] * 3
        + [(None, "a", 4), (91, "a", None), (92, "a", -3)]
    )
    rows += [
        (93, "unscheduled", 50),
        (94, "empty", 0),
        (95, "huge", 10**12),
        (96, "off", 5),
    ]
    docs = with_conflicting_columns(
        make_sized_docs(spark, rows), "target", "range", "schedule", "ticket"
    )
    schedules = make_schedules(
        spark, {"a": [1e-9], "empty": [1], "huge": [1], "off": [-1, 0], "absent": [9]}
    )

    def collect_plan(df):
        return (
            plan_curriculum(df, schedules, 0.4, 2)
            .select("doc_id", "source", "range", "taken", "target")
            .collect()
        )

    baseline = collect_plan(docs)
    with session_option(spark, "spark.sql.shuffle.partitions", "9"):
        assert_same_rows(collect_plan(docs.repartition(5)), baseline)
    assert len(baseline) == len(rows) and {row.range for row in baseline} == {"carried"}
    assert sum(row.taken for row in baseline if row.source == "a") == pytest.approx(
        400, abs=3
    )
    assert {row.taken for row in baseline if row.source != "a"} == {0}


def test_positions_match_sequential_reference(spark):
    docs = make_sized_docs(
        spark, [(i, "ab"[i % 4 == 0], 1 + i * i % 97) for i in range(400)]
    )
    # Source a's weight grows linearly from 0, so it has consumed m**2 of its target by position m.
    # Source b's weight is constant.
    inverse_cdfs = {"a": math.sqrt, "b": float}
    plan = plan_curriculum(
        docs,
        make_schedules(spark, {"a": [0, 2], "b": [1]}),
        budget_share=1,
        max_epochs=3,
        seed=5,
    )
    ordered_rows = plan.orderBy(F.xxhash64(F.lit(5), "doc_id", "size")).collect()
    target = sum(row.size for row in ordered_rows) / 2
    for source in "ab":
        source_rows, consumed = [row for row in ordered_rows if row.source == source], 0
        expected = {row.doc_id: [] for row in source_rows}
        for row in 3 * source_rows:
            if consumed + row.size / 2 <= target:
                expected[row.doc_id].append(
                    inverse_cdfs[source]((consumed + row.size / 2) / target)
                )
            consumed += row.size
        assert {
            row.doc_id: pytest.approx(row.positions) for row in source_rows
        } == expected

"""Tests for screening and preparation on a panel small enough to verify by hand."""

import csv
import math
from dataclasses import replace

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from panelfit.operators.categories import apply_category_renames
from panelfit.settings import ScreeningConfig
from tests.builders import make_sales

SCREENING = ScreeningConfig(
    categories=["A", "B"],
    min_upc_dollars=15,
    min_upc_units=1,
    min_periods=2,
    eval_period_start=2,
    eval_period_end=4,
    min_brand_dollars_in_period=20,
    excluded_brands=["Banned"],
)
BRANDS = [(1, "Green Farm"), (2, "Late"), (3, "Banned"), (4, "Edge")]
# Maps upc_id to (brand_id, category, periods).
PRODUCTS = {
    1: (1, "A", [1, 2, 3, 5, 6]),
    2: (1, "A", [1, 2, 4, 5]),
    3: (1, "A", [1, 2, 3, 4, 5, 6]),
    4: (1, "B", [1, 2, 2, 4]),
    5: (1, "A", [3]),
    6: (1, "A", [1, 2]),
    7: (2, "A", [7, 8, 9]),
    8: (3, "A", [2, 3, 4]),
    9: (4, "A", [3, 4, 5]),
    10: (1, "C", [1, 2, 3]),
    11: (99, "A", [1, 2, 3]),
    12: (1, "A", [1, 2]),
}
OBSERVATION_OVERRIDES = {
    (3, 3): {"acv": 0.0},
    (4, 1): {"avgunitprice": None},
    (5, 3): {"dollars": 100.0, "units": 5.0},
    (6, 1): {"dollars": 7.5},
    (6, 2): {"dollars": 7.5},
    (12, 1): {"dollars": math.nan},
    (12, 2): {"dollars": None},
}


def build_sales(spark, extra_overrides=None):
    overrides = {**OBSERVATION_OVERRIDES, **(extra_overrides or {})}
    rows = [
        {"upc_id": upc, "t": t, **overrides.get((upc, t), {})}
        for upc, (*_, periods) in PRODUCTS.items()
        for t in periods
    ]
    return make_sales(
        spark, rows, [(upc, *group) for upc, (*group, _) in PRODUCTS.items()], BRANDS
    )


def collect_periods_by_product(panel):
    return dict(
        panel.groupBy("upc_id").agg(F.sort_array(F.collect_list("t"))).collect()
    )


@pytest.mark.parametrize(
    ("renames", "expected"),
    [
        ([], "AB"),
        ([("A", "B"), ("B", "C")], "CC"),
        ([("B", "C"), ("A", "B")], "BC"),
        ([("A", "B"), ("B", "A")], "AA"),
    ],
)
def test_category_renames_cascade_in_order(spark, renames, expected):
    panel = spark.createDataFrame([("A",), ("B",), (None,)], "thg_category string")
    assert [
        row.thg_category for row in apply_category_renames(panel, renames).collect()
    ] == [*expected, None]


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark):
    sales = build_sales(spark)
    with pytest.raises(
        ValueError,
        match="obs_table: column t must be a whole number.*required column acv is absent",
    ):
        replace(
            sales,
            observations=sales.observations.drop("acv").withColumn("t", F.lit("1")),
        )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"categories": []}, "categories is empty"),
        ({"categories": "YOGURT"}, "list of names"),
        ({"min_acv": math.nan}, "finite"),
        ({"eval_period_start": 9}, "window"),
    ],
)
def test_rejects_invalid_screening_config(change, message):
    with pytest.raises(ValueError, match=message):
        replace(SCREENING, **change)

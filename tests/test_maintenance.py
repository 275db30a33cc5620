"""Tests that incremental screening matches a full recomputation."""

import math
from dataclasses import replace
from datetime import date

import pytest
from panelfit.operators.categories import apply_category_renames
from panelfit.queries import preparation, preparation_sql
from panelfit.session import checkpoint
from panelfit.settings import ScreeningConfig
from panelfit.streaming.runner import FEED_SCHEMA
from tests.compare import assert_same_rows, run_sql

SCREENING = ScreeningConfig(["A", "B"], min_periods=2, min_brand_dollars_in_period=45)


def history(screening_state):
    return sorted(
        (row.delivery.day, row.upc_id, row.status, row.dollars)
        for row in screening_state.history.read().collect()
    )


def test_weekly_history_matches_diff_of_full_screenings(spark, data_dir):
    def get_products_before(day):
        rows_by_product = {}
        for row in run_sql(
            preparation_sql.PANEL_BEFORE_DAY.replace("$day", f"'{day}'"), data_dir
        ).to_pylist():
            rows_by_product.setdefault(
                (row["upc_id"], row["brand_id"], row["thg_category"]), []
            ).append(row)
        return rows_by_product

    weeks = run_sql(
        "SELECT DISTINCT date_trunc('week', received_at)::DATE AS day FROM obs_feed ORDER BY 1",
        data_dir,
    )
    week_starts = weeks["day"].to_pylist()
    expected = []
    snapshots = list(map(get_products_before, [*week_starts, date.max]))
    for week_start, before, after in zip(week_starts, snapshots, snapshots[1:]):
        for product in before.keys() | after.keys():
            if (rows := after.get(product)) != before.get(product):
                summary = (
                    (rows[0]["t"], rows[-1]["t"], sum(row["dollars"] for row in rows))
                    if rows
                    else [None] * 3
                )
                status = (
                    "entered"
                    if product not in before
                    else "changed" if rows else "left"
                )
                expected.append((week_start, *product, status, *summary))
    assert len({row[4] for row in expected}) > 1
    assert_same_rows(
        preparation.maintain_screened_panel(spark, data_dir).collect(), expected
    )

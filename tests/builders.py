"""Test data builders and exact reference results for validating samplers."""

from __future__ import annotations

import math
import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.operators.panel import SalesTables
from panelfit.queries.files_sql import INPUTS
from panelfit.queries.preparation_sql import IS_VALID
from panelfit.sources.study_files import InputFiles
from tests.compare import run_sql

OBSERVATION_SCHEMA = "obs_id bigint, upc_id bigint, t int, dollars double, units double, acv double, avgunitprice double"
# Maps upc_id to (brand_id, category).
LEVEL_PRODUCTS = {
    1: (1, "A"),
    5: (1, "A"),
    9: (1, "A"),
    2: (2, "B"),
    3: (3, "A"),
    4: (4, "A"),
}


def make_observations(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build observations from rows with ``upc_id`` and ``t``. IDs start at 1 and measures have default values."""
    defaults = {"dollars": 10.0, "units": 1.0, "acv": 1.0, "avgunitprice": 10.0}
    return spark.createDataFrame(
        [{"obs_id": i + 1, **defaults, **row} for i, row in enumerate(rows)],
        OBSERVATION_SCHEMA,
    )


def make_products(spark: SparkSession, products: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        products, "upc_id bigint, brand_id bigint, thg_category string"
    )


def make_sales(
    spark: SparkSession, rows: list[dict], products: list[tuple], brands: list[tuple]
) -> SalesTables:
    brand_table = spark.createDataFrame(brands, "brand_id bigint, brandhigh string")
    return SalesTables(
        make_observations(spark, rows), make_products(spark, products), brand_table
    )


def with_updated_at(
    sales: SalesTables, updated_at: datetime = datetime(2022, 1, 1)
) -> SalesTables:
    return replace(
        sales,
        observations=sales.observations.withColumn("updated_at", F.lit(updated_at)),
    )


def make_level_sales(
    spark: SparkSession, upc_ids: list[int], weeks: int = 30
) -> SalesTables:
    """Build sales for the given ``LEVEL_PRODUCTS``, with each product's log dollars equal to its ID."""
    rows = [
        {"obs_id": 100 * u + t, "upc_id": u, "t": t, "dollars": math.exp(u)}
        for u in upc_ids
        for t in range(weeks)
    ]
    products = [(upc, *group) for upc, group in LEVEL_PRODUCTS.items()]
    return with_updated_at(
        make_sales(spark, rows, products, [(brand, "x") for brand in (1, 2, 3, 4)])
    )


def read_valid_observations(data_dir: str) -> pd.DataFrame:
    """Read the valid observations in ``data_dir``, left-joined to their product's brand and category."""
    from_clause = f"obs_table LEFT JOIN upc_table USING (upc_id) WHERE {IS_VALID}"
    return run_sql(
        f"SELECT upc_id, t, dollars, acv, brand_id, thg_category FROM {from_clause}",
        data_dir,
    ).to_pandas()


def read_fittable_inputs(data_dir: str) -> dict[str, pd.DataFrame]:
    """Read the observations of each fittable input in ``data_dir``, in file order."""
    table = run_sql(
        f"WITH {INPUTS} FROM observed SEMI JOIN fittable USING (path) ORDER BY pos",
        data_dir,
    )
    return dict(list(table.to_pandas().groupby("path")))


def write_tree(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def read_tree(root: Path, pattern: str = "*") -> dict[str, str]:
    """Read the text files under ``root``, excluding stored tables."""
    files = [
        path
        for path in root.rglob(pattern)
        if path.is_file() and path.name != "_current.json"
    ]
    text_files = [
        path for path in files if not re.search("/write=[0-9a-f]{32}", str(path))
    ]
    return {
        str(path.relative_to(root)): path.read_bytes().decode() for path in text_files
    }


def make_growth_input(
    lengths: list[int], growth: float = 0.02, seed: int = 1
) -> dict[str, list]:
    """Generate model input fields. ``lengths`` gives the number of weeks per product, in descending ID order."""
    rng = np.random.default_rng(seed)
    product = np.repeat(np.arange(len(lengths)), lengths)
    age = np.concatenate([np.arange(n) for n in lengths])
    levels = rng.normal(5, 1, len(lengths))
    trends = rng.normal(growth, 0.01, len(lengths))
    dollars = np.exp(
        levels[product] + trends[product] * age + rng.normal(0, 0.2, len(age))
    ).round(2)
    fields = {
        "upc_id": 9000 - product,
        "brand_id": np.full(len(age), 7),
        "time_since_start": age,
        "dollars": dollars,
    }
    return {name: values.tolist() for name, values in fields.items()}


def to_rdump(fields: dict[str, list]) -> str:
    return "".join(
        f"{name} <- c({', '.join(map(str, values))})\n"
        for name, values in fields.items()
    )


def make_input_files(spark: SparkSession, inputs: dict[str, dict]) -> InputFiles:
    rows = [(path, to_rdump(fields)) for path, fields in inputs.items()]
    return InputFiles(spark.createDataFrame(rows, "path string, content string"))


def make_lines(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    rows = [
        (path, i + 1, line)
        for path, text in files.items()
        for i, line in enumerate(text.splitlines())
    ]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def compute_linear_posterior(fields: dict) -> dict[str, tuple[float, float]]:
    """Compute each linear model parameter's exact posterior mean and standard deviation from the dense design matrix."""
    product, ids = pd.factorize(np.asarray(fields["upc_id"]))
    design = np.column_stack([fields["time_since_start"], np.eye(len(ids))[product]])
    covariance = np.linalg.inv(design.T @ design + np.eye(len(ids) + 1) / 100)
    means = covariance @ design.T @ np.log(fields["dollars"])
    names = ["brand_growth", *(f"upc_level.{i + 1}" for i in range(len(ids)))]
    return dict(zip(names, zip(means, np.sqrt(np.diag(covariance)))))

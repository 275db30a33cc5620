"""A bucketed copy of the sales tables, optimized for repeated screening.

Observations are bucketed by product and sorted by product and period, so Spark can count them, find their runs and join
them to products without a shuffle. Rows of skewed products would overload a single bucket, so they are stored in
unbucketed files, along with rows that have a null product key, and are partitioned as usual.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.functions.columns import named
from panelfit.operators.categories import Renames
from panelfit.operators.panel import SalesTables, count_rows_per_product
from panelfit.operators.skew import HeavyGroups
from panelfit.session import checkpoint, run_concurrently, get_task_count
from panelfit.sources.folders import Folder, new_data_folder

LAYOUT_FILE = "bucketed_sales.json"

_SORT_COLUMNS = ("upc_id", "t", "obs_id")
_BUCKET_ROWS = 10_000_000


@dataclass(frozen=True)
class BucketedSales(SalesTables):
    """Sales tables whose ``observations`` are the union of the ``bucketed`` and unbucketed (``apart``) rows."""

    observations: DataFrame = field(init=False)
    bucketed: DataFrame
    apart: DataFrame

    def __post_init__(self) -> None:
        object.__setattr__(self, "observations", self.bucketed.unionByName(self.apart))
        super().__post_init__()

    def parts(self) -> list[SalesTables]:
        return [self.with_observations(df) for df in (self.bucketed, self.apart)]

    def where(self, condition: Column) -> SalesTables:
        return BucketedSales(
            self.products,
            self.brands,
            self.bucketed.where(condition),
            self.apart.where(condition),
        )


def write_bucketed_sales(
    sales: SalesTables, location: str, renames: Renames = ()
) -> BucketedSales:
    """Write the three sales tables and their category renames to a directory that any job can use as its source.

    The new copy atomically replaces any previous one.
    """
    spark = sales.observations.sparkSession
    folder = Folder(location)
    data_folder_name = new_data_folder()
    counts_df = checkpoint(count_rows_per_product(sales.observations))
    target_buckets = max(
        get_task_count(spark),
        math.ceil((counts_df.agg(F.sum("n_obs")).first()[0] or 0) / _BUCKET_ROWS),
    )
    n_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    flagged_df = HeavyGroups.find(counts_df, "upc_id", F.col("n_obs")).mark(
        sales.observations, "_heavy"
    )
    is_unbucketed = F.col("_heavy") | F.isnull("upc_id")
    columns = list(map(named, sales.observations.columns))

    # Repartitioning uses the same hash as bucketing, so each bucket is written as a single file.
    writer = (
        flagged_df.where(~is_unbucketed)
        .select(*columns)
        .repartition(n_buckets, "upc_id")
        .write.format("parquet")
    )
    writer = writer.bucketBy(n_buckets, "upc_id").sortBy(*_SORT_COLUMNS)
    data_path = f"{folder.uri}/{data_folder_name}"
    unbucketed_dfs = {
        "apart": flagged_df.where(is_unbucketed).select(*columns),
        "products": sales.products,
        "brands": sales.brands,
    }
    with _temp_catalog_table(spark) as table:
        unbucketed_writes = (
            partial(df.write.parquet, f"{data_path}/{part}")
            for part, df in unbucketed_dfs.items()
        )
        run_concurrently(
            spark,
            partial(writer.saveAsTable, table, path=f"{data_path}/bucketed"),
            *unbucketed_writes,
        )
    schemas = {part: df.schema.toDDL() for part, df in unbucketed_dfs.items()}
    layout = {
        "folder": data_folder_name,
        "buckets": n_buckets,
        "renames": list(renames),
        "schemas": schemas,
    }
    folder.write_text(LAYOUT_FILE, json.dumps(layout, indent=1))
    return read_bucketed_sales(spark, location)


def is_bucketed(location: str) -> bool:
    return Folder(location).exists(LAYOUT_FILE)


def read_bucketed_sales(spark: SparkSession, location: str) -> BucketedSales:
    layout = _read_layout(location)
    data_path = f"{Folder(location).uri}/{layout['folder']}"
    schemas = layout["schemas"]
    unbucketed_df, products_df, brands_df = (
        spark.read.schema(ddl).parquet(f"{data_path}/{part}")
        for part, ddl in schemas.items()
    )
    bucket_spec = f"CLUSTERED BY (upc_id) SORTED BY ({', '.join(_SORT_COLUMNS)}) INTO {layout['buckets']} BUCKETS"
    escaped_path = f"{data_path}/bucketed".replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({unbucketed_df.schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
        )
        return BucketedSales(products_df, brands_df, spark.table(table), unbucketed_df)


def read_bucketed_renames(location: str) -> Renames:
    return list(map(tuple, _read_layout(location)["renames"]))


def _read_layout(location: str) -> dict:
    return json.loads(Folder(location).read_text(LAYOUT_FILE))


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark stores bucketing metadata only in its catalog. The table is external, so dropping it keeps the data files.
    """
    name = f"panelfit_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

"""Configuration for the standard study: fresh chilled foods over three years of weekly periods."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from panelfit.models import Model
from panelfit.operators.categories import Renames
from panelfit.settings import SamplingConfig, ScreeningConfig
from panelfit.sources.tables import read_renames

CATEGORIES = ("YOGURT", "KEFIR", "JUICE", "SALSA", "HUMMUS", "DIPS")

BASE_YEAR = (53, 104)
CURRENT_YEAR = (105, 156)
# The current year, shifted forward by the four weeks that the change feed adds.
FEED_YEAR = (109, 160)
# The last training period before the holdout quarter.
HOLDOUT_CUTOFF = 143

SCREENING = ScreeningConfig(
    categories=CATEGORIES,
    min_upc_dollars=2000,
    min_upc_units=500,
    min_periods=13,
    eval_period_start=CURRENT_YEAR[0],
    eval_period_end=CURRENT_YEAR[1],
    min_brand_dollars_in_period=20000,
    excluded_brands=("ALL OTHER", "UNBRANDED"),
)

SAMPLING = SamplingConfig()


@dataclass(frozen=True)
class ReportSettings:
    """Study settings used by reports.

    If ``model`` is unset, each report uses its own default. If ``renames`` is unset, they are read from the dataset.
    """

    screening: ScreeningConfig = SCREENING
    sampling: SamplingConfig = SAMPLING
    model: Model | None = None
    renames: Renames | None = None

    def renames_for(self, spark: SparkSession, data_dir: str) -> Renames:
        return read_renames(spark, data_dir) if self.renames is None else self.renames


DEFAULT_SETTINGS = ReportSettings()

"""Next-quarter sales forecasts and delisting risk per product, trained on the panel's history.

Features are built at ``cutoff`` and at every earlier quarterly origin. The earlier snapshots have known labels
and form the training set. Observations after the cutoff are held out and used only for evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import union_all
from panelfit.operators.panel import GROUP_KEYS, aggregate_weekly_sales
from panelfit.operators.sales_history import QUARTER, YEAR
from panelfit.operators.skew import lookup_join, running_totals
from panelfit.session import checkpoint

# Pseudo-count that shrinks category and brand means toward zero; a mean over this many products is halved.
_PEER_SMOOTHING = 20
_RECENT_WEEKS = 8
_LAST_WEEKS = 4


@dataclass(frozen=True)
class TrainingResult:
    """Predictions, the fitted model (``None`` without usable training data) and one row of evaluation metrics."""

    predictions: DataFrame
    model: Model | None
    quality: DataFrame


def forecast_dollars(
    observations: DataFrame, products: DataFrame, cutoff: int
) -> TrainingResult:
    """Predict next quarter's weekly dollars for products selling at ``cutoff``, as ``forecast`` next to ``actual``.

    A ridge regression adjusts the product's recent median using its sales, distribution and price momentum,
    and its category's seasonal effect from the same weeks of the previous year.
    """
    category = F.coalesce("thg_category", F.lit("")).alias("category")
    examples = (
        _build_feature_snapshots(observations, cutoff)
        .join(products.select("upc_id", "thg_category"), "upc_id", "left")
        .select("*", category, F.posexplode("future").alias("ahead", "outcome"))
        # Clip labels so that promotions and data entry errors influence the fit no more than a normal strong week.
        .withColumn(
            "label",
            F.when(
                F.isnotnull("outcome"), _clip(F.col("outcome") - F.col("level"), 0.75)
            ),
        )
    )
    seasonality = examples.groupBy(
        "category", (F.col("origin") + YEAR).alias("origin"), "ahead"
    ).agg((F.sum("label") / (F.count("label") + _PEER_SMOOTHING)).alias("season"))
    horizon = (F.col("ahead") + 1) / QUARTER
    signals = [F.col("signals")[name] for name in examples.select("signals.*").columns]
    features = F.array(
        *signals,
        *[signal * horizon for signal in signals],
        horizon,
        F.coalesce("season", F.lit(0)),
    )
    examples = examples.join(
        seasonality, ["category", "origin", "ahead"], "left"
    ).withColumn("features", features)

    vector_cols = {"features": array_to_vector(F.col("features"))}
    training = checkpoint(examples.select("features", "label").dropna()).withColumns(
        vector_cols
    )
    model = (
        None
        if training.isEmpty()
        else LinearRegression(solver="normal", regParam=0.002).fit(training)
    )
    current = examples.where(F.col("origin") == cutoff).withColumns(vector_cols)
    current = (
        model.transform(current)
        if model
        else current.withColumn("prediction", F.lit(0.0))
    )
    actual = _holdout_sales(observations, cutoff).select(
        "upc_id", "t", F.col("dollars").alias("actual")
    )
    scored = checkpoint(
        current.withColumn("t", cutoff + 1 + F.col("ahead"))
        .select(
            "upc_id",
            "t",
            F.exp(F.col("level") + _clip(F.col("prediction"), 3)).alias("forecast"),
            "last",
        )
        .join(actual, ["upc_id", "t"], "left")
    )
    metrics = scored.agg(
        F.count("actual").alias("n_scored"),
        F.avg(F.abs(F.log("forecast") - F.log("actual"))).alias("log_error"),
        F.avg(F.abs(F.col("last") - F.log("actual"))).alias("last_value_log_error"),
    )
    return TrainingResult(scored.drop("last"), model, metrics)


def predict_delisting_risk(
    observations: DataFrame, products: DataFrame, cutoff: int
) -> TrainingResult:
    """Predict the ``risk`` that a product selling at ``cutoff`` has no sales in the next quarter's last four weeks.

    ``delisted`` is the observed outcome. The logistic regression uses the sales forecast's momentum signals
    plus brand- and category-level features.
    """
    is_delisted = F.forall(F.slice("future", -_LAST_WEEKS, _LAST_WEEKS), F.isnull)
    examples = _build_feature_snapshots(observations, cutoff).join(
        products.select("upc_id", *GROUP_KEYS), "upc_id", "left"
    )
    examples = checkpoint(
        examples.select(
            "upc_id",
            "origin",
            *GROUP_KEYS,
            "signals",
            is_delisted.cast("double").alias("label"),
        )
    )
    for key, peer_features in [
        (key, _build_peer_features(examples, key)) for key in GROUP_KEYS
    ]:
        examples = lookup_join(
            examples, peer_features, [key, "origin"], ["upc_id"], "left"
        )
    peer_cols = [
        F.coalesce(f"{key}_{name}", F.lit(0.0))
        for key in GROUP_KEYS
        for name in ("reach", "delistings")
    ]
    examples = examples.withColumn(
        "features",
        array_to_vector(F.concat(F.expr("array(signals.*)"), F.array(*peer_cols))),
    )
    training = examples.where(F.col("origin") < cutoff)
    current = examples.where(F.col("origin") == cutoff)
    base_rate = training.agg(F.avg("label")).first()[0] or 0.0
    if 0 < base_rate < 1:
        model = LogisticRegression(regParam=0.01, tol=1e-9).fit(training)
        risks = model.transform(current).select(
            "upc_id", vector_to_array(F.col("probability"))[1].alias("risk")
        )
    else:
        model = None
        risks = current.select("upc_id", F.lit(base_rate).alias("risk"))
    quarter_end_sales = _holdout_sales(observations, cutoff).where(
        F.col("t") > cutoff + QUARTER - _LAST_WEEKS
    )
    active_products = quarter_end_sales.groupBy("upc_id").agg(
        F.lit(False).alias("delisted")
    )
    scored = checkpoint(
        risks.join(active_products, "upc_id", "left").fillna({"delisted": True})
    )
    return TrainingResult(scored, model, compute_auc(scored))


def compute_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC ``auc``: the probability that a delisted product outranks an active one in risk. Ties count half."""
    counts_by_risk = scored.groupBy("risk").agg(
        F.count_if("delisted").alias("gone"),
        F.count_if(~F.col("delisted")).alias("other"),
    )
    ranked = running_totals(counts_by_risk, [], ["risk"], {"below": F.col("other")})
    u_statistic = F.sum(F.col("gone") * (F.col("below") - F.col("other") / 2))
    auc = F.try_divide(F.try_divide(u_statistic, F.sum("gone")), F.sum("other"))
    return ranked.agg(
        F.sum("gone").alias("n_delisted"),
        F.sum("other").alias("n_other"),
        auc.alias("auc"),
    )


def _build_peer_features(examples: DataFrame, key: str) -> DataFrame:
    """Compute the mean distribution gain and the previous quarter's delisting rate per brand or category and origin.

    Both are known at the origin, so no labels leak, and both are shrunk toward zero for groups with few products.
    """
    current = examples.select(
        key, "origin", F.col("signals")[f"reach_{QUARTER}"].alias("reach")
    )
    lagged = examples.select(
        key,
        (F.col("origin") + QUARTER).alias("origin"),
        F.col("label").alias("delistings"),
    )
    means = [
        (F.sum(name) / (F.count(name) + _PEER_SMOOTHING)).alias(f"{key}_{name}")
        for name in ("reach", "delistings")
    ]
    return checkpoint(union_all([current, lagged]).groupBy(key, "origin").agg(*means))


def _build_feature_snapshots(observations: DataFrame, cutoff: int) -> DataFrame:
    """Build point-in-time features for each selling product at each quarterly ``origin`` up to ``cutoff``.

    ``level`` is the recent median of log dollars and ``last`` the latest value; ``signals`` compare recent weeks
    with earlier ones; ``future`` holds the log dollars of the following weeks, up to the cutoff.
    """
    lag = F.col("origin") - F.col("t")

    def trailing_mean(name: str, weeks: int) -> Column:
        return F.avg(F.when(lag.between(0, weeks - 1), F.col(name)))

    def sales_at_lags(lags: range) -> Column:
        return F.array(
            *[F.max(F.when(lag == offset, F.col("sales"))) for offset in lags]
        )

    n_recent = F.count_if(lag.between(0, _RECENT_WEEKS - 1))
    recent_sales = F.sort_array(sales_at_lags(range(_RECENT_WEEKS)), asc=False)
    level = (
        sum(
            F.get(recent_sales, round_fn((n_recent - 1) / 2).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        / 2
    )
    window_sizes = (4, QUARTER, 2 * QUARTER, YEAR)
    half_year = 2 * QUARTER
    reach = trailing_mean("reach", 1)
    signals = {
        **{
            f"sales_{weeks}": trailing_mean("sales", weeks) - level
            for weeks in (1, *window_sizes)
        },
        **{
            f"reach_{weeks}": reach - trailing_mean("reach", weeks)
            for weeks in (2, _RECENT_WEEKS, *window_sizes)
        },
        **{
            f"price_{weeks}": trailing_mean("price", weeks)
            - trailing_mean("price", half_year)
            for weeks in (1, 4)
        },
        "reach_from_peak": reach
        - F.max(F.when(lag.between(0, half_year - 1), F.col("reach"))),
        "weeks_missed": 1 - F.count_if(lag.between(0, QUARTER - 1)) / QUARTER,
    }
    next_origin = F.col("t") + F.pmod(
        cutoff - F.col("t").cast("bigint"), F.lit(QUARTER)
    )
    return checkpoint(
        aggregate_weekly_sales(observations.where(F.col("t") <= cutoff))
        .withColumns(
            {
                "sales": F.log("dollars"),
                "reach": F.log("acv"),
                "price": F.log("dollars") - F.log("units"),
            }
        )
        .repartition("upc_id")
        .withColumn(
            "origin",
            F.explode(
                F.array(
                    *[next_origin + shift for shift in range(-QUARTER, YEAR, QUARTER)]
                )
            ),
        )
        .where(F.col("origin") <= cutoff)
        .groupBy("upc_id", "origin")
        .agg(
            level.alias("level"),
            trailing_mean("sales", 1).alias("last"),
            F.struct(
                *[_clip(signal, 1.5).alias(name) for name, signal in signals.items()]
            ).alias("signals"),
            sales_at_lags(range(-1, -QUARTER - 1, -1)).alias("future"),
        )
        .where(F.isnotnull("last"))
    )


def _holdout_sales(observations: DataFrame, cutoff: int) -> DataFrame:
    return aggregate_weekly_sales(
        observations.where(F.col("t").between(cutoff + 1, cutoff + QUARTER))
    )


def _clip(value: Column, limit: float) -> Column:
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))

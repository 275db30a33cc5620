"""Streaming queries over observations and their change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelfit.functions.columns import require_columns
from panelfit.functions.numbers import (
    to_scaled_decimal,
    is_above,
    magnitude_bucket,
    round_to_cents,
    magnitude_scale,
)
from panelfit.operators.feed import (
    FEED_COLUMNS,
    STORED_COLUMNS,
    change_status,
    latest_changes,
    utc_day,
)
from panelfit.operators.panel import (
    MEASURES,
    SalesTables,
    is_valid,
    get_branded_products,
)
from panelfit.operators.period_sets import (
    longest_runs,
    merge_period_deltas,
    to_period_deltas,
)
from panelfit.operators.sales_history import PeriodRange
from panelfit.operators.skew import fits_broadcast, semi_join
from panelfit.session import checkpoint
from panelfit.sources.batches import BatchStore
from panelfit.sources.folders import Folder
from panelfit.streaming.runner import (
    read_file_stream,
    output,
    start,
    start_with_feedback,
)
from panelfit.streaming.state import deduplicate_stream

UNKNOWN_CATEGORY = "(unknown)"

# An observation's versions are ordered by the fields after obs_id. Stored rows have a null change_id, so they lose ties.
_VERSION_SCHEMA = "obs_id bigint, updated_at timestamp, change_id bigint, upc_id bigint, dollars double"
_NUM_SALT_BUCKETS = 16
_MICROSECOND = timedelta(microseconds=1)


def ingest_feed(
    feed: DataFrame,
    location: str,
    late_after: timedelta = timedelta(days=7),
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate the change feed and append each change to the ``accepted`` or ``quarantine`` table.

    Both tables get ``status`` and ``late`` columns. Late changes are flagged, never dropped.
    """
    delay_micros = F.unix_micros("received_at") - F.unix_micros("updated_at")
    is_late = F.coalesce(delay_micros > late_after // _MICROSECOND, F.lit(False))
    changes = deduplicate_stream(feed, "change_id").withColumns(
        {"status": change_status(), "late": is_late}
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("status") == "accepted"
        output(batch_df.sparkSession, location, "accepted").write(
            batch_df.where(is_accepted), batch_id
        )
        output(batch_df.sparkSession, location, "quarantine").write(
            batch_df.where(~is_accepted), batch_id
        )

    return start(changes, write_batch, location, every)


def track_observations(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each observation into the ``observations`` table.

    Deletes are kept as tombstones, so an older change that arrives out of order cannot restore the observation.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output(batch_df.sparkSession, location, "observations").write(
            batch_df, batch_id
        )

    return start(latest_changes(feed), write_batch, location, every)


def track_pass_rates(
    feed: DataFrame, products: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``pass_rates`` table: the fraction of upserts passing initial validation, per UTC day and category."""
    passes_validation = F.isnotnull("t")
    for measure in MEASURES:
        passes_validation &= is_above(measure, 0)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output(batch_df.sparkSession, location, "pass_rates").write(batch_df, batch_id)

    upserts = feed.where((F.col("op") == "U") & F.isnotnull("updated_at"))
    flagged = upserts.select(
        "change_id",
        "upc_id",
        utc_day("updated_at").alias("change_day"),
        passes_validation.alias("passes"),
    )
    rates = (
        _join_categories(deduplicate_stream(flagged, "change_id"), products)
        .groupBy("change_day", "thg_category")
        .agg(F.count("*").alias("n_changes"), F.count_if("passes").alias("n_passed"))
        .withColumn("pass_rate", F.col("n_passed") / F.col("n_changes"))
    )
    return start(rates, write_batch, location, every)


def track_longest_runs(
    observations: DataFrame, location: str, min_periods: int, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``longest_runs`` table: each product's longest run and whether it is ``ready`` for modelling.

    A late row can merge two runs and a duplicate can split one, so each row also stores the product's state in
    ``steps``: the deltas from :mod:`panelfit.operators.period_sets`, at most two per run. Each batch merges its deltas
    with the stored deltas of the affected products.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = output(batch_df.sparkSession, location, "longest_runs")
        deltas = checkpoint(merge_period_deltas(to_period_deltas(batch_df)))
        if table.exists():
            affected_products = semi_join(
                table.read(), deltas.select("upc_id").distinct()
            )
            deltas = merge_period_deltas(
                deltas, affected_products.select("upc_id", F.inline("steps"))
            )
        table.write(
            longest_runs(deltas).withColumn("ready", F.col("n_periods") >= min_periods),
            batch_id,
        )

    return start(
        observations.where(is_valid()).select("upc_id", "t"),
        write_batch,
        location,
        every,
        has_state=False,
    )


def track_brand_totals(
    feed: DataFrame,
    sales: SalesTables,
    location: str,
    window: PeriodRange,
    min_dollars: float,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``brand_totals`` table: each brand's valid sales in ``window``, initialized from ``sales``.

    State is bounded at two versions per observation: the latest (``winner``) and the one already applied to the totals
    (``booked``). When they differ, the batch retracts the applied version, adds the latest, and writes it to a directory
    that the stream also reads, which marks it as applied for the next batch. Stored observations are read once, as the
    initial applied versions. A batch updates state only for its own changes and those of the previous batch.
    """
    require_columns(feed, "obs_feed", FEED_COLUMNS)
    require_columns(sales.observations, "obs_table", STORED_COLUMNS)
    spark = feed.sparkSession
    brands = get_branded_products(sales).select("upc_id", "brand_id")
    totals = output(spark, location, "brand_totals")
    initial_store, feedback_store = (
        BatchStore(spark, f"{location}/{name}_versions")
        for name in ("initial", "later")
    )

    def to_versions(changes: DataFrame) -> DataFrame:
        is_included = (F.col("op") == "U") & is_valid() & F.col("t").between(*window)
        masked = changes.withColumn("dollars", F.when(is_included, F.col("dollars")))
        return masked.select(
            *(
                F.col(name).cast(dtype)
                for name, dtype in map(str.split, _VERSION_SCHEMA.split(","))
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed = batch_df.where(~F.col("winner").eqNullSafe(F.col("booked")))
        # A batch with no changes must not write a file, or the feedback loop would never go idle.
        if batch_id and changed.isEmpty():
            return
        signed_versions = (
            F.col(name).withField("n_obs", F.lit(sign))
            for name, sign in (("booked", -1), ("winner", 1))
        )
        deltas = changed.select(F.inline(F.array(*signed_versions))).select(
            "upc_id", "dollars", "n_obs"
        )
        if not batch_id:
            deltas = deltas.union(
                initial_store.read_batch(0).select("upc_id", "dollars", F.lit(1))
            )
        totals.write(
            _apply_brand_deltas(
                totals.read() if batch_id else None, deltas, brands, min_dollars
            ),
            batch_id,
            whole=True,
        )
        feedback_store.write(changed.select("obs_id", "winner.*"), batch_id)

    initial_store.write(
        to_versions(
            sales.observations.withColumns({"op": F.lit("U"), "change_id": F.lit(None)})
        ),
        batch=0,
    )
    # Spark's file source requires the directory to exist.
    Folder(feedback_store.location).write_text("_started", "")
    applied = read_file_stream(
        spark, initial_store.folder_of(0), _VERSION_SCHEMA
    ).union(read_file_stream(spark, feedback_store.location, _VERSION_SCHEMA))
    state = _get_latest_and_applied_versions(
        to_versions(feed.where(change_status() == "accepted")), applied
    )
    return start_with_feedback(state, write_batch, location, every)


def _join_categories(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Join product categories. A stream's skew is not known upfront, so salt the join if too large to broadcast."""
    categories = products.select("upc_id", "thg_category")
    if fits_broadcast(categories):
        joined = changes.join(F.broadcast(categories), "upc_id", "left")
    else:
        replicated = categories.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
        )
        salted = changes.withColumn(
            "salt", F.pmod(F.hash("change_id"), _NUM_SALT_BUCKETS)
        )
        joined = salted.join(replicated, ["upc_id", "salt"], "left")
    return joined.fillna({"thg_category": UNKNOWN_CATEGORY})


def _get_latest_and_applied_versions(
    changes: DataFrame, applied: DataFrame
) -> DataFrame:
    """Return each observation's latest version (``winner``) and latest applied version (``booked``, null if none)."""
    version = F.struct(*(name for name in changes.columns if name != "obs_id"))
    all_versions = changes.withColumn("is_booked", F.lit(False)).union(
        applied.withColumn("is_booked", F.lit(True))
    )
    agg_exprs = F.max(version).alias("winner"), F.max(
        F.when(F.col("is_booked"), version)
    ).alias("booked")
    return all_versions.groupBy("obs_id").agg(*agg_exprs)


def _apply_brand_deltas(
    previous_totals: DataFrame | None,
    deltas: DataFrame,
    brands: DataFrame,
    min_dollars: float,
) -> DataFrame:
    """Return the brand totals after applying ``deltas``, where ``n_obs`` is 1 for an addition and -1 for a retraction.

    Totals are stored in ``parts`` as decimal subtotals, one per order of magnitude, so any finite value fits and
    retractions leave no rounding error.
    """

    def sum_by_magnitude(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key, "magnitude").agg(
            F.sum("n_obs").alias("n_obs"), F.sum("amount").alias("amount")
        )

    dollars, sign = F.col("dollars"), F.col("n_obs")
    deltas = deltas.dropna().withColumns(
        {
            "magnitude": magnitude_bucket(dollars),
            "amount": to_scaled_decimal(sign * dollars),
        }
    )
    subtotals = sum_by_magnitude(deltas, "upc_id").join(brands, "upc_id").drop("upc_id")
    if previous_totals is not None:
        subtotals = subtotals.unionByName(
            previous_totals.select("brand_id", F.inline("parts"))
        )
    subtotals = sum_by_magnitude(subtotals, "brand_id").where(F.col("n_obs") > 0)
    total = round_to_cents(F.sum(F.col("amount") * magnitude_scale(F.col("magnitude"))))
    return subtotals.groupBy("brand_id").agg(
        F.sum("n_obs").alias("n_obs"),
        total.alias("window_dollars"),
        (total > min_dollars).alias("eligible"),
        F.collect_list(F.struct("magnitude", "n_obs", "amount")).alias("parts"),
    )

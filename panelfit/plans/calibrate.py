"""Simulation-based calibration: validate a model and its sampler on sales simulated from it (Talts et al., 2018)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.functions.columns import union_all
from panelfit.models.base import Model, Simulator
from panelfit.models.versions import content_digest
from panelfit.operators.fitting import PreparedInputs, group_outcomes
from panelfit.operators.model_inputs import check_fittable, get_input_products
from panelfit.operators.simulation import (
    split_replicate_path,
    count_below_truths,
    compute_coverage,
    rank_true_parameters,
    simulate_inputs,
    draw_true_parameters,
    explode_replicates,
)
from panelfit.operators.skew import semi_join, anti_join
from panelfit.plans.reports import report_findings
from panelfit.plans.stored_fits import fit_into_table, prepare_slices
from panelfit.session import checkpoint
from panelfit.settings import SamplingConfig
from panelfit.sources.stored_tables import StoredTable
from panelfit.sources.study_files import InputFiles


def calibrate_model(
    inputs: InputFiles,
    location: str,
    model: Model,
    sampling: SamplingConfig,
    replicates: int,
    simulator: Simulator | None = None,
) -> DataFrame:
    """For every input and replicate, draw parameters from their priors, simulate dollar sales, and fit the model.

    If the model and sampler are correct, the rank of each true value among its draws is uniformly distributed.
    ``simulator`` defaults to the model. The fit reads the ``inputs`` table and never ``truths``. ``coverage`` holds the
    calibration results per parameter, and ``unfitted`` lists unfittable inputs and failed replicates. An interrupted
    run resumes without refitting. Draws are compared with the true values in the sampling task, so ``util/draws`` holds
    counts and summaries, and keeps raw draws only for groups whose chains ran in different tasks.

    Returns one row per ``path``, ``replicate`` and parameter, as produced by ``rank_true_parameters``.
    """
    simulator = simulator or model
    if replicates < 1 or not isinstance(simulator, Simulator):
        raise ValueError(
            "calibration needs at least one replicate, and a simulator or a model that is one"
        )
    spark = inputs.files.sparkSession
    slices = checkpoint(inputs.slices())
    unfittable = checkpoint(
        check_fittable(slices).where(~F.col("fittable")).select("path")
    )
    slices = anti_join(slices, unfittable)
    products = checkpoint(get_input_products(slices))

    def save_table(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, f"{location}/{name}").replace(df).read()

    def prepare_batch(batch: DataFrame) -> PreparedInputs:
        return prepare_slices(model, semi_join(simulated, batch.select("path")))

    save_table(
        "truths",
        split_replicate_path(
            draw_true_parameters(
                explode_replicates(products, replicates), simulator, sampling.seed
            )
        ),
    )
    simulated = save_table(
        "inputs",
        simulate_inputs(slices, products, simulator, replicates, sampling.seed),
    )
    digest = F.xxhash64(
        F.bit_xor(F.xxhash64(*simulated.columns)), F.lit(content_digest(simulator))
    )
    groups = checkpoint(simulated.groupBy("path").agg(digest.alias("digest")))
    count_below = partial(count_below_truths, simulator=simulator, seed=sampling.seed)
    fit = fit_into_table(
        groups, prepare_batch, location, model, sampling, condense=count_below
    )

    outcomes = groups.select("path").join(
        group_outcomes(fit).select("path", "status", "error"), "path", "left"
    )
    failures = (
        union_all([split_replicate_path(outcomes), unfittable])
        .fillna({"status": "bad_input"})
        .where("status != 'fitted'")
    )
    report_findings(failures, f"{location}/unfitted", "inputs were not calibrated")
    ranks = save_table(
        "ranks",
        split_replicate_path(rank_true_parameters(fit.draws, simulator, sampling.seed)),
    )
    save_table("coverage", compute_coverage(ranks))
    return ranks

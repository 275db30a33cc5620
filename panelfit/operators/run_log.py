"""Derive the status and timing of each fitting attempt from the chain execution log.

The log has one row per report: ``run_id, input_path, attempt, chain, rng_key, machine_id, started_at,
seconds, exit_code, message``. A chain succeeded if any of its reports has exit code 0. Reports may be
duplicated, and only chains 1..``chains`` are counted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.numbers import format_duration, is_finite
from panelfit.operators.skew import lookup_join
from panelfit.settings import SamplingConfig

ATTEMPT_KEYS = ["input_path", "attempt"]

# Once the quorum fraction of an attempt's chains has finished, the rest are stragglers if they take
# longer than the multiplier times the time it took the first half to finish.
STRAGGLER_QUORUM = 0.75
STRAGGLER_MULTIPLIER = 2.5


def count_chains(condition: Column, chains: int) -> Column:
    """Build an aggregate expression that counts an attempt's chains with a report matching ``condition``."""
    chain_flags = [
        F.max(F.when(condition & (F.col("chain") == chain), 1).otherwise(0))
        for chain in range(1, chains + 1)
    ]
    return sum(chain_flags[1:], chain_flags[0])


def get_group_completion(
    log: DataFrame, chains: int = SamplingConfig.chains
) -> DataFrame:
    """Return one row per input: whether all chains succeeded in a single attempt, and the first such attempt."""
    attempts = log.groupBy(*ATTEMPT_KEYS).agg(
        count_chains(F.col("exit_code") == 0, chains).alias("n_ok"),
        F.count_distinct(F.when(F.col("exit_code") != 0, F.col("run_id"))).alias(
            "n_failures"
        ),
    )
    return attempts.groupBy("input_path").agg(
        F.count("*").cast("int").alias("n_attempts"),
        F.max("n_ok").alias("best_chains"),
        F.min(F.when(F.col("n_ok") == chains, F.col("attempt"))).alias(
            "published_attempt"
        ),
        (F.max("n_ok") == chains).alias("complete"),
        F.sum("n_failures").alias("n_failures"),
        F.max("attempt").alias("last_attempt"),
    )


def get_attempt_status(
    log: DataFrame, chains: int = SamplingConfig.chains, **extra_aggs: Column
) -> DataFrame:
    """Return one row per attempt with its status, succeeded, failed and unfinished chain counts, and ``extra_aggs``.

    ``log`` may be a streaming DataFrame.
    """
    attempts = (
        log.where(F.col("chain").between(1, chains))
        .groupBy(*ATTEMPT_KEYS)
        .agg(
            count_chains(F.col("exit_code") == 0, chains).alias("n_ok"),
            count_chains(F.isnotnull("exit_code"), chains).alias("n_ended"),
            F.min("started_at").alias("started_at"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
    n_failed = F.col("n_ended") - F.col("n_ok")
    n_open = chains - F.col("n_ended")
    status = (
        F.when(F.col("n_ok") == chains, "complete")
        .when(n_failed > 0, "failed")
        .otherwise("running")
    )
    derived_cols = (
        n_failed.alias("n_failed"),
        n_open.alias("n_open"),
        status.alias("status"),
    )
    return attempts.select(
        *ATTEMPT_KEYS, "n_ok", *derived_cols, "started_at", *extra_aggs
    )


def compute_fit_times(log: DataFrame, chains: int = SamplingConfig.chains) -> DataFrame:
    """Return one row per attempt with the time taken for half of its chains, and for all of them, to finish."""
    half_seconds = _time_to_quorum(0.5, chains)
    all_seconds = _time_to_quorum(1, chains)
    return _chain_times(log, chains).select(
        *ATTEMPT_KEYS,
        F.size("finished").alias("n_finished"),
        half_seconds.alias("half_seconds"),
        all_seconds.alias("all_seconds"),
        format_duration(half_seconds).alias("half_text"),
        format_duration(all_seconds).alias("all_text"),
    )


def find_stragglers(log: DataFrame, chains: int = SamplingConfig.chains) -> DataFrame:
    """Return the attempts that reached the quorum, with their straggler chains and a ``retry`` flag."""
    cutoff = F.greatest(
        _time_to_quorum(STRAGGLER_QUORUM, chains),
        STRAGGLER_MULTIPLIER * _time_to_quorum(0.5, chains),
    )

    def is_straggler(chain: Column) -> Column:
        return F.coalesce(
            F.round(F.get("times", chain - 1), 6) > F.col("cutoff_seconds"), F.lit(True)
        )

    return (
        _chain_times(log, chains)
        .where(_time_to_quorum(STRAGGLER_QUORUM, chains).isNotNull())
        .withColumn("cutoff_seconds", F.round(cutoff, 6))
        .withColumn(
            "slow_chains", F.filter(F.sequence(F.lit(1), F.lit(chains)), is_straggler)
        )
        .select(
            *ATTEMPT_KEYS,
            "cutoff_seconds",
            "slow_chains",
            (F.size("slow_chains") > 0).alias("retry"),
        )
    )


def plan_next_attempts(paths: DataFrame, log: DataFrame, seed: int) -> DataFrame:
    """Return each ``path``'s next ``attempt`` number and ``rng_key``, its smallest unused seed at or above ``seed``."""
    prior_attempts = log.select(
        F.col("input_path").alias("path"), "attempt", "rng_key"
    ).distinct()
    prior_attempts = lookup_join(
        prior_attempts, paths, ["path"], ["attempt", "rng_key"]
    )
    candidate_seeds = prior_attempts.where(F.col("rng_key") >= seed).select(
        "path", F.try_add("rng_key", F.lit(1)).alias("rng_key")
    )
    unused_seeds = candidate_seeds.unionByName(
        paths.select("path", F.lit(seed).alias("rng_key"))
    ).join(prior_attempts, ["path", "rng_key"], "left_anti")
    return (
        unused_seeds.unionByName(
            prior_attempts.select("path", "attempt"), allowMissingColumns=True
        )
        .groupBy("path")
        .agg(
            (F.coalesce(F.max("attempt"), F.lit(0)) + 1).alias("attempt"),
            F.min("rng_key").alias("rng_key"),
        )
    )


def _chain_times(log: DataFrame, chains: int) -> DataFrame:
    """Return each attempt's durations: ``times`` by chain number (null if unfinished) and ``finished``, sorted."""
    is_valid_success = (
        (F.col("exit_code") == 0) & is_finite("seconds") & (F.col("seconds") >= 0)
    )
    durations = [
        F.min(F.when(is_valid_success & (F.col("chain") == chain), F.col("seconds")))
        for chain in range(1, chains + 1)
    ]
    attempts = log.groupBy(*ATTEMPT_KEYS).agg(F.array(*durations).alias("times"))
    return attempts.withColumn("finished", F.sort_array(F.array_compact("times")))


def _time_to_quorum(fraction: float, chains: int) -> Column:
    return F.get("finished", math.ceil(fraction * chains) - 1)

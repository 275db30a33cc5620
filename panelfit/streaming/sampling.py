"""Streaming queries that monitor a fitting run's reports and in-progress chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelfit.functions.numbers import parse_number
from panelfit.functions.parameters import is_brand_name
from panelfit.functions.paths import extract_chain_number, strip_chain_suffix
from panelfit.operators.draws import (
    FOOTER_PREFIX,
    HEADER_PREFIX,
    is_draw_line,
    repartition_lines,
)
from panelfit.operators.run_log import ATTEMPT_KEYS, get_attempt_status
from panelfit.settings import SamplingConfig
from panelfit.streaming.runner import output, start


def track_attempts(
    reports: DataFrame,
    location: str,
    chains: int = SamplingConfig.chains,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert attempt statuses into ``attempts``, and append each attempt to ``ready`` once, when all its chains succeed."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        attempts, ready = (
            output(batch_df.sparkSession, location, name)
            for name in ("attempts", "ready")
        )
        completed = batch_df.where(F.col("status") == "complete").select(*ATTEMPT_KEYS)
        ready.write(
            (
                completed.join(ready.read(), ATTEMPT_KEYS, "left_anti")
                if ready.exists()
                else completed
            ),
            batch_id,
        )
        attempts.write(batch_df, batch_id)

    return start(get_attempt_status(reports, chains), write_batch, location, every)


def track_chain_progress(
    lines: DataFrame,
    location: str,
    chains: int = SamplingConfig.chains,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain running statistics for every field of every chain. Read them with :func:`read_chain_progress`.

    Draw lines can arrive before their header, so the ``chain_figures`` table is keyed by field position and names are
    filled in once the header arrives. Position 0 records the footer line.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output(batch_df.sparkSession, location, "chain_figures").write(
            batch_df, batch_id
        )

    agg_funcs = {
        "n_values": F.count,
        "mean": F.avg,
        "min_value": F.min,
        "max_value": F.max,
    }
    by_position = _explode_fields(
        lines.where(extract_chain_number("path", chains).isNotNull())
    ).groupBy("path", "pos")
    stats = by_position.agg(
        *(func("value").alias(name) for name, func in agg_funcs.items()),
        F.min("header").alias("header"),
    )
    return start(
        stats.withColumn("chain", extract_chain_number("path", chains)),
        write_batch,
        location,
        every,
    )


def read_chain_progress(spark: SparkSession, location: str) -> DataFrame:
    """Return the running mean and range of each brand parameter in a chain's first header, using its first position."""
    stats = output(spark, location, "chain_figures").read()
    file_status = stats.groupBy("path").agg(
        F.min("header.line_no").alias("first"), (F.min("pos") == 0).alias("closed")
    )
    return (
        stats.where(is_brand_name(F.col("header.name")))
        .join(file_status, "path")
        .where(F.col("header.line_no") == F.col("first"))
        .groupBy(
            strip_chain_suffix("path").alias("group_name"),
            "chain",
            "closed",
            F.col("header.name").alias("name"),
        )
        .agg(
            F.min_by(
                F.struct("n_values", "mean", "min_value", "max_value"), "pos"
            ).alias("figures")
        )
        .select("group_name", "chain", "name", "figures.*", "closed")
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per field: a draw ``value``, a ``header`` name, or a footer marker at position 0."""
    line = F.col("line")
    is_header = line.startswith(HEADER_PREFIX)
    is_footer = line.startswith(FOOTER_PREFIX)
    fields = F.posexplode(F.split(line, ",")).alias("index", "name")
    df = repartition_lines(lines.where(is_draw_line(line) | is_header | is_footer))
    df = df.select(
        "path",
        F.when(is_header, F.col("line_no")).alias("line_no"),
        is_footer.alias("closes"),
        fields,
    )
    return df.select(
        "path",
        F.when(F.col("closes"), 0).otherwise(F.col("index") + 1).alias("pos"),
        F.when(F.isnotnull("line_no"), F.struct("line_no", "name")).alias("header"),
        F.when(
            F.isnull("line_no") & ~F.col("closes"), parse_number(F.col("name"))
        ).alias("value"),
    )

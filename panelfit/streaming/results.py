"""Keep a study's summaries up to date as result files arrive, are replaced by refits, or become stale.

A file's *version* is its size and modification time. A watcher lists the study and publishes one event per new version
to an inbox folder. A stream over the inbox recomputes a group's summary whenever its result, its input or its
``mark`` (stale or retired status) changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelfit.functions.columns import union_all
from panelfit.functions.paths import INPUT_SUFFIX, RESULT_SUFFIX, strip_suffix
from panelfit.operators.draws import DrawFiles
from panelfit.operators.skew import lookup_join
from panelfit.operators.summaries import (
    STATISTICS,
    StudySummary,
    get_result_brands,
    summarize_brands,
    summarize_study,
)
from panelfit.plans.outdated import outdated_inputs
from panelfit.session import checkpoint, new_temp_path
from panelfit.sources.folders import Folder
from panelfit.sources.study_files import InputFiles
from panelfit.sources.text_files import FILE_SCHEMA, find_files, list_files, read_lines
from panelfit.streaming.runner import read_file_stream, output, start

SummarizeFn = Callable[[DrawFiles, InputFiles], StudySummary]

FILE_EVENT_SCHEMA = f"change_no bigint, {FILE_SCHEMA}, mark string"

_SUFFIX_BY_KIND = {"input": INPUT_SUFFIX, "result": RESULT_SUFFIX}
_FILE_STATE_COLUMNS = ["size", "modified", "mark"]


def publish_file_events(spark: SparkSession, study: str, inbox: str) -> None:
    """Append an event to the ``inbox`` folder for each input or result file that changed since its last event.

    ``change_no`` numbers a file's events from 0, and a deleted file has a null ``size``. An input also carries its
    ``mark`` if the study lists it as stale or retired. Spark's file source would miss replaced files and names that
    start with ``_`` or ``.``. Files must be written atomically, as this library does. An inbox supports only one
    writer at a time.
    """
    folder = Folder(inbox)
    marks_before_listing = outdated_inputs(spark, study)
    files = list_files(spark, study).where(
        F.col("path").endswith(INPUT_SUFFIX) | F.col("path").endswith(RESULT_SUFFIX)
    )
    # A mark is set before an input changes and cleared after its result does, so read marks before and after listing.
    marks = (
        marks_before_listing.union(outdated_inputs(spark, study))
        .groupBy("path")
        .agg(F.min("reason").alias("mark"))
    )
    snapshot = files.join(marks, "path", "left")
    if not folder.exists():
        snapshot.select(F.lit(0).cast("bigint").alias("change_no"), "*").hint(
            "rebalance"
        ).write.parquet(folder.uri)
        return
    events = spark.read.schema(FILE_EVENT_SCHEMA).parquet(folder.uri)
    latest_events = events.groupBy("path").agg(
        F.max(
            F.struct("change_no", F.struct(*_FILE_STATE_COLUMNS).alias("state"))
        ).alias("last")
    )
    next_change_no = F.coalesce(F.col("last.change_no") + 1, F.lit(0)).alias(
        "change_no"
    )
    changes = snapshot.join(latest_events, "path", "full").where(
        ~F.struct(*_FILE_STATE_COLUMNS).eqNullSafe(F.col("last.state"))
    )
    if not (
        changes := checkpoint(
            changes.select(next_change_no, "path", *_FILE_STATE_COLUMNS)
        )
    ).isEmpty():
        changes.hint("rebalance").write.mode("append").parquet(folder.uri)


def watch_folder(
    spark: SparkSession, study: str, inbox: str, every: str
) -> StreamingQuery:
    """Run :func:`publish_file_events` at interval ``every``, for long-running :func:`read_file_event_stream` jobs."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    checkpoint_dir = new_temp_path(spark, "watcher")
    return start(
        ticks,
        lambda *_: publish_file_events(spark, study, inbox),
        checkpoint_dir,
        every,
        has_state=False,
    )


def read_file_event_stream(spark: SparkSession, study: str, inbox: str) -> DataFrame:
    """Return a stream of events for the study's current files and for changes published to ``inbox`` later."""
    publish_file_events(spark, study, inbox)
    return read_file_stream(spark, inbox, FILE_EVENT_SCHEMA)


def republish_summaries(
    files: DataFrame, study: str, location: str, every: str | None = None
) -> StreamingQuery:
    """Keep :func:`read_published_summaries` equal to the batch summary job's output for the study's current state.

    All brand and product rows of a result are replaced together, and each version is validated independently. A result
    has no rows while it is rejected, stale, retired or deleted; the ``rejected`` table records every such version with
    its ``reason``.
    """

    def summarize(results: DrawFiles, inputs: InputFiles) -> StudySummary:
        summary = summarize_study(results, inputs.slices(["upc_id", "brand_id"]))
        return StudySummary(summary.rows.drop("pos"), summary.rejected)

    return _start_summary_stream(files, study, location, every, summarize)


def summarize_landed_results(
    files: DataFrame, study: str, location: str, every: str | None = None
) -> StreamingQuery:
    """Like :func:`republish_summaries`, for brand parameters only. Input and result products need not match."""

    def summarize(results: DrawFiles, inputs: InputFiles) -> StudySummary:
        brands = checkpoint(get_result_brands(results, inputs.slices(["brand_id"])))
        rows = summarize_brands(results, brands).select(
            "path", "param", "thg_category", "brand_id", *STATISTICS
        )
        unmatched_files = results.files.join(brands, "path", "left_anti")
        return StudySummary(
            rows,
            unmatched_files.select("path", F.lit("no_draws_or_brand").alias("reason")),
        )

    return _start_summary_stream(files, study, location, every, summarize)


def read_published_summaries(spark: SparkSession, location: str) -> DataFrame:
    """Read the current summary rows. ``replaced`` indicates whether the result replaced an earlier version."""
    return output(spark, location, "summaries").read().where(F.isnotnull("param"))


def _start_summary_stream(
    files: DataFrame,
    study: str,
    location: str,
    every: str | None,
    summarize: SummarizeFn,
) -> StreamingQuery:
    """Start the summary query. State holds each group's latest input and result events, so either may arrive late."""
    path = F.col("path")
    latest_events = [
        F.max(F.when(path.endswith(suffix), F.struct(*files.columns))).alias(kind)
        for kind, suffix in _SUFFIX_BY_KIND.items()
    ]
    group_name = F.coalesce(
        *(strip_suffix(path, suffix) for suffix in _SUFFIX_BY_KIND.values())
    )
    file_pairs = (
        files.groupBy(group_name.alias("group_name"))
        .agg(*latest_events)
        .where(F.isnotnull("result"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reason = (
            F.when(F.isnull("result.size"), "deleted")
            .when(F.isnotnull("input.mark"), F.col("input.mark"))
            .when(F.col("result.size") == 0, "no_draws")
            .when(F.isnull("input.size"), "no_input")
        )
        groups = _flag_superseded_groups(
            batch_df.withColumns({"path": F.col("result.path"), "reason": reason}),
            study,
        )
        inputs, results = (
            groups.where(F.isnull("reason")).select(f"{kind}.*")
            for kind in _SUFFIX_BY_KIND
        )
        summary = summarize(
            DrawFiles(read_lines(results, study)), InputFiles(inputs, study)
        )

        groups = _flag_superseded_groups(groups, study).join(
            summary.rejected.toDF("path", "fault"), "path", "left"
        )
        status_columns = {
            "reason": F.coalesce("reason", "fault"),
            "replaced": F.col("result.change_no") > 0,
        }
        groups = checkpoint(groups.withColumns(status_columns))
        rejected = groups.where(F.isnotnull("reason")).select(
            "path", "result.size", "result.modified", "reason"
        )
        output(batch_df.sparkSession, location, "rejected").write(rejected, batch_id)
        accepted = groups.where(F.isnull("reason")).select("path", "replaced")
        rows = lookup_join(summary.rows, accepted, ["path"], summary.rows.columns)
        # Add a null-param row for every result. It acts as a tombstone for results that no longer have summary rows.
        output(batch_df.sparkSession, location, "summaries").write(
            union_all([rows, groups.select("path")]), batch_id
        )

    return start(file_pairs, process_batch, location, every)


def _flag_superseded_groups(groups: DataFrame, study: str) -> DataFrame:
    """Set ``reason`` on groups whose files no longer match their events. A later event triggers reprocessing."""
    files = groups.where(F.isnull("reason")).select(
        "group_name", F.inline(F.array(*_SUFFIX_BY_KIND))
    )
    superseded = files.join(
        find_files(files, study), ["path", "size", "modified"], "left_anti"
    )
    superseded = superseded.select(
        "group_name", F.lit("superseded").alias("moved")
    ).distinct()
    joined = groups.join(superseded, "group_name", "left")
    return checkpoint(
        joined.withColumn("reason", F.coalesce("reason", "moved")).drop("moved")
    )

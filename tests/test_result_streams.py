"""Tests for streaming summaries across file replacements, refit/retired markers and restarts."""

import time

import pytest

from panelfit.sources import text_files
from panelfit.streaming import results, runner
from tests.builders import write_tree
from tests.compare import assert_same_rows

INPUT = "brand_id <- 7\nupc_id <- c(70, 71)\n"


def make_result_csv(value, param_names=("brand_g", "upc_l.1", "upc_l.2")):
    return f"lp__,{','.join(param_names)}\n0{f',{value}' * len(param_names)}\n"


@pytest.fixture
def study(spark, tmp_path):
    class StudyHarness:
        folder, output = tmp_path / "a study", str(tmp_path / "output")

        def start(self, job=results.republish_summaries):
            file_events = results.read_file_event_stream(
                spark, str(self.folder), f"{self.output}/inbox"
            )
            return job(file_events, str(self.folder), self.output)

        def after(self, files):
            """Write ``files``, run the stream and return published entity IDs keyed by ``(path, mean, replaced)``."""
            write_tree(self.folder, files)
            self.start().awaitTermination()
            published = {}
            for row in sorted(
                results.read_published_summaries(spark, self.output).collect()
            ):
                published.setdefault((row.path, row.mean, row.replaced), []).append(
                    row.entity_id
                )
            return published

        def rejected(self):
            return sorted(
                runner.output(spark, self.output, "rejected")
                .read()
                .select("path", "reason")
                .collect()
            )

    return StudyHarness()


def test_input_and_result_join_in_either_order_across_restarts(
    spark, study, stop_after_first_write
):
    result_csv = make_result_csv(2, ["brand_g"])
    input_rdump = "brand_id <- 7\n"

    def start_query():
        return study.start(results.summarize_landed_results)

    write_tree(
        study.folder,
        {
            "É & x/1_%20+.csv": result_csv,
            "_MISC/2.R": input_rdump,
            "A/never.csv": result_csv,
            ".5L/3.csv": result_csv,
        },
    )
    start_query().awaitTermination()
    write_tree(study.folder, {"É & x/1_%20+.R": input_rdump})
    stop_after_first_write(start_query)
    write_tree(study.folder, {"_MISC/2.csv": result_csv, ".5L/3.R": input_rdump})
    start_query().awaitTermination()
    paths = "É & x/1_%20+.csv", "_MISC/2.csv", ".5L/3.csv"
    expected = [
        (path, "brand_g", path.split("/")[0], 7, 2.0, 2.0, 2.0, False) for path in paths
    ]
    assert_same_rows(
        results.read_published_summaries(spark, study.output).collect(), expected
    )


def test_each_result_version_is_validated_independently(study):
    names = ["same_size", "narrower", "spoiled", "mended", "deleted", "untouched"]
    initial_files = {f"A/{name}.csv": make_result_csv(1) for name in names} | {
        "A/mended.csv": "lp__\n"
    }
    published = study.after(
        {**initial_files, **{f"A/{name}.R": INPUT for name in names}}
    )
    assert published == {
        (f"A/{name}.csv", 1, False): [7, 70, 71] for name in names if name != "mended"
    }

    (study.folder / "A/deleted.csv").unlink()
    updated_files = {
        "A/narrower.csv": make_result_csv(2, ["brand_g"]),
        "A/spoiled.csv": make_result_csv(2, ["brand_g", "upc_l.1"]),
    }
    assert study.after(
        {
            **updated_files,
            "A/same_size.csv": make_result_csv(2),
            "A/mended.csv": make_result_csv(2),
        }
    ) == {
        ("A/same_size.csv", 2, True): [7, 70, 71],
        ("A/narrower.csv", 2, True): [7],
        ("A/mended.csv", 2, True): [7, 70, 71],
        ("A/untouched.csv", 1, False): [7, 70, 71],
    }
    reasons = {
        "deleted": "deleted",
        "mended": "no_draws",
        "spoiled": "absent_product_element",
    }
    assert study.rejected() == [
        (f"A/{name}.csv", reason) for name, reason in reasons.items()
    ]


def test_marked_groups_are_unpublished_until_marker_is_cleared(study):
    assert (
        len(
            study.after(
                {
                    "A/1.R": INPUT,
                    "A/1.csv": make_result_csv(1),
                    "A/2.R": INPUT,
                    "A/2.csv": make_result_csv(1),
                }
            )
        )
        == 2
    )
    assert (
        study.after({"util/refit.txt": "A/1.R\n", "util/retired.txt": "A/2.R\n"}) == {}
    )
    assert study.after({"A/1.csv": make_result_csv(2), "util/refit.txt": ""}) == {
        ("A/1.csv", 2, True): [7, 70, 71]
    }
    assert study.rejected() == [("A/1.csv", "stale"), ("A/2.csv", "retired")]


def test_result_replaced_during_read_is_not_published_truncated(study, monkeypatch):
    def replace_and_read(files, location):
        write_tree(study.folder, {"A/1.csv": make_result_csv(2500, ["brand_g"])})
        return text_files.read_lines(files, location)

    with monkeypatch.context() as patch:
        patch.setattr(results, "read_lines", replace_and_read)
        assert (
            study.after({"A/1.R": INPUT, "A/1.csv": make_result_csv(1, ["brand_g"])})
            == {}
        )
    assert study.after({}) == {("A/1.csv", 2500, True): [7]}


def test_watcher_emits_one_event_per_file_version(spark, tmp_path):
    study_dir = write_tree(tmp_path / "study", {"_A/1.R": "x"})
    inbox = str(tmp_path / "inbox")
    results.publish_file_events(spark, study_dir, inbox)
    write_tree(tmp_path / "study", {"_A/1.R": "xy"})
    watcher = results.watch_folder(spark, study_dir, inbox, "1 second")
    while len(watcher.recentProgress) < 2 and watcher.isActive:
        time.sleep(0.1)
    watcher.stop()
    assert sorted(row[:3] for row in spark.read.parquet(inbox).collect()) == [
        (0, "_A/1.R", 1),
        (1, "_A/1.R", 2),
    ]

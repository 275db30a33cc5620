"""Tests for combining raw chains into result files and summarizing them, using hand-checkable data."""

import numpy as np
import pandas as pd
import pytest
from panelfit.operators.correlations import strongest_correlations
from panelfit.operators.draws import DrawFiles
from panelfit.operators.parsed_results import ParsedResults
from panelfit.operators.summaries import summarize_columns
from panelfit.plans import imports
from panelfit.plans.combine import combine_chain_files
from panelfit.queries.results_sql import STRONGEST_CORRELATIONS
from panelfit.sources import text_files
from panelfit.sources.stored_tables import StoredTable
from panelfit.sources.tables import read_archived_results
from tests.builders import make_lines, read_tree, write_tree
from tests.compare import assert_matches_sql, assert_same_rows

HEADER = "lp__,brand_g,upc_l.1,upc_l.2\n"
RESULT = HEADER + "-1,1,10,5\n-2,2,20,nan\n-3,3,30,7\n-4,4,40,9\n"
INPUT = "upc_id <-\nc(30, 30, 20)\nbrand_id <- c(7, 7, 7)\n"
# Synthetic test data; the last three files are deliberately invalid.
STUDY_FILES = {
    "A/7_Blue_Sky.R": INPUT,
    "A/7_Blue_Sky.csv": RESULT,
    "A/0_#+.R": "upc_id <- 40\nbrand_id <- 8\n",
    "A/0_#+.csv": "lp__,upc_m.1,upc_l.1,upc_l.2,upc_sigma,brand_G,brand_g\n-1,1,2,3,4,5,6\n",
    "A/waiting.R": INPUT,
    "B/orphan.csv": RESULT,
    "B/narrow.R": INPUT,
    "B/narrow.csv": "lp__,brand_g,upc_l.1\n-1,1,2\n",
}


def test_only_finished_groups_are_combined(spark, tmp_path, either_limits):
    long_chain = "".join(f"-{i},{i},0,0\n" for i in range(150))
    chain_files = {
        "A/7_x_7_1.csv": f"# model\n{HEADER}# adapted\n{long_chain}\n# Elapsed Time\n",
        "A/7_x_7_2.csv": f"{HEADER}-3,3\n-3,3\n# Elapsed Time\n",
        "A/7_x_7_3.csv": f"{HEADER}-9,9,9,9\n# Elapsed Time\n",
        "A/cut_1.csv": f"{HEADER}# Elapsed Time\n",
        "A/cut_2.csv": f"{HEADER}-1,1",
        "A/lone_2.csv": f"{HEADER}# Elapsed Time\n",
    }
    study_dir = write_tree(tmp_path / "study", {"A/7_x_7.csv": "an older result"})
    combine_chain_files(
        spark, write_tree(tmp_path / "chains", chain_files), study_dir, chains=2
    )
    assert read_tree(tmp_path / "study") == {
        "A/7_x_7.csv": f"{HEADER}{long_chain}-3,3\n-3,3\n"
    }
    uncombined = StoredTable(spark, f"{study_dir}/util/uncombined").read().collect()
    assert_same_rows(
        uncombined, [("A/cut", "unfinished_chain"), ("A/lone", "absent_chain")]
    )


def test_imports_use_per_file_headers_and_report_empty_inputs(spark, tmp_path):
    study_dir = write_tree(tmp_path / "study", {**STUDY_FILES, "B/empty.R": ""})
    draws = imports.import_results(spark, study_dir, str(tmp_path / "draws")).where(
        "name = 'upc_l.1' AND draw = 1"
    )
    expected = [("A/7_Blue_Sky.csv", 3, 10.0), ("A/0_#+.csv", 3, 2.0)]
    expected += [("B/orphan.csv", 3, 10.0), ("B/narrow.csv", 3, 2.0)]
    assert_same_rows(draws.select("path", "pos", "value").collect(), expected)
    assert {path.name for path in tmp_path.glob("draws/*/category=*")} == {
        "category=A",
        "category=B",
    }

    assert imports.import_inputs(spark, study_dir, str(tmp_path)).count() == 10
    assert StoredTable(spark, f"{tmp_path}/empty_inputs").read().collect() == [
        ("B/empty.R",)
    ]


def test_correlations_are_independent_of_tile_size(spark, odd_dir):
    correlations = strongest_correlations(
        read_archived_results(spark, odd_dir), top=10, tile_names=3, tile_draws=12
    )
    assert_matches_sql(correlations, STRONGEST_CORRELATIONS, odd_dir)


@pytest.mark.parametrize("tile_draws", [2, 100])
def test_correlations_exclude_column_with_zero_variance_on_shared_draws(
    spark, tile_draws
):
    lines = ["lp__,brand_a,brand_b,brand_c", "0,0.1,1,3", "0,0.1,2,2", "0,0.1,3,1"]
    lines += [f"0,{i}e7,," for i in range(1, 6)]
    correlations = strongest_correlations(
        DrawFiles(make_lines(spark, {"x.csv": "\n".join(lines)})),
        10,
        tile_draws=tile_draws,
    )
    assert correlations.collect() == [("x.csv", "brand_b", "brand_c", 1, 3, -1.0)]


def test_chunked_and_line_based_parsing_give_same_summaries(
    spark, tmp_path, either_limits
):
    # Synthetic test data, deliberately malformed.
    edge_case_fields = [
        "+1",
        "2.",
        ".5",
        " 3\r",
        "\v4",
        "1e999",
        "1e-999",
        "inf",
        "NaN",
        "0x1p3",
        "1d",
        "1_0",
        "",
        "٣",
        "-7E+1",
    ]
    file_contents = {
        "long.csv": "# model\n1,2\n"
        + HEADER
        + 9 * "".join(f"0,{field},1\n" for field in edge_case_fields)
        + "lp__,brand_x\n",
        "short.csv": "lp__,a,b,a,c\n"
        + "".join(f"0,{field}\n" for field in edge_case_fields)
        + "\nlost,9\né,1,2,3,,5",
        "headless.csv": "1,2\n",
        "no_draws.csv": HEADER,
        "blank.csv": "\n",
        "empty.csv": "",
    }
    files = text_files.list_files(spark, folder := write_tree(tmp_path, file_contents))
    parsed_variants = ParsedResults(
        text_files.read_line_chunks(files, folder)
    ), DrawFiles(text_files.read_lines(files, folder))
    assert_same_rows(
        *(
            results.files.select("path", "header", "n_draws").collect()
            for results in parsed_variants
        )
    )
    assert_same_rows(
        *(
            summarize_columns(results, results.columns()).collect()
            for results in parsed_variants
        )
    )

"""End-to-end CLI tests, from sales tables to summaries."""

from pathlib import Path

import pandas as pd
import pytest

from panelfit.cli import main
from panelfit.config import StudyConfig
from panelfit.queries.preparation_sql import PANEL_BEFORE_DAY
from panelfit.queries.standard import SAMPLING, SCREENING
from panelfit.sources.stored_tables import StoredTable

EXAMPLE_CONFIG_PATH = str(Path(__file__).parent.parent / "examples/study.toml")


def run(*commands):
    for command in commands:
        main([*map(str, command), "--settings", EXAMPLE_CONFIG_PATH])


def test_file_based_stages_match_table_based_study(spark, data_root, tmp_path):
    source_dir = str(data_root / "sf0.001")
    staged_dir = tmp_path / "staged"
    study_dir = tmp_path / "whole"
    run(
        ["prepare", source_dir, staged_dir],
        ["fit", staged_dir, staged_dir / "util/inputs.txt"],
        ["resume", staged_dir, staged_dir / "util/inputs.txt"],
        ["refit", staged_dir],
        ["summarize", staged_dir, staged_dir / "summaries"],
        ["study", source_dir, study_dir],
    )
    names = {path.name for path in study_dir.glob("summaries/*.csv")}
    assert names and names == {path.name for path in staged_dir.glob("summaries/*.csv")}
    for name in names:
        from_files, from_tables = (
            pd.read_csv(folder / "summaries" / name)
            for folder in (staged_dir, study_dir)
        )
        pd.testing.assert_frame_equal(from_files, from_tables, rtol=1e-9)
    with pytest.raises(ValueError, match="another source"):
        run(["study", data_root / "sf0.01", study_dir])


def test_report_applies_config_and_writes_table(spark, data_dir, tmp_path):
    def get_product_counts(*extra_args):
        main(
            [
                "report",
                "screening_funnel",
                data_dir,
                "--output",
                str(tmp_path),
                *extra_args,
            ]
        )
        return dict(
            StoredTable(spark, str(tmp_path)).read().select("stage", "n_upcs").collect()
        )

    (tmp_path / "strict.toml").write_text(
        Path(EXAMPLE_CONFIG_PATH)
        .read_text()
        .replace("min_periods = 13", "min_periods = 100")
    )
    default_counts = get_product_counts()
    strict_counts = get_product_counts("--settings", str(tmp_path / "strict.toml"))
    assert (
        len(default_counts) == 5
        and strict_counts["longest_run"] == default_counts["longest_run"]
    )
    assert strict_counts["products"] < default_counts["products"]


def test_example_config_matches_standard_settings(monkeypatch):
    # Dummy password for this test.
    monkeypatch.setenv("SALES_DB_PASSWORD", "not-a-real-password")
    config = StudyConfig.load(EXAMPLE_CONFIG_PATH)
    assert (config.screening(), config.sampling()) == (SCREENING, SAMPLING)
    assert (
        config.database().password
        == "not-a-real-password"
        not in repr(config.database())
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("[screning]", "unknown sections"),
        ("[model]\nname = 'x'", "must be one of"),
        ("[model]\nsd = 1", r"\[model\].*sd"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, message):
    (tmp_path / "study.toml").write_text(text)
    with pytest.raises(ValueError, match=message):
        StudyConfig.load(str(tmp_path / "study.toml")).model()

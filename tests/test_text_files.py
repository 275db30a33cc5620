"""Tests for text file I/O with exact file names, and for the R dump format."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelfit.functions.numbers import format_duration, parse_vector
from panelfit.functions.paths import extract_file_stem
from panelfit.operators.model_inputs import assemble_inputs
from panelfit.sources.folders import Folder
from panelfit.sources.rdump import parse_inputs, write_inputs
from panelfit.sources.study_files import read_assignments, read_input_files
from panelfit.sources.tables import read_archived_inputs
from panelfit.sources.text_files import (
    _write_texts,
    find_files,
    list_files,
    read_lines,
    write_lines,
)
from tests.builders import read_tree, write_tree
from tests.compare import assert_same_rows

SPECIAL_CHAR_PATHS = [
    "top.csv",
    "_hidden/.dot",
    'A & É/1_食,"q" #+%20\'.csv',
    "a/b/Re:fresh[1]*{x}.gz",
]
SPECIAL_CHAR_PATHS += ["write=mine/_unfinished-business.csv"]


def test_lines_round_trip_with_special_characters_in_paths(
    spark, tmp_path, either_limits
):
    texts = ["", "é" * 700, "carriage\r", *(f"食 {i}" * (i % 7) for i in range(150))]
    rows = [
        (path, i + 1, text)
        for path in SPECIAL_CHAR_PATHS
        for i, text in enumerate(texts)
    ] + [("short", 1, "x")]
    lines = spark.createDataFrame(
        rows, "path string, line_no int, line string"
    ).repartition(3)
    write_lines(
        lines.withColumn("text", F.concat("line", F.lit("\n"))),
        str(tmp_path),
        ["line_no"],
    )
    assert read_tree(tmp_path) == {
        **dict.fromkeys(SPECIAL_CHAR_PATHS, "\n".join(texts) + "\n"),
        "short": "x\n",
    }

    write_tree(tmp_path, {"empty": "", "unended": "a\nb"})
    files = list_files(spark, f"file://{tmp_path}")
    assert ("empty", 0) in files.select("path", "size").collect()
    assert_same_rows(
        read_lines(files, str(tmp_path)).collect(),
        [*rows, ("unended", 1, "a"), ("unended", 2, "b")],
    )


def test_failed_write_preserves_existing_file(tmp_path):
    write_tree(tmp_path, {"A/x.csv": "old"})
    with pytest.raises(RuntimeError), Folder(str(tmp_path)).create("A/x.csv") as sink:
        sink.write(b"half")
        assert [entry[:2] for entry in Folder(str(tmp_path)).entries("A")] == [
            ("A/x.csv", 3)
        ]
        raise RuntimeError("stopped")
    assert read_tree(tmp_path) == {"A/x.csv": "old"}


def test_truncated_file_is_not_published(tmp_path):
    paths = ["whole", "cut off"]
    columns = {
        "path": paths,
        "segment": [None, None],
        "target": paths,
        "text": ["a", "b"],
        "is_last": [True, False],
    }
    with pytest.raises(EOFError):
        list(_write_texts(Folder(str(tmp_path)), "", iter([pa.record_batch(columns)])))
    assert read_tree(tmp_path) == {"whole": "a"}


def test_write_rejects_path_traversal(tmp_path):
    with pytest.raises(ValueError, match="leads out"):
        Folder(str(tmp_path / "study")).write_text("../x", "text")


def test_find_files_matches_only_normalized_paths_to_existing_files(spark, tmp_path):
    write_tree(tmp_path, {"study/A/x.R": "abc", "outside": ""})
    paths = [
        "A/x.R",
        "A//x.R",
        "/A/x.R",
        "../outside",
        "A",
        "A/x.R/y",
        "A/gone.R",
        "n" * 300,
        "a\0b",
        None,
    ]
    paths_df = spark.createDataFrame([(path,) for path in paths], "path string")
    mtime_ns = (tmp_path / "study/A/x.R").stat().st_mtime_ns
    assert find_files(paths_df, str(tmp_path / "study")).collect() == [
        ("A/x.R", 3, mtime_ns)
    ]


def test_missing_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        list_files(spark, str(tmp_path / "nowhere"))


def test_manifest_lines_are_filtered_by_byte_length_and_not_trimmed(spark, tmp_path):
    write_tree(tmp_path, {"list": '"\n\né\n—\nA/1_x.R \n'})
    for location in (tmp_path, tmp_path / "list"):
        assert_same_rows(
            read_assignments(spark, str(location)).collect(),
            [("list", 4, "—"), ("list", 5, "A/1_x.R ")],
        )


def test_rdump_parser_handles_valid_and_malformed_fields(spark, either_limits):
    cases = {
        "t <- 3": [3],
        "t <-\nc(1,\n  2.0, 3e0)\n": [1, 2, 3],
        "t <- c(1.5, NA, , 3000000000)": [None] * 4,
        "t <- c()": [],
        "t <- c(1,)": [1, None],
        "t <- c(1)\nt <- c(2, 3)": [2, 3],
        "t <- c(1)\nt <- c(2, 3": [1],
        "t <- c(1, 2,\nunits <- c(3)": None,
        "t <-\nunits <- 3": None,
        "T <- 1\nstart <- 2\n t <- 3": None,
        f"t <- c({'1, ' * 200}2)": [1] * 200 + [2],
        f"t <- c({'1, ' * 200}2,": None,
    }
    padded_cases = [
        (text, "x" * offset + "\n" + text)
        for text in cases
        for offset in range(240, 257)
    ]
    file_rows = [
        (f"{i}|{text}", content) for i, (text, content) in enumerate(padded_cases)
    ]
    files = spark.createDataFrame(file_rows, ["path", "content"])
    actual = assemble_inputs(parse_inputs(files)).select("path", "t").collect()
    assert_same_rows(
        [(path.split("|")[1], t) for path, t in actual],
        [(text, cases[text]) for text, _ in padded_cases],
    )


def test_model_inputs_round_trip(spark, odd_dir, tmp_path, either_limits):
    slices = read_archived_inputs(spark, odd_dir).where(F.isnotnull("upc_id"))
    write_inputs(slices, str(tmp_path))
    assert_same_rows(
        assemble_inputs(read_input_files(spark, str(tmp_path))).collect(),
        assemble_inputs(slices).collect(),
    )


@pytest.mark.parametrize(
    ("texts", "kind", "expected"),
    [
        (
            ["1", " -2.5\n", "", "1.2.3", "9" * 400],
            "double",
            [1, -2.5, None, None, None],
        ),
        (
            ["+1e2", ".5", "5.", "1d", "0x1p3", "inf", "nan", "1e999"],
            "double",
            [100, 0.5, 5, *[None] * 5],
        ),
        (
            [str(2**60 + 1), " -7", str(2**63), "1 2", "-"],
            "bigint",
            [2**60 + 1, -7, None, None, None],
        ),
        (
            [f"{2**60 + 1}.0", "4.00000119214e+11", "1e-40", "1e30"],
            "bigint",
            [2**60 + 1, 400000119214, None, None],
        ),
    ],
)
def test_parse_vector_accepts_only_finite_decimal_numbers(spark, texts, kind, expected):
    assert (
        spark.range(1).select(parse_vector(F.lit(texts), kind)).first()[0] == expected
    )


def test_formats_durations_and_extracts_file_stems(spark):
    durations = [
        format_duration(F.lit(seconds)) for seconds in (3725.5, 59.999, 0.0, 360000.0)
    ]
    assert spark.range(1).select(*durations).first() == (
        "1:02:05.50",
        "0:00:60.00",
        "0:00:00.00",
        "100:00:00.00",
    )
    stems = [
        extract_file_stem(F.lit(path))
        for path in ("A/1_Co..R", "a.b/c", "..rc", "A/.b.c", "A/")
    ]
    assert spark.range(1).select(*stems).first() == ("1_Co.", "c", "..rc", ".b", "")

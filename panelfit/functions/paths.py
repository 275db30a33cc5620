"""File naming conventions and path helpers for a study.

A group is ``<category>/<brand id>_<name>``. Its input is ``<group>.R``, the raw output of each chain
is ``<group>_<chain>.csv`` and its result is ``<group>.csv``.

Jobs that span several studies refer to another study's file as ``<full study path>/./<relative path>``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INPUT_SUFFIX = ".R"
RESULT_SUFFIX = ".csv"
STUDY_SEPARATOR = "/./"

_STUDY_PREFIX_PATTERN = r"(?s)^((?:\w+://|/).*?)/\./"


def split_study_path(path: str) -> tuple[str, str]:
    """Split a path into its study location (empty if it has no study prefix) and the path relative to that study."""
    match = re.match(_STUDY_PREFIX_PATTERN, path)
    return (match[1], path[match.end() :]) if match else ("", path)


def extract_study(path: Column | str) -> Column:
    return F.regexp_extract(path, _STUDY_PREFIX_PATTERN, 1)


def extract_study_prefix(path: Column | str) -> Column:
    return F.regexp_extract(path, _STUDY_PREFIX_PATTERN, 0)


def strip_study_prefix(path: Column | str) -> Column:
    return F.regexp_replace(path, _STUDY_PREFIX_PATTERN, "")


def to_full_path(path: Column | str) -> Column:
    """Replace the study separator in a path with a plain slash."""
    return F.regexp_replace(path, _STUDY_PREFIX_PATTERN, "$1/")


def folder_of(path: Column | str) -> Column:
    """Return the parent folder, which is the category, or an empty string if the path has no slash."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def extract_file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def strip_extension(path: Column | str) -> Column:
    """Remove the last extension from a path. Leading dots in the file name do not start an extension."""
    return F.regexp_replace(path, r"((?:^|/)\.*[^./][^/]*)\.[^./]*\z", "$1")


def extract_file_stem(path: Column | str) -> Column:
    return strip_extension(extract_file_name(path))


def strip_suffix(path: Column, suffix: str) -> Column:
    """Remove ``suffix`` from a path, returning null if the path does not end with it."""
    return F.when(path.endswith(suffix), F.left(path, F.length(path) - len(suffix)))


def add_suffix(group: Column | str, suffix: str) -> Column:
    return F.concat(group, F.lit(suffix))


def to_result_path(input_path: Column) -> Column:
    """Return the result path for an input file, or null if the path is not an input file."""
    return add_suffix(strip_suffix(input_path, INPUT_SUFFIX), RESULT_SUFFIX)


def extract_chain_number(path: Column | str, num_chains: int) -> Column:
    """Extract the chain number from a chain file path, returning null unless it is in 1..``num_chains``."""
    chain_number = F.nullif(
        F.regexp_extract(path, r"_([1-9][0-9]{0,8})\.csv\z", 1), F.lit("")
    ).cast("int")
    return F.when(chain_number <= num_chains, chain_number)


def strip_chain_suffix(path: Column | str) -> Column:
    return F.regexp_replace(path, r"_[0-9]+\.csv\z", "")


def group_file_stem(brand_id: Column, name: Column) -> Column:
    """Build ``<brand id>_<name>``, replacing spaces and path separators in the name with underscores."""
    safe_name = F.translate(F.coalesce(name, F.lit("")), " /\\", "___")
    return F.concat(brand_id.cast("bigint").cast("string"), F.lit("_"), safe_name)


def build_input_path(category: Column, brand_id: Column, name: Column) -> Column:
    return F.concat(
        category, F.lit("/"), group_file_stem(brand_id, name), F.lit(INPUT_SUFFIX)
    )

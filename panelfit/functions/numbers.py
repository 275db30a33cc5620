"""Helpers for parsing, validating, summing and formatting numbers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation. A plain cast would also accept "inf", "1d" and "0x1p3".
_NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def is_above(column_name: str, minimum: float | Column) -> Column:
    """Check that a column is finite and strictly above ``minimum``, in a form that supports predicate pushdown.

    Spark orders NaN above infinity, so the upper bound excludes both.
    """
    value = F.col(column_name)
    return value.isNotNull() & (value > minimum) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if it is invalid."""
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text).cast("double"))


def parse_numbers(texts: pa.Array) -> np.ndarray:
    """Parse an Arrow array like :func:`parse_number`, inside a task. Invalid values are non-finite instead of null."""
    texts = pc.ascii_trim_whitespace(texts)
    return (
        pc.if_else(pc.match_substring_regex(texts, _NUMBER_PATTERN), texts, "nan")
        .cast(pa.float64())
        .to_numpy()
    )


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ``text`` in any notation as ``int`` or ``bigint``, returning null if not an integer or out of range."""
    number = parse_number(text)
    # A double cannot represent every long id, so values like "4.00000119214e+11" are cast via decimal.
    decimal_value = F.when(
        (number == F.rint(number)) & (F.abs(number) < 1e19), text
    ).try_cast("decimal(38,18)")
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type)).when(
        decimal_value % 1 == 0, decimal_value.try_cast(data_type)
    )


def parse_vector(texts: Column, element_type: str) -> Column:
    """Parse a string array as ``element_type``. If all are plain decimals, one cast replaces per-element validation."""
    joined = F.array_join(texts, " ")
    direct_cast = texts.try_cast(f"array<{element_type}>")
    if element_type == "double":
        return F.when(
            joined.rlike(r"[^-0-9.\s]"), F.transform(texts, parse_number)
        ).otherwise(F.transform(direct_cast, finite_or_null))
    parsed_elements = F.transform(texts, lambda text: parse_integer(text, element_type))
    return F.when(joined.rlike(r"[^-0-9\s]"), parsed_elements).otherwise(direct_cast)


def round_to_cents(total: Column) -> Column:
    """Round a total to 2 decimal places so that summation order cannot affect threshold comparisons."""
    return F.round(total, 2)


def magnitude_bucket(value: Column) -> Column:
    """Return 0 for a finite value below 10^18, increasing by one for every additional 10 digits."""
    return F.greatest(F.floor((F.log10(F.abs(value)) - 8) / 10), F.lit(0))


def magnitude_scale(bucket: Column) -> Column:
    return F.pow(F.lit(1e10), bucket)


def to_scaled_decimal(value: Column) -> Column:
    """Scale a finite value by its magnitude bucket and cast to decimal. Sums and differences in a bucket are exact."""
    return (value / magnitude_scale(magnitude_bucket(value))).cast("decimal(37,10)")


def deterministic_sum(value: Column) -> Column:
    """Compute a sum, accurate to about 12 decimal places, that is bit-identical for any row order or partitioning.

    Each value is split into two integer parts, and doubles add integers exactly up to 2^53.
    """
    high_part = F.rint(value * 2.0**10)
    low_part = F.rint((value * 2.0**10 - high_part) * 2.0**30)
    return F.sum(high_part) / 2.0**10 + F.sum(low_part) / 2.0**40


def format_duration(seconds: Column) -> Column:
    """Format seconds as ``H:MM:SS.ss``. Rounding does not carry into minutes, so 59.999 becomes ``0:00:60.00``."""
    hours = F.floor(seconds / 3600).cast("string")
    minutes = F.lpad(F.floor(seconds % 3600 / 60).cast("string"), 2, "0")
    remaining_seconds = F.lpad(F.format_number(F.abs(seconds % 60), 2), 5, "0")
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), remaining_seconds)

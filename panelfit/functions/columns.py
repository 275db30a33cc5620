"""Column name helpers and the schema validation that jobs run before processing any data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

INTEGER_KIND = "a whole number"
NUMERIC_KIND = "a number"
STRING_KIND = "text"
TIMESTAMP_KIND = "a timestamp"


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def require_columns(
    df: DataFrame, table_name: str, required: Mapping[str, str]
) -> None:
    """Validate the schema, raising one error that lists every required column that is missing or has the wrong type."""
    column_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for name, kind in required.items():
        if name not in column_types:
            errors.append(f"required column {name} is absent")
        elif not _matches_type_kind(column_types[name], kind):
            errors.append(
                f"column {name} must be {kind}, not {column_types[name].simpleString()}"
            )
    if errors:
        raise ValueError(f"{table_name}: " + "; ".join(errors))


def _matches_type_kind(data_type: DataType, kind: str) -> bool:
    if kind == INTEGER_KIND and isinstance(data_type, DecimalType):
        return data_type.scale == 0
    accepted_types = {
        INTEGER_KIND: IntegralType,
        NUMERIC_KIND: NumericType,
        STRING_KIND: (StringType, VarcharType, CharType),
        TIMESTAMP_KIND: (TimestampType, TimestampNTZType),
    }
    return isinstance(data_type, accepted_types[kind])

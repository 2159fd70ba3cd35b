"""Selecting, extracting and casting multiple columns in one projection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from tallyfit.functions.names import column
from tallyfit.functions.numbers import to_number
from tallyfit.functions.text import null_if_empty


def get_column_range(df: DataFrame, first_col: str, last_col: str) -> list[str]:
    """Return the column names from ``first_col`` to ``last_col`` inclusive, in schema order."""
    columns = df.columns
    start = columns.index(first_col)
    stop = columns.index(last_col)
    if start > stop:
        raise ValueError(f"column {first_col!r} comes after {last_col!r}")
    return columns[start : stop + 1]


def cast_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to double. Values that aren't finite decimals become null."""
    return df.withColumns({name: to_number(column(name)) for name in columns})


def extract_fields(
    df: DataFrame, input_col: str, patterns: Mapping[str, str]
) -> DataFrame:
    """Add a column per regex with its first capture group in ``input_col``; null if no match.

    Use this to extract fields from line formats that have no dedicated parser.
    """
    text = column(input_col)
    return df.withColumns(
        {
            field: null_if_empty(regexp_extract(text, pattern, 1))
            for field, pattern in patterns.items()
        }
    )

"""Strict numeric parsing and finite-value checks.

Spark's cast also accepts ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats. In exported data
these indicate corrupt values, so strings are validated against a regex before casting.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, split, when

from tallyfit.functions.names import column

# An ASCII decimal with optional sign, decimal point, exponent and surrounding spaces.
# Possessive quantifiers prevent backtracking, so a long invalid cell fails in linear time.
_NUMBER = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_NON_NUMERIC_CELL = rf"(?<![^,])(?!{_NUMBER}(?:,|\z))[^,]*+"

# For input limited to these characters, Spark's cast accepts exactly the valid numeric cells.
_NUMBER_CHARACTERS_AND_COMMAS = r"\A[0-9.,eE+ -]*\z"


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    return coalesce(F.abs(value.cast("double")) < math.inf, lit(False))


def all_finite(column_names: Iterable[str]) -> Column:
    """Return true when all the given columns are finite."""
    return reduce(and_, (is_finite(column(name)) for name in column_names))


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    return when(is_finite(value), value.cast("double"))


def to_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it isn't a finite decimal."""
    value = text.try_cast("double")
    is_number = text.rlike(rf"\A{_NUMBER}\z") & (F.abs(value) < math.inf)
    return when(is_number, value)


def split_numbers(line: Column) -> Column:
    """Parse a comma-separated line into doubles; invalid cells become null or non-finite."""
    # Fast path: a cheap character check usually avoids a regex match per cell. A failed cast
    # costs more than that match, so lines with empty cells take the regex path.
    use_fast_path = line.rlike(_NUMBER_CHARACTERS_AND_COMMAS) & ~line.contains(",,")
    cleaned = when(use_fast_path, line).otherwise(
        regexp_replace(line, _NON_NUMERIC_CELL, "NaN")
    )
    return split(cleaned, ",").try_cast("array<double>")

"""String expressions for extracting delimited fields, searching from the end.

Greedy regexes such as ``^(.*) - -`` extract the same fields, but backtrack over the whole line and
are several times slower than these byte searches.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, octet_length, substring_index, translate


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def before_last(text: Column, delimiter: str) -> Column:
    """Return the substring before the last delimiter, or an empty string if there is none."""
    suffix = substring_index(text, delimiter, -1)
    prefix_length = octet_length(text) - octet_length(suffix) - len(delimiter.encode())
    return F.substring(text.cast("binary"), 1, prefix_length).cast("string")


def after_last(text: Column, delimiter: str, occurrence: int = 1) -> Column:
    """Return the substring after the n-th last delimiter, or null if there are fewer than n."""
    return nullif(substring_index(text, delimiter, -occurrence), text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, matching hostname comparison rules."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_all(text: Column, *substrings: str) -> Column:
    """Return true when the text contains every substring (literal, case-sensitive match)."""
    condition = lit(True)
    for substring in substrings:
        condition &= text.contains(substring)
    return condition

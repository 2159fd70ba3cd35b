"""Quoting helpers for data-derived column names that may contain dots or other punctuation."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote(name: str) -> str:
    """Backtick-quote a column name so Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def unquote(name: str) -> str:
    """Remove backtick quoting; unquoted names are returned unchanged."""
    return name[1:-1].replace("``", "`") if name.startswith("`") else name


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote(name))

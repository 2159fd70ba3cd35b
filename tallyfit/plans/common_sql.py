"""Shared SQL fragments for the ``*_sql`` modules.

Those modules contain DuckDB reference queries that define each job's expected output with default
arguments, using the same table names. The queries are kept simple and independent of the Spark
code. Tests compare each job against its query; the jobs themselves never run them.
"""


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a finite double, or null if it is invalid."""
    decimal_pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {decimal_pattern}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def side(key_column: str, train_share: float) -> str:
    """Return SQL that assigns a row to ``train`` or ``test`` by hashing its key with seed 42."""
    hash_fraction = f"('0x' || md5('42:' || {key_column})[1:8])::BIGINT / 4294967296"
    return f"CASE WHEN {hash_fraction} < {train_share} THEN 'train' ELSE 'test' END"


STATISTICS = (
    "avg(value) AS mean, stddev_samp(value) AS stddev, "
    "min(value) AS min_value, max(value) AS max_value"
)

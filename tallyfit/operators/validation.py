"""Validate string columns against documented ranges and quarantine invalid records."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    rint,
    struct,
    when,
)

from tallyfit.functions.names import column
from tallyfit.functions.numbers import to_number
from tallyfit.operators.rows import (
    filter_without_pushdown,
    with_empty_groups,
    with_metrics,
)
from tallyfit.sources.tables import write_table

NULL = "null"
NOT_NUMBER = "not_number"
OUT_OF_RANGE = "out_of_range"


@dataclass(frozen=True)
class ColumnRule:
    """Constraints on a column's values. Both bounds are inclusive.

    ``sum_of`` lists other validated columns that must sum to this one when all are numeric.
    """

    low: float
    high: float = math.inf
    whole: bool = False
    sum_of: tuple[str, ...] = ()

    def holds(self, parsed_values: Column, name: str) -> Column:
        """Check field ``name`` of a numeric struct against this rule; a null field yields null."""
        value = parsed_values[name]
        is_valid = value.between(self.low, self.high)
        if self.whole:
            is_valid &= value == rint(value)
        if self.sum_of:
            is_valid &= value == coalesce(
                sum(parsed_values[addend] for addend in self.sum_of), value
            )
        return is_valid


def find_invalid_rows(df: DataFrame, rules: Mapping[str, ColumnRule]) -> DataFrame:
    """Return invalid rows; ``problems`` lists each violation's ``column_name`` and ``problem``."""
    parsed_values = col("_numbers")
    parsed_df = df.withColumn(
        "_numbers", struct(*(to_number(column(n)).alias(n) for n in rules))
    )
    checks = {name: rule.holds(parsed_values, name) for name, rule in rules.items()}

    def validate_column(name: str) -> Column:
        problem = (
            when(column(name).isNull(), NULL)
            .when(parsed_values[name].isNull(), NOT_NUMBER)
            .when(~checks[name], OUT_OF_RANGE)
        )
        return struct(lit(name).alias("column_name"), problem.alias("problem"))

    # Valid rows evaluate a single predicate; the problems array is built only for invalid rows.
    invalid_df = filter_without_pushdown(
        parsed_df, ~reduce(and_, checks.values()).eqNullSafe(True)
    )
    problems = F.filter(
        array(*map(validate_column, rules)),
        lambda result: result["problem"].isNotNull(),
    )
    return invalid_df.withColumn("problems", problems).drop("_numbers")


def with_integer_key(
    df: DataFrame, key: str, quarantine_path: str | None = None
) -> DataFrame:
    """Return the records with an integer-valued key, casting the key to ``bigint``.

    Rejected records are written unchanged to ``quarantine_path``, if given.
    """
    raw_key = column(key).cast("string")
    # An ID column inferred as double has string values such as 7.0 or 1.2E7.
    key_from_double = when(
        to_number(raw_key) % 1 == 0, to_number(raw_key).try_cast("bigint")
    )
    parsed_key = coalesce(raw_key.try_cast("bigint"), key_from_double)
    if quarantine_path:
        write_table(df.filter(parsed_key.isNull()), quarantine_path)
    return filter_without_pushdown(
        df.withColumn(key, parsed_key), column(key).isNotNull()
    )


def validate(
    df: DataFrame, rules: Mapping[str, ColumnRule], quarantine_path: str
) -> DataFrame:
    """Quarantine invalid rows and return per-column counts of each validation outcome.

    The input is scanned once: rows are counted during the write, and violations are counted
    from the written quarantine table.
    """
    observed_df, observation = with_metrics(df, rows=count("*"))
    violations = write_table(
        find_invalid_rows(observed_df, rules), quarantine_path
    ).select(inline("problems"))

    problem = col("problem")
    return (
        with_empty_groups(violations, [(name,) for name in rules], "column_name string")
        .groupBy("column_name")
        .agg(
            count_if(problem == NULL).alias("null_count"),
            count_if(problem == NOT_NUMBER).alias("not_number"),
            count_if(problem == OUT_OF_RANGE).alias("out_of_range"),
            (observation.get["rows"] - count(problem)).alias("valid_count"),
        )
    )

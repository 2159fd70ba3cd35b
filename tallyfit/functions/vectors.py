"""Expressions over vectors stored as plain columns, in dense or sparse form."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    get,
    lit,
    sort_array,
    transform,
    when,
)

from tallyfit.functions.numbers import is_finite


@dataclass(frozen=True)
class StoredVector:
    """Names of the three columns that store one vector per row.

    A row with null ``indices`` is dense: ``entries`` is the vector and ``dim`` is ignored. Other
    rows are sparse vectors of size ``dim``, with ``entries`` at the 0-based ``indices``.
    Conversions are only meaningful for rows that pass ``is_valid``.
    """

    dim: str = "dim"
    indices: str = "indices"
    entries: str = "entries"

    def is_dense(self) -> Column:
        """Return true for rows in dense form."""
        return col(self.indices).isNull()

    def width(self) -> Column:
        """Return the vector dimension."""
        return when(self.is_dense(), array_size(self.entries)).otherwise(col(self.dim))

    def is_valid(self) -> Column:
        """Check for a positive dimension, finite entries and strictly increasing, valid indices."""
        has_valid_indices = (
            (array_size(self.indices) == array_size(self.entries))
            & forall(self.indices, lambda index: (index >= 0) & (index < col(self.dim)))
            & (sort_array(array_distinct(self.indices)) == col(self.indices))
        )
        valid = (
            (self.width() >= 1)
            & forall(self.entries, is_finite)
            & (self.is_dense() | has_valid_indices)
        )
        return coalesce(valid, lit(False))

    def dense(self) -> Column:
        """Convert to a dense array, in time linear in the vector dimension."""

        def pad_zeros_to(index: Column, num_preceding: Column) -> Column:
            prev_index = coalesce(get(self.indices, num_preceding - 1), lit(-1))
            return array_repeat(lit(0.0), index - prev_index - 1)

        segments = transform(
            self.entries,
            lambda entry, i: concat(
                pad_zeros_to(get(self.indices, i), i), array(entry)
            ),
        )
        trailing_zeros = pad_zeros_to(col(self.dim), array_size(self.indices))
        dense_values = concat(flatten(segments), trailing_zeros)
        return when(self.is_dense(), col(self.entries)).otherwise(dense_values)

    def nonzero_indices(self) -> Column:
        """Return the indices of nonzero values in ascending order."""
        indices = transform(
            self.entries,
            lambda entry, i: when(entry != 0, coalesce(get(self.indices, i), i)),
        )
        return array_compact(indices)

    def nonzero_entries(self) -> Column:
        """Return the nonzero values in index order."""
        return F.filter(self.entries, lambda entry: entry != 0)

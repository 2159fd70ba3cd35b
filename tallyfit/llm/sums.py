"""Element-wise summation of model-sized arrays across partitions."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_LANES = [f"lane_{i}" for i in range(16)]


def sum_arrays(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all batches into one array, using ``accumulate(batch, array)`` to add in place.

    Each task computes a partial sum, and a shuffle combines the partial sums in fixed-width chunks.
    Only the total is collected to the driver, regardless of the number of partitions.
    """
    size = math.prod(shape)
    chunked_shape = (-(-size // len(_LANES)), len(_LANES))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = np.zeros(chunked_shape)
        for batch in batches:
            accumulate(batch, chunks.reshape(-1)[:size].reshape(shape))
        nonzero_idx = np.flatnonzero(chunks.any(axis=1))
        yield pa.record_batch([nonzero_idx, *chunks[nonzero_idx].T], ["strip", *_LANES])

    schema = ", ".join(["strip long", *(f"{name} double" for name in _LANES)])
    sums = df.mapInArrow(sum_partition, schema).groupBy("strip").sum(*_LANES).toArrow()
    total = np.zeros(chunked_shape)
    total[sums[0].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    return total.reshape(-1)[:size].reshape(shape)

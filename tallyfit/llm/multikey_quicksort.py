"""Multikey quicksort (Bentley and Sedgewick, 1997) of the rows of a byte matrix."""

import numpy as np

from tallyfit.llm.blocks import counts_to_offsets, concat_ranges


def sort_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic sort order of the rows and the longest common prefix (LCP) array.

    Each LCP entry is the number of leading bytes a sorted row shares with the previous one.

    The row width must be a multiple of 8, since each key is eight bytes. Each range is partitioned
    three ways around a pivot key, and only the equal partition advances to the next key, so a
    common prefix is read once. All unsorted ranges are processed in one vectorized step.
    """
    keys = np.ascontiguousarray(rows).view(">u8").astype(np.uint64)
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        row_indices = order[positions]
        values = keys[row_indices, np.repeat(depths, sizes)]
        offsets = counts_to_offsets(sizes)
        pivots = np.repeat(values[offsets[:-1] + rng.integers(sizes)], sizes)

        partitions = []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            selected = np.flatnonzero(mask)
            counts = np.diff(np.searchsorted(selected, offsets))
            order[concat_ranges(starts, counts)] = row_indices[selected]
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))

    sorted_rows = rows[order]
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = sorted_rows[1:] != sorted_rows[:-1]
    return order, mismatches.argmax(axis=1)

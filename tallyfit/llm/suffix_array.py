"""Task-side logic for the distributed suffix array: select suffixes and sort a single bucket.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the
position, early in the window, whose next eight bytes have the smallest hash. Equal windows have
their anchor at the same offset, and adjacent windows usually share an anchor. Sorting only the
suffixes that start at anchors, each with its preceding bytes, therefore finds every duplicate
window. For 200-byte windows, that is one suffix in 69.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyfit.llm.blocks import Block, splitmix64_mix, iter_text_slices
from tallyfit.llm.multikey_quicksort import sort_rows

SUFFIX_FIELDS = (
    "bucket int, divided boolean, start int, anchor int, copies int, context binary"
)
MATCH_FIELDS = "start int, end int, digest binary"

_SALT_BYTES = 4
_STRIPE = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)
MAX_LENGTH = 1 << 14


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` bytes and the anchors that represent them."""

    length: int

    def __post_init__(self) -> None:
        if not 16 <= self.length <= MAX_LENGTH:
            raise ValueError(f"a repeat must be from 16 to {MAX_LENGTH} bytes long")

    @property
    def lead(self) -> int:
        """Byte length of the prefix used to bucket a suffix, contained in all of its windows."""
        return max(8, self.length // 24 * 8)

    @property
    def reach(self) -> int:
        """Maximum byte offset of an anchor within its window."""
        return self.length - self.lead

    @property
    def key_type(self) -> str:
        """NumPy dtype of a range key: the prefix, then a salt for splitting skewed prefixes."""
        return f"S{self.lead + _SALT_BYTES}"

    def runs(self, block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, counts, anchors) per stripe for runs of windows that share an anchor."""
        text_sizes = np.diff(block.edges)
        window_counts = np.maximum(text_sizes - self.length, 0)
        mask_lengths = np.column_stack(
            [window_counts, text_sizes - window_counts]
        ).ravel()
        valid_mask = np.repeat(np.tile([True, False], len(text_sizes)), mask_lengths)[
            : -self.length
        ]

        for offset in range(0, len(valid_mask), _STRIPE):
            valid = valid_mask[offset : offset + _STRIPE]
            ranks = block.wide[offset : offset + len(valid) + self.reach] * np.uint64(
                0x9E3779B97F4A7C15
            )
            ranks = ranks & ~_POSITION_MASK | np.arange(len(ranks), dtype=np.uint64)
            width = 1
            while step := min(width, self.reach + 1 - width):
                ranks = np.minimum(ranks[:-step], ranks[step:])
                width = width + step
            is_boundary = (ranks[1:] != ranks[:-1]) | (valid[1:] != valid[:-1])
            bounds = np.concatenate(
                [[0], np.flatnonzero(is_boundary) + 1, [len(valid)]]
            )
            starts = bounds[:-1][valid[bounds[:-1]]]
            counts = np.diff(bounds)[valid[bounds[:-1]]]
            if len(starts):
                yield offset + starts, counts, offset + (
                    ranks[starts] & _POSITION_MASK
                ).astype(np.int64)

    def range_keys(
        self, block: Block, anchors: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Build suffix range keys. The salt depends only on the document's seed and the offset."""
        doc_idx = np.searchsorted(block.edges, anchors, "right") - 1
        salt_seeds = seeds[doc_idx] + (anchors - block.edges[doc_idx]) // _STRIPE
        salts = (
            splitmix64_mix(salt_seeds.view(np.uint64))
            .view(np.uint8)
            .reshape(-1, 8)[:, :_SALT_BYTES]
        )
        prefixes = sliding_window_view(block.data, self.lead)[anchors]
        return np.hstack([prefixes, salts]).view(self.key_type).ravel()

    def all_range_keys(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``range_key`` of every anchored suffix in rows of ``text`` and ``seed``."""
        for batch, block in _iter_blocks(batches):
            for _, _, anchors in self.runs(block):
                keys = self.range_keys(block, anchors, batch["seed"].to_numpy())
                keys = pa.array(keys, pa.binary(keys.itemsize)).cast(pa.binary())
                yield pa.record_batch({"range_key": keys})


@dataclass(frozen=True)
class Buckets:
    """Range partitioner for suffixes. ``divided`` holds the prefixes that span multiple buckets."""

    windows: Windows
    splitters: np.ndarray
    divided: np.ndarray

    @classmethod
    def between(cls, windows: Windows, quantiles: list[bytes]) -> "Buckets":
        """Build buckets from sampled keys, splitting a prefix only if it alone overflows one."""
        splitters = []
        skewed_prefixes = set()
        prev_prefix = None
        for key in sorted(quantiles):
            prefix = key[: windows.lead]
            splitters.append(key if prefix == prev_prefix else prefix)
            skewed_prefixes |= {prefix} & {prev_prefix}
            prev_prefix = prefix
        sorted_prefixes = np.array(sorted(skewed_prefixes), f"S{windows.lead}")
        return cls(windows, np.array(splitters, windows.key_type), sorted_prefixes)

    def __len__(self) -> int:
        return len(self.splitters) + 1

    def deal(
        self, bucket_range: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the suffixes in ``bucket_range`` from rows of ``key``, ``text`` and ``seed``.

        ``context`` contains all windows of a suffix. Periodic text produces consecutive identical
        contexts; only the first is emitted, with the run length in ``copies``.
        """
        for batch, block in _iter_blocks(batches):
            stripes = [
                self._deal(bucket_range, batch, block, *run)
                for run in self.windows.runs(block)
            ]
            if stripes:
                yield pa.concat_batches(stripes)

    def _deal(
        self, bucket_range, batch, block, run_starts, counts, anchors
    ) -> pa.RecordBatch:
        keys = self.windows.range_keys(block, anchors, batch["seed"].to_numpy())
        buckets = np.searchsorted(self.splitters, keys, "right")
        selected = np.flatnonzero(
            (bucket_range.start <= buckets) & (buckets < bucket_range.stop)
        )
        starts = run_starts[selected]
        stops = (run_starts + counts)[selected]
        bounds = zip(starts.tolist(), (stops + self.windows.length - 1).tolist())
        contexts = np.array([block.raw[start:end] for start, end in bounds], object)

        is_first = np.diff(buckets[selected], prepend=-1) != 0
        is_first[1:] |= (starts[1:] != stops[:-1]) | (contexts[1:] != contexts[:-1])
        selected = selected[is_first]
        doc_idx = np.searchsorted(block.edges, run_starts[selected], "right") - 1
        prefixes = keys[selected].astype(self.divided.dtype)
        columns = {
            "key": batch["key"].take(doc_idx),
            "bucket": (buckets[selected] - bucket_range.start).astype(np.int32),
            "divided": self.divided.searchsorted(prefixes, "right")
            > self.divided.searchsorted(prefixes),
            "start": (run_starts[selected] - block.edges[doc_idx]).astype(np.int32),
            "anchor": (anchors - run_starts)[selected].astype(np.int32),
            "copies": np.diff(np.flatnonzero(is_first), append=len(is_first)).astype(
                np.int32
            ),
            "context": pa.array(contexts[is_first], pa.binary()),
        }
        return pa.record_batch(columns)


def search_bucket(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and yield ``start`` to ``end`` byte ranges by document ``key``.

    A range with a null ``digest`` is covered by windows duplicated within the bucket. A range with
    a digest is a window of a skewed prefix, emitted once per bucket for cross-bucket comparison.
    """
    batches = list(batches)
    if not batches:
        return
    suffixes = pa.concat_batches(batches)
    contexts = Block.of(suffixes["context"])
    lookahead, lookbehind = (
        -(-width // 8) * 8 for width in (windows.length, windows.reach)
    )
    data = np.pad(contexts.data, (lookbehind, lookahead))
    positions = contexts.edges[:-1] + suffixes["anchor"].to_numpy()
    order, forward_lcp = sort_rows(
        sliding_window_view(data, lookahead)[positions + lookbehind]
    )

    # Only a suffix that shares its prefix with another can have a duplicate window.
    is_skewed = suffixes["divided"].to_numpy(zero_copy_only=False)
    copies = suffixes["copies"].to_numpy()
    is_candidate = forward_lcp >= windows.lead
    is_candidate = (
        is_candidate | np.roll(is_candidate, -1) | (is_skewed | (copies > 1))[order]
    )
    order = order[is_candidate]
    forward_lcp = forward_lcp[is_candidate]
    backward_order, backward_lcp = sort_rows(
        sliding_window_view(data, lookbehind)[positions[order], ::-1]
    )

    keys = suffixes["key"].take(order)
    is_skewed = is_skewed[order]
    copies = copies[order]
    starts = suffixes["start"].to_numpy()[order]
    anchors = suffixes["anchor"].to_numpy()[order]
    counts = np.diff(contexts.edges)[order] - windows.length
    first_match = np.where(copies > 1, 0, counts)
    last_match = np.where(copies > 1, copies * counts - 1, -1)
    for anchor_offset in range(windows.reach + 1):
        # Windows with this anchor offset are equal if they tie in both sort orders.
        group_ids = np.cumsum(forward_lcp < windows.length - anchor_offset) * (
            len(order) + 1
        )
        group_ids[backward_order] += np.cumsum(backward_lcp < anchor_offset)
        window_idx = anchors - anchor_offset
        suffix_idx = np.flatnonzero((0 <= window_idx) & (window_idx < counts))
        _, first_idx, inverse, group_sizes = np.unique(
            group_ids[suffix_idx], True, True, True
        )
        duplicates = suffix_idx[group_sizes[inverse] > 1]
        first_match[duplicates] = np.minimum(
            first_match[duplicates], window_idx[duplicates]
        )
        last_match[duplicates] = np.maximum(
            last_match[duplicates], window_idx[duplicates]
        )

        representatives = suffix_idx[first_idx][is_skewed[suffix_idx[first_idx]]]
        if len(representatives):
            offsets = (positions[order[representatives]] - anchor_offset).tolist()
            substrings = (
                contexts.raw[offset : offset + windows.length] for offset in offsets
            )
            digests = [hashlib.sha256(substring).digest() for substring in substrings]
            doc_offsets = (starts + window_idx)[representatives]
            yield _build_match_batch(
                keys.take(representatives),
                doc_offsets,
                doc_offsets + windows.length,
                digests,
            )

    # The windows of a suffix overlap, so its first and last match bound one contiguous range.
    matched = np.flatnonzero(last_match >= 0)
    ends = (starts + last_match + windows.length)[matched]
    yield _build_match_batch(
        keys.take(matched), (starts + first_match)[matched], ends, [None] * len(matched)
    )


def _build_match_batch(
    keys: pa.Array, starts: np.ndarray, ends: np.ndarray, digests: list
) -> pa.RecordBatch:
    columns = [
        keys,
        starts.astype(np.int32),
        ends.astype(np.int32),
        pa.array(digests, pa.binary()),
    ]
    return pa.record_batch(columns, ["key", "start", "end", "digest"])


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Block]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice], Block.of(batch["text"][row_slice])

"""Executor-side vectorized tokenization of text batches packed into a single byte buffer.

Tasks process about a megabyte of text at a time. A longer text gets its own block, so task memory
scales with the longest document rather than the partition size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
_LONG_SPAN = 32

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets; empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty = np.flatnonzero(np.diff(offsets))
    sums[nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[nonempty], dtype=sums.dtype
    )
    return sums


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices that split an array of non-null texts into blocks."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def make_block_udf(
    setup: Callable[[], Callable[[pa.Array], dict]],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps non-null texts to structs with the given ``schema``.

    ``setup`` runs once per task and returns a function that computes the fields for one block.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_block = setup()
        for texts in batches:
            for chunk in iter_text_slices(texts, max_bytes):
                yield pa.record_batch(process_block(texts[chunk])).to_struct_array()

    return arrow_udf(process_batches, schema)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Block:
    """A buffer of newline-terminated texts. Text ``i`` starts at byte offset ``edges[i]``."""

    raw: bytes
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Block":
        """Concatenate non-null texts, padding with newlines so eight-byte reads stay in bounds."""
        encoded_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        lengths = pc.binary_length(texts).to_numpy()
        return cls(
            b"\n".join([*encoded_texts, b"\n" * 8]), counts_to_offsets(lengths + 1)
        )

    @property
    def data(self) -> np.ndarray:
        """A uint8 view of the buffer."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def wide(self) -> np.ndarray:
        """An overlapping little-endian uint64 view of the buffer, with a one-byte stride."""
        return np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def ascii_lower(self) -> "Block":
        """Return a copy with ASCII letters lowercased."""
        return Block(self.raw.lower(), self.edges)

    def among(self, lookup_table: bytes) -> np.ndarray:
        """Build a boolean mask by mapping each byte through a 256-entry 0/1 lookup table."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def words(self) -> "Spans":
        """Tokenize on ASCII whitespace."""
        return self.runs(self.among(_NOT_SPACE))

    def terms(self) -> "Spans":
        """Tokenize into runs of letters and digits, in any script."""
        data = self.data
        mask = self.among(_ALPHANUMERIC).copy()
        # Exclude multi-byte spaces and punctuation: U+0080-00BF, U+2000-203F and U+3000-303F.
        two_byte = np.flatnonzero(data == 0xC2)
        three_byte = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
        mask[
            np.concatenate(
                [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
            )
        ] = False
        return self.runs(mask)

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal spans where ``mask`` is true. The mask must be false at newlines."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Spans(self, starts, ends, np.searchsorted(starts, self.edges))


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a block. The spans of text ``i`` start at index ``edges[i]``."""

    block: Block
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.edges)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.edges) - 1), self.counts)

    def heads(self) -> np.ndarray:
        """Return each span's first eight bytes as a zero-padded little-endian uint64."""
        return (
            self.block.wide[self.starts]
            & _PREFIX_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Compute an unsigned 64-bit hash of each span's bytes."""
        lengths = self.ends - self.starts
        hashes = splitmix64_mix(
            self.heads() + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        active = np.arange(len(lengths))
        for offset in range(8, _LONG_SPAN, 8):
            active = active[lengths[active] > offset]
            chunk = self.block.wide[self.starts[active] + offset]
            chunk &= _PREFIX_MASKS[np.minimum(lengths[active] - offset, 8)]
            hashes[active] = splitmix64_mix(hashes[active] ^ chunk)
        active = active[lengths[active] > _LONG_SPAN]
        hashes[active] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.pieces(active)), np.uint64
        )
        return hashes

    def pieces(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the selected spans."""
        raw = self.block.raw
        bounds = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [raw[start:end] for start, end in bounds]

    def character_offsets(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each selected span within its text, in code points."""
        continuation_offsets = np.flatnonzero(self.block.data & 0xC0 == 0x80)
        text_starts = self.block.edges[
            np.searchsorted(self.edges, indices, "right") - 1
        ]
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (text_starts, self.starts[indices], self.ends[indices])
        )
        return starts - text_starts, ends - text_starts


def tokenize_lowercase(texts: pa.Array) -> Spans:
    """Tokenize non-null, valid UTF-8 texts into lowercase alphanumeric terms."""
    return Block.of(pc.utf8_lower(texts)).terms()

"""Public tokenizer vocabularies, loaded from files and shipped to executors."""

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken

from tallyfit.llm.blocks import Block, Spans, counts_to_offsets, sum_segments

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_WHITESPACE_RUN = 200_000
_MAX_CACHED_PIECES = 1 << 19

# Lookup table of UTF-8 lead bytes that never start a whitespace character.
_NON_SPACE_LEAD_BYTES = bytes(
    32 < byte < 127 or (byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3))
    for byte in range(256)
)


class TokenCache:
    """Caches token ids per distinct text piece. Cleared entirely once it exceeds its size limit."""

    def __init__(self) -> None:
        self._known = pd.Index([], np.uint64)
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def tokens(
        self,
        pieces: Spans,
        hashes: np.ndarray,
        encode: Callable[[list[str]], Iterable[list[int]]],
    ) -> pa.ListArray:
        """Return the token ids of each piece of valid text, encoding only cache misses."""
        if len(self._known) > _MAX_CACHED_PIECES:
            self._known, self._tokens = self._known[:0], self._tokens[:0]
        indices = self._known.get_indexer(hashes)
        misses = np.flatnonzero(indices < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        indices[misses] = len(self._known) + inverse

        encoded = list(
            encode([piece.decode() for piece in pieces.pieces(misses[first_indices])])
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        new_tokens = pa.ListArray.from_arrays(
            counts_to_offsets(list(map(len, encoded))), ids
        )
        self._known = self._known.append(pd.Index(new_hashes))
        self._tokens = pa.concat_arrays([self._tokens, new_tokens])
        return self._tokens.take(indices)


class RankTokenizer:
    """A byte-level BPE tokenizer from a ``.tiktoken`` file."""

    def __init__(self, content: bytes) -> None:
        lines = map(bytes.split, content.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        self._cache = TokenCache()

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids."""
        if len(text) <= _MAX_WHITESPACE_RUN:
            return self._encoding.encode_ordinary(text)
        # Split long whitespace runs: the regex overflows its stack at about a million characters.
        offsets = range(_MAX_WHITESPACE_RUN, len(text), _MAX_WHITESPACE_RUN)
        splits = [
            pos for pos in offsets if text[pos - _MAX_WHITESPACE_RUN : pos].isspace()
        ]
        tokens = []
        for start, end in pairwise([0, *splits, len(text)]):
            tokens += self._encoding.encode_ordinary(text[start:end])
        return tokens

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each valid text.

        The pattern always splits before a space followed by non-whitespace, so the pieces between
        those boundaries can be encoded independently, and most of them are cache hits.
        """
        block = Block.of(texts)
        is_boundary = (block.data[:-1] == ord(" ")) & block.among(
            _NON_SPACE_LEAD_BYTES
        )[1:]
        is_boundary[block.edges[:-1]] = True
        starts = np.flatnonzero(is_boundary)
        ends = np.roll(starts, -1)
        offsets = np.searchsorted(starts, block.edges)
        ends[offsets[1:] - 1] = block.edges[1:] - 1
        pieces = Spans(block, starts, ends, offsets)
        tokens = self._cache.tokens(pieces, pieces.hashes(), partial(map, self.encode))
        return sum_segments(tokens.value_lengths().to_numpy(), offsets)

    def encode_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Encode each word as if preceded by a space."""
        return (self._encoding.encode_ordinary(" " + word) for word in words)

    def byte_tokens(self) -> np.ndarray:
        """Return a mask, indexed by token id, of tokens that are not valid UTF-8 on their own."""
        is_byte_token = np.zeros(max(self._ranks.values()) + 1, bool)
        for token, rank in self._ranks.items():
            is_byte_token[rank] = token.decode(errors="ignore").encode() != token
        return is_byte_token


class PieceTokenizer:
    """A SentencePiece tokenizer from a ``.model`` file."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=content, num_threads=1
        )

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids."""
        return self._model.encode(text)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each valid text."""
        return np.array(
            [len(self.encode(text)) for text in texts.to_pylist()], np.int64
        )

    def encode_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Encode each word as if preceded by a space."""
        return iter(self._model.encode(list(words)))

    def byte_tokens(self) -> np.ndarray:
        """Return a mask, indexed by token id, of byte-fallback and unknown tokens."""
        ids = list(range(len(self._model)))
        return np.array(self._model.is_byte(ids)) | np.array(
            self._model.is_unknown(ids)
        )


_FORMATS = {".tiktoken": RankTokenizer, ".model": PieceTokenizer}


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary file's name and content, held in memory so executors don't need the file."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` or ``.model`` file from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if path.suffix not in _FORMATS or path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is no {' or '.join(_FORMATS)} file of a usual size"
            )
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The file stem plus a content hash, so the version changes whenever the file does."""
        return f"{Path(self.name).stem}@{hashlib.sha256(self.content).hexdigest()[:8]}"

    def tokenizer(self) -> RankTokenizer | PieceTokenizer:
        """Build the tokenizer. This is relatively slow, so call it once per task."""
        return _FORMATS[Path(self.name).suffix](self.content)

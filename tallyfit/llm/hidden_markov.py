"""Document scoring with a hidden Markov language model.

Each text is tokenized into ASCII-lowercased words followed by an end token. The most frequent
tokens get dedicated emission symbols. All others map to a single rare symbol and share its
probability according to their training corpus counts. Tokens are identified by a 64-bit hash.

Baum-Welch training runs over all training text: each task accumulates its expected counts, the
counts are summed across partitions, and only the model-sized totals are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from tallyfit.llm.blocks import (
    Block,
    counts_to_offsets,
    make_block_udf,
    slice_by_size,
    concat_ranges,
    sum_segments,
    iter_text_slices,
)
from tallyfit.llm.chains import PackedSequences
from tallyfit.llm.documents import deterministic_uniform, text_bytes
from tallyfit.llm.sums import sum_arrays
from tallyfit.sources.workspace import materialize, materialize_as_parquet

SMOOTHING = 0.1

_END_TOKEN = 0
_BLOCK_BYTES = 1 << 22
_TOKEN_BATCH_SIZE = 1 << 18
# Training splits sequences at this length to bound memory use. Scoring uses full sequences.
_TRAINING_SEQUENCE_LENGTH = 512


@dataclass(frozen=True)
class Lexicon:
    """The size-limited vocabulary subset sent to every task, in descending frequency order."""

    tokens: np.ndarray
    counts: np.ndarray
    symbols: int
    total: int
    distinct: int

    def kinds(self) -> np.ndarray:
        """Count the distinct tokens per symbol. The rare symbol includes the unknown token."""
        return np.append(np.ones(self.symbols), self.distinct - self.symbols + 1)

    def masses(self) -> np.ndarray:
        """Return the smoothed count of each symbol."""
        frequent_counts = self.counts[: self.symbols]
        return (
            np.append(frequent_counts, self.total - frequent_counts.sum())
            + SMOOTHING * self.kinds()
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Start, transition (``moves``) and emission probabilities. Emissions are symbols by states."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, lexicon: Lexicon, states: int, seed: int) -> "HiddenMarkovModel":
        """Initialize with sticky transitions and randomly perturbed unigram emissions per state."""
        noise = np.random.default_rng(seed).lognormal(
            0, 0.7, (lexicon.symbols + 1, states)
        )
        emissions = lexicon.masses()[:, None] * noise
        transitions = 0.99 * np.eye(states) + 0.01 / states
        return cls(
            np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, lexicon: Lexicon, counts: np.ndarray) -> "HiddenMarkovModel":
        """Run the M-step. With one state, this reduces to the smoothed unigram model."""
        start, transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        start = start[0] + SMOOTHING
        transitions = transitions + SMOOTHING
        occupancy = emissions.sum(axis=0) + SMOOTHING
        # A token seen once says little about its state, so redistribute one count per symbol
        # across all states.
        discount = np.minimum(emissions.sum(axis=1), 1)
        emissions = (
            emissions * (1 - discount / np.maximum(emissions.sum(axis=1), 1))[:, None]
        )
        emissions += np.outer(
            discount + SMOOTHING * lexicon.kinds(), occupancy / occupancy.sum()
        )
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(start / start.sum(), transitions, emissions / emissions.sum(axis=0))

    def add_counts(self, batch: pa.RecordBatch, counts: np.ndarray) -> None:
        """Run the E-step on the ``symbols`` column, accumulating into ``counts`` in place.

        ``counts`` stacks the start, transition and emission counts.
        """
        start, transitions, emissions = (
            array.astype(np.float32)
            for array in (self.start, self.moves, self.emissions)
        )
        symbols = batch["symbols"].flatten().to_numpy()
        lengths = batch["symbols"].value_lengths().to_numpy()
        chunk_counts = -(-lengths // _TRAINING_SEQUENCE_LENGTH)
        remaining = np.repeat(
            lengths, chunk_counts
        ) - _TRAINING_SEQUENCE_LENGTH * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        lengths = np.minimum(remaining, _TRAINING_SEQUENCE_LENGTH)

        start_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + len(start)]
        )
        for batch_slice in slice_by_size(lengths, _TOKEN_BATCH_SIZE // 2):
            sequences = PackedSequences(lengths[batch_slice])
            batch_symbols, symbols = np.split(symbols, [lengths[batch_slice].sum()])
            packed = sequences.pack(batch_symbols).astype(np.intp)
            posteriors = sequences.posteriors(
                emissions.take(packed, axis=0), start, transitions
            )
            start_counts += posteriors.starts
            transition_counts += posteriors.transitions
            emission_counts += np.array(
                [
                    np.bincount(packed, p, len(emission_counts))
                    for p in posteriors.states.T
                ]
            ).T

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each symbol sequence delimited by ``offsets``."""
        lengths = np.diff(offsets)
        scores = np.empty(len(offsets) - 1)
        length_order = np.argsort(lengths)
        for batch_slice in slice_by_size(lengths[length_order], _TOKEN_BATCH_SIZE):
            indices = length_order[batch_slice]
            sequences = PackedSequences(lengths[indices])
            packed = sequences.pack(
                symbols[concat_ranges(offsets[indices], lengths[indices])]
            )
            scales = sequences.forward(
                self.emissions.take(packed, axis=0), self.start, self.moves
            )
            scores[indices] = sum_segments(
                sequences.unpack(np.log10(scales)), counts_to_offsets(lengths[indices])
            )
        return scores


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` is the full vocabulary, a table of ``token`` and ``count``."""

    counts: DataFrame
    lexicon: Lexicon
    chain: HiddenMarkovModel


def fit_language_model(
    docs: DataFrame,
    states: int = 12,
    iterations: int = 4,
    symbols: int = 32_767,
    shared_tokens: int = 500_000,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary and train the hidden Markov model on all documents.

    The top ``symbols`` tokens, at most 32,767, get dedicated emissions. Counts for the top
    ``shared_tokens`` are sent to every task and the rest are joined, which affects performance but
    not scores. Null text is treated as empty. With no input, the model has only the unknown token.
    """
    if not 0 <= symbols <= min(shared_tokens, np.iinfo(np.int16).max):
        raise ValueError("symbols must not exceed shared_tokens or 32,767")
    texts = docs.select(text_bytes().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = materialize_as_parquet(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )
    total, distinct = counts.agg(zeroifnull(F.sum("count")), F.count("*")).first()
    top_tokens = _get_top_tokens(counts, shared_tokens)
    lexicon = Lexicon(
        top_tokens[0].to_numpy(),
        top_tokens[1].to_numpy(),
        min(symbols, distinct),
        total,
        distinct,
    )

    encode_udf = make_block_udf(
        partial(_make_encoder, lexicon.tokens[: lexicon.symbols]),
        "symbols array<short>",
    )
    encoded = materialize(texts.select(encode_udf("text")["symbols"].alias("symbols")))
    hmm = HiddenMarkovModel.initial(lexicon, states, seed)
    for _ in range(iterations):
        expected_counts = sum_arrays(
            encoded, hmm.add_counts, (states + lexicon.symbols + 2, states)
        )
        hmm = HiddenMarkovModel.from_counts(lexicon, expected_counts)
    return LanguageModel(counts, lexicon, hmm)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

    ``score`` is the model's log10 probability of the full text, ``base_score`` is that of the
    smoothed unigram model, and ``n_known`` counts the tokens seen in training. Null text is treated
    as empty, so it contains only the end token.
    """
    schema = (
        "n_tokens long, common double, rare double, chain double, unseen array<long>"
    )
    score_udf = make_block_udf(
        partial(_make_scorer, model.lexicon, model.chain), schema, _BLOCK_BYTES
    )
    scored = docs.select("doc_id", score_udf(text_bytes()).alias("sums")).select(
        "doc_id", "sums.*"
    )
    scored = materialize_as_parquet(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )

    # Out-of-lexicon tokens were scored as unknown. Join the full vocabulary to correct them.
    matched_tokens = scored.select("row", explode("unseen").alias("token")).join(
        model.counts, "token"
    )
    gain = F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain")
    corrections = matched_tokens.groupBy("row").agg(F.count("*").alias("found"), gain)
    rare_score = col("rare") + zeroifnull("gain")
    joined = scored.withColumn("unseen", size("unseen")).join(
        corrections, "row", "left"
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - col("unseen") + zeroifnull("found")).alias("n_known"),
        (col("common") + rare_score).alias("base_score"),
        (col("chain") + rare_score).alias("score"),
    )


def _get_top_tokens(counts: DataFrame, k: int) -> pa.Table:
    """Return the ``k`` most frequent tokens in descending order, breaking ties by hash.

    A plain top-k would send ``k`` rows from every partition to one task. Prefiltering with a
    histogram of the counts reduces this to little more than ``k`` rows in total.
    """
    histogram = (
        counts.groupBy("count").agg(F.count("*")).orderBy(desc("count")).limit(k)
    )
    remaining = k
    for count, num_tokens in histogram.collect():
        if num_tokens >= remaining:
            is_sampled_tie = (col("count") == count) & (
                deterministic_uniform("token") * num_tokens < 1.2 * remaining + 50
            )
            counts = counts.where((col("count") > count) | is_sampled_tie)
            break
        remaining -= num_tokens
    return (
        counts.orderBy(desc("count"), deterministic_uniform("token")).limit(k).toArrow()
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes of all texts and the offsets delimiting each text."""
    words = Block.of(texts).ascii_lower().words()
    tokens = np.insert(words.hashes().view(np.int64), words.edges[1:], _END_TOKEN)
    return tokens, words.edges + np.arange(len(words.edges))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_text_slices(batch["text"], _BLOCK_BYTES):
            token_counts = np.unique(
                _tokens(batch["text"][batch_slice])[0], return_counts=True
            )
            yield pa.record_batch(list(token_counts), ["token", "count"])


def _make_encoder(own_symbols: np.ndarray):
    index = pd.Index(own_symbols)

    def encode(texts: pa.Array) -> dict:
        tokens, offsets = _tokens(texts)
        ranks = index.get_indexer(tokens).astype(np.int16)
        ranks[ranks < 0] = len(index)
        return {"symbols": pa.ListArray.from_arrays(offsets, ranks)}

    return encode


def _make_scorer(lexicon: Lexicon, chain: HiddenMarkovModel):
    # The lookup arrays are indexed by token rank. The last entry is for out-of-lexicon tokens.
    index = pd.Index(lexicon.tokens)
    smoothed_counts = lexicon.masses()
    rank_to_symbol = np.minimum(np.arange(len(index) + 1), lexicon.symbols)
    symbol_log_probs = np.log10(smoothed_counts / smoothed_counts.sum())[rank_to_symbol]
    conditional_log_probs = np.log10(
        (np.append(lexicon.counts, 0) + SMOOTHING) / smoothed_counts[rank_to_symbol]
    )

    def score(texts: pa.Array) -> dict:
        tokens, offsets = _tokens(texts)
        ranks = index.get_indexer(tokens)
        unseen_indices = np.flatnonzero(ranks < 0)
        return {
            "n_tokens": np.diff(offsets),
            "common": sum_segments(symbol_log_probs[ranks], offsets),
            "rare": sum_segments(conditional_log_probs[ranks], offsets),
            "chain": chain.log10_likelihoods(rank_to_symbol[ranks], offsets),
            "unseen": pa.ListArray.from_arrays(
                np.searchsorted(unseen_indices, offsets), tokens[unseen_indices]
            ),
        }

    return score

"""Tests for training and scoring with the hidden Markov language model."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tallyfit.llm.blocks import Block
from tallyfit.llm.hidden_markov import fit_language_model, score_texts
from tests.llm import brute_force as bf
from tests.llm.corpora import TextGenerator, make_documents, make_edge_case_documents


@pytest.fixture(scope="module")
def texts() -> list[str]:
    generators = [
        TextGenerator("ka ro mi te su", 1),
        TextGenerator("zu fe lo ba ni", 2),
    ]
    return [generators[n % 2].text(5 + 9 * n) for n in range(80)]


def scores(spark, texts, model) -> list:
    return score_texts(make_documents(spark, texts), model).orderBy("doc_id").collect()


def test_scores_match_unscaled_forward_algorithm(spark, texts):
    model = fit_language_model(
        make_documents(spark, texts), 3, 1, symbols=20, shared_tokens=40
    )
    counts = Counter(token for text in texts for token in bf.tokens(text))
    hashes = Block.of(pa.array(list(counts))).words().hashes().view(np.int64).tolist()
    token_hashes = dict(zip(counts, hashes)) | {bf.tokens("")[0]: 0}
    top_hashes = model.lexicon.tokens[:20].tolist()
    rare_mass = 0.1 + sum(
        n + 0.1 for token, n in counts.items() if token_hashes[token] not in top_hashes
    )

    def log_likelihood(text: str) -> float:
        state = model.chain.start
        for token in bf.tokens(text):
            if token_hashes.get(token) in top_hashes:
                emission_probs = model.chain.emissions[
                    top_hashes.index(token_hashes[token])
                ]
            else:
                emission_probs = (
                    model.chain.emissions[-1] * (counts[token] + 0.1) / rare_mass
                )
            state = state * emission_probs @ model.chain.moves
        return np.log10(state.sum())

    test_texts = [texts[2], texts[3] + " never seen", ""]
    rows = scores(spark, test_texts, model)
    assert [row.score for row in rows] == approx(
        list(map(log_likelihood, test_texts)), rel=1e-12
    )
    assert [row[1:4] for row in rows] == list(
        map(approx, bf.compute_unigram_scores(texts, test_texts))
    )


def test_training_improves_held_out_likelihood(spark, texts):
    train_docs = make_documents(spark, texts[10:])
    totals = []
    for iterations in (0, 1, 4):
        rows = scores(spark, texts[:10], fit_language_model(train_docs, 4, iterations))
        totals.append(sum(row.score for row in rows))
    assert totals == sorted(totals)
    # Identifying which of the two languages a text is in gains almost log10(2) per token.
    assert totals[-1] > sum(row.base_score + 0.2 * row.n_tokens for row in rows)


def test_training_is_independent_of_partitioning(spark, texts):
    baseline, partitioned = (
        fit_language_model(make_documents(spark, texts, partitions=n), 3, 2)
        for n in (1, 7)
    )
    assert baseline.chain.emissions == approx(partitioned.chain.emissions, rel=1e-3)


def test_single_state_model_matches_unigram_model(spark):
    docs = make_edge_case_documents(spark)
    rows = score_texts(docs, fit_language_model(docs, states=1, iterations=1)).collect()
    assert [row.score for row in rows] == approx([row.base_score for row in rows])
    assert len(rows) == docs.count()


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    (row,) = scores(
        spark, ["two words"], fit_language_model(make_documents(spark, []), 2, 1)
    )
    assert row[1:] == approx((3, 0, 0.0, 0.0))

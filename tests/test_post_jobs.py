"""Tests for token hashing and the document classifier."""

from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tallyfit.models.inspection import top_tokens
from tallyfit.models.logistic import fit_text_classifier, score_binary
from tallyfit.plans import posts
from tallyfit.sources.tables import from_rows, read_table
from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, collect_by_key


@pytest.fixture(scope="module")
def labeled(sample_dir) -> list[dict]:
    return [
        post for post in bf.table(sample_dir, "train_posts") if post["label"] in (0, 1)
    ]


@pytest.fixture(scope="module")
def toy_posts(spark):
    rows = [
        *[
            ("fast cheap query", 1.0),
            ("query plan", 1.0),
            ("the QUERY", 1.0),
            ("a query", 1.0),
        ],
        *[
            ("cheap soup", 0.0),
            ("the soup", 0.0),
            ("soup plan", 0.0),
            ("a fast soup", 0.0),
        ],
        *[(None, 0.0), ("soup", -1.0), ("soup", None), ("soup", float("nan"))],
    ]
    return from_rows(spark, rows, "text string, label double")


def compute_reference_predictions(train: list[dict], test: list[dict]) -> np.ndarray:
    """Return predictions from a reference logistic model fit by gradient descent on hashed counts."""
    hashed_counts = [
        Counter(map(bf.slot, bf.tokens(post["text"]))) for post in [*train, *test]
    ]
    index_by_slot = {
        slot: n for n, slot in enumerate(set().union(*hashed_counts[: len(train)]))
    }
    x = np.zeros((len(hashed_counts), len(index_by_slot)))
    for row, counts in zip(x, hashed_counts):
        for slot in counts.keys() & index_by_slot.keys():
            row[index_by_slot[slot]] = counts[slot]
    weights = bf.fit_logistic(
        x[: len(train)], np.array([post["label"] for post in train]), 0.001
    )
    return bf.linear_predictor(weights, x[len(train) :]) > 0


def test_hashed_counts_match_murmur3_reference(spark, any_dir):
    expected = []
    for post in bf.table(any_dir, "new_posts"):
        counts = Counter(map(bf.slot, bf.tokens(post["text"])))
        expected.append(
            (post["post_id"], sorted(counts), [counts[s] for s in sorted(counts)])
        )
    assert_rows_equal(posts.post_hashed_counts(spark, any_dir), expected)


def test_hash_collisions(spark, any_dir):
    tokens = {
        token
        for row in bf.table(any_dir, "documents")
        for token in bf.tokens(row["text"])
    }
    expected = []
    for width in (7, 1024, 262_144):
        tokens_per_slot = Counter(bf.slot(token, width) for token in tokens)
        expected.append(
            (
                width,
                len(tokens),
                len(tokens_per_slot),
                sum(n > 1 for n in tokens_per_slot.values()),
            )
        )
    assert_rows_equal(
        posts.document_hash_collisions(spark, any_dir, widths=(7, 1024, 262_144)),
        expected,
    )


def test_classifier_predictions_approximately_match_reference(
    spark, sample_dir, labeled
):
    new_posts = bf.table(sample_dir, "new_posts")
    rows = collect_by_key(posts.post_classifier(spark, sample_dir), "post_id")
    assert len(rows) == len(new_posts)
    assert all(0 <= row.probability <= 1 for row in rows.values())
    assert all(row.prediction == (row.probability > 0.5) for row in rows.values())
    predictions = [rows[post["post_id"]].prediction for post in new_posts]
    assert (
        np.mean(predictions == compute_reference_predictions(labeled, new_posts)) >= 0.9
    )


def test_holdout_accuracy(spark, sample_dir, labeled):
    train = [post for post in labeled if bf.hash_key(post["post_id"]) / 2**32 < 0.7]
    test = [post for post in labeled if bf.hash_key(post["post_id"]) / 2**32 >= 0.7]
    labels = [post["label"] for post in test]

    rows = collect_by_key(
        posts.post_holdout_accuracy(spark, sample_dir), "label", "prediction"
    )

    assert len(rows) == 4
    for (label, _), row in rows.items():
        assert (
            row.label_posts
            == rows[label, 0].posts + rows[label, 1].posts
            == labels.count(label)
        )
        assert row.accuracy == approx((rows[0, 0].posts + rows[1, 1].posts) / len(test))
    assert (
        rows[0, 0].accuracy
        >= np.mean(compute_reference_predictions(train, test) == labels) - 0.05
    )


def test_scoring_ignores_word_order_and_handles_unseen_or_missing_text(
    spark, toy_posts
):
    texts = ["cheap query", "QUERY cheap", "soup", "never seen", None, " "]
    df = from_rows(spark, [(text,) for text in texts], "text string")
    rows = score_binary(fit_text_classifier(toy_posts), df).collect()
    probabilities = {row.text: row.probability for row in rows}
    assert probabilities["cheap query"] == probabilities["QUERY cheap"] > 0.9
    assert probabilities["soup"] < 0.1
    assert all(0 <= probabilities[text] <= 1 for text in texts)


def test_top_tokens_include_most_predictive_words(toy_posts):
    corpus_df = toy_posts.filter("label in (0, 1)")
    rows = top_tokens(fit_text_classifier(toy_posts), corpus_df, 3).collect()
    token_stats = {row.token: (row.weight > 0, row.occurrences) for row in rows}
    assert (token_stats["query"], token_stats["soup"]) == ((True, 4), (False, 4))


def test_top_tokens_match_hash_slots_and_rank_by_absolute_weight(
    spark, sample_dir, labeled
):
    occurrences = Counter(
        token for post in labeled for token in bf.tokens(post["text"])
    )
    rows = sorted(posts.post_top_tokens(spark, sample_dir, k=20).collect())
    assert {row.position for row in rows} == set(range(1, 21))
    abs_weights = [abs(row.weight) for row in rows]
    assert abs_weights == sorted(abs_weights, reverse=True)
    for row in rows:
        assert (row.slot, row.occurrences) == (
            bf.slot(row.token),
            occurrences[row.token],
        )


def test_influential_tokens_have_the_largest_standardized_weights(
    spark, sample_dir, labeled
):
    hashed_counts = [Counter(map(bf.slot, bf.tokens(post["text"]))) for post in labeled]
    model = fit_text_classifier(read_table(spark, sample_dir, "train_posts"))
    weights = model.stages[-1].coefficients.toArray()
    importances = {
        slot: abs(weights[slot]) * np.std([counts[slot] for counts in hashed_counts])
        for slot in set().union(*hashed_counts)
    }
    rows = posts.post_influential_tokens(spark, sample_dir, k=10).collect()
    expected = dict(enumerate(sorted(importances.values(), reverse=True)[:10], 1))
    assert {row.position: importances[row.slot] for row in rows} == approx(expected)


def test_feature_selection_from_stored_counts_minimizes_objective(
    spark, sample_dir, labeled, tmp_path
):
    hashed_counts = [Counter(map(bf.slot, bf.tokens(post["text"]))) for post in labeled]
    slots = sorted(set().union(*hashed_counts))
    x = np.array(
        [[counts[slot] for slot in slots] for counts in hashed_counts], dtype=float
    )
    y = np.array([post["label"] for post in labeled])

    rows = collect_by_key(
        posts.post_sparse_selection(spark, sample_dir, str(tmp_path)), "slot"
    )

    doc_frequencies = dict(zip(slots, (x > 0).sum(axis=0))) | {-1: len(y)}
    assert {slot: row.posts for slot, row in rows.items()} == doc_frequencies
    weights = np.array([rows[slot].weight for slot in [*slots, -1]])
    assert rows[-1].objective == approx(
        bf.logistic_objective(weights, x, y, 0.01, 1.0), rel=1e-9
    )
    min_objective = bf.logistic_objective(
        bf.fit_logistic(x, y, 0.01, 1.0), x, y, 0.01, 1.0
    )
    assert rows[-1].objective == approx(min_objective, rel=1e-5)
    assert "text" not in spark.read.parquet(str(tmp_path / "counts")).columns

"""Tests for mixing sources by systematic sampling."""

from collections import Counter

import pytest
from pytest import approx

from tallyfit.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import make_documents, make_edge_case_documents


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 400 + ["books"] * 150 + [None] * 40 + ["spam"] * 10
    return make_documents(
        spark, ["word " * (1 + n % 37) for n in range(600)], source=sources
    )


def test_cumulative_copy_counts_match_sampling_rate(docs):
    rows = plan_mix(docs, {"web": 1, "books": 1, None: 5}, budget=0.8).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == approx(0.8 * sum(row.size for row in rows))
    assert targets["web"] == targets["books"]
    assert {
        (row.source, row.copies) for row in rows if row.source in (None, "spam")
    } == {
        (None, 2),
        ("spam", 0),
    }
    for source in ("web", "books"):
        for max_size in range(1, 38):
            subset = [
                row for row in rows if row.source == source and row.size <= max_size
            ]
            expected = len(subset) * subset[0].target / subset[0].source_size
            assert abs(sum(row.copies for row in subset) - expected) < 1


def test_sample_depends_on_seed_but_not_partitioning(docs):
    def count_sampled_ids(df, seed):
        return Counter(row.doc_id for row in mix_sources(df, [1], seed=seed).collect())

    assert (
        count_sampled_ids(docs, 1)
        == count_sampled_ids(docs.repartition(7), 1)
        != count_sampled_ids(docs, 2)
    )


def test_excess_budget_caps_every_source_at_max_epochs(spark):
    docs = make_edge_case_documents(spark)
    mixed = mix_sources(docs, [3, 1], budget=10, max_epochs=3)
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(docs.collect() * 3)


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, [1, -1])

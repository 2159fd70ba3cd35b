"""Tests for SimHash edges and connected components against an all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyfit.llm import simhash
from tallyfit.llm.components import connected_components
from tallyfit.llm.simhash import drop_near_duplicates, find_fingerprint_edges
from tallyfit.sources.tables import from_rows
from tallyfit.sources.workspace import materialize_as_parquet
from tests.llm import brute_force as bf
from tests.llm.corpora import TextGenerator, make_documents, make_edge_case_documents
from tests.support.compare import assert_rows_equal, get_final_plan, collect_rows


def to_signed_int64(value: int) -> int:
    return int(np.uint64(value).astype(np.int64))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    flips = (rng.sample(range(64), radius + n % 4 // 3) for n in range(len(centres)))
    values = {
        *centres,
        *(x ^ sum(1 << bit for bit in bits) for x, bits in zip(centres, flips)),
    }
    fingerprints = {to_signed_int64(value): value for value in values}
    df = from_rows(spark, [(value,) for value in fingerprints] * 2, "fingerprint long")
    edges = find_fingerprint_edges(df, radius).collect()
    assert bf.components(fingerprints, edges) == bf.hamming_components(
        fingerprints, radius
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    values = [value for value in range(1 << 20) if value.bit_count() <= 2]
    pair_count = sum((a ^ b).bit_count() <= 3 for a in values for b in values if a < b)
    edges = find_fingerprint_edges(
        from_rows(spark, zip(values), "fingerprint long")
    ).collect()
    assert set(bf.components(values, edges).values()) == {0}
    assert len(edges) < pair_count / 2


def test_isolated_fingerprints_emit_no_variants(spark, monkeypatch):
    rng = random.Random(0)
    candidates = set()
    original_collisions = simhash._collisions

    def spy_on_collisions(distinct, *args):
        candidates.update(row.fingerprint for row in distinct.collect())
        return original_collisions(distinct, *args)

    monkeypatch.setattr(simhash, "_collisions", spy_on_collisions)
    values = [to_signed_int64(rng.getrandbits(64)) for _ in range(2000)]
    neighbour = values[0] ^ (1 | 1 << 30 | 1 << 62)
    edges = find_fingerprint_edges(
        from_rows(spark, zip([*values, neighbour]), "fingerprint long")
    )
    assert bf.components([values[0], neighbour], edges.collect())[neighbour] == min(
        values[0], neighbour
    )
    assert len(candidates) < 20


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_dropping_isolated_fingerprints_preserves_edges(spark, monkeypatch, radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    flips = ((x, rng.sample(range(64), n)) for x in centres for n in (0, 1, radius, 9))
    values = [to_signed_int64(x ^ sum(1 << bit for bit in bits)) for x, bits in flips]
    df = from_rows(spark, zip([*values, None] * 2), "fingerprint long")
    edges = collect_rows(find_fingerprint_edges(df, radius))
    monkeypatch.setattr(simhash, "_drop_isolated", lambda distinct, radius: distinct)
    assert_rows_equal(find_fingerprint_edges(df, radius), edges)


@pytest.mark.parametrize("values", [[], [None, None], [0, 0, None], [-1, -1, 0]])
def test_nulls_and_exact_duplicates_yield_no_edges(spark, values):
    assert_rows_equal(
        find_fingerprint_edges(from_rows(spark, zip(values), "fingerprint long")), []
    )


def test_block_count_grows_with_corpus_and_masks_cover_radius():
    counts = [simhash._choose_block_count(10**power, 3) for power in range(12)]
    assert counts == sorted(counts) and counts[5] < counts[9]
    for block_count in set(counts):
        masks = simhash._block_masks(block_count, 3)
        for bits in combinations(range(64), 3):
            flipped = sum(1 << bit for bit in bits)
            assert any(flipped & ~mask == 0 for mask in masks)


def test_drop_isolated_reuses_shuffle_and_avoids_broadcast(spark):
    distinct = materialize_as_parquet(spark.range(1000).toDF("fingerprint"), "distinct")
    plan = get_final_plan(simhash._drop_isolated(distinct, 3))
    assert plan.count("Generate") == 1 and "ReusedExchange" in plan
    assert "Broadcast" not in plan


def test_connected_components_of_chain_star_and_pair(spark):
    edges = [
        *pairwise(range(60)),
        *((1000, n) for n in range(1001, 1300)),
        (-1, -2),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(from_rows(spark, edges, "a long, b long")).collect()
    )
    expected = bf.components({node for edge in edges[:-1] for node in edge}, edges[:-1])
    assert {
        node: expected[component_id] for node, component_id in actual.items()
    } == expected
    assert len(set(actual.values())) == 3


def test_keeps_smallest_id_per_near_duplicate_cluster(spark):
    generator = TextGenerator()
    original = generator.text(3000)
    other = generator.text(3000)
    texts = [other, original + " more", original, original.upper(), generator.text(50)]
    deduplicated = drop_near_duplicates(make_documents(spark, texts)).collect()
    assert {row.doc_id for row in deduplicated} == {0, 1, 4}


def test_deduplicates_identical_rows_and_blank_texts(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    ids = sorted(str(row.doc_id) for row in deduplicated.collect())
    assert ids == sorted(map(str, [1, 4, 6, 6, None, 7, 8, 9, -(2**63), 2**63 - 1]))

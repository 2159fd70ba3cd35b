"""Tests for data skew (one row is a third of the corpus) and for rows tied on ID and text."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyfit.llm import documents, repeats
from tallyfit.llm.mixing import mix_sources, plan_mix
from tallyfit.llm.sharding import assign_shards
from tallyfit.llm.simhash import drop_near_duplicates
from tallyfit.llm.suffix_array import search_bucket
from tallyfit.sources.tables import from_rows
from tests.llm import brute_force as bf
from tests.llm.corpora import SCHEMA, TextGenerator, make_edge_case_documents
from tests.support.compare import get_final_plan, settings

REPEATS = 400
NUMBERING_OPERATORS = {
    "mixing": lambda docs: plan_mix(docs, [1], budget=1.3),
    "sharding": lambda docs: assign_shards(docs, 4),
}
SELECTION_OPERATORS = {
    "mixing": lambda docs: mix_sources(docs, [1], budget=0.5),
    "sharding": NUMBERING_OPERATORS["sharding"],
    "simhash": drop_near_duplicates,
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    generator = TextGenerator()
    hot_text = generator.text(60)
    other_rows = [(n, generator.text(8), "en", "web") for n in range(2 * REPEATS)]
    return (
        [(None, hot_text, "en", "web")] * REPEATS
        + other_rows
        + [(-1, f"see {hot_text[:230]}", "en", "web")]
    )


@pytest.fixture(scope="module")
def docs(spark, rows):
    return make_edge_case_documents(spark, rows).repartition(16)


@pytest.mark.parametrize("name", NUMBERING_OPERATORS)
def test_hot_row_is_split_across_tasks_with_same_result(spark, docs, monkeypatch, name):
    expected = Counter(NUMBERING_OPERATORS[name](docs).collect())
    monkeypatch.setattr(documents, "MAX_REPEATS_PER_TASK", REPEATS - 1)
    split = NUMBERING_OPERATORS[name](docs).withColumn("task", spark_partition_id())
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = split.collect()
    assert Counter(row[:-1] for row in actual) == expected
    assert (
        max(Counter(row.task for row in actual if row.doc_id is None).values())
        < REPEATS / 2
    )


def test_near_deduplication_applies_partial_group_limit_to_hot_row(docs):
    deduplicated = drop_near_duplicates(docs)
    limits = [
        line
        for line in get_final_plan(deduplicated).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any("Partial" in line for line in limits)
    assert [row.doc_id for row in deduplicated.collect()].count(None) == 1


def test_hot_row_does_not_skew_suffix_buckets(docs, rows, monkeypatch):
    def search_bucket_with_size_limit(windows, batches):
        batches = list(batches)
        if sum(map(len, batches)) >= REPEATS:
            raise MemoryError("the bucket is too large")
        return search_bucket(windows, batches)

    monkeypatch.setattr(repeats, "search_bucket", search_bucket_with_size_limit)
    cleaned = (
        repeats.remove_repeats(docs, bucket_suffixes=64)
        .select("doc_id", "kept")
        .collect()
    )
    reference = bf.remove_repeated_spans([row[1] for row in rows], 200)
    expected = Counter(
        (row[0], bytes(remaining)) for row, (_, remaining) in zip(rows, reference)
    )
    assert (
        Counter((doc_id, bytes(remaining)) for doc_id, remaining in cleaned) == expected
    )


@pytest.mark.parametrize("name", SELECTION_OPERATORS)
def test_ties_on_id_and_text_are_broken_independently_of_row_order(spark, name):
    tied = [(7, "the same text", f"lang {n}", "web", {"n": n}) for n in range(12)]
    schema = f"{SCHEMA}, tags map<string, int>"
    results = [
        SELECTION_OPERATORS[name](from_rows(spark, order, schema))
        for order in (tied, tied[::-1])
    ]
    forward_rows, reversed_rows = (
        sorted(map(str, result.collect())) for result in results
    )
    assert forward_rows == reversed_rows

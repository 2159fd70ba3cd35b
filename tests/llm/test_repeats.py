"""Tests for repeated substring removal against a brute-force count of all windows."""

import random

import pytest

from tallyfit.llm.repeats import remove_repeats
from tallyfit.llm.suffix_array import Buckets, Windows
from tests.llm import brute_force as bf
from tests.llm.corpora import TextGenerator, make_documents, make_edge_case_documents


def assert_matches_brute_force(spark, texts, length, **options):
    rows = (
        remove_repeats(make_documents(spark, texts), length, **options)
        .orderBy("doc_id")
        .collect()
    )
    actual = [(list(map(tuple, row.removed)), bytes(row.kept)) for row in rows]
    assert actual == bf.remove_repeated_spans(texts, length)


def test_repeats_require_min_length_and_do_not_span_documents(spark):
    generator = TextGenerator()
    long, short, split_text = (generator.text(100)[:size] for size in (200, 199, 300))
    texts = [f"1{long}1", f"2{long}2", f"3{short}3", f"4{short}4"]
    texts += [split_text, split_text[:150], split_text[150:]]
    assert_matches_brute_force(
        spark, [*texts, "a" * 200, "b" * 201, "é" * 100 + "à", "é" * 100 + "è"], 200
    )


@pytest.mark.parametrize("length, bucket_suffixes", [(16, 400), (50, 100), (200, 40)])
def test_frequent_passages_are_compared_across_bucket_boundaries(
    spark, length, bucket_suffixes
):
    rng = random.Random(length)
    passage = TextGenerator().text(100)[: length * 4 // 5]

    def make_noise(size):
        return "".join(rng.choices("ab", (9, 1), k=size))

    texts = [
        make_noise(length // 2) + passage + make_noise(length // 2) for _ in range(120)
    ]
    assert_matches_brute_force(
        spark, [*texts, "ab" * 300, "\0" * 500], length, bucket_suffixes=bucket_suffixes
    )


def test_handles_corpus_skewed_by_one_duplicated_text(spark):
    generator = TextGenerator()
    texts = [generator.text(60) for _ in range(200)]
    assert_matches_brute_force(
        spark, texts + texts[:1] * 100, 200, bucket_suffixes=40, passes=2
    )


def test_splits_only_prefixes_that_overflow_a_bucket():
    rare, frequent = b"a" * 8, b"b" * 8
    buckets = Buckets.between(
        Windows(24), [rare + b"5555", frequent + b"3333", frequent + b"7777"]
    )
    assert buckets.splitters.tolist() == [rare, frequent, frequent + b"7777"]
    assert buckets.divided.tolist() == [frequent]


def test_other_columns_pass_through(spark):
    docs = make_edge_case_documents(spark)
    cleaned = remove_repeats(docs)
    assert cleaned.columns == [*docs.drop("kept", "removed").columns, "removed", "kept"]
    assert cleaned.filter("key = 'key' AND `a.b` = 'a.b'").count() == docs.count()


def test_rejects_length_below_minimum(spark):
    with pytest.raises(ValueError, match="from 16"):
        remove_repeats(make_documents(spark, ["text"]), 4)

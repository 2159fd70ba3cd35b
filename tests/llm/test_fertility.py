"""Tests for fertility metrics against the tokenizers, and for the derived quality thresholds."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col
from pytest import approx

from tallyfit.llm.fertility import drop_low_quality, evaluate_quality, measure_fertility
from tallyfit.llm.jobs import FERTILITY_VOCABULARIES, fertility_quality
from tallyfit.llm.vocabularies import Vocabulary
from tallyfit.sources.tables import read_table
from tests.llm.corpora import TextGenerator, make_documents, make_edge_case_documents


@pytest.fixture(scope="module")
def vocabularies():
    return list(map(Vocabulary.load, FERTILITY_VOCABULARIES))


@pytest.mark.parametrize("name", FERTILITY_VOCABULARIES)
def test_metrics_match_their_definitions(spark, name):
    vocabulary = Vocabulary.load(name)
    text = "the cat and the dog\nsaw the ꙮ𓀀 unbelievability"
    tokenizer = vocabulary.tokenizer()
    ids = [token for tokens in tokenizer.encode_words(text.split()) for token in tokens]
    entropy = -sum(n / len(ids) * math.log(n / len(ids)) for n in Counter(ids).values())

    (row,) = measure_fertility(
        make_documents(spark, [text]).drop("lang"), [vocabulary]
    ).collect()
    assert row.chars_per_token == approx(len("".join(text.split())) / len(ids))
    assert (
        row.byte_share == approx(tokenizer.byte_tokens()[ids].mean())
        and row.byte_share > 0.2
    )
    assert row.token_entropy == approx(entropy / math.log(len(ids)))


def test_thresholds_are_per_language_with_script_fallback(spark, vocabularies):
    latin = TextGenerator()
    georgian = TextGenerator("კა რო მი ტე სუ ნა ლო პე ვი და გუ ზე")
    # Synthetic low-quality documents: UTF-8 decoded as Latin-1, and a table with hardly any text.
    mojibake = georgian.text(150).encode().decode("latin-1")
    table = " ".join(f"{word} | 0 |" for word in dict.fromkeys(latin.words(300)))
    edge_cases = [
        georgian.text(150),
        mojibake,
        table.replace("| 0 |", "|0|0|0|"),
        latin.text(150),
    ]
    texts = edge_cases + [
        generator.text(150) for generator in (latin, georgian) for _ in range(40)
    ]
    langs = ["en", "en", None, "rare"] + ["en"] * 40 + ["ka"] * 40
    rows = evaluate_quality(make_documents(spark, texts, langs), vocabularies).collect()
    rejected = {row.doc_id: row.outside for row in rows if not row.kept}
    assert set(rejected) == {1, 2}
    assert "token_entropy" in rejected[2]


def test_filter_agrees_with_quality_labels(spark, sample_dir):
    evaluated = fertility_quality(spark, sample_dir).filter("NOT base_failed")
    labelled = evaluated.join(read_table(spark, sample_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.5


def test_drop_low_quality_preserves_columns_and_passing_rows(spark, vocabularies):
    docs = make_edge_case_documents(spark)
    filtered = drop_low_quality(docs, vocabularies)
    assert filtered.columns == docs.columns
    assert Counter(row.doc_id for row in filtered.collect()) == {
        4: 2,
        5: 1,
        6: 2,
        7: 1,
        None: 1,
    }

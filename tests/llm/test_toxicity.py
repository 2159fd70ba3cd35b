"""Tests for the toxic span tagger. All insults are synthetic nonsense words."""

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import toxicity
from tallyfit.llm.blocks import tokenize_lowercase
from tallyfit.llm.jobs import toxic_documents
from tallyfit.llm.token_labels import (
    SPANS_TYPE,
    label_tokens,
    spans_to_mask,
    mask_to_spans,
)
from tallyfit.llm.toxicity import (
    drop_toxic,
    fit_from_document_labels,
    fit_tagger,
    tag_toxicity,
)
from tallyfit.sources.tables import from_rows, read_table
from tests.llm.corpora import TextGenerator, make_documents, make_edge_case_documents

INSULTS = ["blorf", "snarg", "quux", *(f"grumph{suffix}" for suffix in "abcdefghij")]


def offending(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.toxic_spans]


@pytest.fixture(scope="module")
def tagger(spark):
    generator = TextGenerator()

    def make_toxic_text() -> str:
        return " ".join(
            f"{generator.text(20)} {word}"
            for word in generator.random.sample(INSULTS, 3)
        )

    duplicated_text = f"innocent {make_toxic_text()} bystander"
    toxic = [make_toxic_text() for _ in range(80)] + [
        f"{duplicated_text} {generator.text(3)}" for _ in range(30)
    ]
    docs = make_documents(spark, toxic + [generator.text(60) for _ in range(400)])
    labels = from_rows(
        spark, [(n, int(n < 110)) for n in range(510)], "doc_id long, toxic int"
    )
    return fit_from_document_labels(docs, labels, max_documents=300)


def test_calibration_tags_each_text_once(spark, tagger):
    tagged_count = spark.sparkContext.accumulator(0)

    class CountingTagger(toxicity.SpanTagger):
        def tag(self, texts: pa.Array) -> dict:
            tagged_count.add(len(texts))
            return super().tag(texts)

    rows = [("a blorf", True, 1.0), ("an innocent bystander", False, 1.0)] * 5
    labelled = from_rows(spark, rows, "text string, toxic boolean, weight double")
    toxicity._calibrate_tagger(
        CountingTagger(tagger.features, tagger.weights), labelled
    )
    assert tagged_count.value == len(rows)


def test_detects_spans_regardless_of_position_and_text_length(spark, tagger):
    generator = TextGenerator(seed=3)
    long = generator.text(40_000)
    texts = [
        long,
        f"É {long} BLORF!",
        "a snarg, and grumphz",
        "an innocent bystander",
        None,
    ]
    rows = (
        tag_toxicity(make_documents(spark, texts), tagger).orderBy("doc_id").collect()
    )
    assert list(map(offending, rows)) == [[], ["BLORF"], ["snarg", "grumphz"], [], []]
    assert [row.toxicity >= 0.5 for row in rows] == [False, True, True, False, False]


def test_long_near_duplicate_documents_do_not_dominate_training(spark):
    generator, insults = TextGenerator(), INSULTS[:3]
    benign_words = [
        "".join(generator.random.choices("cdfhjkpvwxy", k=9)) for _ in range(3000)
    ]
    near_duplicates = [
        f"{' '.join(benign_words)} blorf {generator.text(3)} {n}" for n in range(200)
    ]
    toxic = near_duplicates + [
        f"{generator.text(20)} {word} {generator.text(20)}" for word in insults * 25
    ]
    docs = make_documents(spark, toxic + [generator.text(60) for _ in range(325)])
    labels = [(n, int(n < len(toxic))) for n in range(600)]
    tagger = fit_from_document_labels(
        docs, from_rows(spark, labels, "doc_id long, toxic int")
    )

    texts = [f"{generator.text(9)} {word} {generator.text(9)}" for word in insults] + [
        " ".join(benign_words)
    ]
    rows = (
        tag_toxicity(make_documents(spark, texts), tagger).orderBy("doc_id").collect()
    )
    assert list(map(offending, rows)) == [["blorf"], ["snarg"], ["quux"], []]
    assert [row.toxicity >= 0.5 for row in rows] == [True, True, True, False]


def test_labels_every_token_in_large_toxic_vocabulary(spark):
    generator, rows = TextGenerator(), []
    insults = [
        "".join(generator.random.choices("bcdfghjklpqvwxy", k=9)) for _ in range(5000)
    ]
    for _ in range(20):
        generator.random.shuffle(insults)
        rows += [(" ".join(insults[n : n + 100]), True) for n in range(0, 5000, 100)]
    benign_words = [f"{n:04d}plain" for n in range(5000)]
    rows += [
        (" ".join(generator.random.sample(benign_words, 100)), False)
        for _ in range(3000)
    ]
    labelled = label_tokens(from_rows(spark, rows, "text string, toxic boolean", 3))
    assert all(
        offending(row) == [row.text] for row in labelled.filter("toxic").collect()
    )


def test_neighbouring_tags_resolve_ambiguous_token(spark):
    generator, rows = TextGenerator(), []
    for _ in range(150):
        prefix = generator.text(4) + " "
        span = {"start": len(prefix), "end": len(prefix) + len("blorf head")}
        rows += [
            (f"{prefix}blorf head {generator.text(3)}", [span]),
            (f"{prefix}head {prefix}", None),
        ]
    tagger = fit_tagger(
        from_rows(spark, rows, f"text string, toxic_spans {SPANS_TYPE}"), iterations=200
    )
    row = tag_toxicity(
        make_documents(spark, ["my head is no blorf head at all"]), tagger
    ).first()
    assert offending(row) == ["blorf head"]


def test_token_mask_round_trips_through_spans():
    tokens = tokenize_lowercase(pa.array(["é b, c d", "", "e f"]))
    mask = np.array([False, True, True, True, True, False])
    spans = mask_to_spans(tokens, mask)
    assert spans.to_pylist() == [[{"start": 2, "end": 8}], [], [{"start": 0, "end": 1}]]
    assert spans_to_mask(tokens, spans).tolist() == mask.tolist()


def test_held_out_recall_and_false_positive_rate_on_sample_data(spark, samples_root):
    data_dir = str(samples_root / "sf0.01")
    labels = read_table(spark, data_dir, "labels")
    rows = (
        toxic_documents(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.02


def test_drop_toxic_preserves_non_toxic_rows(spark, tagger):
    clean = make_edge_case_documents(spark)
    docs = clean.union(
        make_edge_case_documents(spark, [(None, "quux snarg", None, None)] * 2)
    )
    assert sorted(map(str, drop_toxic(docs, tagger).collect())) == sorted(
        map(str, clean.collect())
    )
    assert (
        tag_toxicity(docs, tagger)
        .filter("toxicity >= 0.5 AND weight = 'weight'")
        .count()
        == 2
    )


@pytest.mark.parametrize("label", [0, 1])
def test_tagger_trained_on_single_class_drops_no_rows(spark, label):
    docs = make_edge_case_documents(spark)
    labels = from_rows(
        spark, [(n, label) for n in (None, 4, 5, 6, 7)], "doc_id long, toxic int"
    )
    assert (
        drop_toxic(docs, fit_from_document_labels(docs, labels)).count() == docs.count()
    )

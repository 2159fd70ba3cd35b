"""Tests for the two-stage language identifier's held-out accuracy and SVM optimality."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import upper

from tallyfit.llm.jobs import document_languages
from tallyfit.llm.language_id import (
    Profiles,
    fit_language_identifier,
    fit_svm,
    identify_languages,
)
from tallyfit.sources.tables import read_table
from tests.llm.corpora import TextGenerator, make_documents, make_edge_case_documents

# Two pairs of synthetic languages; each pair shares most of its syllables.
SYLLABLES = {
    "north": "ka ro mi te su na lo pe",
    "south": "ka ro mi te su na li po",
    "east": "жу ва ст ри ко ны да ще",
    "west": "жу ва ст ри ко ні ді ще",
}


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").dropna(subset=["lang", "text"])
    rows = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.98
    assert {row.family for row in rows if row.lang_pred in ("es", "fr")} == {"Romance"}


def test_unlisted_languages_are_grouped_into_families_and_classified(spark):
    generators = {
        name: TextGenerator(syllables, seed)
        for seed, (name, syllables) in enumerate(SYLLABLES.items())
    }
    langs = ["north"] * 300 + list(generators) * 40
    docs = make_documents(spark, [generators[lang].text(40) for lang in langs], langs)
    model = fit_language_identifier(docs.filter("doc_id < 400"), per_language=20)
    assert sorted(model.families.names) == ["east+west", "north+south"]

    uppercase_docs = docs.filter("doc_id >= 400").withColumn("text", upper("text"))
    rows = identify_languages(uppercase_docs, model).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.lang_score <= 1 for row in rows)


def test_svm_minimizes_squared_hinge_loss():
    generators = [TextGenerator(SYLLABLES["north"]), TextGenerator(SYLLABLES["south"])]
    labels = np.array([1, -1] * 30)
    profiles = Profiles.of(pa.array([generators[n % 2].text(8) for n in range(60)]))
    weights = fit_svm(profiles, labels, cost=1.0)
    x = np.zeros((60, len(weights)))
    x[np.repeat(np.arange(60), np.diff(profiles.edges)), profiles.slots] = (
        profiles.values
    )
    gradient = weights - 2 * x.T @ (labels * np.maximum(1 - labels * (x @ weights), 0))
    assert np.linalg.norm(gradient) < 0.02 * np.linalg.norm(weights)


def test_single_language_model_labels_every_text_containing_a_letter(spark):
    docs = make_edge_case_documents(spark)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter("lang = 'de'"))
    )
    assert predictions.columns == [
        *docs.drop("family").columns,
        "family",
        "lang_pred",
        "lang_score",
    ]
    for row in predictions.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, row.lang_score) == (
            ("de", 1) if has_letter else ("und", 0)
        )


def test_model_fit_without_labels_predicts_undetermined(spark):
    docs = make_documents(spark, ["some words"], lang=None)
    assert (
        identify_languages(docs, fit_language_identifier(docs)).first().lang_pred
        == "und"
    )

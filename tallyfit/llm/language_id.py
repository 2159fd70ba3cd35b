"""Hierarchical language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) on character trigrams.
An SVM for two similar languages is trained on only those two, so it learns the features that
distinguish them, and the second stage evaluates only the SVMs of the predicted family. Each SVM is
trained in its own task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyfit.llm.blocks import (
    Block,
    counts_to_offsets,
    make_block_udf,
    concat_ranges,
    sum_segments,
)
from tallyfit.llm.documents import (
    annotate,
    bounded_sample,
    row_key,
    unicode_text,
    unpack,
)
from tallyfit.llm.sums import sum_arrays
from tallyfit.sources.tables import from_rows
from tallyfit.sources.workspace import materialize_as_parquet

UNDETERMINED = "und"
HASH_BITS = 14
# Caps the model, which is sent to every task, at 256 MB. That is enough for about 400 languages.
MAX_SVMS = 4096

# ISO 639-1 codes of widely written languages, by family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

_NUM_FEATURES = 1 << HASH_BITS
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 32 for byte in range(256)
)


class Profiles(NamedTuple):
    """Square roots of hashed trigram frequencies, as one unit vector per text in CSR layout."""

    edges: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Profiles":
        """Build profiles from the trigrams centered on every letter of the lowercased texts."""
        normalized = b" " + Block.of(pc.utf8_lower(texts)).raw.translate(_LETTERS_ONLY)
        lengths = pc.utf8_length(texts).to_numpy() + 1
        codepoints = np.frombuffer(normalized.decode().encode("utf-32-le"), "<u4")[
            : lengths.sum() + 2
        ]
        multiplier = np.uint32(0x9E3779B1)
        keys = (
            (codepoints[:-2] * multiplier + codepoints[1:-1]) * multiplier
            + codepoints[2:]
        ) * multiplier >> 32 - HASH_BITS
        key_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << HASH_BITS
        keys |= np.repeat(key_prefixes[:-1], lengths)
        keys, counts = np.unique(keys[codepoints[1:-1] > 32], return_counts=True)
        offsets = np.searchsorted(keys, key_prefixes)
        frequencies = counts / np.repeat(
            sum_segments(counts, offsets), np.diff(offsets)
        )
        return cls(
            offsets,
            (keys % _NUM_FEATURES).astype(np.int16),
            np.sqrt(frequencies, dtype=np.float32),
        )

    @classmethod
    def from_columns(cls, batch: pa.Table | pa.RecordBatch) -> "Profiles":
        """Rebuild profiles from the Arrow columns produced by ``columns``."""
        flattened = (
            pc.list_flatten(batch[name]).to_numpy() for name in ("slots", "values")
        )
        return cls(
            counts_to_offsets(pc.list_value_length(batch["slots"]).to_numpy()),
            *flattened,
        )

    def columns(self) -> dict:
        """Return the feature indices (``slots``) and ``values`` as Arrow list columns."""
        to_list_array = partial(pa.ListArray.from_arrays, self.edges)
        return {
            "slots": to_list_array(self.slots),
            "values": to_list_array(self.values),
        }

    def take(self, indices: np.ndarray) -> "Profiles":
        """Return the profiles at the given row indices."""
        lengths = np.diff(self.edges)[indices]
        entries = concat_ranges(self.edges[indices], lengths)
        return Profiles(
            counts_to_offsets(lengths), self.slots[entries], self.values[entries]
        )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier over the classes in ``names``, with one row of ``weights`` per pair in order."""

    names: Sequence[str]
    weights: np.ndarray

    def decide(self, profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most-voted class index and its confidence.

        Confidence is derived from the class's minimum pairwise margin and is used to break ties.
        """
        shape = (len(self.names), len(profiles.edges) - 1)
        votes = np.zeros(shape)
        min_margins = np.full(shape, np.inf)
        for (positive, negative), weights in zip(
            combinations(range(len(self.names)), 2), self.weights
        ):
            margins = sum_segments(
                weights[profiles.slots] * profiles.values, profiles.edges
            )
            for class_id, class_margins in ((positive, margins), (negative, -margins)):
                votes[class_id] += class_margins > 0
                min_margins[class_id] = np.minimum(min_margins[class_id], class_margins)
        confidence = (1 + np.tanh(2 * min_margins)) / 2
        predictions = (votes + confidence / 2).argmax(axis=0)
        return predictions, confidence[predictions, np.arange(shape[1])]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A two-stage model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    members: Sequence[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> dict:
        """Return ``family``, ``lang_pred`` and ``lang_score`` for each text."""
        profiles = Profiles.of(texts)
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.members:
            family_ids, family_confidence = self.families.decide(profiles)
        for family_id, classifier in enumerate(self.members):
            indices = np.flatnonzero(
                (family_ids == family_id) & (np.diff(profiles.edges) > 0)
            )
            language_ids, language_confidence = classifier.decide(
                profiles.take(indices)
            )
            families[indices] = self.families.names[family_id]
            languages[indices] = np.array(classifier.names, object)[language_ids]
            scores[indices] = family_confidence[indices] * language_confidence
        return {"family": families, "lang_pred": languages, "lang_score": scores}


def fit_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    per_language: int = 1000,
    cost: float = 10.0,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, sampling up to ``per_language`` documents per language.

    Rows with a null language or no letters are ignored. Languages missing from ``families`` are
    clustered by trigram similarity. ``cost`` is the SVM penalty C for margin violations.
    """
    valid_docs = docs.select("doc_id", "text", col("lang").cast("string")).filter(
        _has_letter()
    )
    sample = bounded_sample(valid_docs, "lang", row_key(), per_language)
    schema = "slots array<short>, values array<float>"
    profile = make_block_udf(
        lambda: lambda texts: Profiles.of(texts).columns(), schema
    )(unicode_text())
    examples = sample.select("lang", "rank", profile.alias("profile"))
    examples = materialize_as_parquet(
        examples.select("lang", "rank", "profile.*"), "profiles"
    )
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(MAX_SVMS)
    )
    if len(languages) ** 1.5 / 2 > MAX_SVMS:
        raise ValueError(
            f"{len(languages)} or more languages are too many for one model"
        )

    language_to_family = {
        language: family for family, codes in families.items() for language in codes
    }
    if unlisted := [
        language for language in languages if language not in language_to_family
    ]:
        language_to_family |= _cluster_languages(
            examples.filter(col("lang").isin(unlisted)), unlisted
        )
    members: dict[str, list[str]] = {}
    for language in languages:
        members.setdefault(language_to_family[language], []).append(language)
    class_sets = [
        list(members.values()),
        *([[code] for code in codes] for codes in members.values()),
    ]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    if len(class_pairs) > MAX_SVMS:
        raise ValueError(
            f"these families need {len(class_pairs)} machines; the limit is {MAX_SVMS}"
        )

    weights = _train_pairwise_svms(examples, class_pairs, per_language, cost)
    weights = np.split(
        weights, np.cumsum([math.comb(len(classes), 2) for classes in class_sets])
    )
    family_classifier, *language_classifiers = map(
        OneVsOneClassifier, [list(members), *members.values()], weights
    )
    return LanguageIdentifier(family_classifier, language_classifiers)


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``family``, ``lang_pred`` and ``lang_score`` (0 to 1), based only on the full text.

    Text that is null or has no letters gets ``und`` and a score of 0, as does all text if the model
    has no languages. Ties are broken alphabetically by language.
    """
    predict_udf = make_block_udf(
        lambda: model.predict, "family string, lang_pred string, lang_score double"
    )
    return unpack(
        annotate(docs, predict_udf(when(_has_letter(), unicode_text()).otherwise("")))
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _cluster_languages(examples: DataFrame, languages: list[str]) -> dict[str, str]:
    """Group n languages into ceil(sqrt(n)) families by complete-linkage clustering."""

    def add_profiles(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        profiles = Profiles.from_columns(batch)
        language_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        np.add.at(
            sums,
            (np.repeat(language_ids, np.diff(profiles.edges)), profiles.slots),
            profiles.values,
        )

    centroids = sum_arrays(examples, add_profiles, (len(languages), _NUM_FEATURES))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    clusters = [[name] for name in languages]
    similarity = centroids @ centroids.T
    np.fill_diagonal(similarity, -np.inf)
    while len(clusters) > math.ceil(math.sqrt(len(languages))):
        i, j = sorted(np.unravel_index(similarity.argmax(), similarity.shape))
        clusters[i] += clusters.pop(j)
        similarity[i] = similarity[:, i] = np.minimum(similarity[i], similarity[j])
        similarity = np.delete(np.delete(similarity, j, 0), j, 1)
    return {name: "+".join(sorted(cluster)) for cluster in clusters for name in cluster}


def _train_pairwise_svms(
    examples: DataFrame, class_pairs: list, per_class: int, cost: float
) -> np.ndarray:
    """Train one SVM per class pair and return a row of weights for each.

    Each class's quota of ``per_class`` examples is split evenly among its languages.
    """
    assignments = [
        (svm_id, language, label, math.ceil(per_class / len(class_languages)))
        for svm_id, pair in enumerate(class_pairs)
        for label, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    assignments = from_rows(
        examples.sparkSession,
        assignments,
        "machine int, lang string, sign int, quota int",
    )
    grouped = (
        examples.join(assignments, "lang").filter("rank <= quota").groupBy("machine")
    )

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lang", "ascending"), ("rank", "ascending")])
        weights = fit_svm(Profiles.from_columns(table), table["sign"].to_numpy(), cost)
        return pa.table(
            {"machine": table["machine"][:1], "weights": [weights.astype(np.float32)]}
        )

    trained = grouped.applyInArrow(train, "machine int, weights array<float>").toArrow()
    return (
        pc.list_flatten(trained.sort_by("machine")["weights"])
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )


def fit_svm(
    profiles: Profiles, labels: np.ndarray, cost: float, max_epochs: int = 60
) -> np.ndarray:
    """Minimize the squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    ``labels`` must be +1 or -1.
    """
    feature_indices = np.split(profiles.slots.astype(np.intp), profiles.edges[1:-1])
    values = np.split(
        profiles.values * labels.repeat(np.diff(profiles.edges)), profiles.edges[1:-1]
    )
    weights = np.zeros(_NUM_FEATURES)
    duals = [0.0] * len(labels)
    diagonal = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_delta = 0.0
        for row in rng.permutation(len(labels)).tolist():
            gradient = (
                weights[feature_indices[row]] @ values[row] - 1 + diagonal * duals[row]
            )
            if delta := max(-gradient / (1 + diagonal), -duals[row]):
                duals[row] += delta
                weights[feature_indices[row]] += delta * values[row]
                max_delta = max(max_delta, abs(delta))
        if max_delta < 0.001:
            break
    return weights

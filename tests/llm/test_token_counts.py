"""Tests for the token rollup against a full recount, covering updates, replays and failures."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tallyfit.llm.token_counts import TokenRollup, count_tokens
from tallyfit.llm.vocabularies import Vocabulary
from tallyfit.sources.manifest import Manifest
from tallyfit.sources.tables import from_rows
from tests.llm.corpora import make_documents, make_edge_case_documents
from tests.support.compare import assert_rows_equal

COUNTS_SCHEMA = "doc_id long, tokenizer_version string, source string, lang string, n_bytes long, n_tokens long"


def test_totals_match_full_recount_after_every_batch(spark, tmp_path):
    rng, current = random.Random(0), {}
    for batch_id in range(4):
        deleted_ids = rng.sample(range(40), 8)
        upserts = {
            (rng.randrange(30), rng.choice("AB")): (
                rng.choice(["web", "books", None]),
                rng.choice(["en", None]),
                rng.randrange(100),
                rng.randrange(50),
            )
            for _ in range(20)
        }
        current = {
            key: row for key, row in current.items() if key[0] not in deleted_ids
        } | upserts
        counts = from_rows(
            spark, [(*key, *row) for key, row in upserts.items()], COUNTS_SCHEMA
        )
        rollup = TokenRollup(spark, str(tmp_path), max_parts=4)
        assert rollup.commit(
            batch_id, counts, from_rows(spark, zip(deleted_ids * 2), "doc_id long")
        )
        assert not rollup.commit(batch_id, counts) and not rollup.commit(0, counts)

        totals = defaultdict(Counter)
        for (_, version), (source, lang, size, tokens) in current.items():
            totals[source, lang, version].update(docs=1, size=size, tokens=tokens)
        assert_rows_equal(
            rollup.totals(), [(*key, *sums.values()) for key, sums in totals.items()]
        )


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("stopped")

    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(0, from_rows(spark, [(1, "A", "web", "en", 10, 3)], COUNTS_SCHEMA))
    updates = from_rows(spark, [(1, "A", "web", "de", 20, 7)], COUNTS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Manifest, "publish", fail)
        rollup.commit(1, updates)
    assert_rows_equal(rollup.totals(), [("web", "en", "A", 1, 10, 3)])
    assert rollup.commit(1, updates)
    assert_rows_equal(rollup.totals(), [("web", "de", "A", 1, 20, 7)])
    assert rollup.commit(2, deletes=updates)
    assert_rows_equal(rollup.totals(), [])


def test_token_counts_for_known_and_edge_case_texts(spark):
    texts = ["Hello world", "<|endoftext|>", None, " " * 1_200_000]
    counts = count_tokens(
        make_documents(spark, texts), [Vocabulary.load("byte_bpe_50k.tiktoken")]
    )
    assert [row.n_tokens for row in counts.orderBy("doc_id").collect()] == [
        2,
        7,
        0,
        1_200_000,
    ]


def test_cached_piece_counts_match_full_text_encoding():
    rng = random.Random(0)
    tokenizer = Vocabulary.load("byte_bpe_50k.tiktoken").tokenizer()
    parts = ["the", "it", "'s", "42", *"é世!\0   \n\xa0\u2003\x1f"]
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=n % 40)) for n in range(1000)]
        expected = [len(tokenizer.encode(text)) for text in texts]
        assert tokenizer.count(pa.array(texts)).tolist() == expected


def test_counts_every_row_for_each_vocabulary(spark):
    vocabularies = list(
        map(Vocabulary.load, ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken"])
    )
    docs = make_edge_case_documents(spark)
    rows_per_version = Counter(
        row.tokenizer_version for row in count_tokens(docs, vocabularies).collect()
    )
    assert rows_per_version == {
        vocabulary.version: docs.count() for vocabulary in vocabularies
    }

"""Corpus jobs over a data directory with ``documents``, ``labels`` and ``benchmark`` tables.

Each job runs one operator over all documents and reports a row per document. Models are trained on
a deterministic split, and ``held_out`` flags the remaining documents for evaluation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    zeroifnull,
)

from tallyfit.llm import (
    decontamination,
    fertility,
    hidden_markov,
    language_id,
    toxicity,
)
from tallyfit.llm.documents import in_fold, text_bytes
from tallyfit.llm.mixing import plan_mix
from tallyfit.llm.repeats import remove_repeats
from tallyfit.llm.sharding import write_shards
from tallyfit.llm.simhash import find_near_duplicate_groups
from tallyfit.llm.token_counts import TokenRollup, count_tokens
from tallyfit.llm.vocabularies import Vocabulary
from tallyfit.operators.rows import repartition_small_scan
from tallyfit.sources.tables import read_table
from tallyfit.sources.workspace import new_scratch_path

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0
SHARDS = 8
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
COUNTING_VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Report how many words each document contributes to a mix with the given source weights."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), weights, budget, max_epochs, seed
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's best match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contamination(
        _read_documents(spark, data_dir), benchmark
    )
    scores = (zeroifnull(f"leak.{name}").alias(name) for name in ("overlap", "cosine"))
    return flagged.select("doc_id", "contaminated", "n_items", *scores, "leak.item_id")


def fertility_quality(
    spark: SparkSession,
    data_dir: str,
    vocabularies: Sequence[str] = FERTILITY_VOCABULARIES,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Report each document's word counts, tokenizer fertility and quality filter result."""
    loaded_vocabs = [Vocabulary.load(name, tokenizer_dir) for name in vocabularies]
    evaluated = fertility.evaluate_quality(
        _read_documents(spark, data_dir), loaded_vocabs
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_metrics = array_join("outside", ",").alias("outside")
    detail_cols = ["script", *fertility.MEASURES, failed_metrics]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", *detail_cols)


def document_languages(
    spark: SparkSession, data_dir: str, per_language: int = 1000
) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = language_id.fit_language_identifier(
        docs.filter(~held_out), per_language=per_language
    )
    predictions = language_id.identify_languages(docs, model)
    score = col("lang_score").alias("score")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", score, "family"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, states: int = 12, iterations: int = 4
) -> DataFrame:
    """Compute each document's log10 probability under a model fitted on a 90% training split."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 10)
    model = hidden_markov.fit_language_model(docs.filter(~held_out), states, iterations)
    train_tokens = lit(model.lexicon.total).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    scored = hidden_markov.score_texts(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: int = 0,
    deletes: str | None = None,
    vocabularies: Sequence[str] = COUNTING_VOCABULARIES,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Upsert a batch of document token counts into the rollup at ``output`` and return its totals.

    ``deletes`` is the path to a Parquet table of document IDs to delete in this batch.
    """
    loaded_vocabs = [Vocabulary.load(name, tokenizer_dir) for name in vocabularies]
    rollup = TokenRollup(spark, output or new_scratch_path(spark, "token-rollup"))
    counts = count_tokens(_read_documents(spark, data_dir), loaded_vocabs)
    rollup.commit(batch, counts, spark.read.parquet(deletes) if deletes else None)
    return rollup.totals()


def balanced_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, shards: int = SHARDS
) -> DataFrame:
    """Write shards balanced by byte size, colocating duplicate texts, and return a manifest."""
    docs = read_table(spark, data_dir, "documents")
    written = write_shards(docs, output or new_scratch_path(spark, "shards"), shards)
    return written.select(
        "doc_id",
        "size",
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_strings(
    spark: SparkSession, data_dir: str, length: int = 200
) -> DataFrame:
    """Remove all repeated substrings of ``length`` bytes and report per-document statistics."""
    cleaned = remove_repeats(_read_documents(spark, data_dir), length)
    num_bytes = F.length(text_bytes()).cast("long")
    return cleaned.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, radius
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxic_documents(
    spark: SparkSession, data_dir: str, max_documents: int = 10_000
) -> DataFrame:
    """Predict each document's toxicity and toxic spans, training on an 80% split of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    tagger = toxicity.fit_from_document_labels(docs, labels, max_documents)
    return toxicity.tag_toxicity(docs, tagger).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        to_json("toxic_spans").alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))

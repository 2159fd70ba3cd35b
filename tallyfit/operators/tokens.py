"""Tokenization and feature hashing of documents into sparse term-frequency vectors."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode_outer,
    inline,
    lit,
    struct,
    unwrap_udt,
    zeroifnull,
)

from tallyfit.functions.names import quote
from tallyfit.operators.rows import with_empty_groups

DEFAULT_NUM_FEATURES = 262_144


def build_tokenizer_stages(text_col: str) -> list[Transformer]:
    """Build stages that add ``tokens``. Nulls become empty text, as ``Tokenizer`` fails on them."""
    return [
        SQLTransformer(
            statement=f"SELECT *, coalesce({quote(text_col)}, '') AS _text FROM __THIS__"
        ),
        Tokenizer(inputCol="_text", outputCol="tokens"),
    ]


def tokenize(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens``: the lowercased text, split on every ASCII whitespace character.

    Leading and repeated whitespace produces empty tokens; trailing whitespace does not.
    """
    return PipelineModel(build_tokenizer_stages(text_col)).transform(df).drop("_text")


def with_hashed_counts(
    df: DataFrame, text_col: str = "text", width: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Add each document's ascending hash indices (``slots``) and term frequencies (``counts``)."""
    hashing_tf = HashingTF(inputCol="tokens", outputCol="_vector", numFeatures=width)
    vector = unwrap_udt("_vector")
    return (
        hashing_tf.transform(tokenize(df, text_col))
        .withColumns({"slots": vector["indices"], "counts": vector["values"]})
        .drop("tokens", "_vector")
    )


def build_vocabulary(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Return each distinct ``token`` in the corpus with its number of ``occurrences``."""
    # A plain explode would make Spark tokenize twice, to first filter out documents with no tokens.
    tokens = (
        tokenize(df, text_col).select(explode_outer("tokens").alias("token")).dropna()
    )
    return tokens.groupBy("token").agg(count("*").alias("occurrences"))


def with_hash_index(
    tokens: DataFrame, width: int, output_col: str = "slot"
) -> DataFrame:
    """Add the hash bucket index of each ``token``.

    Uses ``HashingTF`` because SQL's ``hash`` handles a string's trailing bytes differently.
    """
    hashing_tf = HashingTF(inputCol="_alone", outputCol="_vector", numFeatures=width)
    hashed_df = hashing_tf.transform(tokens.withColumn("_alone", array("token")))
    return hashed_df.withColumn(output_col, unwrap_udt("_vector")["indices"][0]).drop(
        "_alone", "_vector"
    )


def count_hash_collisions(
    df: DataFrame, widths: Sequence[int], text_col: str = "text"
) -> DataFrame:
    """Count distinct tokens, used hash buckets and buckets with collisions for each width."""
    index_cols = {width: f"slot_{width}" for width in widths}
    vocabulary = build_vocabulary(df, text_col)
    for width, name in index_cols.items():
        vocabulary = with_hash_index(vocabulary, width, name)
    bucket_structs = (
        struct(lit(width).alias("width"), col(name).alias("slot"))
        for width, name in index_cols.items()
    )
    bucket_counts = (
        vocabulary.select(inline(array(*bucket_structs)))
        .groupBy("width", "slot")
        .count()
    )
    return (
        with_empty_groups(
            bucket_counts, [(width,) for width in index_cols], "width int"
        )
        .groupBy("width")
        .agg(
            zeroifnull(F.sum("count")).alias("distinct_tokens"),
            count("slot").alias("used_slots"),
            count_if(col("count") > 1).alias("shared_slots"),
        )
    )

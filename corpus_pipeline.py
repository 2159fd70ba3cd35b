"""Pipeline that turns a raw corpus into training shards.

Filters toxic documents, removes near-duplicates, then drops benchmark-contaminated documents. The
remaining documents are sampled by source weight and assigned to shards balanced by byte size.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.llm import jobs
from tallyfit.llm.decontamination import drop_contaminated
from tallyfit.llm.documents import in_fold
from tallyfit.llm.mixing import mix_sources
from tallyfit.llm.sharding import assign_shards
from tallyfit.llm.simhash import drop_near_duplicates
from tallyfit.llm.toxicity import drop_toxic, fit_from_document_labels
from tallyfit.operators.rows import repartition_small_scan
from tallyfit.sources.tables import read_table
from tallyfit.sources.workspace import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a tagger trained on the labelled documents in ``sf_dir``."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    tagger = fit_from_document_labels(
        read_table(spark, sf_dir, "documents"), train_labels
    )
    return drop_toxic(repartition_small_scan(docs), tagger)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document of each near-duplicate cluster."""
    return drop_near_duplicates(repartition_small_scan(docs), shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        repartition_small_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to its source weight."""
    return mix_sources(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_BUDGET, jobs.MAX_EPOCHS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards, adding the ``size``, ``shard`` and ``slot`` columns."""
    return assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs

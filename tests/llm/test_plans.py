"""Tests for the physical plan properties that the corpus operators need in order to scale."""

import pytest
from pyspark.sql import DataFrame

from tallyfit.llm import jobs
from tallyfit.llm.mixing import mix_sources
from tallyfit.llm.repeats import remove_repeats
from tallyfit.llm.sharding import assign_shards
from tallyfit.llm.simhash import drop_near_duplicates
from tallyfit.sources.tables import read_table
from tests.support.compare import settings

OPERATORS = {
    "mixing": lambda docs: mix_sources(docs, [1]),
    "repeats": remove_repeats,
    "sharding": lambda docs: assign_shards(docs, 4),
    "simhash": drop_near_duplicates,
}


def count_text_shuffles(df: DataFrame) -> int:
    """Count the plan's shuffles of the text column when no table is small enough to broadcast."""
    no_broadcast_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(df.sparkSession, no_broadcast_settings):
        nodes = [df.select("*")._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    exchanges = (
        node.schema().catalogString() for node in nodes if node.nodeName() == "Exchange"
    )
    return sum("text:string" in schema for schema in exchanges)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_shuffles_text_column_once(spark, sample_dir, name):
    assert (
        count_text_shuffles(OPERATORS[name](read_table(spark, sample_dir, "documents")))
        == 1
    )


def test_report_without_text_column_does_not_shuffle_text(spark, sample_dir):
    assert count_text_shuffles(jobs.source_mix(spark, sample_dir)) == 0

"""Results stay the same when tasks die halfway and executors lose all that they hold."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyfit.llm import jobs
from tallyfit.sources.tables import read_table
from tests.support.compare import assert_rows_equal, collect_rows

JOBS = [
    jobs.source_mix,
    jobs.benchmark_contamination,
    jobs.fertility_quality,
    jobs.document_languages,
    jobs.language_model_scores,
    jobs.token_totals,
    jobs.balanced_shards,
    jobs.repeated_strings,
    jobs.near_duplicates,
    jobs.toxic_documents,
]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Forget every shuffle file and cached block, as Spark does when their executor is gone."""
    context = spark.sparkContext._jsc
    env = context.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for cached in context.getPersistentRDDs():
        env.blockManager().master().removeRdd(cached, True)


def fail_first_attempt(rows: DataFrame, marker: Path) -> DataFrame:
    """The same rows, from tasks whose first attempt dies after it has passed some of them on."""

    def pass_on(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                marker.touch()
                raise InterruptedError
            yield batch

    return rows.mapInArrow(pass_on, rows.schema)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_disturbed_run_equals_a_calm_one(
    spark, sample_dir, tmp_path, monkeypatch, job
):
    calm = collect_rows(job(spark, sample_dir))
    write = DataFrameWriter.parquet
    marker = tmp_path / "died"

    def write_and_lose(*arguments, **options):
        write(*arguments, **options)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_lose)
    monkeypatch.setattr(
        jobs,
        "read_table",
        lambda *where: fail_first_attempt(read_table(*where), marker),
    )
    disturbed = job(spark, sample_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_rows_equal(disturbed, calm)
    assert marker.exists()

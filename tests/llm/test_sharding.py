"""Tests for Karmarkar-Karp shard balancing, both local and distributed across cells."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyfit.llm.sharding import (
    assign_shards,
    balance_shards,
    partition_by_differencing,
    write_shards,
)
from tallyfit.sources.tables import from_rows
from tests.llm.corpora import make_documents, make_edge_case_documents


def compute_shard_loads(sizes, shards) -> list[int]:
    totals = Counter()
    for size, shard in zip(sizes, shards, strict=True):
        totals[shard] += size
    return sorted(totals.values())


def test_differencing_matches_textbook_examples():
    sizes = [8, 7, 6, 5, 4]
    assert compute_shard_loads(sizes, partition_by_differencing(sizes, [0, 0])) == [
        14,
        16,
    ]
    assert compute_shard_loads(sizes, partition_by_differencing(sizes, [0, 0, 0])) == [
        8,
        11,
        11,
    ]
    assert partition_by_differencing([5, 5], [0, 100]) == [0, 0]
    assert partition_by_differencing([], [0]) == []


def test_differencing_balances_better_than_greedy_largest_first():
    rng = random.Random(0)
    sizes = [rng.randrange(10**9) for _ in range(400)]
    greedy_loads = [0] * 4
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_shard_loads(sizes, partition_by_differencing(sizes, [0] * 4))
    assert loads[-1] - loads[0] < (max(greedy_loads) - min(greedy_loads)) / 20


@pytest.mark.parametrize("giant", [0, 1_500_000])
def test_balancing_across_cells_compensates_for_skewed_groups(spark, giant):
    rng = random.Random(1)
    sizes = [giant, 200_000, 90_000, *(rng.randrange(1, 1000) for _ in range(6000))]
    groups = from_rows(spark, enumerate(sizes), "group long, bytes long")
    rows = balance_shards(groups, 8, cell_groups=1000).collect()
    assert sorted(row.group for row in rows) == list(range(len(sizes)))
    loads = compute_shard_loads(
        [row.bytes for row in rows], [row.shard for row in rows]
    )
    if giant:
        assert loads.pop() == giant
    assert loads[-1] - loads[0] < 30


def test_assigns_shards_by_custom_group_column(spark):
    docs = make_documents(
        spark, ["x" * n for n in range(60)], source=[f"s{n % 9}" for n in range(60)]
    )
    sharded = assign_shards(docs, 3, "source")
    assert sharded.select("source", "shard").distinct().count() == 9
    assert set(sharded.collect()) == set(
        assign_shards(docs.repartition(5), 3, "source").collect()
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    written = write_shards(docs, str(tmp_path / "shards"), 3)
    expected = docs.drop("size", "shard", "slot")
    assert Counter(written.drop("size", "shard", "slot").collect()) == Counter(
        expected.collect()
    )
    first_shard = spark.read.parquet(str(tmp_path / "shards" / "shard=0"))
    assert first_shard.count() == written.filter(col("shard") == 0).count() > 0

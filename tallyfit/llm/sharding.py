"""Split a corpus into shards of balanced byte size using Karmarkar-Karp differencing.

The items to partition are groups of documents that must share a shard. Each starts as its own
partial partition. The two partial partitions with the largest spread are repeatedly merged, pairing
the largest subset of one with the smallest of the other, until only one remains.

To avoid processing all groups in one task, they are hash-partitioned into cells of bounded size,
and each cell is solved independently. Groups too heavy to balance within a cell are assigned first,
recursively, and each cell includes its share of their shard loads as an extra partial partition.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, pmod, xxhash64

from tallyfit.llm.documents import (
    join_decisions_numbered,
    count_by_key,
    text_bytes,
    unpack,
    whole_row_key,
)
from tallyfit.operators.running_totals import with_preceding_sums
from tallyfit.sources.workspace import materialize_as_parquet

# A group is heavy if it exceeds a cell's average bytes per shard divided by this factor.
_LIGHT_PER_SHARD = 4


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_by: Column | str = "text",
    cell_groups: int = 50_000,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (row index within the shard).

    Shards and slots are zero-based, and slots have no gaps. Rows with the same ``group_by`` value,
    including null, share a shard. Null text has size 1. Duplicate rows get consecutive slots;
    otherwise the order is pseudorandom and deterministic. A group larger than the average shard
    gets its own shard, and some shards are empty if there are too few groups.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = whole_row_key(docs, group=xxhash64(group_by))
    size = length(text_bytes()).cast("long") + 1
    doc_sizes = count_by_key(docs, key, size).withColumn("group", col("key.group"))

    groups = materialize_as_parquet(
        doc_sizes.groupBy("group").agg(expr("sum(size * rows) AS bytes")), "groups"
    )
    assigned = doc_sizes.join(
        materialize_as_parquet(
            balance_shards(groups, num_shards, cell_groups), "placed"
        ),
        "group",
    )
    slots = with_preceding_sums(
        assigned, {"before": "rows"}, [xxhash64("key"), "key"], ["shard"]
    )
    joined = join_decisions_numbered(docs, key, slots, doc_sizes)
    return unpack(
        joined.selectExpr("doc", "size", "shard", "before + occurrence - 1 AS slot")
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, group_by: Column | str = "text"
) -> DataFrame:
    """Write ``assign_shards`` output to a new path, partitioned by ``shard``, and read it back."""
    sharded = assign_shards(docs, num_shards, group_by).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def balance_shards(
    groups: DataFrame, num_shards: int, cell_groups: int = 50_000
) -> DataFrame:
    """Assign a ``shard`` to each row, given a unique long ``group`` and its size in ``bytes``."""
    num_groups, total_bytes = groups.agg(count("*"), F.sum("bytes")).first()
    # With this cell size, at most half of the groups can be heavy, so the recursion terminates.
    num_cells = math.ceil(
        num_groups / max(cell_groups, 4 * _LIGHT_PER_SHARD * num_shards)
    )
    if num_cells <= 1:
        return _assign_shards_by_cell(groups, 1, [0] * num_shards)
    is_heavy = col("bytes") > total_bytes / (num_cells * num_shards * _LIGHT_PER_SHARD)
    heavy_groups = materialize_as_parquet(
        balance_shards(groups.filter(is_heavy), num_shards, cell_groups), "heavy"
    )
    shard_loads = dict(heavy_groups.groupBy("shard").sum("bytes").collect())
    loads_per_cell = [
        shard_loads.get(shard, 0) / num_cells for shard in range(num_shards)
    ]
    return heavy_groups.unionByName(
        _assign_shards_by_cell(groups.filter(~is_heavy), num_cells, loads_per_cell)
    )


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> list[int]:
    """Assign items to shards by the largest differencing method, given existing shard ``loads``."""
    num_items, num_shards = len(sizes), len(loads)

    # A partial partition lists its non-empty subsets as (sum, ID), largest first. Items use their
    # index as the ID and shards are numbered after them; a merged subset keeps the larger ID.
    def make_heap_entry(subsets: list[tuple[float, int]]) -> tuple[float, list]:
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == num_shards else 0) - subsets[0][
            0
        ], subsets

    heap = [make_heap_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry([(load, num_items + shard) for shard, load in enumerate(loads)])
    )
    heapq.heapify(heap)
    parents = list(range(num_items + num_shards))
    while len(heap) > 1:
        left = heapq.heappop(heap)[1]
        right = heapq.heappop(heap)[1]
        left_unpaired = num_shards - len(right)
        right_unpaired = num_shards - len(left)
        subsets = left[:left_unpaired] + right[:right_unpaired]
        for (a_sum, a_id), (b_sum, b_id) in zip(
            left[left_unpaired:], reversed(right[right_unpaired:])
        ):
            parents[min(a_id, b_id)] = max(a_id, b_id)
            subsets.append((a_sum + b_sum, max(a_id, b_id)))
        heapq.heappush(heap, make_heap_entry(subsets))

    for item in reversed(range(num_items)):
        parents[item] = parents[parents[item]]
    return [root - num_items for root in parents[:num_items]]


def _assign_shards_by_cell(
    groups: DataFrame, num_cells: int, loads: Sequence[float]
) -> DataFrame:
    def balance_cell(cell: pa.Table) -> pa.Table:
        cell = cell.select(["group", "bytes"]).sort_by("group")
        shard_ids = partition_by_differencing(cell["bytes"].to_pylist(), loads)
        return cell.append_column("shard", pa.array(shard_ids, pa.int32()))

    bucketed = groups.withColumn("cell", pmod(xxhash64("group"), num_cells).cast("int"))
    by_cell = bucketed.repartitionById(num_cells, "cell").groupBy("cell")
    return by_cell.applyInArrow(balance_cell, "group long, bytes long, shard int")

"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyfit.sources.workspace import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated ``node`` a ``component``, identified by one of its member nodes.

    ``edges`` has non-null columns ``a`` and ``b``. Each iteration draws a new random ranking, picks
    a leader in every node's neighbourhood and contracts nodes that share a leader. This removes a
    constant fraction of nodes per iteration, even on a long path (Lacki, Mirrokni and Wlodarczyk,
    2018). High-degree nodes are handled by map-side aggregation and skew join splitting.
    """
    edges = _deduplicate_edges(edges)
    leader_mappings = []
    while not edges.isEmpty():
        salt = lit(len(leader_mappings))
        leader = when(xxhash64(salt, "a") < xxhash64(salt, "b"), col("a"))
        candidates = edges.select(
            explode(array("a", "b")).alias("node"),
            leader.otherwise(col("b")).alias("leader"),
        )
        best_leader = min_by("leader", xxhash64(salt, "leader")).alias("component")
        leaders = materialize_as_parquet(
            candidates.groupBy("node").agg(best_leader), "leaders"
        )
        edges = _deduplicate_edges(relabel(relabel(edges, "a", leaders), "b", leaders))
        leader_mappings.append(leaders)

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "component")
    )
    for leaders in reversed(leader_mappings):
        components = relabel(leaders, "component", components)
    return components


def relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace node IDs in ``node_col`` with component IDs, leaving unmatched nodes unchanged."""
    joined = df.join(components.toDF(node_col, "new_label"), node_col, "left")
    return joined.withColumn(node_col, coalesce("new_label", node_col)).select(
        *df.columns
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_as_parquet(canonical_edges.filter("a != b").distinct(), "edges")

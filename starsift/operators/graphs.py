"""Iterative graph operators over edge tables with endpoints ``a`` and ``b``.

Every iteration is checkpointed to the shared scratch directory, which truncates lineage and lets
a job survive executor loss. All joins on a node are salted, since a hub may touch most edges.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starsift import settings
from starsift.operators.skew import HotGroups, salted_join
from starsift.sources.scratch import RollingScratchTable, materialize

# Peeling usually converges within this many passes; if not, long chains are the likely cause.
_PLAIN_PEELING_PASSES = 8

# Unnormalized scores grow by a factor below the edge count per iteration, so five cannot overflow.
_ITERATIONS_PER_RESCALING = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by one member node.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash
    (local contraction; Lacki, Mirrokni and Wlodarczyk, 2018). This halves even a chain, so the
    iteration count is logarithmic. Once the remaining edges fit in memory, one task finishes them.
    """
    max_edges = settings.IN_MEMORY_ROWS.of(edges.sparkSession)
    checkpoint, merge_maps = RollingScratchTable(), []
    edges = checkpoint.replace(edges.select("a", "b"))
    while edges.count() > max_edges:
        merge_maps.append(materialize(_find_merge_targets(edges, salt=len(merge_maps))))
        edges = checkpoint.replace(_contract_edges(edges, merge_maps[-1]))

    labels = checkpoint.replace(_components_in_memory(edges))
    for merge_map in reversed(merge_maps):
        joined = salted_join(
            merge_map, labels.toDF("target", "component"), ["target"], "left"
        )
        labels = checkpoint.replace(
            joined.select("node", coalesce("component", "target").alias("component"))
        )
    return labels


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return ``node`` and ``degree`` for the largest subgraph whose degrees are all at least ``k``.

    Edges have a positive integer ``weight``, and a node's degree is the sum of its edge weights.
    Each pass removes nodes with degree below ``k`` and decrements their neighbours' degrees; the
    edge table is never rewritten.
    """
    reversed_edges = edges.select("b", "a", "weight").toDF("a", "b", "weight")
    adjacency = materialize(
        edges.unionByName(reversed_edges).withColumnRenamed("a", "node")
    )
    hot_nodes = HotGroups.find(adjacency, ["node"])
    degree_checkpoint = RollingScratchTable()
    removal_checkpoint = RollingScratchTable()
    degrees = degree_checkpoint.replace(
        adjacency.groupBy("node").agg(F.sum("weight").alias("degree"))
    )
    for iteration in count():
        to_remove = degrees.filter(col("degree") < k).select("node")
        if to_remove.isEmpty():
            return degrees
        if iteration >= _PLAIN_PEELING_PASSES:
            candidates = degrees.filter(col("degree") <= k).select("node")
            to_remove = _propagate_removals(
                to_remove,
                candidates,
                hot_nodes.join(adjacency, candidates, "left_semi"),
            )
        to_remove = removal_checkpoint.replace(to_remove)
        removed_edges = hot_nodes.join(adjacency, to_remove, "left_semi")
        decrements = removed_edges.groupBy(col("b").alias("node")).agg(
            F.sum("weight").alias("lost")
        )
        new_degree = (col("degree") - coalesce("lost", lit(0))).alias("degree")
        remaining = degrees.join(to_remove, "node", "left_anti")
        degrees = degree_checkpoint.replace(
            remaining.join(decrements, "node", "left").select("node", new_degree)
        )


def compute_hits_scores(edges: DataFrame, iterations: int) -> DataFrame:
    """Compute hub and authority scores (Kleinberg, 1999) for a bipartite graph with distinct edges.

    Every ``a`` starts at 1. Each iteration sets every ``b`` to the sum of its neighbours' scores,
    then every ``a`` to the sum of its neighbours' updated scores. Returns ``side``, ``node``,
    ``degree`` and a ``score`` that sums to 1 on each side.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    edges = materialize(edges.select("a", "b"))
    hot_nodes = {side: HotGroups.find(edges, [side]) for side in "ab"}

    def gather(scored_edges: DataFrame, side: str) -> DataFrame:
        return scored_edges.groupBy(side).agg(
            F.count("*").alias("degree"), F.sum("score").alias("score")
        )

    def scatter(scores: DataFrame, side: str) -> DataFrame:
        # Iterations within one plan reuse the edge shuffle; only the scores are reshuffled.
        return hot_nodes[side].join(
            edges, scores.select(side, "score"), hint="shuffle_hash"
        )

    scored_edges = edges.withColumn("score", lit(1.0))
    for iteration in range(1, iterations):
        scores = gather(scatter(gather(scored_edges, "b"), "b"), "a")
        if iteration % _ITERATIONS_PER_RESCALING == 0:
            scores = _normalize_scores(scores)
        scored_edges = scatter(scores, "a")
    b_scores = _normalize_scores(gather(scored_edges, "b"))
    a_scores = _normalize_scores(gather(scatter(b_scores, "b"), "a"))
    a_side, b_side = (
        scores.select(
            lit(side).alias("side"), col(side).alias("node"), "degree", "score"
        )
        for side, scores in (("a", a_scores), ("b", b_scores))
    )
    return a_side.unionByName(b_side)


def _normalize_scores(scores: DataFrame) -> DataFrame:
    scores = materialize(scores)
    total = scores.agg(F.sum("score")).first()[0]
    return scores.withColumn("score", col("score") / (total or 1.0))


def _find_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(salt), side), col(side).alias("node")) for side in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("target"))
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    hot_nodes_by_side = [HotGroups.find(edges, [side]) for side in "ab"]
    for hot_nodes, side in zip(hot_nodes_by_side, "ab"):
        edges = hot_nodes.join(edges, merge_map.toDF(side, f"new_{side}"))
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _components_in_memory(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            arrow_type = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted((find_root(a), find_root(b)))
                parent[high] = low
        if parent:
            nodes = pa.array(list(parent), arrow_type)
            roots = pa.array(list(map(find_root, parent)), arrow_type)
            yield pa.record_batch({"node": nodes, "component": roots})

    node_type = dict(edges.dtypes)["a"]
    return edges.coalesce(1).mapInArrow(
        union_find, f"node {node_type}, component {node_type}"
    )


def _propagate_removals(
    to_remove: DataFrame, candidates: DataFrame, candidate_edges: DataFrame
) -> DataFrame:
    """Extend ``to_remove`` with the nodes connected to it through ``candidates``.

    Candidates have degree at most ``k``, so losing any edge removes them from the k-core.
    """
    induced_edges = salted_join(
        candidate_edges, candidates.toDF("b"), ["b"], "left_semi"
    )
    components = connected_components(
        induced_edges.withColumnRenamed("node", "a").filter("a < b")
    )
    affected_components = (
        components.join(to_remove, "node", "left_semi").select("component").distinct()
    )
    affected_nodes = salted_join(
        components, affected_components, ["component"], "left_semi"
    )
    return to_remove.unionByName(affected_nodes.select("node"))

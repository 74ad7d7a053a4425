"""Random-walk centrality on a group's complete similarity graph, without building the graph.

This is continuous LexRank (Erkan and Radev, 2004) with edge weights ``w_b (1 + cos(a, b))``.
With ``x = [1, unit vector]`` that weight is ``w_b (x_a . x_b)``, so the transition matrix has
rank d + 1 at most. Let ``p`` be a row's share of the weight and ``g = 2 - mean distance`` its
degree. The stationary probability of row b is then ``p_b (x_b . y)``, where

    (I - damping * G) y = (1 - damping) * [1, 0, ..., 0]   and   G = sum_a p_a x_a x_a' / g_a

``G`` is a sum over rows, and the system has d + 1 unknowns regardless of group size. The result
is exact and needs no iteration.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift import settings
from starsift.operators.arrays import extend, to_list_column, to_matrix
from starsift.operators.batches import (
    VectorBatch,
    cluster_in_shards,
    map_vectors,
    build_schema,
)
from starsift.operators.centrality import (
    SUM_FIELDS,
    merge_vector_sums,
    distances_to_anchors,
    mean_distances,
)
from starsift.operators.encoding import Vectors
from starsift.operators.skew import HotGroups
from starsift.sources.scratch import materialize


def stationary_scores(
    df: DataFrame, keys: Sequence[str], vectors: Vectors, damping: float = 0.85
) -> DataFrame:
    """Return the keys, source column, weight and stationary ``score`` of every weighted row.

    The walk follows an edge with probability ``damping`` and otherwise jumps to a row in
    proportion to its weight. Each group needs one (d + 1) x (d + 1) matrix, so this suits a few
    large groups better than many small ones.
    """
    value_columns = [vectors.column, vectors.weight]
    nodes_df = materialize(
        mean_distances(df, keys, vectors, value_columns).select(
            *keys,
            *value_columns,
            (col(vectors.weight) / col("total_weight")).alias("share"),
            (2 - col("mean_distance")).alias("degree"),
        )
    )
    nodes_df, vectors = vectors.localize(nodes_df)
    hot_groups = HotGroups.find(nodes_df, keys, settings.IN_MEMORY_ROWS)
    solutions_df = _solve_linear_system(
        _compute_gram_matrices(nodes_df, vectors, hot_groups), keys, damping
    )
    keep_columns = [*keys, *value_columns, "share", "offset"]
    distances_df = distances_to_anchors(
        nodes_df,
        solutions_df,
        hot_groups,
        vectors,
        keep_columns,
        {"distance": "direction"},
    )
    score = col("share") * (col("offset") + 1 - col("distance"))
    return distances_df.select(*keys, *value_columns, score.alias("score"))


def _compute_gram_matrices(
    df: DataFrame, vectors: Vectors, hot_groups: HotGroups
) -> DataFrame:
    """Compute ``G`` for each group, as one ``vector_sum`` per matrix row, indexed by ``line``."""
    keys = list(hot_groups.keys)
    size = vectors.dimensions + 1

    def accumulate(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.groups(keys))
        for key, group in groupby(
            chunks, key=lambda chunk: chunk.rows.select(keys)[:1]
        ):
            gram = np.zeros((size, size))
            for chunk in group:
                x = np.column_stack([np.ones(len(chunk)), chunk.units])
                x *= np.sqrt(chunk.column("share") / chunk.column("degree"))[:, None]
                gram += x.T @ x
            zeros = np.zeros(size, dtype=np.int64)
            yield extend(
                key.take(zeros),
                line=np.arange(size),
                total_weight=zeros,
                vector_sum=to_list_column(gram),
            )

    sharded_df = cluster_in_shards(df, hot_groups)
    schema = build_schema(df, keys, "line bigint", SUM_FIELDS)
    partial_sums_df = map_vectors(
        sharded_df, vectors, [*keys, "share", "degree"], accumulate, schema
    )
    return merge_vector_sums(partial_sums_df, [*keys, "line"])


def _solve_linear_system(
    gram_df: DataFrame, keys: Sequence[str], damping: float
) -> DataFrame:
    """Solve for each group's ``y``: ``offset`` is its first component and ``direction`` the rest."""

    def solve(table: pa.Table) -> pa.Table:
        size = table.num_rows
        gram = to_matrix(table.sort_by("line")["vector_sum"].combine_chunks(), size)
        identity = np.eye(size)
        y = np.linalg.solve(identity - damping * gram, (1 - damping) * identity[0])
        return extend(
            table.select(keys)[:1], offset=y[:1], direction=to_list_column(y[None, 1:])
        )

    schema = build_schema(gram_df, keys, "offset double, direction array<double>")
    return gram_df.groupBy(*keys).applyInArrow(solve, schema)

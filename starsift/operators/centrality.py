"""Mean cosine distances in linear time.

For unit vectors ``u`` with weights ``w``, the mean distance from ``u_i`` to a group is

    sum_j w_j (1 - u_i . u_j) / sum_j w_j  =  1 - u_i . c,   with   c = sum_j w_j u_j / sum_j w_j

One vector per group, its *centroid* ``c``, therefore replaces all pairwise comparisons. The
identity is exact as long as the centroid is not normalized.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform

from starsift import settings
from starsift.operators.arrays import (
    extend,
    rowwise_dot,
    run_lengths,
    segment_sums,
    to_list_column,
    to_matrix,
)
from starsift.operators.batches import (
    VectorBatch,
    cluster_by_keys,
    cluster_in_shards,
    materialize_for_reuse,
    map_vectors,
    map_whole_groups,
    map_with_anchors,
    build_schema,
)
from starsift.operators.encoding import Vectors
from starsift.operators.skew import HotGroups, count_by_key_hash
from starsift.sources.scratch import cached, materialize

SUM_FIELDS = "total_weight bigint, vector_sum array<double>"


def mean_distances(
    df: DataFrame,
    keys: Sequence[str],
    vectors: Vectors,
    keep: Sequence[str],
    groups_fit_in_memory: bool = False,
) -> DataFrame:
    """Compute each row's mean cosine distance to all rows in its group, including itself.

    Returns the keys, the ``keep`` columns, the group's ``total_weight`` and the unrounded
    ``mean_distance``. Groups that fit in memory are scored in a single pass. Larger ones are
    summed in shards, then compared with their centroid in a second pass. Set
    ``groups_fit_in_memory`` to skip the initial size check when all groups are known to fit.
    """
    df, vectors = vectors.localize(df)
    columns = [*keys, *keep]

    def score_groups(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = run_lengths(batch.rows, keys)
            totals = np.repeat(
                np.add.reduceat(batch.weights, np.cumsum(sizes) - sizes), sizes
            )
            sums = segment_sums(batch.units * batch.weights[:, None], sizes)
            mean_similarity = (
                rowwise_dot(batch.units, np.repeat(sums, sizes, axis=0)) / totals
            )
            yield extend(
                batch.rows, total_weight=totals, mean_distance=1 - mean_similarity
            )

    limit = settings.IN_MEMORY_ROWS
    large_groups = (
        HotGroups(keys, None)
        if groups_fit_in_memory
        else HotGroups.find(df, keys, limit)
    )
    schema = build_schema(df, columns, "total_weight bigint, mean_distance double")
    small_df = cluster_by_keys(large_groups.outside(df), keys)
    scored = map_whole_groups(small_df, keys, vectors, keep, score_groups, schema)
    if not large_groups:
        return scored
    large_df, large_vectors = materialize_for_reuse(
        large_groups.inside(df), vectors, columns
    )
    centroids = _sum_in_shards(large_df, large_vectors, large_groups).select(
        *keys, "total_weight", centroid()
    )
    keep_columns = [*columns, "total_weight"]
    targets = {"mean_distance": "centre"}
    return scored.unionByName(
        distances_to_anchors(
            large_df, centroids, large_groups, large_vectors, keep_columns, targets
        )
    )


def vector_sums(
    df: DataFrame,
    keys: Sequence[str],
    vectors: Vectors,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's ``total_weight`` and weighted sum of unit vectors, ``vector_sum``.

    Pass ``group_sizes`` from ``count_by_key_hash`` to avoid counting the groups again.
    """
    df, vectors = vectors.localize(df)
    hot_groups = HotGroups.find(df, keys, sizes=group_sizes)
    sums = _sum_partitions(cluster_by_keys(hot_groups.outside(df), keys), keys, vectors)
    return (
        sums.unionByName(_sum_in_shards(hot_groups.inside(df), vectors, hot_groups))
        if hot_groups
        else sums
    )


def merge_vector_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``total_weight`` and ``vector_sum`` by key."""
    clustered = cluster_by_keys(sums.select(*keys, "total_weight", "vector_sum"), keys)
    return clustered.mapInArrow(
        lambda batches: _merge_adjacent_sums(batches, keys),
        build_schema(sums, keys, SUM_FIELDS),
    )


def centroid() -> Column:
    """Return the centroid of a :func:`vector_sums` row as a column named ``centre``."""
    return transform("vector_sum", lambda x: x / col("total_weight")).alias("centre")


def distances_to_anchors(
    df: DataFrame,
    anchors: DataFrame,
    hot_groups: HotGroups,
    vectors: Vectors,
    keep: Sequence[str],
    targets: Mapping[str, str],
) -> DataFrame:
    """Compute ``1 - unit . anchor`` for each output name and ``anchors`` column in ``targets``.

    If the anchor is a unit vector, this is the cosine distance to it. If it is a centroid, this is
    the mean distance to that centroid's group. A null or missing anchor yields null.
    """
    df, vectors = vectors.localize(df)
    keep, dimensions = list(keep), vectors.dimensions

    def compute_distances(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = {
                name: 1
                - rowwise_dot(batch.units, to_matrix(batch.rows[anchor], dimensions))
                for name, anchor in targets.items()
            }
            yield extend(batch.rows.select(keep), **distances)

    combined = df.unionByName(anchors, allowMissingColumns=True)
    schema = build_schema(combined, keep, *(f"{name} double" for name in targets))
    required_columns = [*keep, *targets.values()]
    return map_with_anchors(
        df, anchors, hot_groups, vectors, required_columns, compute_distances, schema
    )


def group_summaries(df: DataFrame, keys: Sequence[str], vectors: Vectors) -> DataFrame:
    """Summarize each group as either one centroid row (``centre``) or one row per member.

    A centroid is as large as dozens of texts, so groups of at most ``spark.starsift.listedRows``
    rows keep their source column instead, unless the vectors are weighted or expensive to encode.
    """
    df = df.select(vectors.along_with(keys))
    max_listed_rows = settings.MAX_LISTED_ROWS.of(df.sparkSession)
    if max_listed_rows < 1 or vectors.encoder.is_costly or vectors.weight:
        member_rows = df.limit(0)
        sums = vector_sums(df, keys, vectors)
    else:
        with cached(
            count_by_key_hash(df, keys).filter(col("count") > max_listed_rows)
        ) as group_sizes:
            large_groups = HotGroups.find(
                df, keys, settings.MAX_LISTED_ROWS, sizes=group_sizes
            )
            sums = vector_sums(large_groups.inside(df), keys, vectors, group_sizes)
        member_rows = large_groups.outside(df)
    centroids = materialize(sums.select(*keys, centroid()))
    return member_rows.select(*keys, vectors.column).unionByName(
        centroids, allowMissingColumns=True
    )


def distances_to_summaries(
    df: DataFrame,
    summaries: DataFrame,
    hot_groups: HotGroups,
    vectors: Vectors,
    keep: Sequence[str],
    label_column: str,
    targets: Mapping[str, str],
) -> DataFrame:
    """Compute each row's mean distance to the :func:`group_summaries` groups with matching keys.

    ``label_column`` distinguishes those groups, and ``targets`` maps each output column to a
    label value. A missing group yields null.
    """
    keys, keep, vectors = (
        list(hot_groups.keys),
        list(keep),
        Vectors(vectors.column, vectors.encoder),
    )
    df, local_vectors = vectors.localize(df)
    if local_vectors != vectors:
        member_rows, _ = vectors.localize(summaries.filter(col("centre").isNull()))
        centroid_rows = summaries.filter(col("centre").isNotNull())
        summaries = member_rows.unionByName(centroid_rows, allowMissingColumns=True)

    def compute_distances(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        last_keys, carryover = None, {}
        for batch in batches:
            sizes = run_lengths(batch.rows, keys)
            run_ids = np.repeat(np.arange(len(sizes)), sizes)
            is_input = batch.rows[label_column].is_null().to_numpy(zero_copy_only=False)
            continues_last_group = batch.rows.select(keys)[:1].to_pylist() == last_keys
            last_keys = batch.rows.select(keys)[-1:].to_pylist()
            distances = {}
            for name, label in targets.items():
                member_indices = np.flatnonzero(batch.column(label_column) == label)
                counts = np.bincount(run_ids[member_indices], minlength=len(sizes))
                sums = segment_sums(batch.units, counts, member_indices)
                if continues_last_group:
                    counts[0] += carryover[name][0]
                    sums[0] += carryover[name][1]
                carryover[name] = counts[-1], sums[-1]
                # Shards in the same task each repeat the full summary, so the mean is unchanged.
                centroids = sums / np.where(counts > 0, counts, np.nan)[:, None]
                distances[name] = 1 - rowwise_dot(
                    batch.units[is_input], centroids[run_ids[is_input]]
                )
            yield extend(batch.rows.select(keep).filter(is_input), **distances)

    columns = list(dict.fromkeys([*keys, *keep]))
    summary_rows = summaries.select(*keys, label_column, local_vectors.column, "centre")
    merged = cluster_in_shards(
        df.select(local_vectors.along_with(columns)), hot_groups, summary_rows
    )
    schema = build_schema(df, keep, *(f"{name} double" for name in targets))
    return map_vectors(
        merged,
        local_vectors,
        [*columns, label_column],
        compute_distances,
        schema,
        given="centre",
    )


def _sum_in_shards(df: DataFrame, vectors: Vectors, hot_groups: HotGroups) -> DataFrame:
    shards = cluster_in_shards(
        df.select(vectors.along_with(hot_groups.keys)), hot_groups
    )
    return merge_vector_sums(
        _sum_partitions(shards, hot_groups.keys, vectors), hot_groups.keys
    )


def _sum_partitions(
    clustered: DataFrame, keys: Sequence[str], vectors: Vectors
) -> DataFrame:
    """Compute one partial sum per partition and group, in constant memory."""

    def sum_partition(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        sums = (
            _sum_runs(b.rows, keys, b.weights, b.units * b.weights[:, None])
            for b in batches
        )
        return _merge_adjacent_sums(sums, keys)

    return map_vectors(
        clustered,
        vectors,
        keys,
        sum_partition,
        build_schema(clustered, keys, SUM_FIELDS),
    )


def _merge_adjacent_sums(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent sums with equal keys, carrying the last one over to the next batch."""
    carryover = None
    for batch in batches:
        if carryover is not None:
            batch = pa.concat_batches([carryover, batch.cast(carryover.schema)])
        matrix = to_matrix(batch["vector_sum"], len(batch["vector_sum"][0]))
        sums = _sum_runs(batch, keys, batch["total_weight"].to_numpy(), matrix)
        yield sums[:-1]
        carryover = sums[-1:]
    if carryover is not None:
        yield carryover


def _sum_runs(
    rows: pa.RecordBatch, keys: Sequence[str], weights: np.ndarray, matrix: np.ndarray
) -> pa.RecordBatch:
    sizes = run_lengths(rows, keys)
    starts = np.cumsum(sizes) - sizes
    return extend(
        rows.select(keys).take(starts),
        total_weight=np.add.reduceat(weights, starts),
        vector_sum=to_list_column(segment_sums(matrix, sizes)),
    )

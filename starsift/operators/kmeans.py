"""Spherical k-means (Dhillon and Modha, 2001) over a whole table.

Unlike MLlib's ``KMeans``, it provides two guarantees that reports rely on: no cluster is empty,
and convergence is based on the fraction of reassigned rows rather than on centroid movement.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from starsift.operators.arrays import (
    extend,
    rowwise_dot,
    segment_sums,
    to_list_column,
    to_matrix,
    normalize_rows,
)
from starsift.operators.batches import (
    VectorBatch,
    map_vectors,
    build_schema,
    unit_vectors,
)
from starsift.operators.centrality import SUM_FIELDS, merge_vector_sums
from starsift.operators.encoding import Vectors

# Similarities are rounded to this precision so that equal vectors always get the same cluster.
_DECIMALS = 12
_SEED_ROWS_PER_CLUSTER = 100
_WARM_UP_ITERATIONS = 10


@dataclass(frozen=True)
class Clustering:
    """A fitted model: rows are assigned by ``pivots``; ``centres`` are the resulting centroids."""

    pivots: np.ndarray
    centres: np.ndarray

    def assign(self, df: DataFrame, vectors: Vectors, keep: Sequence[str]) -> DataFrame:
        """Return each row's ``cluster`` and its cosine ``distance`` to that cluster's centroid."""

        def assign_batches(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = _assign_clusters(batch.units, self.pivots)
                distance = 1 - rowwise_dot(batch.units, self.centres[labels])
                yield extend(
                    batch.rows, cluster=labels.astype(np.int32), distance=distance
                )

        schema = build_schema(df, keep, "cluster int, distance double")
        return map_vectors(df, vectors, keep, assign_batches, schema)


def spherical_k_means(
    df: DataFrame,
    vectors: Vectors,
    k: int,
    tolerance: float = 0.01,
    max_iterations: int = 200,
    seed: int = 0,
) -> Clustering:
    """Fit on all rows, iterating until at most a ``tolerance`` fraction would change cluster.

    Produces ``k`` clusters unless the data has fewer than ``k`` distinct directions.
    """
    prev_centroids = None
    centroids = _init_centroids(df, vectors, k, seed)
    for _ in range(max_iterations):
        while (
            len(centroids) < k
            and (outlier := _find_farthest_vector(df, vectors, centroids)) is not None
        ):
            prev_centroids = None
            centroids = np.vstack([centroids, outlier])
        if len(centroids) == 0:
            return Clustering(centroids, centroids)
        new_centroids, reassigned_fraction = _run_iteration(
            df, vectors, centroids, prev_centroids
        )
        if prev_centroids is not None and reassigned_fraction <= tolerance:
            return Clustering(prev_centroids, centroids)
        prev_centroids = centroids if len(new_centroids) == len(centroids) else None
        centroids = new_centroids
    raise RuntimeError(f"k-means did not settle in {max_iterations} iterations")


def _init_centroids(df: DataFrame, vectors: Vectors, k: int, seed: int) -> np.ndarray:
    """Initialize up to ``k`` centroids using k-means++ on a sample of bounded size."""
    sample_size = _SEED_ROWS_PER_CLUSTER * k
    sample_df = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed).limit(
        2 * sample_size
    )
    units = unit_vectors(sample_df, vectors, []).toArrow()["unit"].combine_chunks()
    sample = to_matrix(units, vectors.dimensions)
    if len(sample) == 0:
        return sample

    rng = np.random.default_rng(seed)
    seed_indices = []
    min_distances = np.full(len(sample), 2.0)
    while len(seed_indices) < k and min_distances.any():
        seed_indices.append(
            rng.choice(len(sample), p=min_distances / min_distances.sum())
        )
        min_distances = np.minimum(
            min_distances,
            np.abs(np.round(1 - sample @ sample[seed_indices[-1]], _DECIMALS)),
        )
    centroids = sample[seed_indices]
    for _ in range(_WARM_UP_ITERATIONS):
        sizes, sums = _sum_by_cluster(
            sample, _assign_clusters(sample, centroids), len(centroids)
        )
        centroids = _normalize_centroids(sums, centroids)[sizes > 0]
    return centroids


def _run_iteration(
    df: DataFrame,
    vectors: Vectors,
    centroids: np.ndarray,
    prev_centroids: np.ndarray | None,
) -> tuple[np.ndarray, float]:
    """Return the updated centroids of non-empty clusters and the fraction of rows reassigned."""
    k, dimensions = centroids.shape

    def sum_partition(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        # The last component of each sum counts the rows reassigned from another cluster.
        sizes = np.zeros(k, dtype=np.int64)
        sums = np.zeros((k, dimensions + 1))
        for batch in batches:
            labels = _assign_clusters(batch.units, centroids)
            batch_sizes, batch_sums = _sum_by_cluster(batch.units, labels, k)
            sizes += batch_sizes
            sums[:, :dimensions] += batch_sums
            if prev_centroids is not None:
                is_reassigned = labels != _assign_clusters(batch.units, prev_centroids)
                sums[:, dimensions] += np.bincount(labels[is_reassigned], minlength=k)
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "total_weight": sizes[non_empty],
                "vector_sum": to_list_column(sums[non_empty]),
            }
        )

    partial_sums = map_vectors(
        df, vectors, [], sum_partition, f"cluster bigint, {SUM_FIELDS}"
    )
    totals = merge_vector_sums(partial_sums, ["cluster"]).toArrow().sort_by("cluster")
    sums = to_matrix(totals["vector_sum"].combine_chunks(), dimensions + 1)
    reassigned_fraction = (
        sums[:, dimensions].sum() / totals["total_weight"].to_numpy().sum()
    )
    return (
        _normalize_centroids(
            sums[:, :dimensions], centroids[totals["cluster"].to_numpy()]
        ),
        reassigned_fraction,
    )


def _assign_clusters(units: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.round(units @ centroids.T, _DECIMALS).argmax(axis=1)


def _sum_by_cluster(
    units: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.bincount(labels, minlength=k)
    return sizes, segment_sums(units, sizes, np.argsort(labels, kind="stable"))


def _normalize_centroids(sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Normalize the sums to unit length. A cluster with a zero sum keeps its previous centroid."""
    units = normalize_rows(sums)
    return np.where(np.isnan(units), fallback, units)


def _find_farthest_vector(
    df: DataFrame, vectors: Vectors, centroids: np.ndarray
) -> np.ndarray | None:
    """Return the unit vector farthest from its nearest centroid, or None if all distances are 0."""

    def find_farthest_per_batch(
        batches: Iterator[VectorBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            min_distances = 1 - np.round(batch.units @ centroids.T, _DECIMALS).max(
                axis=1, initial=-1
            )
            farthest = [min_distances.argmax()]
            yield pa.record_batch(
                {
                    "gap": min_distances[farthest],
                    "unit": to_list_column(batch.units[farthest]),
                }
            )

    candidates = map_vectors(
        df, vectors, [], find_farthest_per_batch, "gap double, unit array<double>"
    )
    farthest_row = (
        candidates.filter(col("gap") > 0).orderBy(desc("gap"), "unit").first()
    )
    return None if farthest_row is None else np.array(farthest_row.unit)

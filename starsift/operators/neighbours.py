"""Approximate nearest neighbours of every row, by cluster pruning.

Each row is indexed under its nearest centroid (a *leader* in Chierichetti et al., 2007) and probes
the clusters of its few nearest centroids. Centroids are initialized from random rows and refined by
k-means on a sample of at most 32,768 rows, which greatly reduces the number of probes needed. They
are broadcast, so a vector is never joined: it is shuffled once for each cluster that it probes.

The probe limits are calibrated on the data. The exact neighbours of a fixed-size sample are
computed in one pass, and every row uses the limits that the sample needed for the target recall.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    posexplode,
    xxhash64,
)

from starsift.functions.vectors import SCORE_DECIMALS
from starsift.operators.arrays import segment_sums, normalize_rows
from starsift.operators.batches import (
    VectorBatch,
    map_vectors,
    map_whole_groups,
    build_schema,
    unit_vectors,
)
from starsift.operators.encoding import Vectors
from starsift.operators.ranking import top_k_per_group
from starsift.operators.skew import lookup_join, repartition_if_small
from starsift.operators.tiles import SEARCH_TILE_KEYS, build_search_tiles
from starsift.sources.scratch import materialize

_SAMPLE_ROWS = 512
_MAX_CENTROIDS = 4_096
_MAX_FIT_ROWS = 32_768
_FIT_ROWS_PER_CENTROID = 64
_FIT_ITERATIONS = 8
_PAIRS_PER_STEP = 1 << 20
_ROUTING_BATCH_ROWS = 512

# Fraction of the allowed misses allocated to each of the two cutoffs. The rest covers sampling error.
_MISS_BUDGET_PER_CUTOFF = 0.35


def nearest_neighbours(
    df: DataFrame,
    vectors: Vectors,
    id_column: str,
    k: int = 10,
    recall: float = 0.92,
    rows_per_leader: int = 128,
) -> DataFrame:
    """Return up to ``k`` neighbours per unique id: ``rank``, ``neighbour_id`` and exact ``distance``.

    Clusters of a large table exceed ``rows_per_leader``: n rows use at most sqrt(n) centroids, so
    that choosing the clusters to probe never costs more than the search itself.
    """
    selected_df = df.select(col(id_column).alias("id"), vectors.column)
    vectors_df = repartition_if_small(selected_df.filter(col("id").isNotNull()))
    vectors_df = vectors_df.withColumn("fingerprint", xxhash64(vectors.column))
    schema = build_schema(
        vectors_df, ["id"], f"found {dict(vectors_df.dtypes)['id']}", "distance double"
    )
    valid_df = materialize(_fingerprint_vectors(vectors_df, vectors))

    # Ties go to the smallest id, so only the first k + 1 duplicates of a vector can be neighbours.
    targets_df = materialize(top_k_per_group(valid_df, ["fingerprint"], ["id"], k + 1))
    vectors_df = _mark_targets(vectors_df, targets_df.filter(col("rank") == k + 1))

    def score_batches(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.groups(SEARCH_TILE_KEYS):
                ids = tile.rows["id"]
                is_query = tile.column("searches")
                is_indexed = tile.column("is_filed")
                sides = (
                    ids.filter(is_query),
                    tile.units[is_query],
                    ids.filter(is_indexed),
                    tile.units[is_indexed],
                )
                yield from _top_k_in_tile(*sides, k + 1)

    if n_targets := targets_df.count():
        n_centroids = ceil(
            min(n_targets / rows_per_leader, sqrt(n_targets), _MAX_CENTROIDS)
        )
        n_fit_rows = min(_FIT_ROWS_PER_CENTROID * n_centroids, _MAX_FIT_ROWS)
        centroids = _fit(
            _collect_unit_vectors(
                vectors_df, _sample_ids(targets_df, n_fit_rows, 1), vectors
            )[1],
            n_centroids,
            k,
        )
        sample = _collect_unit_vectors(
            vectors_df, _sample_ids(valid_df, _SAMPLE_ROWS, 2), vectors
        )
        exact_df = materialize(
            _exact_neighbours(
                vectors_df.filter("is_target"), vectors, sample, k, schema
            )
        )
        neighbours = _collect_unit_vectors(
            vectors_df, exact_df.select(col("found").alias("id")), vectors
        )
        probe_limits = _calibrate_probe_limits(
            centroids, sample, neighbours, exact_df.toArrow(), recall
        )
        tiles_df = build_search_tiles(
            _assign_probes(vectors_df, vectors, centroids, *probe_limits)
        )
        tile_columns = ["id", "searches", "is_filed"]
        candidates_df = map_whole_groups(
            tiles_df, SEARCH_TILE_KEYS, vectors, tile_columns, score_batches, schema
        )
    else:
        candidates_df = df.sparkSession.createDataFrame([], schema)
    return _top_k_neighbours(candidates_df, k).select(
        col("id").alias(id_column),
        "rank",
        col("found").alias("neighbour_id"),
        "distance",
    )


def _top_k_neighbours(candidates_df: DataFrame, k: int) -> DataFrame:
    non_self_df = candidates_df.filter(col("id") != col("found"))
    return top_k_per_group(non_self_df, ["id"], ["distance", "found"], k)


def _fingerprint_vectors(df: DataFrame, vectors: Vectors) -> DataFrame:
    """Return the ``id`` and ``fingerprint`` (shared by duplicates) of each row with a valid vector."""
    keep_columns = ["id", "fingerprint"]
    schema = build_schema(df, keep_columns)
    return map_vectors(
        df, vectors, keep_columns, lambda batches: (b.rows for b in batches), schema
    )


def _mark_targets(df: DataFrame, last_duplicates_df: DataFrame) -> DataFrame:
    """Add ``is_target``, which is false for duplicates with an id above that in ``last_duplicates_df``."""
    last_ids_df = last_duplicates_df.select("fingerprint", col("id").alias("last_id"))
    n_bytes = last_ids_df.agg(
        F.sum(32 + octet_length(col("last_id").cast("string")))
    ).first()[0]
    is_target = col("last_id").isNull() | (col("id") <= col("last_id"))
    return lookup_join(df, last_ids_df, ["fingerprint"], n_bytes or 0).withColumn(
        "is_target", is_target
    )


def _sample_ids(df: DataFrame, n: int, seed: int) -> DataFrame:
    return df.select("id").orderBy(xxhash64("id", lit(seed)), "id").limit(n)


def _collect_unit_vectors(
    df: DataFrame, ids_df: DataFrame, vectors: Vectors
) -> tuple[pa.Array, np.ndarray]:
    """Collect a bounded set of ids, sorted, and their float32 unit vectors to the driver."""
    subset_df = unit_vectors(
        df.join(broadcast(ids_df), "id", "left_semi"), vectors, ["id"]
    )
    table = (
        subset_df.withColumn("unit", col("unit").cast("array<float>"))
        .toArrow()
        .sort_by("id")
    )
    matrix = pc.list_flatten(table["unit"]).to_numpy().reshape(-1, vectors.dimensions)
    return table["id"].combine_chunks(), matrix


def _fit(train_vectors: np.ndarray, n_centroids: int, k: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from random rows.

    A centroid is dropped if its cluster is unusually small and cannot supply ``k`` neighbours per row.
    """
    chunks = np.array_split(
        train_vectors, ceil(len(train_vectors) / _ROUTING_BATCH_ROWS)
    )

    def assign_clusters(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        labels = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        return np.bincount(labels, minlength=len(centroids)), np.argsort(
            labels, kind="stable"
        )

    initial_indices = np.random.default_rng(0).permutation(len(train_vectors))[
        :n_centroids
    ]
    centroids = np.unique(train_vectors[initial_indices], axis=0)
    for _ in range(_FIT_ITERATIONS):
        updated = normalize_rows(
            segment_sums(train_vectors, *assign_clusters(centroids))
        )
        centroids = np.where(np.isnan(updated), centroids, updated).astype(np.float32)
    cluster_sizes, _ = assign_clusters(centroids)
    return centroids[cluster_sizes > min(k, cluster_sizes.mean() / 4)]


def _exact_neighbours(
    targets_df: DataFrame,
    vectors: Vectors,
    sample: tuple[pa.Array, np.ndarray],
    k: int,
    schema: str,
) -> DataFrame:
    """Find the ``k`` nearest rows of ``targets_df`` for each sample row by brute force."""
    broadcast_sample = targets_df.sparkSession.sparkContext.broadcast(sample)

    def score_batches(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_tile(
                *broadcast_sample.value, batch.rows["id"], batch.units, k + 1
            )

    return _top_k_neighbours(
        map_vectors(targets_df, vectors, ["id"], score_batches, schema), k
    )


def _calibrate_probe_limits(
    centroids: np.ndarray,
    sample: tuple[pa.Array, np.ndarray],
    neighbours: tuple[pa.Array, np.ndarray],
    ground_truth: pa.Table,
    recall: float,
) -> tuple[int, float]:
    """Return the maximum probes per row and the maximum distance gap from its nearest centroid."""
    if not len(ground_truth):
        return 1, 0.0
    query_indices = pc.index_in(ground_truth["id"], sample[0]).to_numpy()
    labels = (neighbours[1] @ centroids.T).argmax(axis=1)[
        pc.index_in(ground_truth["found"], neighbours[0]).to_numpy()
    ]
    similarities = sample[1].astype(np.float64) @ centroids.T
    ranks = (
        np.argsort(np.argsort(-similarities, axis=1), axis=1)[query_indices, labels] + 1
    )
    gaps = similarities.max(axis=1)[query_indices] - similarities[query_indices, labels]
    cutoff_index = -1 - int(_MISS_BUDGET_PER_CUTOFF * (1 - recall) * len(ground_truth))
    max_probes = np.sort(ranks)[cutoff_index]
    return int(max_probes), float(np.sort(gaps[ranks <= max_probes])[cutoff_index])


def _assign_probes(
    df: DataFrame,
    vectors: Vectors,
    centroids: np.ndarray,
    max_probes: int,
    max_gap: float,
) -> DataFrame:
    """Explode each row into one row per probed cluster, as input for :func:`build_search_tiles`."""
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("array<int>")
    def find_nearest_centroids(prepared: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        centroids_t = broadcast_centroids.value.T.astype(np.float64)
        for start in range(0, len(prepared), _ROUTING_BATCH_ROWS):
            query_vectors = normalize_rows(
                vectors.encoder.encode(prepared.slice(start, _ROUTING_BATCH_ROWS))
            )
            distances = 1 - query_vectors @ centroids_t
            nearest = np.argpartition(distances, max_probes - 1, axis=1)[:, :max_probes]
            distances = np.take_along_axis(distances, nearest, axis=1)
            nearest = np.take_along_axis(
                nearest, np.argsort(distances, axis=1), axis=1
            ).astype(np.int32)
            distances.sort(axis=1)
            is_within_gap = distances <= distances[:, :1] + max_gap
            offsets = np.append(0, np.cumsum(is_within_gap.sum(axis=1))).astype(
                np.int32
            )
            chunks.append(pa.ListArray.from_arrays(offsets, nearest[is_within_gap]))
        return pa.concat_arrays(chunks)

    probes = find_nearest_centroids(vectors.encoder.prepare(col(vectors.column)))
    return df.select("*", posexplode(probes).alias("visit", "key")).select(
        "id",
        vectors.column,
        "key",
        lit(True).alias("searches"),
        (col("is_target") & (col("visit") == 0)).alias("is_filed"),
    )


def _top_k_in_tile(
    query_ids: pa.Array,
    query_vectors: np.ndarray,
    target_ids: pa.Array,
    target_vectors: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest targets by rounded distance, breaking ties by id."""
    id_order = np.argsort(target_ids.to_numpy(zero_copy_only=False))
    n_targets = len(id_order)
    scale = 10**SCORE_DECIMALS
    targets_t = target_vectors[id_order].T
    if not n_targets:
        return
    k = min(k, n_targets)
    chunk_size = max(1, _PAIRS_PER_STEP // n_targets)
    for start in range(0, len(query_ids), chunk_size):
        distances = 1 - query_vectors[start : start + chunk_size] @ targets_t
        # Encode (rounded distance, id order) as a single integer sort key per pair.
        sort_keys = np.rint(distances * scale).astype(np.int64) * n_targets + np.arange(
            n_targets
        )
        sort_keys.partition(k - 1, axis=1)
        scaled_distances, positions = np.divmod(sort_keys[:, :k].ravel(), n_targets)
        yield pa.record_batch(
            {
                "id": query_ids.take(start + np.arange(len(positions)) // k),
                "found": target_ids.take(id_order[positions]),
                "distance": scaled_distances / scale,
            }
        )

"""Approximate top-k cosine similarity search over sparse vectors with positive values.

A self-join on shared features is quadratic in a feature's frequency, as is any approach that
shuffles a row per candidate. Instead, each item's full vector is shuffled to its few top-weighted
features. There it is scored exactly against the top-weighted items of the feature's posting list
(impact ordering; Anh and Moffat, 2006), and the task emits only its best matches.

The number of features to probe and the posting list depth are calibrated on the exact matches of
a fixed-size sample. Neither is capped, so the search can widen until it reaches every match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.functions.vectors import SCORE_DECIMALS
from starsift.operators.batches import iter_groups
from starsift.operators.ranking import number_rows, top_k_per_group
from starsift.operators.skew import get_shuffle_partitions
from starsift.operators.tiles import SEARCH_TILE_KEYS, build_search_tiles
from starsift.sources.scratch import materialize

_SAMPLE_ITEMS = 512
_MIN_PROBES = 8
_MIN_DEPTH = 256

# Fraction of the allowed misses allocated to each of the two cutoffs. The rest covers sampling error.
_MISS_BUDGET_PER_CUTOFF = 0.25

# A feature shared by more than 1 in this many pairs of a tile is cheaper to multiply as a dense column.
_DENSE_RARITY = 256
_MAX_DENSE_FEATURES = 256
_PRODUCTS_PER_STEP = 1 << 19


def find_similar_items(
    entries_df: DataFrame, k: int, min_similarity: float, recall: float = 0.9
) -> DataFrame:
    """Find each item's top ``k`` matches, given rows of ``item``, ``feature`` and ``value``.

    Returns ``item``, ``rank``, ``other`` and their exact ``similarity``, rounded.
    """
    candidates_df = score_candidate_pairs(entries_df, k, min_similarity, recall)
    return _top_k_matches(candidates_df, k).select(
        "item", "rank", "other", "similarity"
    )


def score_candidate_pairs(
    entries_df: DataFrame, k: int, min_similarity: float, recall: float = 0.9
) -> DataFrame:
    """Return every candidate pair that the search emits, as ``item``, ``other`` and ``similarity``."""
    vectors_df = materialize(_build_unit_vectors(entries_df))
    shared_df = materialize(
        _find_shared_features(
            _exact_matches_for_sample(vectors_df, k, min_similarity), vectors_df
        )
    )
    n_exact_pairs = shared_df.select("item", "other").distinct().count()
    max_misses = int(_MISS_BUDGET_PER_CUTOFF * (1 - recall) * n_exact_pairs)

    n_probes = max(_MIN_PROBES, _calibrate_cutoff(shared_df, col("place"), max_misses))
    top_features_df = (
        _build_postings(vectors_df).filter(col("place") < n_probes).drop("place")
    )
    postings_df = number_rows(
        top_features_df, ["feature"], [desc("weight"), "id"]
    ).filter(col("group_size") > 1)
    postings_df = materialize(postings_df.select("id", "feature", "position"))
    reachable_df = postings_df.withColumnRenamed("id", "other").join(
        shared_df.filter(col("place") < n_probes), ["other", "feature"]
    )
    depth = max(
        _MIN_DEPTH, _calibrate_cutoff(reachable_df, col("position"), max_misses)
    )

    probes_df = postings_df.select(
        "id",
        col("feature").alias("key"),
        lit(True).alias("searches"),
        (col("position") < depth).alias("is_filed"),
    )
    # Use a fixed partition count, because the vectors fan out after this join.
    partitioned_df = vectors_df.repartition(get_shuffle_partitions(vectors_df), "id")
    return _score_tiles(
        build_search_tiles(probes_df.join(partitioned_df.hint("merge"), "id")),
        k,
        min_similarity,
    )


def _build_unit_vectors(entries_df: DataFrame) -> DataFrame:
    """Build one row per ``id``, with hashed ``features`` and their normalized ``weights``, descending.

    Ties are ordered by feature hash, so similar items tend to have the same top features.
    """
    value = col("value").cast("double")
    entry = struct(value.alias("value"), xxhash64("feature").alias("feature"))
    valid_entries = collect_list(
        when(col("feature").isNotNull() & value.isNotNull(), entry)
    )
    return (
        entries_df.filter(col("item").isNotNull())
        .groupBy(col("item").alias("id"))
        .agg(
            sort_array(valid_entries, asc=False).alias("all"),
            sqrt(F.sum(value**2)).alias("norm"),
        )
        .filter(array_size("all") > 0)
        .select(
            "id",
            col("all.feature").alias("features"),
            transform("all.value", lambda x: x / col("norm")).alias("weights"),
        )
    )


def _build_postings(vectors_df: DataFrame) -> DataFrame:
    """Explode vectors to one row per ``id`` and ``feature``, with its ``weight`` and index, ``place``."""
    exploded_df = vectors_df.select("id", posexplode(arrays_zip("features", "weights")))
    return exploded_df.select("id", "pos", "col.*").toDF(
        "id", "place", "feature", "weight"
    )


def _top_k_matches(matches_df: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches_df, ["item"], [desc("similarity"), "other"], k)


def _exact_matches_for_sample(
    vectors_df: DataFrame, k: int, min_similarity: float
) -> DataFrame:
    """Find the top ``k`` matches for a sample of items by brute-force comparison with all items."""
    sample_df = (
        vectors_df.select("id").orderBy(xxhash64("id"), "id").limit(_SAMPLE_ITEMS)
    )
    flagged_df = vectors_df.join(
        broadcast(sample_df.withColumn("searches", lit(True))), "id", "left"
    )
    tile_columns = {
        "key": lit(0),
        "searches": col("searches").isNotNull(),
        "is_filed": lit(True),
    }
    matches_df = _score_tiles(
        build_search_tiles(flagged_df.withColumns(tile_columns)), k, min_similarity
    )
    return materialize(_top_k_matches(matches_df, k).select("item", "other"))


def _find_shared_features(pairs_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Return each ``feature`` shared by a pair, with the greater of its two ``place`` values.

    ``pairs_df`` must be small enough to broadcast.
    """

    def get_postings(id_column: str) -> DataFrame:
        subset_df = vectors_df.join(
            broadcast(pairs_df.select(col(id_column).alias("id"))), "id", "left_semi"
        )
        return (
            _build_postings(subset_df)
            .drop("weight")
            .toDF(id_column, f"{id_column}_place", "feature")
        )

    joined_df = (
        get_postings("item")
        .join(broadcast(pairs_df), "item")
        .join(get_postings("other"), ["other", "feature"])
    )
    place = greatest("item_place", "other_place").alias("place")
    return joined_df.select("item", "other", "feature", place)


def _calibrate_cutoff(shared_df: DataFrame, index: Column, max_misses: int) -> int:
    """Return the smallest ``index`` cutoff that leaves all but ``max_misses`` pairs a shared feature."""
    cutoffs_df = (
        shared_df.groupBy("item", "other")
        .agg((F.min(index) + 1).alias("need"))
        .select("need")
    )
    required_cutoffs = sorted((row.need for row in cutoffs_df.collect()), reverse=True)[
        max_misses:
    ]
    return max(required_cutoffs, default=0)


def _score_tiles(tiles_df: DataFrame, k: int, min_similarity: float) -> DataFrame:
    """Pair each query ``item`` with its best ``other`` items per tile, deduplicated across tiles."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_groups(batches, SEARCH_TILE_KEYS):
            queries = tile.filter(tile["searches"])
            targets = tile.filter(tile["is_filed"])
            if len(queries) and len(targets):
                yield from _top_k_in_tile(queries, targets, k + 1, min_similarity)

    id_type = dict(tiles_df.dtypes)["id"]
    return (
        tiles_df.mapInArrow(
            score_batches, f"item {id_type}, other {id_type}, similarity double"
        )
        .filter(col("item") != col("other"))
        .repartition("item")
        .groupBy("item", "other")
        .agg(F.max("similarity").alias("similarity"))
    )


def _top_k_in_tile(
    queries: pa.RecordBatch, targets: pa.RecordBatch, k: int, min_similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` targets by rounded similarity, breaking ties by row order."""
    n_targets = len(targets)
    scale = 10**SCORE_DECIMALS
    k = min(k, n_targets)
    for start, similarities in _dot_products(queries, targets):
        # Encode (negated rounded similarity, row order) as a single integer sort key per pair.
        sort_keys = (similarities * scale + 0.5).astype(
            np.int64
        ) * -n_targets + np.arange(n_targets)
        sort_keys.partition(k - 1, axis=1)
        negated_scores, positions = np.divmod(sort_keys[:, :k].ravel(), n_targets)
        match_indices = np.flatnonzero(-negated_scores / scale >= min_similarity)
        yield pa.record_batch(
            {
                "item": queries["id"].take(start + match_indices // k),
                "other": targets["id"].take(positions[match_indices]),
                "similarity": -negated_scores[match_indices] / scale,
            }
        )


def _dot_products(
    queries: pa.RecordBatch, targets: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the query-by-target dot product matrix in row blocks, each with its starting row index."""
    rows, features, weights = _to_coo_arrays(queries)
    target_rows, target_features, target_weights = _to_coo_arrays(targets)
    feature_order = np.argsort(target_features)
    target_rows = target_rows[feature_order]
    target_weights = target_weights[feature_order]
    vocabulary, posting_starts, posting_sizes = np.unique(
        target_features[feature_order], return_index=True, return_counts=True
    )
    codes = np.searchsorted(vocabulary, features) % len(vocabulary)
    rows, weights, codes = (
        array[vocabulary[codes] == features] for array in (rows, weights, codes)
    )

    n_pairs = np.bincount(codes, minlength=len(vocabulary)) * posting_sizes
    dense_codes = np.argsort(-n_pairs)[:_MAX_DENSE_FEATURES]
    dense_codes = dense_codes[
        n_pairs[dense_codes] * _DENSE_RARITY > len(queries) * len(targets)
    ]
    code_to_column = np.full(len(vocabulary), -1)
    code_to_column[dense_codes] = np.arange(len(dense_codes))

    def to_dense(
        n_rows: int,
        row_indices: np.ndarray,
        col_indices: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, len(dense_codes)))
        is_dense = col_indices >= 0
        matrix[row_indices[is_dense], col_indices[is_dense]] = values[is_dense]
        return matrix

    dense_queries = to_dense(len(queries), rows, code_to_column[codes], weights)
    dense_targets = to_dense(
        len(targets),
        target_rows,
        np.repeat(code_to_column, posting_sizes),
        target_weights,
    )
    rows, weights, codes = (
        array[code_to_column[codes] < 0] for array in (rows, weights, codes)
    )

    block_size = max(1, _PRODUCTS_PER_STEP // len(targets))
    for start in range(0, len(queries), block_size):
        block = dense_queries[start : start + block_size] @ dense_targets.T
        block_entries = np.arange(*np.searchsorted(rows, [start, start + block_size]))
        chunk_ids = np.cumsum(posting_sizes[codes[block_entries]]) // _PRODUCTS_PER_STEP
        for chunk in np.split(block_entries, np.flatnonzero(np.diff(chunk_ids)) + 1):
            counts = posting_sizes[codes[chunk]]
            offsets = np.repeat(
                posting_starts[codes[chunk]] - np.cumsum(counts) + counts, counts
            )
            target_entries = offsets + np.arange(len(offsets))
            flat_indices = (
                np.repeat((rows[chunk] - start) * len(targets), counts)
                + target_rows[target_entries]
            )
            np.add.at(
                block.ravel(),
                flat_indices,
                np.repeat(weights[chunk], counts) * target_weights[target_entries],
            )
        yield start, block


def _to_coo_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature and weight of every entry, as coordinate (COO) arrays."""
    row_indices = pc.list_parent_indices(batch["features"]).to_numpy()
    return (
        row_indices,
        batch["features"].flatten().to_numpy(),
        batch["weights"].flatten().to_numpy(),
    )

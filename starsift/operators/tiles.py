"""Tiled (block-wise) comparison of two vector sets, and the pairwise distance matrix using it."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from starsift import settings
from starsift.operators.arrays import extend, run_lengths
from starsift.operators.batches import (
    VectorBatch,
    cluster_by_keys,
    map_whole_groups,
    build_schema,
)
from starsift.operators.encoding import Vectors
from starsift.operators.skew import HotGroups, lookup_join, get_shuffle_partitions
from starsift.sources.scratch import materialize

SEARCH_TILE_KEYS = ["key", "tile"]

_PAIRS_PER_BATCH = 20_000

# A search keeps only the top few pairs per row, so its blocks can be larger by this factor.
_SEARCH_BLOCK_FACTOR = 8
_GRID_ROW_BYTES = 32


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    vectors: Vectors,
    keep: Sequence[str],
    kernel: Callable[[VectorBatch, VectorBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to every pair of ``left`` and ``right`` blocks with matching keys.

    Blocks hold about ``spark.starsift.tileRows`` rows, which bounds the memory per call and
    distributes a large group across the cluster.
    """
    left, right = (
        side.select(vectors.along_with([*keys, *keep])) for side in (left, right)
    )
    left_hot, right_hot = (
        HotGroups.find(side, keys, settings.TILE_ROWS, bound_shard_size=True)
        for side in (left, right)
    )
    tile_keys = [*keys, "_down", "_across"]
    left = right_hot.replicate(
        left_hot.shard(left, "_down", row_by_row=True), "_across"
    )
    right = left_hot.replicate(
        right_hot.shard(right, "_across", row_by_row=True), "_down"
    )
    # Use a fixed partition count because a tile's byte size is a poor proxy for its compute cost.
    tiles = (
        left.withColumn("_is_right", lit(False))
        .unionByName(right.withColumn("_is_right", lit(True)))
        .repartition(get_shuffle_partitions(left), *tile_keys)
        .sortWithinPartitions(*tile_keys, "_is_right")
    )

    def apply_kernel(batches: Iterator[VectorBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.groups(tile_keys):
                n_left = tile.rows["_is_right"].false_count
                if 0 < n_left < len(tile):
                    yield from kernel(tile[:n_left], tile[n_left:])

    return map_whole_groups(
        tiles, tile_keys, vectors, ["_is_right", *keep], apply_kernel, schema
    )


def build_search_tiles(df: DataFrame) -> DataFrame:
    """Assign tiles so that each query row shares one ``tile`` with each indexed row of its ``key``.

    ``searches`` flags query rows and ``is_filed`` flags indexed rows. The result is partitioned by
    key and tile, and sorted by ``id`` within each tile. A row with both roles is shuffled once.
    Only keys with too many rows for one task are split into a grid of tiles.
    """
    block_size = _SEARCH_BLOCK_FACTOR * settings.TILE_ROWS.of(df.sparkSession)
    block_counts = df.groupBy("key").agg(
        ceil(count_if("searches") / block_size).alias("_n_down"),
        ceil(count_if("is_filed") / block_size).alias("_n_across"),
    )
    grids = materialize(block_counts.filter(greatest("_n_down", "_n_across") > 1))
    n_rows, n_cols = (greatest(name, lit(1)) for name in ("_n_down", "_n_across"))
    grid_row = pmod(F.hash("id"), n_rows)
    grid_col = pmod(F.hash("id", "key"), n_cols)
    row_tiles = sequence(grid_row * n_cols, (grid_row + 1) * n_cols - 1)
    col_tiles = sequence(grid_col, n_rows * n_cols - 1, n_cols)
    is_query = col("searches")
    is_indexed = col("is_filed")
    both_tiles = when(is_query & is_indexed, array_union(row_tiles, col_tiles))
    role_flags = {
        "searches": is_query & (floor(col("tile") / n_cols) == grid_row),
        "is_filed": is_indexed & (col("tile") % n_cols == grid_col),
    }
    # Use a fixed partition count because a tile's byte size is a poor proxy for its compute cost.
    return (
        lookup_join(df, grids, ["key"], grids.count() * _GRID_ROW_BYTES)
        .withColumn(
            "tile",
            explode(both_tiles.when(is_query, row_tiles).when(is_indexed, col_tiles)),
        )
        .withColumns(role_flags)
        .drop("_n_down", "_n_across")
        .repartition(get_shuffle_partitions(df), *SEARCH_TILE_KEYS)
        .sortWithinPartitions(*SEARCH_TILE_KEYS, "id")
    )


def pairwise_distances(
    df: DataFrame, keys: Sequence[str], vectors: Vectors, keep: Sequence[str]
) -> DataFrame:
    """Return the cosine ``distance`` of every ordered row pair in a group, including self-pairs.

    Each ``keep`` column appears twice, as ``<name>_a`` and ``<name>_b``. Memory per task is
    bounded, but a group of n rows produces n * n rows, so use this only when the full matrix is
    required. The mean, medoid and nearest-neighbour operators avoid materializing it.
    """

    def compute_pairs(
        a: VectorBatch, b: VectorBatch, idx_a: np.ndarray, idx_b: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield distances for all pairs of indices in ``idx_a[g]`` and ``idx_b[g]``, per group g."""
        distances = 1 - a.units[idx_a] @ b.units[idx_b].transpose(0, 2, 1)
        for start in range(0, distances.size, _PAIRS_PER_BATCH):
            flat_idx = np.arange(start, min(start + _PAIRS_PER_BATCH, distances.size))
            group, i, j = np.unravel_index(flat_idx, distances.shape)
            rows_a, rows_b = a.rows.take(idx_a[group, i]), b.rows.select(keep).take(
                idx_b[group, j]
            )
            pair_cols = {f"{name}_a": rows_a[name] for name in keep}
            pair_cols |= {f"{name}_b": rows_b[name] for name in keep}
            yield extend(
                rows_a.select(keys), **pair_cols, distance=distances[group, i, j]
            )

    def compare_within_groups(
        batches: Iterator[VectorBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = run_lengths(batch.rows, keys)
            offsets = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                member_idx = offsets[sizes == size, None] + np.arange(size)
                yield from compute_pairs(batch, batch, member_idx, member_idx)

    def compare_blocks(a: VectorBatch, b: VectorBatch) -> Iterator[pa.RecordBatch]:
        return compute_pairs(a, b, np.arange(len(a))[None], np.arange(len(b))[None])

    df, vectors = vectors.localize(df)
    dtypes = dict(df.dtypes)
    pair_fields = (f"`{name}_{side}` {dtypes[name]}" for side in "ab" for name in keep)
    schema = build_schema(df, keys, *pair_fields, "distance double")
    hot_groups = HotGroups.find(df, keys, settings.TILE_ROWS)
    small_group_rows = cluster_by_keys(hot_groups.outside(df), keys)
    pairs = map_whole_groups(
        small_group_rows, keys, vectors, keep, compare_within_groups, schema
    )
    if not hot_groups:
        return pairs
    hot_group_rows = hot_groups.inside(df)
    return pairs.unionByName(
        map_tiles(
            hot_group_rows, hot_group_rows, keys, vectors, keep, compare_blocks, schema
        )
    )

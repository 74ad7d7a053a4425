"""Tests for nearest-neighbour search over dense vectors, using synthetic overlapping clusters."""

import numpy as np
import pyarrow as pa

from starsift import settings
from starsift.operators.arrays import to_list_column
from starsift.operators.encoding import StoredVectors, Vectors
from starsift.operators.neighbours import nearest_neighbours
from tests import brute_force as brute
from tests.compare import assert_rows
from tests.spark_jobs import measure_io_bytes


def _make_points(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((12, 10))[rng.integers(0, 12, n)]
    points = (centroids + 0.6 * rng.standard_normal((n, 10))) @ rng.standard_normal(
        (10, 512)
    )
    return points.astype(np.float32)


def _find_neighbours(spark, points: np.ndarray):
    items_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "v": to_list_column(points)})
    )
    return nearest_neighbours(items_df, Vectors("v", StoredVectors(512)), "id")


def test_achieves_high_recall_with_bounded_io(spark, tmp_path):
    points, neighbours = _make_points(3_000), []
    io_bytes = measure_io_bytes(
        spark,
        tmp_path,
        lambda: neighbours.extend(_find_neighbours(spark, points).collect()),
    )
    kth_distances = np.sort(brute.distance_matrix(points.astype(np.float64)), axis=1)[
        :, 10
    ]
    assert sum(
        row.distance <= kth_distances[row.id] + 1e-9 for row in neighbours
    ) >= 0.9 * 10 * len(points)
    assert io_bytes < 3 * points.nbytes


def test_multiple_tiles_match_single_tile_with_duplicate_vectors(spark, set_limit):
    points = _make_points(300)[np.r_[:300, [7] * 150]]
    single_tile_rows = _find_neighbours(spark, points).collect()
    assert sorted(row.neighbour_id for row in single_tile_rows if row.id == 449) == [
        7,
        *range(300, 309),
    ]
    set_limit(settings.TILE_ROWS, 5)
    assert_rows(_find_neighbours(spark, points), single_tile_rows)


def test_single_row_has_no_neighbours(spark):
    assert_rows(_find_neighbours(spark, _make_points(1)), [])

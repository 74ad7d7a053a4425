"""Tests for vector operators on worked examples and on groups spanning many Arrow batches."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift import settings
from starsift.operators.arrays import segment_sums, to_list_column
from starsift.operators.centrality import mean_distances, vector_sums
from starsift.operators.encoding import StoredVectors, Vectors
from starsift.operators.neighbours import nearest_neighbours
from starsift.plans import classes
from tests import brute_force as brute
from tests.compare import assert_rows

VECTORS_2D = Vectors("embedding", StoredVectors(2))


@pytest.fixture
def one_class(spark):
    vectors = [[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [2.0, 2.0], [-1.0, 0.0], [0.0, 0.0]]
    rows = [(i, f"R{i}", "P", "5", v, 1 if i else 6) for i, v in enumerate(vectors)]
    columns = [
        "vector_id",
        "review_id",
        "product_id",
        "star_rating",
        "embedding",
        "weight",
    ]
    return spark.createDataFrame(rows, columns)


@pytest.mark.parametrize(
    ("weight", "expected"),
    [
        (None, [0.717157, 0.517157, 0.458579, 0.458579, 1.282843]),
        ("weight", [0.358579, 0.758579, 0.375736, 0.375736, 1.641421]),
    ],
)
def test_mean_distances_match_worked_example(one_class, weight, expected):
    vectors = Vectors("embedding", StoredVectors(2), weight)
    scored = mean_distances(one_class, ["product_id"], vectors, ["vector_id"])
    assert_rows(
        scored.select("vector_id", F.round("mean_distance", 6)), enumerate(expected)
    )


@pytest.mark.parametrize(
    ("repeat_ties", "ids"), [(False, [2, 2, 3, 1]), (True, [2, 2, 2, 1])]
)
def test_tie_breaking_matches_worked_example(one_class, repeat_ties, ids):
    ranked = classes.rank_central_members(one_class, 3, repeat_ties, VECTORS_2D)
    assert_rows(ranked.select("rank", "vector_id"), enumerate(ids))


def test_sums_and_mean_distances_match_numpy_across_group_sizes(spark, set_limit):
    set_limit(settings.HOT_KEY_ROWS, 10_000)
    rng = np.random.default_rng(0)
    group = np.repeat(np.arange(503), [30_000, 5_000, 1_024, *rng.integers(1, 9, 500)])
    vectors = rng.normal(0.3, 1, (len(group), 2))
    weight = rng.integers(1, 5, len(group))
    columns = {
        "id": np.arange(len(group)),
        "g": group,
        "w": weight,
        "v": to_list_column(vectors),
    }
    items = spark.createDataFrame(pa.table(columns))
    source = Vectors("v", StoredVectors(2), "w")

    unit_vectors = brute.units(vectors)
    totals = np.bincount(group, weight)
    sums = np.array([weight[group == g] @ unit_vectors[group == g] for g in range(503)])
    means = 1 - (unit_vectors * sums[group]).sum(axis=1) / totals[group]
    assert_rows(
        vector_sums(items, ["g"], source),
        zip(range(503), map(int, totals), sums.tolist()),
    )
    scored = mean_distances(items, ["g"], source, ["id"])
    assert_rows(scored.select("id", "mean_distance"), enumerate(means.tolist()))


def test_two_level_neighbour_search_maintains_recall_on_unclustered_data(
    spark, set_limit
):
    set_limit(settings.TILE_ROWS, 50)
    vectors = np.random.default_rng(0).standard_normal((2_000, 24))
    items = spark.createDataFrame(
        pa.table({"id": np.arange(2_000), "v": to_list_column(vectors)})
    )
    knn_df = nearest_neighbours(
        items, Vectors("v", StoredVectors(24)), "id", rows_per_leader=20
    )
    kth_dist = np.sort(brute.distance_matrix(vectors), axis=1)[:, 10]
    assert (
        sum(row.distance <= kth_dist[row.id] + 1e-9 for row in knn_df.collect())
        >= 0.85 * 20_000
    )


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 3, 256, 257, 700]), max_size=12))
def test_segment_sums_match_naive_loop(sizes):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((9, 3))
    indices = rng.integers(0, 9, sum(sizes))
    expected = [
        matrix[segment].sum(axis=0)
        for segment in np.split(indices, np.cumsum(sizes))[:-1]
    ]
    sums = segment_sums(matrix, np.array(sizes, dtype=int), indices)
    assert np.allclose(sums, np.reshape(expected, (-1, 3)))

"""Test medoids, themes and random-walk scores against full distance matrices."""

import numpy as np
import pytest

from starsift.operators.encoding import StoredVectors, Vectors
from starsift.operators.kmeans import spherical_k_means
from starsift.queries import classes, representatives
from tests import brute_force as brute
from tests.compare import assert_rows


def test_k_medoids_match_brute_force(spark, data_dir):
    rows_by_class = brute.group_by(
        brute.usable_vectors(data_dir),
        lambda row: (row["product_id"], brute.polarity(row)),
    )
    expected = [
        (row["vector_id"], *key, rows[medoid]["vector_id"], distance)
        for key, rows in rows_by_class.items()
        if None not in key
        for row, (medoid, distance) in zip(
            rows, brute.k_medoids([r["embedding"] for r in rows], 3)
        )
    ]
    assert_rows(classes.review_k_medoids(spark, data_dir), expected)


def test_themes_converge_with_one_medoid_each(spark, data_dir):
    actual = sorted(classes.review_themes(spark, data_dir).collect())
    rows = brute.usable_vectors(data_dir)
    assert [row[:2] for row in actual] == [
        (row["vector_id"], row["review_id"]) for row in rows
    ]
    labels = np.array([row.theme for row in actual])
    assert set(labels) == set(range(10))

    unit_vectors = brute.units([row["embedding"] for row in rows])
    distances = (
        1
        - unit_vectors
        @ brute.units([unit_vectors[labels == t].mean(axis=0) for t in range(10)]).T
    )
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert np.abs(assigned_distances - [row.distance for row in actual]).max() < 1e-9
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    vector_keys = [vector.tobytes() for vector in unit_vectors]
    assert len(set(zip(vector_keys, labels))) == len(set(vector_keys))
    for members in brute.group_by(actual, lambda row: row.theme).values():
        nearest = min(members, key=lambda row: (row.distance, row.vector_id))
        assert [row for row in members if row.is_medoid] == [nearest]


@pytest.mark.parametrize(("directions", "clusters"), [(4, 4), (3, 3), (1, 1)])
def test_k_means_finds_rare_clusters_among_many_duplicates(spark, directions, clusters):
    basis = np.eye(4).tolist()
    df = spark.createDataFrame(
        [(v,) for v in basis[:1] * 20_000 + basis[1:directions]], ["v"]
    )
    vectors = Vectors("v", StoredVectors(4))
    assignments_df = spherical_k_means(df, vectors, k=4).assign(df, vectors, [])
    assert_rows(
        assignments_df.distinct(), [(cluster, 0.0) for cluster in range(clusters)]
    )


def test_random_walk_scores_match_stationary_distribution(spark, data_dir):
    model = brute.load_encoder_weights(data_dir)
    weights = brute.sentence_weights(
        brute.top_product_reviews(data_dir), brute.trimmed_sentences
    )
    valid_keys = [key for key in weights if np.any(brute.encode(key[1], model))]
    expected = []
    for keys in brute.group_by(valid_keys, lambda key: key[0]).values():
        node_weights = np.array([weights[key] for key in keys])
        edges = node_weights * (
            2 - brute.distance_matrix([brute.encode(s, model) for _, s in keys])
        )
        transition_matrix = (
            0.85 * edges / edges.sum(axis=1, keepdims=True)
            + 0.15 * node_weights / node_weights.sum()
        )
        scores = np.full(len(keys), 1 / len(keys))
        for _ in range(200):
            scores = scores @ transition_matrix
        expected += [
            (*key, weights[key], float(score)) for key, score in zip(keys, scores)
        ]
    assert_rows(representatives.sentence_graph_centrality(spark, data_dir), expected)

"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count, floor, lit, pmod, when, xxhash64

from starsift import settings
from starsift.operators.sparse_neighbours import (
    score_candidate_pairs,
    find_similar_items,
)
from starsift.plans import estimates
from starsift.queries import classes, statistics, tags, texts
from tests import brute_force as brute
from tests.compare import assert_rows


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root):
    """Override the shared fixture with a sample large enough for estimates to be inexact."""
    if request.param == "sample":
        return str(data_root / "sf0.1")
    request.getfixturevalue("tight_limits")
    return request.getfixturevalue("odd_dir")


def test_median_group_size_is_an_observed_value_within_rank_error(spark, data_dir):
    rows = statistics.approx_median_group_size(spark, data_dir).collect()
    reviews = brute.table(data_dir, "reviews")
    assert sorted(row.dimension for row in rows) == ["customer", "product"]
    for row in rows:
        sizes = list(
            Counter(review[f"{row.dimension}_id"] for review in reviews).values()
        )
        assert row.n_keys == len(sizes)
        assert brute.has_rank_near(
            row.approx_median, sizes, len(sizes) / 2, len(sizes) / 1e4 + 1
        )


def test_per_delivery_and_cumulative_distinct_counts_are_within_tolerance(
    spark, data_dir
):
    rows = sorted(statistics.approx_distinct_keys(spark, data_dir).collect())
    deliveries = brute.group_by(
        brute.table(data_dir, "reviews"), lambda row: row["delivered_on"]
    )
    assert [row[:2] for row in rows] == sorted(
        (day, len(d)) for day, d in deliveries.items()
    )
    for dimension in ("customer", "product"):
        cumulative_keys = set()
        for row in rows:
            keys = {
                review[f"{dimension}_id"] for review in deliveries[row.delivered_on]
            }
            cumulative_keys |= keys
            assert row[f"approx_{dimension}s"] == pytest.approx(len(keys), rel=0.05)
            assert row[f"approx_{dimension}s_to_date"] == pytest.approx(
                len(cumulative_keys), rel=0.05
            )


def test_length_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    rows = statistics.approx_review_length_quantiles(spark, data_dir).collect()
    reviews_with_body = [
        row
        for row in brute.table(data_dir, "reviews")
        if row["review_body"] is not None
    ]
    by_polarity = brute.group_by(reviews_with_body, brute.polarity)
    measures = {
        "characters": len,
        "sentences": lambda body: sum(map(bool, body.split("."))),
    }
    assert len({row[:3] for row in rows}) == len(rows) == 2 * 2 * 6
    for row in rows:
        values = [
            measures[row.measure](r["review_body"]) for r in by_polarity[row.polarity]
        ]
        n = len(values)
        assert row.n_reviews == n
        assert brute.has_rank_near(
            row.approx_value, values, n * row.percent / 100, n / 1000 + 1
        )


def test_frequent_sentences_have_full_recall_and_bounded_count_error(spark, data_dir):
    rows = texts.approx_frequent_sentences(spark, data_dir).collect()
    weights = brute.sentence_weights(
        brute.table(data_dir, "reviews"), brute.raw_sentences
    )
    totals = Counter(polarity for polarity, _ in weights.elements())
    result_keys = {(row.polarity, row.sentence) for row in rows}
    assert len(result_keys) == len(rows)
    assert result_keys >= {
        key for key, n in weights.items() if n >= 0.001 * totals[key[0]]
    }
    for row in rows:
        weight = weights[row.polarity, row.sentence]
        tolerance = 0.0005 * row.n_total
        assert row.n_total == totals[row.polarity]
        assert weight >= tolerance and abs(row.approx_weight - weight) <= tolerance


def test_finds_frequent_sentence_at_threshold_in_high_cardinality_data(spark):
    n = col("id")
    body = (
        when(n % 1000 == 0, "just in")
        .when(n % 2100 == 1, "out")
        .otherwise(n.cast("string"))
    )
    reviews_df = spark.range(400_000).withColumns(
        {"star_rating": lit("5"), "review_body": body}
    )
    (row,) = estimates.estimate_frequent_sentences(reviews_df).collect()
    assert row.sentence == "just in" and abs(row.approx_weight - 400) <= 200


def test_tag_reach_is_within_tolerance(spark, data_dir):
    rows = tags.approx_tag_reach(spark, data_dir).collect()
    uses_by_tag = brute.group_by(brute.tag_uses(data_dir), lambda use: use[0])
    assert sorted(row[:2] for row in rows) == sorted(
        (tag, len(u)) for tag, u in uses_by_tag.items()
    )
    for row in rows:
        _, n_owners, n_photos = (
            len(set(column)) for column in zip(*uses_by_tag[row.tag])
        )
        assert 1 <= min(row[2:]) and max(row[2:]) <= row.n_uses
        assert abs(row.approx_owners - n_owners) <= max(1, 0.05 * n_owners)
        assert abs(row.approx_photos - n_photos) <= max(1, 0.05 * n_photos)


def test_similar_reviews_have_exact_distances_and_high_recall(spark, data_dir):
    neighbours = classes.approx_similar_reviews(spark, data_dir).collect()
    neighbours_by_id = brute.group_by(neighbours, lambda row: row.vector_id)
    rows = brute.usable_vectors(data_dir)
    id_to_index = {row["vector_id"]: i for i, row in enumerate(rows)}
    distances = brute.distance_matrix([row["embedding"] for row in rows])
    np.fill_diagonal(distances, np.inf)
    kth_distances = np.partition(distances, 9, axis=1)[:, 9]
    assert neighbours_by_id.keys() == id_to_index.keys()
    hits = 0
    for vector_id, matches in neighbours_by_id.items():
        matches.sort(key=lambda row: (row.distance, row.neighbour_id))
        assert [row.rank for row in matches] == list(range(1, len(matches) + 1))
        assert len({row.neighbour_id for row in matches}) == len(matches) <= 10
        exact_distances = distances[
            id_to_index[vector_id], [id_to_index[row.neighbour_id] for row in matches]
        ]
        assert np.abs(exact_distances - [row.distance for row in matches]).max() < 1e-9
        hits += (exact_distances <= kth_distances[id_to_index[vector_id]] + 1e-9).sum()
    assert hits >= 0.9 * 10 * len(rows)


def test_tile_size_does_not_affect_neighbours(spark, data_root, set_limit):
    data_dir = str(data_root / "sf0.01")
    single_tile_rows = classes.approx_similar_reviews(spark, data_dir).collect()
    set_limit(settings.TILE_ROWS, 40)
    assert_rows(classes.approx_similar_reviews(spark, data_dir), single_tile_rows)


def test_similar_products_have_the_nearest_centroids(spark, data_dir):
    rows = classes.approx_similar_products(spark, data_dir).collect()
    vectors_by_product = brute.group_by(
        brute.usable_vectors(data_dir), lambda row: row["product_id"]
    )
    vector_sums = {
        product: brute.units([member["embedding"] for member in members]).sum(axis=0)
        for product, members in vectors_by_product.items()
    }
    product_ids = [
        product
        for product, total in vector_sums.items()
        if product is not None and total.any()
    ]
    distances = brute.distance_matrix(
        [vector_sums[product_id] for product_id in product_ids]
    )
    np.fill_diagonal(distances, np.inf)
    hits = 0
    for row in rows:
        product_distances = distances[product_ids.index(row.product_id)]
        assert (
            abs(
                row.distance
                - product_distances[product_ids.index(row.similar_product_id)]
            )
            < 1e-9
        )
        hits += row.distance <= np.sort(product_distances)[4] + 1e-9
    assert 0.9 * 5 * len(product_ids) <= hits <= len(rows) <= 5 * len(product_ids)


def test_similar_owners_have_exact_similarities_and_high_recall(spark, data_dir):
    matches_by_owner = brute.group_by(
        tags.approx_similar_owners(spark, data_dir).collect(), lambda r: r[0]
    )
    uses = brute.tag_uses(data_dir)
    tag_to_index, owner_to_index = (
        {v: i for i, v in enumerate({use[f] for use in uses})} for f in (0, 1)
    )
    counts = np.zeros((len(owner_to_index), len(tag_to_index)))
    for tag, owner, _ in uses:
        counts[owner_to_index[owner], tag_to_index[tag]] += 1
    similarities = (1 - brute.distance_matrix(counts)).round(9)
    np.fill_diagonal(similarities, 0)
    hits = n_expected = 0
    for owner, i in owner_to_index.items():
        exact_top_k = sorted(similarities[i][similarities[i] >= 0.3])[-5:]
        matches = sorted(
            matches_by_owner[owner],
            key=lambda row: (-row.similarity, row.similar_owner),
        )
        assert [row.rank for row in matches] == list(range(1, len(matches) + 1))
        assert (
            len({row.similar_owner for row in matches})
            == len(matches)
            <= len(exact_top_k)
        )
        for row in matches:
            assert (
                abs(row.similarity - similarities[i, owner_to_index[row.similar_owner]])
                < 2e-9
            )
        hits += sum(row.similarity >= exact_top_k[0] for row in matches)
        n_expected += len(exact_top_k)
    assert n_expected > 100 and hits >= 0.9 * n_expected


def test_candidates_per_item_stay_bounded_as_the_table_grows(spark):
    def count_candidates_per_item(n_items: int) -> float:
        """Return mean candidates per item, with features shared globally and within 20-item clusters."""
        item = floor(col("id") / 12)
        row_hash = xxhash64("id")
        cluster = when(col("id") % 3 == 0, -1).otherwise(floor(item / 20))
        feature = 10 * cluster + pmod(row_hash, 10)
        grouped = spark.range(12 * n_items).groupBy(
            item.alias("item"), feature.alias("feature")
        )
        return (
            score_candidate_pairs(
                grouped.agg(count("*").alias("value")), 5, 0.3
            ).count()
            / n_items
        )

    assert count_candidates_per_item(6_000) < 1.5 * count_candidates_per_item(600)


def test_items_with_many_features_are_sampled_and_matched(spark, set_limit):
    set_limit(settings.BROADCAST_BYTES, 1)
    item = floor(col("id") / 5_000).alias("item")
    feature = (col("id") % 5_000 + floor(item / 2) * 5_000).alias("feature")
    entries_df = spark.range(20_000).select(item, feature, lit(1).alias("value"))
    assert_rows(
        find_similar_items(entries_df, 5, 0.3), [(i, 1, i ^ 1, 1.0) for i in range(4)]
    )

"""Tests for trained models: exact outputs by brute force, quality on held-out or synthetic data."""

import hashlib
import json

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    lit,
    pmod,
    when,
    xxhash64,
)

from starsift import settings
from starsift.models import word2vec
from starsift.models.polarity import PolarityModel, area_under_roc
from starsift.models.word2vec import train_token_vectors
from starsift.plans import texts
from starsift.queries import inputs, representatives
from starsift.sources.scratch import materialize
from tests import brute_force as brute
from tests.compare import assert_rows


def _validate_vectors(rows) -> np.ndarray:
    vectors = np.array([row.vector for row in rows])
    assert (
        vectors.shape[1] == 100
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )
    return vectors


def test_representative_sentences_favour_frequent_sentences(spark, data_dir):
    rows = representatives.representative_sentences(spark, data_dir).collect()
    reviews = brute.top_product_reviews(data_dir)
    weights = brute.sentence_weights(reviews, brute.raw_sentences)
    weights_per_review = [
        brute.sentence_weights([row], brute.raw_sentences) for row in reviews
    ]
    assert {row.polarity for row in rows} == {polarity for polarity, _ in weights}
    for polarity, entries in brute.group_by(
        sorted(rows), lambda row: row.polarity
    ).items():
        counts = np.array([n for key, n in weights.items() if key[0] == polarity])
        assert [entry.rank for entry in entries] == list(
            range(min(10, len(counts)) + 1)
        )
        assert entries[0][2:] == entries[1][2:]
        assert [e.mean_distance for e in entries] == sorted(
            e.mean_distance for e in entries
        )
        for entry in entries:
            key = (polarity, entry.sentence)
            source_reviews = [
                r for r, keys in zip(reviews, weights_per_review) if key in keys
            ]
            assert entry.weight == weights[key]
            ids = [
                row["review_id"]
                for row in source_reviews
                if row["review_id"] is not None
            ]
            assert entry.review_id == max(ids, default=None)
            noise = np.sqrt((counts**2).sum() - entry.weight**2) / counts.sum()
            assert (
                abs(entry.mean_distance - 1 + entry.weight / counts.sum())
                <= 0.7 * noise + 1e-6
            )


@pytest.mark.parametrize("block_tokens", [15_000, 4_000])
def test_singleton_tokens_learn_context_in_large_vocabulary(
    spark, set_limit, block_tokens
):
    set_limit(settings.BLOCK_TOKENS, block_tokens)
    n = col("id")
    topical = [
        concat(n % 2, lit("-"), pmod(xxhash64(n, lit(at)), 40)) for at in range(5)
    ]
    # Each numeric token occurs once. The first 4,000 co-occur with words from one of two topics;
    # the rest appear in two-token documents.
    context = when(n < 4_000, array(*topical)).otherwise(array((-n).cast("string")))
    tokens = array_append(context, n.cast("string"))
    documents = spark.range(53_000).select(tokens.alias("tokens"))
    trained = train_token_vectors(documents, 16).toArrow().to_pydict()
    unit_vectors = dict(zip(trained["token"], brute.units(trained["vector"])))
    assert len(trained["token"]) == len(unit_vectors) == 102_080
    rare_vectors = np.array([unit_vectors[str(number)] for number in range(4_000)])
    centroids = [
        np.mean([unit_vectors[f"{topic}-{at}"] for at in range(40)], axis=0)
        for topic in (0, 1)
    ]
    nearest_topic = (rare_vectors @ brute.units(centroids).T).argmax(axis=1)
    assert (nearest_topic == np.arange(4_000) % 2).mean() > 0.9


def test_vector_replication_scales_linearly_with_vocabulary(
    spark, set_limit, monkeypatch
):
    set_limit(settings.BLOCK_TOKENS, 100)
    copy_counts = []

    def count_copies(pairs, copies, *_):
        copy_counts.append(copies.count())
        return materialize(
            copies.filter("is_first").select("id", "side", "uses", "vector")
        )

    monkeypatch.setattr(word2vec, "_map_tiles", count_copies)
    monkeypatch.setattr(word2vec, "_add_up", lambda model, *_: model)
    for n_tokens in (2_000, 20_000):
        numbers = spark.range(n_tokens)
        documents = numbers.selectExpr(
            "array(string(id), string(id + 1), string(id + 2)) tokens"
        )
        word2vec.with_trained_vectors(
            numbers.selectExpr("string(id) token"), documents, epochs=1
        )
    assert len(copy_counts) == 12 and sum(copy_counts[6:]) < 11 * sum(copy_counts[:6])


def test_training_respects_min_count_and_keeps_tokens_without_context(spark):
    documents = [["a", "b", "rare"], ["b", "a"], ["alone"], ["alone"], [], None]
    df = spark.createDataFrame(
        [(tokens,) for tokens in documents], "tokens array<string>"
    )
    rows = train_token_vectors(df, min_count=2).collect()
    assert sorted(row[:2] for row in rows) == [("a", 2), ("alone", 2), ("b", 2)]
    _validate_vectors(rows)


def test_sentence_ranking_is_consistent_with_returned_vectors(spark, data_dir):
    rows = representatives.representative_sentences_word_vectors(
        spark, data_dir
    ).collect()
    weights = brute.sentence_weights(
        brute.top_product_reviews(data_dir), brute.trimmed_sentences
    )
    expected = [(*key, n) for key, n in weights.items() if brute.words(key[1])]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for group in brute.group_by(
        rows, lambda r: tuple(sorted(brute.words(r.sentence)))
    ).values():
        assert all(row.vector == group[0].vector for row in group)
    for members in brute.group_by(rows, lambda row: row.polarity).values():
        members.sort(key=lambda row: (row.mean_distance, row.sentence))
        assert [row.rank for row in members] == list(range(1, len(members) + 1))
        distances = brute.distance_matrix(_validate_vectors(members))
        means = np.average(distances, axis=1, weights=[row.weight for row in members])
        assert np.abs(means - [row.mean_distance for row in members]).max() < 1e-9


def test_classifier_trains_until_convergence(spark, sample_dir):
    examples = texts.build_labelled_texts(
        inputs.load_reviews(spark, sample_dir)
    ).dropna(subset="label")
    model = PolarityModel.train(materialize(examples.coalesce(1)), n_features=1 << 10)
    losses = model.stages.stages[-1].summary.objectiveHistory
    assert len(losses) > 12 and losses[-2] - losses[-1] < 1e-6 < losses[10] - losses[-1]


def test_area_under_roc_counts_ties_as_half(spark):
    rows = [
        ("positive", 0.9),
        ("positive", 0.4),
        ("negative", 0.4),
        ("negative", 0.1),
        (None, 1.0),
    ]
    scored = spark.createDataFrame(rows, ["label", "p_positive"])
    assert_rows(area_under_roc(scored), [(2, 2, 0.875)])
    assert_rows(area_under_roc(scored.filter("label = 'positive'")), [(2, 0, None)])

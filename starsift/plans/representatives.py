"""Selection of the most representative reviews and sentences in a group.

Centrality is measured as a member's mean cosine distance to all members of its group, including
itself. The member with the lowest mean distance is the group's *medoid*.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, explode, lit, when

from starsift import settings
from starsift.functions.text import trimmed_sentences
from starsift.functions.vectors import rounded
from starsift.operators.centrality import mean_distances
from starsift.operators.encoding import Encoder, StoredVectors, Vectors
from starsift.operators.random_walk import stationary_scores
from starsift.operators.ranking import (
    SortOrder,
    first_per_group,
    number_rows,
    top_k_per_group,
)
from starsift.operators.tiles import pairwise_distances
from starsift.plans.cleaning import filter_by_min_sentences
from starsift.plans.embeddings import TRAINED_DIMENSIONS, average_word_vectors
from starsift.plans.selection import CLASS_KEYS
from starsift.plans.statistics import count_reviews_per_key
from starsift.plans.texts import (
    class_sentences,
    select_class_texts,
    review_sentence_weights,
)
from starsift.sources.scratch import materialize

# Vector spec for distinct sentences that have a trained ``vector`` column.
TRAINED_SENTENCE_VECTORS = Vectors(
    "vector", StoredVectors(TRAINED_DIMENSIONS), "weight"
)


def encoded_sentence_vectors(encoder: Encoder) -> Vectors:
    """Return a vector spec that encodes distinct sentences and weights them by frequency."""
    return Vectors("sentence", encoder, "weight")


def score_centrality(
    df: DataFrame,
    keys: Sequence[str],
    vectors: Vectors,
    keep: Sequence[str],
    groups_fit_in_memory: bool = False,
) -> DataFrame:
    """Return each row's ``keep`` columns, ``mean_distance`` and group ``total_weight``."""
    scored = mean_distances(df, keys, vectors, keep, groups_fit_in_memory)
    return scored.withColumn("mean_distance", rounded("mean_distance"))


def rank_by_centrality(scored: DataFrame, tie_breakers: SortOrder, k: int) -> DataFrame:
    """Return the ``k`` most central members of each class, ranked from 1."""
    return top_k_per_group(scored, CLASS_KEYS, ["mean_distance", *tie_breakers], k)


def with_medoid_entry(ranked: DataFrame) -> DataFrame:
    """Duplicate rank 1 as rank 0, because reports list the medoid before the ranked members."""
    ranks = when(col("rank") == 1, lit([0, 1])).otherwise(array("rank"))
    return ranked.withColumn("rank", explode(ranks))


def build_report_entries(ranked: DataFrame) -> DataFrame:
    """Convert one product's ranking to report entries keyed by ``polarity`` and ``rank`` from 0."""
    detail_cols = ranked.drop("polarity", "rank").columns
    return with_medoid_entry(ranked).select("polarity", "rank", *detail_cols)


def rank_central_reviews(
    reviews: DataFrame, encoder: Encoder, k: int = 10, max_reviews: float = math.inf
) -> DataFrame:
    """Return the ``k`` most central reviews of each class, excluding reviews without a vector.

    ``max_reviews`` is a known upper bound on the reviews per product. If that many fit in memory,
    the reviews are scanned once. Otherwise their texts are materialized, counted and read again.
    """
    fits_in_memory = max_reviews <= settings.IN_MEMORY_ROWS.of(reviews.sparkSession)
    texts = (
        select_class_texts(reviews)
        if fits_in_memory
        else materialize(select_class_texts(reviews))
    )
    scored = score_centrality(
        texts,
        CLASS_KEYS,
        Vectors("text", encoder),
        ["review_id", "text"],
        fits_in_memory,
    )
    return rank_by_centrality(scored, [asc_nulls_last("review_id"), "text"], k).select(
        *CLASS_KEYS, "rank", "review_id", "text", "mean_distance"
    )


def rank_central_clean_reviews(
    reviews: DataFrame,
    encoder: Encoder,
    k: int = 10,
    min_reviews: int = 2,
    min_sentences: int = 2,
) -> DataFrame:
    """Apply :func:`rank_central_reviews` to the cleaned reviews.

    The ``min_reviews`` filter drops whole classes, so it is applied to the small ranked result to
    avoid shuffling the review bodies.
    """
    eligible_products = count_reviews_per_key(reviews, "product_id").filter(
        col("n_reviews") >= min_reviews
    )
    ranked = rank_central_reviews(
        filter_by_min_sentences(reviews, min_sentences), encoder, k
    )
    return ranked.join(eligible_products, "product_id", "left_semi")


def score_sentences(
    sentences: DataFrame, vectors: Vectors, keep: Sequence[str] = ("sentence", "weight")
) -> DataFrame:
    """Score each :func:`class_sentences` row by its mean distance to all occurrences in its class.

    The sentences are scanned several times, so they are materialized unless they have stored
    vectors, in which case they already come from a table.
    """
    projected = sentences.select(vectors.along_with([*CLASS_KEYS, *keep]))
    if not isinstance(vectors.encoder, StoredVectors):
        projected = materialize(projected)
    return score_centrality(projected, CLASS_KEYS, vectors, keep).drop("total_weight")


def rank_central_sentences(
    sentences: DataFrame, vectors: Vectors, k: int = 10
) -> DataFrame:
    """Return the ``k`` most central sentences per class from :func:`class_sentences`."""
    detail_cols = ["review_id", "sentence", "weight"]
    ranked = rank_by_centrality(
        score_sentences(sentences, vectors, detail_cols), ["sentence"], k
    )
    return ranked.select(*CLASS_KEYS, "rank", *detail_cols, "mean_distance")


def rank_sentences_by_word_vectors(
    reviews: DataFrame, word_vectors: DataFrame
) -> DataFrame:
    """Rank all sentences in each class from 1 by the centrality of their mean word ``vector``."""
    sentences = class_sentences(reviews, trimmed_sentences).drop("review_id")
    embedded = average_word_vectors(sentences, "sentence", word_vectors)
    scored = score_sentences(
        embedded, TRAINED_SENTENCE_VECTORS, ["sentence", "weight", "vector"]
    )
    ranked = number_rows(scored, CLASS_KEYS, ["mean_distance", "sentence"])
    return ranked.select(*scored.columns, (col("position") + 1).alias("rank"))


def score_sentences_by_random_walk(
    reviews: DataFrame, encoder: Encoder, damping: float = 0.85
) -> DataFrame:
    """Score each class's sentences with a random walk weighted by similarity and frequency."""
    sentences = materialize(
        class_sentences(reviews, trimmed_sentences).drop("review_id")
    )
    return stationary_scores(
        sentences, CLASS_KEYS, encoded_sentence_vectors(encoder), damping
    )


def extract_key_sentences(reviews: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each review's most central ``sentence``. ``n_sentences`` counts those with a vector."""
    sentences = materialize(review_sentence_weights(reviews, trimmed_sentences))
    scored = score_centrality(
        sentences, ["review_id"], encoded_sentence_vectors(encoder), ["sentence"]
    )
    return first_per_group(scored, ["review_id"], ["mean_distance", "sentence"]).select(
        "review_id",
        "sentence",
        col("total_weight").alias("n_sentences"),
        "mean_distance",
    )


def pairwise_sentence_distances(reviews: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the distance matrix of each review's distinct sentences.

    ``weight`` is the weight of ``sentence_b``.
    """
    sentences = materialize(review_sentence_weights(reviews))
    vectors = encoded_sentence_vectors(encoder)
    return pairwise_distances(
        sentences, ["review_id"], vectors, ["sentence", "weight"]
    ).select(
        "review_id",
        "sentence_a",
        "sentence_b",
        rounded("distance").alias("distance"),
        col("weight_b").alias("weight"),
    )

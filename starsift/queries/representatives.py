"""Queries that select representative reviews and sentences from the review text."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.text import trimmed_sentences
from starsift.jobs import reports
from starsift.jobs.incremental import MedoidStore
from starsift.models.encoders import TextHashEncoder
from starsift.models.sentence_vectors import SentenceVectors
from starsift.plans import embeddings, representatives, texts
from starsift.plans.selection import top_product_reviews
from starsift.queries import inputs
from starsift.sources.scratch import scratch_path


def representative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medoid and ten most central reviews per class of the most-reviewed product."""
    source_path = inputs.reviews_path(data_dir)
    encoder = inputs.encoder(spark, data_dir)
    return reports.report_reviews(spark, source_path, scratch_path(spark), encoder)


def representative_reviews_all_products(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the ten most central cleaned reviews per product and polarity."""
    reviews = inputs.load_reviews(spark, data_dir)
    encoder = inputs.encoder(spark, data_dir)
    return representatives.rank_central_clean_reviews(reviews, encoder)


def representative_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-reviewed product's central sentences, using vectors trained per class."""
    return reports.report_sentences(
        spark, inputs.reviews_path(data_dir), scratch_path(spark)
    )


def representative_sentences_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-reviewed product's central sentences, using deterministic hash vectors."""
    sentences = texts.class_sentences(
        top_product_reviews(inputs.load_reviews(spark, data_dir))
    )
    vectorizer = representatives.encoded_sentence_vectors(TextHashEncoder())
    return representatives.build_report_entries(
        representatives.rank_central_sentences(sentences, vectorizer)
    )


def representative_sentences_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sentence report from hash vectors saved before the latest delivery.

    Sentences with a saved vector are weighted by their occurrences across all deliveries.
    Sentences that appear only in the latest delivery are excluded.
    """
    reviews = inputs.load_reviews(spark, data_dir)
    vectors_path = scratch_path(spark)
    prior_reviews = reviews.filter(
        reviews["delivered_on"] < inputs.get_latest_delivery_date(reviews)
    )
    encoded_sentences = embeddings.encode_sentences(
        top_product_reviews(prior_reviews), TextHashEncoder()
    )
    SentenceVectors.save(encoded_sentences, vectors_path)
    source_path = inputs.reviews_path(data_dir)
    return reports.report_sentences(
        spark, source_path, scratch_path(spark), vectors=vectors_path
    )


def representative_sentences_top_products(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the most semantically central sentences for each of the ten most-reviewed products."""
    reviews = top_product_reviews(inputs.load_reviews(spark, data_dir), n_products=10)
    sentences = texts.class_sentences(reviews, trimmed_sentences)
    vectorizer = representatives.encoded_sentence_vectors(
        inputs.encoder(spark, data_dir)
    )
    return representatives.rank_central_sentences(sentences, vectorizer)


def representative_sentences_word_vectors(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Rank all sentences of the most-reviewed product using word vectors trained on all reviews."""
    reviews = inputs.load_reviews(spark, data_dir)
    ranked_sentences = representatives.rank_sentences_by_word_vectors(
        top_product_reviews(reviews), embeddings.train_word_vectors(reviews)
    )
    return ranked_sentences.drop("product_id")


def sentence_mean_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each distinct sentence's weighted mean distance to the sentences in its class."""
    sentences = texts.class_sentences(inputs.load_reviews(spark, data_dir))
    vectorizer = representatives.encoded_sentence_vectors(
        inputs.encoder(spark, data_dir)
    )
    return representatives.score_sentences(sentences, vectorizer)


def sentence_graph_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the most-reviewed product's sentences by a random walk on their similarity graph."""
    reviews = top_product_reviews(inputs.load_reviews(spark, data_dir))
    scores = representatives.score_sentences_by_random_walk(
        reviews, inputs.encoder(spark, data_dir)
    )
    return scores.drop("product_id")


def review_key_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the most central sentence of each review as a one-line summary."""
    encoder = inputs.encoder(spark, data_dir)
    return representatives.extract_key_sentences(
        inputs.load_reviews(spark, data_dir), encoder
    )


def sentence_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine distances between the sentences of each review, in long format."""
    encoder = inputs.encoder(spark, data_dir)
    return representatives.pairwise_sentence_distances(
        inputs.load_reviews(spark, data_dir), encoder
    )


def class_medoids_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored medoids with the latest delivery and return the changes."""
    reviews = inputs.load_reviews(spark, data_dir)
    latest_date = inputs.get_latest_delivery_date(reviews)
    medoid_store = MedoidStore(
        spark, scratch_path(spark), inputs.encoder(spark, data_dir)
    )
    medoid_store.refresh(reviews, through=latest_date - timedelta(days=1))
    medoid_store.refresh(reviews, through=latest_date)
    return medoid_store.changes_since(latest_date)

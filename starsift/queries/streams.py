"""Queries that run a streaming job until all of its source table's files are processed."""

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import inputs
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import stream_table
from starsift.streaming import classes, photos, reviews
from starsift.streaming.base import StreamJob


def stream_review_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review statistics from counts that are updated incrementally as reviews arrive."""
    return _run_catch_up(
        reviews.ReviewStatisticsStream(spark, scratch_path(spark)), data_dir
    )


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the review stream, buffering each product's first review until a second arrives."""
    cleaned_reviews = _run_catch_up(
        reviews.CleanReviewsStream(spark, scratch_path(spark)), data_dir
    )
    return cleaned_reviews.select(
        "review_id",
        "customer_id",
        "product_id",
        "star_rating",
        "review_body",
        "n_sentences",
    )


def stream_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and edited reviews, keeping the latest version of each."""
    return _run_catch_up(
        reviews.LatestReviewsStream(spark, scratch_path(spark)), data_dir
    )


def stream_monthly_rating_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and late-arriving reviews per product and review month."""
    return _run_catch_up(
        reviews.MonthlyRatingsStream(spark, scratch_path(spark)), data_dir
    )


def stream_review_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming review by its mean distance to its product's stored polarity classes."""
    encoder = inputs.encoder(spark, data_dir)
    historical_reviews = inputs.load_reviews(spark, data_dir)
    job = classes.ReviewScoringStream(
        spark, scratch_path(spark), encoder, historical_reviews
    )
    return _run_catch_up(job, data_dir)


def stream_class_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's centroid and spread, updated incrementally as vectors arrive."""
    return _run_catch_up(
        classes.ClassCentresStream(spark, scratch_path(spark)), data_dir
    )


def stream_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag index in long format, updated incrementally as photo lines arrive."""
    return _run_catch_up(photos.TagIndexStream(spark, scratch_path(spark)), data_dir)


def stream_photo_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indexed and rejected lines in each photo file, broken down by rejection reason."""
    return _run_catch_up(photos.PhotoAuditStream(spark, scratch_path(spark)), data_dir)


def _run_catch_up(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(stream_table(job.spark, data_dir, job.source_table))

"""Counts, rankings and approximate statistics over the reviews table."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import reviews as jobs
from starsift.plans import cleaning, selection, statistics, texts
from starsift.queries import inputs
from starsift.sources.scratch import scratch_path


def review_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and the maximum and median review counts per customer and per product."""
    return jobs.summarise(spark, inputs.reviews_path(data_dir), scratch_path(spark))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by review count."""
    return statistics.top_keys(inputs.load_reviews(spark, data_dir), "customer_id")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by review count."""
    return statistics.top_keys(inputs.load_reviews(spark, data_dir), "product_id")


def review_count_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers and all products by descending review count."""
    return jobs.rank_counts(spark, inputs.reviews_path(data_dir), scratch_path(spark))


def review_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of review counts per customer and per product, using SQL over views."""
    return statistics.query_review_counts(inputs.load_reviews(spark, data_dir))


def top_reviews_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reviews, ordered by their product's review count."""
    return statistics.top_reviews_by_popularity(inputs.load_reviews(spark, data_dir))


def join_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review that has a non-null product ID to its product's review count."""
    return cleaning.with_group_size(inputs.load_reviews(spark, data_dir))


def top_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews of the most-reviewed product, regardless of rating."""
    return selection.top_product_reviews(inputs.load_reviews(spark, data_dir))


def rating_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive and negative reviews, labeled with their polarity."""
    return selection.with_polarity(inputs.load_reviews(spark, data_dir))


def product_rating_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative, neutral and unrated reviews per product."""
    return statistics.rating_class_counts(inputs.load_reviews(spark, data_dir))


def approx_median_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median review count per customer and per product."""
    return statistics.approx_size_medians(
        statistics.compute_group_sizes(inputs.load_reviews(spark, data_dir))
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and product counts, both per delivery and cumulatively."""
    return jobs.estimate_distinct_keys(
        spark, inputs.reviews_path(data_dir), scratch_path(spark)
    )


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length quantiles per polarity, to help choose cleaning thresholds."""
    quantiles = texts.length_quantiles(inputs.load_reviews(spark, data_dir))
    return quantiles.withColumnRenamed("value", "approx_value")

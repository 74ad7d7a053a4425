"""Data cleaning queries over the review table."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import reviews as jobs
from starsift.plans import cleaning
from starsift.queries import inputs
from starsift.sources.scratch import scratch_path

_ID_COLUMNS = ("review_id", "customer_id", "product_id")
_COUNT_COLUMNS = ("customer_reviews", "product_reviews")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reviews with at least two sentences whose product has at least two reviews."""
    return jobs.clean(spark, inputs.reviews_path(data_dir), scratch_path(spark))


def review_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that cleaning keeps and those it drops, by reason."""
    return jobs.audit_cleaning(
        spark, inputs.reviews_path(data_dir), scratch_path(spark)
    )


def clean_reviews_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop short reviews and those whose customer or product is below the median review count."""
    cleaned = jobs.clean_by_median(
        spark, inputs.reviews_path(data_dir), scratch_path(spark)
    )
    return cleaned.select(
        *_ID_COLUMNS, "star_rating", "review_body", *_COUNT_COLUMNS, "n_sentences"
    )


def clean_reviews_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop short reviews, then prune until each remaining customer and product has 2+ reviews."""
    cleaned = cleaning.clean_until_stable(inputs.load_reviews(spark, data_dir))
    return cleaned.select(*_ID_COLUMNS, "n_sentences", *_COUNT_COLUMNS)


def top_by_median_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers and top ten products by median sentences per cleaned review."""
    return cleaning.top_by_median_sentences(
        cleaning.clean_reviews(inputs.load_reviews(spark, data_dir))
    )

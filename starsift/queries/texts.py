"""Text-, sentence- and word-level queries over the review table."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import reviews as jobs
from starsift.plans import estimates, texts
from starsift.plans.selection import top_product_reviews
from starsift.queries import inputs
from starsift.sources.scratch import scratch_path


def number_class_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the most-reviewed product's review texts within each polarity."""
    numbered_df = texts.number_class_texts(
        top_product_reviews(inputs.load_reviews(spark, data_dir))
    )
    return numbered_df.select("polarity", "position", "product_id", "review_id", "text")


def distinct_review_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate review bodies, mapping each distinct text to its highest review ID."""
    return texts.deduplicate_bodies(inputs.load_reviews(spark, data_dir))


def review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode reviews into one row per sentence, with its position in the review."""
    return texts.explode_sentences(inputs.load_reviews(spark, data_dir), ["review_id"])


def distinct_class_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's distinct sentences, with their weights and a source review for each."""
    return texts.class_sentences(inputs.load_reviews(spark, data_dir))


def sentence_polarity_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive-to-negative log ratio of sentences that occur in multiple products."""
    return texts.compute_sentence_log_ratios(inputs.load_reviews(spark, data_dir))


def approx_frequent_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent sentences in positive and negative reviews, with approximate counts."""
    return estimates.estimate_frequent_sentences(inputs.load_reviews(spark, data_dir))


def review_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from words to products, with review counts by polarity."""
    return jobs.index_words(spark, inputs.reviews_path(data_dir), scratch_path(spark))

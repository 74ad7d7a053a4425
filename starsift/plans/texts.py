"""Text-, sentence- and word-level transformations of reviews."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_size,
    arrays_zip,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    inline,
    length,
    lit,
    log,
    md5,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
)

from starsift import settings
from starsift.functions.ratings import NEGATIVE, POLARITIES, POSITIVE, rating_class
from starsift.functions.text import (
    raw_sentences,
    sentence_count,
    strip_text,
    trimmed_sentences,
    words,
)
from starsift.functions.vectors import rounded
from starsift.operators import histograms
from starsift.operators.ranking import number_rows
from starsift.operators.skew import (
    SHARD,
    HotGroups,
    get_shuffle_partitions,
    repartition_if_small,
)
from starsift.plans.selection import CLASS_KEYS, filter_class_members, with_polarity
from starsift.plans.statistics import class_count_aggregates
from starsift.sources import files
from starsift.sources.scratch import materialize

SentenceSplitter = Callable[[str], Column]


def with_text(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null body and add the stripped body as ``text``."""
    reviews_with_body = reviews.filter(col("review_body").isNotNull())
    return reviews_with_body.withColumn("text", strip_text("review_body"))


def select_class_texts(reviews: DataFrame) -> DataFrame:
    """Select the class keys, ``review_id`` and ``text`` of class members with a non-null body."""
    return with_text(filter_class_members(reviews)).select(
        *CLASS_KEYS, "review_id", "text"
    )


def number_class_texts(reviews: DataFrame) -> DataFrame:
    """Return :func:`select_class_texts` with a 0-based ``position`` per class, ordered by ID."""
    order_by = [asc_nulls_last("review_id"), "text"]
    return number_rows(select_class_texts(reviews), CLASS_KEYS, order_by).drop(
        "group_size"
    )


def deduplicate_bodies(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by ``text``, returning the max ``review_id`` and row count for each."""
    return (
        with_text(repartition_if_small(reviews))
        .groupBy("text")
        .agg(F.max("review_id").alias("review_id"), count("*").alias("n_reviews"))
    )


def length_quantiles(
    reviews: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute percentiles of body length per polarity, in both sentences and characters.

    Lengths are small integers, so a histogram is both exact and cheaper than a quantile sketch.
    """
    group_keys = ["polarity", "measure"]
    lengths = with_polarity(reviews.filter(col("review_body").isNotNull())).select(
        "polarity",
        sentence_count("review_body").cast("bigint").alias("sentences"),
        length("review_body").alias("characters"),
    )
    unpivoted = lengths.unpivot("polarity", None, "measure", "length")
    quantiles = (
        struct(
            lit(percent).alias("percent"), histograms.percentile(percent).alias("value")
        )
        for percent in percents
    )
    return (
        histograms.cumulative_histogram(unpivoted, group_keys, "length")
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("n_reviews"), array(*quantiles).alias("quantiles")
        )
        .select(*group_keys, "n_reviews", inline("quantiles"))
        .select(*group_keys, "percent", "n_reviews", "value")
    )


def explode_sentences(
    reviews: DataFrame,
    keep_cols: Sequence[str],
    splitter: SentenceSplitter = raw_sentences,
) -> DataFrame:
    """Explode each body into one row per ``sentence``, with its index ``pos`` and ``keep_cols``."""
    sentences = posexplode(splitter("review_body")).alias("pos", "sentence")
    return repartition_if_small(reviews).select(*keep_cols, sentences)


def class_sentences(
    reviews: DataFrame, splitter: SentenceSplitter = raw_sentences
) -> DataFrame:
    """Return each class's distinct sentences with their count (``weight``) and max ``review_id``."""
    return (
        explode_sentences(
            filter_class_members(reviews), [*CLASS_KEYS, "review_id"], splitter
        )
        .groupBy(*CLASS_KEYS, "sentence")
        .agg(count("*").alias("weight"), F.max("review_id").alias("review_id"))
    )


def review_sentence_weights(
    reviews: DataFrame, splitter: SentenceSplitter = raw_sentences
) -> DataFrame:
    """Count each sentence per review as ``weight``. Rows with the same ID are aggregated together."""
    reviews_with_id = reviews.filter(col("review_id").isNotNull())
    return (
        explode_sentences(reviews_with_id, ["review_id"], splitter)
        .groupBy("review_id", "sentence")
        .agg(count("*").alias("weight"))
    )


def compute_sentence_log_ratios(reviews: DataFrame, min_products: int = 2) -> DataFrame:
    """Score the polarity of sentences that occur in at least ``min_products`` products.

    ``leaning`` is the log ratio of the sentence's smoothed relative frequency among positive
    sentences to that among negative sentences.
    """
    counts = materialize(
        explode_sentences(filter_class_members(reviews), CLASS_KEYS, trimmed_sentences)
        .withColumnRenamed("polarity", "rating_class")
        .groupBy("sentence")
        .agg(
            count_distinct("product_id").alias("n_products"),
            *class_count_aggregates(POLARITIES),
        )
    )
    total_positive, total_negative = counts.agg(
        F.sum("n_positive"), F.sum("n_negative")
    ).first()

    def log_frequency(column: str, total: int | None) -> Column:
        return log((col(column) + 1) / ((total or 0) + 1))

    log_ratio = log_frequency("n_positive", total_positive) - log_frequency(
        "n_negative", total_negative
    )
    return counts.filter(col("n_products") >= min_products).withColumn(
        "leaning", rounded(log_ratio)
    )


def build_word_index(reviews: DataFrame) -> DataFrame:
    """Count occurrences and matching reviews (total and by polarity) per ``word`` and product.

    Reviews are repartitioned by product before tokenization, with a partition count that scales
    with input size. Each task therefore computes final counts for a few products. Only hot
    products are sharded, and their partial counts are then shuffled and summed.
    """
    spark = reviews.sparkSession
    n_bytes = files.total_size(spark, reviews.inputFiles())
    n_partitions = max(
        math.ceil(n_bytes / settings.INDEX_BYTES.of(spark)),
        get_shuffle_partitions(reviews),
    )
    reviews = reviews.filter(col("product_id").isNotNull())
    reviews = reviews.select("product_id", "star_rating", "review_body")
    hot_products = HotGroups.find(
        reviews, ["product_id"], settings.INDEX_ROWS, bound_shard_size=True
    )
    unsharded = hot_products.outside(reviews).repartition(n_partitions, "product_id")
    sharded = hot_products.shard(
        repartition_if_small(hot_products.inside(reviews))
    ).repartition(n_partitions, "product_id", SHARD)
    return _count_words(unsharded).unionByName(_count_words(sharded))


def build_labelled_texts(reviews: DataFrame) -> DataFrame:
    """Assign each distinct non-empty ``text`` its majority polarity as ``label``, or null on a tie.

    About 3/16 of the texts are ``held_out`` for testing. The split is based on a hash of the text,
    so duplicates cannot leak between train and test, and it stays stable as the table grows.
    """
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    label = when(n_positive > n_negative, POSITIVE).when(
        n_positive < n_negative, NEGATIVE
    )
    return (
        with_text(repartition_if_small(reviews))
        .filter(col("text") != "")
        .withColumn("rating_class", rating_class("star_rating"))
        .groupBy("text")
        .agg(*class_count_aggregates(POLARITIES))
        .withColumn("label", label)
        .withColumn("held_out", substring(md5("text"), 1, 1).isin("0", "1", "2"))
    )


def select_unlabelled_texts(reviews: DataFrame) -> DataFrame:
    """Select neutral and unrated reviews with non-empty ``text``, with their ``rating_class``."""
    return (
        with_text(reviews)
        .withColumn("rating_class", rating_class("star_rating"))
        .filter(~col("rating_class").isin(*POLARITIES) & (col("text") != ""))
        .select("review_id", "product_id", "rating_class", "text")
    )


def _count_words(reviews: DataFrame) -> DataFrame:
    # Each review's words are sorted, so a first occurrence differs from the previous element.
    previous_words = F.slice(array_prepend("word", ""), 1, array_size("word")).alias(
        "before"
    )
    is_first_occurrence = col("word") != col("before")
    return (
        reviews.select(
            "product_id",
            rating_class("star_rating").alias("rating_class"),
            sort_array(words("review_body")).alias("word"),
        )
        .select(
            "product_id", "rating_class", inline(arrays_zip("word", previous_words))
        )
        .withColumn("rating_class", when(is_first_occurrence, col("rating_class")))
        .groupBy("word", "product_id")
        .agg(
            count("*").alias("n_uses"),
            count("rating_class").alias("n_reviews"),
            *class_count_aggregates(POLARITIES),
        )
    )

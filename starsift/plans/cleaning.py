"""Filters that drop short reviews and those whose product or customer has too few reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    substr,
    when,
)

from starsift.functions.text import lowered_sentences, sentence_count
from starsift.operators import histograms
from starsift.operators.graphs import k_core
from starsift.operators.ranking import top_k_per_group
from starsift.operators.skew import HotGroups, salted_join
from starsift.plans.statistics import (
    DIMENSIONS,
    explode_dimensions,
    compute_group_sizes,
    count_reviews_per_key,
    summarize_group_sizes,
)
from starsift.sources.scratch import materialize

OUTCOME_KEPT = "kept"


def filter_by_min_sentences(reviews: DataFrame, min_sentences: int = 2) -> DataFrame:
    """Keep reviews with at least ``min_sentences`` sentences and add ``n_sentences``."""
    with_counts = reviews.withColumn("n_sentences", sentence_count("review_body"))
    return with_counts.filter(col("n_sentences") >= min_sentences)


def with_group_size(
    reviews: DataFrame,
    key: str = "product_id",
    name: str = "n_reviews",
    how: str = "inner",
) -> DataFrame:
    """Add the row count per ``key`` as column ``name``. A left join keeps rows with a null key."""
    return salted_join(
        reviews, count_reviews_per_key(reviews, key).toDF(key, name), [key], how
    )


def clean_reviews(
    reviews: DataFrame, min_reviews: int = 2, min_sentences: int = 2
) -> DataFrame:
    """Keep reviews that meet ``min_sentences`` and whose product meets ``min_reviews``.

    Reviews are counted before any filtering. Adds the product's ``n_reviews``, the lower-cased
    ``sentences`` and ``n_sentences``.
    """
    eligible_products = count_reviews_per_key(reviews, "product_id").filter(
        col("n_reviews") >= min_reviews
    )
    base = reviews.drop("n_reviews", "sentences", "n_sentences")
    filtered = HotGroups.find(base, ["product_id"]).join(
        filter_by_min_sentences(base, min_sentences), eligible_products
    )
    sentences = lowered_sentences("review_body").alias("sentences")
    return filtered.select(*base.columns, "n_reviews", sentences, "n_sentences")


def clean_by_median(reviews: DataFrame, min_sentences: int = 2) -> DataFrame:
    """Keep reviews whose customer and product both have at least the median review count.

    Reviews must also meet ``min_sentences``. Adds ``n_sentences`` and the counts
    ``customer_reviews`` and ``product_reviews``.
    """
    group_sizes = materialize(compute_group_sizes(reviews))
    medians = dict(
        summarize_group_sizes(group_sizes)
        .select("dimension", "median_reviews")
        .collect()
    )
    filtered = filter_by_min_sentences(reviews, min_sentences)
    for dimension, key in DIMENSIONS.items():
        eligible_keys = group_sizes.filter(
            (col("dimension") == dimension) & (col("n_reviews") >= medians[dimension])
        )
        counts = eligible_keys.select("key_value", "n_reviews").toDF(
            key, f"{dimension}_reviews"
        )
        filtered = HotGroups.find(reviews, [key]).join(filtered, counts)
    return filtered


def clean_until_stable(
    reviews: DataFrame, min_reviews: int = 2, min_sentences: int = 2
) -> DataFrame:
    """Keep the largest subset in which every customer and product has at least ``min_reviews``.

    Reviews below ``min_sentences`` are dropped first. Dropping a review can push its product or
    customer below the threshold, so the result is the k-core of the customer-product graph. Adds
    the same columns as :func:`clean_by_median`, but counted over the remaining rows.
    """
    filtered = filter_by_min_sentences(reviews, min_sentences)
    # Prefix the node ids so that a customer and a product with the same id do not collide.
    node_ids = [concat(lit(dimension[0]), key) for dimension, key in DIMENSIONS.items()]
    edges = filtered.select(*node_ids).toDF("a", "b").dropna()
    core = k_core(edges.groupBy("a", "b").agg(count("*").alias("weight")), min_reviews)
    for dimension, key in DIMENSIONS.items():
        counts = core.filter(col("node").startswith(dimension[0])).select(
            substr("node", lit(2)).alias(key),
            col("degree").alias(f"{dimension}_reviews"),
        )
        filtered = HotGroups.find(reviews, [key]).join(filtered, counts)
    return filtered


def with_cleaning_outcome(
    reviews: DataFrame, min_reviews: int = 2, min_sentences: int = 2
) -> DataFrame:
    """Add ``n_sentences`` and the cleaning ``outcome``: the first failed rule, or 'kept'."""
    outcome = (
        when(col("product_id").isNull(), "no_product")
        .when(col("_n_reviews") < min_reviews, "rare_product")
        .when(col("n_sentences").isNull(), "no_body")
        .when(col("n_sentences") < min_sentences, "short_body")
        .otherwise(OUTCOME_KEPT)
    )
    with_sentence_counts = reviews.withColumn(
        "n_sentences", sentence_count("review_body")
    )
    with_review_counts = with_group_size(
        with_sentence_counts, name="_n_reviews", how="left"
    )
    return with_review_counts.withColumn("outcome", outcome).drop("_n_reviews")


def summarize_outcomes(audited_reviews: DataFrame) -> DataFrame:
    """Count reviews, distinct customers, distinct products and sentences per outcome."""
    # Wrap each key in a struct so that null counts as a distinct value.
    return audited_reviews.groupBy("outcome").agg(
        count("*").alias("n_reviews"),
        count_distinct(struct("customer_id")).alias("n_customers"),
        count_distinct(struct("product_id")).alias("n_products"),
        F.sum(coalesce("n_sentences", lit(0))).alias("total_sentences"),
    )


def top_by_median_sentences(cleaned_reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers and top ``k`` products by median ``n_sentences``."""
    keys = ["dimension", "key_value"]
    lengths = explode_dimensions(cleaned_reviews, "n_sentences").filter(
        col("key_value").isNotNull()
    )
    medians = (
        histograms.cumulative_histogram(lengths, keys, "n_sentences")
        .groupBy(*keys)
        .agg(
            histograms.median().alias("median_sentences"),
            F.sum("frequency").alias("n_reviews"),
        )
    )
    ranked = top_k_per_group(
        medians, ["dimension"], [desc("median_sentences"), "key_value"], k
    )
    return ranked.select(
        "dimension", "rank", "key_value", "median_sentences", "n_reviews"
    )

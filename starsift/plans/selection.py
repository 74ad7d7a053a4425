"""Filters that select the reviews to analyze."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.functions.ratings import POLARITIES, rating_class
from starsift.plans.statistics import count_desc_order, count_reviews_per_key

# A class is the set of reviews with the same product and polarity (positive or negative).
CLASS_KEYS = ("product_id", "polarity")


def with_polarity(
    reviews: DataFrame, positive_min: int = 4, negative_max: int = 2
) -> DataFrame:
    """Add a ``polarity`` column and keep only positive and negative reviews."""
    polarity = rating_class("star_rating", positive_min, negative_max)
    return reviews.withColumn("polarity", polarity).filter(
        col("polarity").isin(*POLARITIES)
    )


def filter_class_members(reviews: DataFrame) -> DataFrame:
    """Return the reviews that belong to a class, i.e. have a product ID and a ``polarity``."""
    return with_polarity(reviews.filter(col("product_id").isNotNull()))


def collect_top_product_counts(
    reviews: DataFrame, n_products: int = 1
) -> dict[str, int]:
    """Collect review counts for the ``n_products`` most reviewed products, across all ratings."""
    counts = count_reviews_per_key(
        reviews.filter(col("product_id").isNotNull()), "product_id"
    )
    return dict(counts.orderBy(*count_desc_order("product_id")).take(n_products))


def filter_by_products(reviews: DataFrame, product_ids: Iterable[str]) -> DataFrame:
    """Filter reviews to ``product_ids`` with a predicate that is pushed down to the scan."""
    return reviews.filter(col("product_id").isin(list(product_ids)))


def top_product_reviews(reviews: DataFrame, n_products: int = 1) -> DataFrame:
    """Return the reviews of the ``n_products`` most reviewed products, across all ratings."""
    return filter_by_products(reviews, collect_top_product_counts(reviews, n_products))

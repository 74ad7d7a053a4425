"""Distribution statistics for reviews by customer and product.

Counts include duplicate rows, and null keys form their own group.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from starsift.functions.parsing import calendar_day
from starsift.functions.ratings import POLARITIES, RATING_CLASSES, rating_class
from starsift.operators import histograms
from starsift.operators.ranking import (
    first_per_group,
    number_rows,
    top_k,
    top_k_per_group,
)

# Maps each dimension to its grouping column.
DIMENSIONS = {"customer": "customer_id", "product": "product_id"}

SIZE_DISTRIBUTION_QUERY = """
WITH sizes AS (
  SELECT 'customer' AS dimension, n_reviews AS group_size FROM customer_review_counts
  UNION ALL
  SELECT 'product', n_reviews FROM product_review_counts
), histogram AS (
  SELECT dimension, group_size, count(*) AS n_keys FROM sizes GROUP BY dimension, group_size
)
SELECT dimension, group_size, n_keys,
       sum(n_keys) OVER (PARTITION BY dimension ORDER BY group_size) AS n_keys_at_most,
       sum(n_keys * group_size) OVER (PARTITION BY dimension ORDER BY group_size DESC)
         AS n_reviews_at_least
FROM histogram
"""


def count_reviews_per_key(reviews: DataFrame, key: str) -> DataFrame:
    """Count the reviews for each value of ``key`` as ``n_reviews``."""
    return reviews.groupBy(key).agg(count("*").alias("n_reviews"))


def explode_dimensions(reviews: DataFrame, *columns: str) -> DataFrame:
    """Emit one row per review and ``dimension``, with its ``key_value``, in a single scan."""
    key_structs = (
        struct(lit(dimension).alias("dimension"), col(key).alias("key_value"))
        for dimension, key in DIMENSIONS.items()
    )
    return reviews.select(inline(array(*key_structs)), *columns)


def compute_group_sizes(reviews: DataFrame) -> DataFrame:
    """Return ``dimension``, ``key_value`` and ``n_reviews`` for every customer and product."""
    grouped = explode_dimensions(reviews).groupBy("dimension", "key_value")
    return grouped.agg(count("*").alias("n_reviews"))


def count_desc_order(key: str) -> list[Column]:
    """Return the sort order for count rankings: count descending, key ascending, nulls last."""
    return [desc("n_reviews"), asc_nulls_last(key)]


def top_keys(reviews: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` values of ``key`` by review count, ranked from 1."""
    return top_k(count_reviews_per_key(reviews, key), count_desc_order(key), k)


def largest_groups(sizes: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest groups per dimension from :func:`compute_group_sizes` output."""
    ranked = top_k_per_group(sizes, ["dimension"], count_desc_order("key_value"), k)
    return ranked.select("dimension", "rank", "key_value", "n_reviews")


def rank_group_sizes(sizes: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` within each dimension to :func:`compute_group_sizes` output."""
    return number_rows(sizes, ["dimension"], count_desc_order("key_value")).select(
        "dimension", (col("position") + 1).alias("position"), "key_value", "n_reviews"
    )


def summarize_group_sizes(sizes: DataFrame) -> DataFrame:
    """Compute review and key counts and max, median and positional median size per dimension."""
    summary = (
        histograms.cumulative_histogram(sizes, ["dimension"], "n_reviews")
        .groupBy("dimension")
        .agg(
            histograms.value_sum().alias("n_reviews"),
            F.sum("frequency").alias("n_keys"),
            F.max("value").alias("max_reviews"),
            histograms.median().alias("median_reviews"),
            histograms.positional_median().alias("positional_median"),
        )
    )
    return _fill_missing_dimensions(summary).fillna(0, ["n_reviews", "n_keys"])


def summarize_group_sizes_with_top_key(sizes: DataFrame) -> DataFrame:
    """Like :func:`summarize_group_sizes`, with the largest group's key instead of the legacy median."""
    top_groups = first_per_group(sizes, ["dimension"], count_desc_order("key_value"))
    return (
        summarize_group_sizes(sizes)
        .join(
            top_groups.select("dimension", col("key_value").alias("top_key")),
            "dimension",
            "left",
        )
        .select(
            "dimension",
            "n_reviews",
            "n_keys",
            "max_reviews",
            "top_key",
            "median_reviews",
        )
    )


def approx_size_medians(sizes: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Estimate the median group size per dimension, with rank error up to ``n_keys / accuracy``."""
    medians = sizes.groupBy("dimension").agg(
        count("*").alias("n_keys"),
        percentile_approx("n_reviews", 0.5, accuracy).alias("approx_median"),
    )
    return _fill_missing_dimensions(medians).fillna(0, ["n_keys"])


def run_sql_with_views(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view named after its keyword, then run ``sql``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def query_review_counts(
    reviews: DataFrame, sql: str = SIZE_DISTRIBUTION_QUERY
) -> DataFrame:
    """Run ``sql`` against the ``customer_review_counts`` and ``product_review_counts`` views."""
    views = {
        f"{dimension}_review_counts": count_reviews_per_key(reviews, key)
        for dimension, key in DIMENSIONS.items()
    }
    return run_sql_with_views(reviews.sparkSession, sql, **views)


def top_reviews_by_popularity(
    reviews: DataFrame, k: int = 10, min_reviews: int = 2
) -> DataFrame:
    """Return the top ``k`` reviews, ordered by their product's review count."""
    # The top k reviews must belong to the top k products, so only those counts are joined.
    reviews_with_product = reviews.filter(col("product_id").isNotNull())
    top_products = top_keys(reviews_with_product, "product_id", k).drop("rank")
    candidates = reviews.select("product_id", "review_id", "review_body").join(
        broadcast(top_products.filter(col("n_reviews") >= min_reviews)), "product_id"
    )
    tiebreakers = [asc_nulls_last("review_id"), asc_nulls_last("review_body")]
    return top_k(candidates, [*count_desc_order("product_id"), *tiebreakers], k)


def rating_class_counts(reviews: DataFrame) -> DataFrame:
    """Count total, positive, negative, neutral and unrated reviews per product."""
    return (
        reviews.filter(col("product_id").isNotNull())
        .withColumn("rating_class", rating_class("star_rating"))
        .groupBy("product_id")
        .agg(count("*").alias("n_reviews"), *class_count_aggregates(RATING_CLASSES))
    )


def monthly_rating_counts(reviews: DataFrame) -> DataFrame:
    """Count total, positive, negative and late-arriving reviews per product and review month."""
    is_late = col("delivered_on") > add_months("review_month", 1)
    return (
        reviews.withColumn("review_month", trunc(calendar_day("review_date"), "month"))
        .withColumn("rating_class", rating_class("star_rating"))
        .filter(col("product_id").isNotNull() & col("review_month").isNotNull())
        .groupBy("product_id", "review_month")
        .agg(
            count("*").alias("n_reviews"),
            *class_count_aggregates(POLARITIES),
            count_if(is_late).alias("n_late"),
        )
    )


def class_count_aggregates(classes: tuple[str, ...]) -> list[Column]:
    """Build an ``n_<class>`` count over the ``rating_class`` column for each class."""
    return [
        count_if(col("rating_class") == name).alias(f"n_{name}") for name in classes
    ]


def _fill_missing_dimensions(df: DataFrame) -> DataFrame:
    """Ensure every dimension has a row, even if there are no reviews."""
    dimension_col = explode(lit(list(DIMENSIONS))).alias("dimension")
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(dimension_col)
        .join(df, "dimension", "left")
    )

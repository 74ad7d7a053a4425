"""DuckDB reference SQL for the exact results of :mod:`starsift.queries.statistics`."""

from starsift.queries import shared_sql as sql


def _top_keys(key_col: str) -> str:
    counts_sql = (
        f"(SELECT {key_col}, count(*) AS n_reviews FROM reviews GROUP BY {key_col})"
    )
    ranked_sql = sql.ranked(counts_sql, "", f"n_reviews DESC, {key_col} NULLS LAST")
    return f"SELECT rank, {key_col}, n_reviews FROM {ranked_sql}"


REVIEW_STATISTICS = f"""
SELECT dimension, n_reviews, n_keys, max_reviews, median_reviews,
       CASE WHEN n_keys % 2 = 0 OR n_keys = 1 THEN sizes[n_keys // 2 + 1]
            ELSE (sizes[n_keys // 2 + 1] + sizes[n_keys // 2]) / 2
       END::DOUBLE AS positional_median
FROM {sql.size_summary()}"""

TOP_CUSTOMERS = _top_keys("customer_id")

TOP_PRODUCTS = _top_keys("product_id")

REVIEW_COUNT_RANKING = f"""
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY n DESC, key_value NULLS LAST) AS position,
       key_value, n AS n_reviews
FROM {sql.group_sizes()}"""

REVIEW_COUNT_HISTOGRAM = f"""
WITH sizes AS {sql.group_sizes()}
SELECT dimension, group_size, {sql.count_where("n = group_size")} AS n_keys,
       {sql.count_where("n <= group_size")} AS n_keys_at_most,
       (sum(n) FILTER (WHERE n >= group_size))::BIGINT AS n_reviews_at_least
FROM (SELECT DISTINCT dimension, n AS group_size FROM sizes) JOIN sizes USING (dimension)
GROUP BY dimension, group_size"""

_REVIEWS_WITH_COUNTS = """(
SELECT *, count(*) OVER (PARTITION BY product_id) AS n_reviews
FROM reviews WHERE product_id IS NOT NULL QUALIFY n_reviews >= 2)"""

_POPULARITY_ORDER = (
    "n_reviews DESC, product_id, review_id NULLS LAST, review_body NULLS LAST"
)

TOP_REVIEWS_BY_POPULARITY = f"""
SELECT rank, product_id, review_id, review_body, n_reviews
FROM {sql.ranked(_REVIEWS_WITH_COUNTS, "", _POPULARITY_ORDER)}"""

JOIN_GROUP_COUNTS = """
SELECT *, count(*) OVER (PARTITION BY product_id) AS n_reviews
FROM reviews WHERE product_id IS NOT NULL"""

TOP_PRODUCT_REVIEWS = f"SELECT * FROM {sql.top_product_reviews()}"

RATING_CLASSES = (
    f"SELECT *, {sql.POLARITY} AS polarity FROM reviews WHERE polarity IS NOT NULL"
)

PRODUCT_RATING_CLASSES = f"""
SELECT product_id, count(*) AS n_reviews,
       {sql.count_where("rating >= 4")} AS n_positive,
       {sql.count_where("rating < 3")} AS n_negative,
       {sql.count_where("rating >= 3 AND rating < 4")} AS n_neutral,
       {sql.count_where("rating IS NULL")} AS n_unrated
FROM (SELECT product_id, {sql.RATING} AS rating FROM reviews WHERE product_id IS NOT NULL)
GROUP BY product_id"""

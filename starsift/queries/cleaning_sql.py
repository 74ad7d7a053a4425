"""DuckDB SQL reference queries for :mod:`starsift.queries.cleaning`."""

from starsift.queries import shared_sql as sql

CLEAN_REVIEWS = f"""
SELECT * EXCLUDE (n_sentences),
       list_filter(string_split(lower(review_body), '.'), lambda s: s <> '') AS sentences,
       n_sentences
FROM {sql.cleaned()}"""

REVIEW_CLEANING_AUDIT = f"""
SELECT outcome, count(*) AS n_reviews, count(DISTINCT [customer_id]) AS n_customers,
       count(DISTINCT [product_id]) AS n_products,
       sum(coalesce(n_sentences, 0))::BIGINT AS total_sentences
FROM (
  SELECT *, {sql.N_SENTENCES} AS n_sentences,
         CASE WHEN product_id IS NULL THEN 'no_product'
              WHEN count(*) OVER (PARTITION BY product_id) < 2 THEN 'rare_product'
              WHEN review_body IS NULL THEN 'no_body'
              WHEN {sql.N_SENTENCES} < 2 THEN 'short_body'
              ELSE 'kept' END AS outcome
  FROM reviews)
GROUP BY outcome"""

_COUNT_COLUMNS = """
count(*) OVER (PARTITION BY customer_id) AS customer_reviews,
count(*) OVER (PARTITION BY product_id) AS product_reviews"""

CLEAN_REVIEWS_BY_MEDIAN = f"""
WITH sizes AS {sql.group_sizes()}
SELECT * FROM (
  SELECT review_id, customer_id, product_id, star_rating, review_body, {_COUNT_COLUMNS},
         {sql.N_SENTENCES} AS n_sentences
  FROM reviews)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND n_sentences >= 2
  AND customer_reviews >= (SELECT median(n) FROM sizes WHERE dimension = 'customer')
  AND product_reviews >= (SELECT median(n) FROM sizes WHERE dimension = 'product')"""

CLEAN_REVIEWS_UNTIL_STABLE = f"""
WITH RECURSIVE passes AS (
  SELECT 0 AS pass, review_id, customer_id, product_id, {sql.N_SENTENCES} AS n_sentences, {_COUNT_COLUMNS}
  FROM reviews WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND {sql.N_SENTENCES} >= 2
  UNION ALL
  SELECT pass + 1, review_id, customer_id, product_id, n_sentences, {_COUNT_COLUMNS}
  FROM (SELECT *, min(least(customer_reviews, product_reviews)) OVER () AS fewest FROM passes) p
  WHERE fewest < 2 AND least(p.customer_reviews, p.product_reviews) >= 2)
SELECT * EXCLUDE (pass) FROM passes
QUALIFY min(least(customer_reviews, product_reviews)) OVER (PARTITION BY pass) >= 2"""

TOP_BY_MEDIAN_SENTENCES = f"""
WITH cleaned AS {sql.cleaned()},
medians AS (
  SELECT 'customer' AS dimension, customer_id AS key_value,
         median(n_sentences)::DOUBLE AS median_sentences, count(*) AS n_reviews
  FROM cleaned WHERE customer_id IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'product', product_id, median(n_sentences), count(*) FROM cleaned GROUP BY 2)
SELECT dimension, rank, key_value, median_sentences, n_reviews
FROM {sql.ranked("medians", "dimension", "median_sentences DESC, key_value")}"""

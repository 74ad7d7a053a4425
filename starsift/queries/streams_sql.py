"""DuckDB batch reference SQL for the final results of :mod:`starsift.queries.streams`."""

from starsift.queries import shared_sql as sql

STREAM_REVIEW_STATISTICS = f"SELECT * EXCLUDE (sizes) FROM {sql.size_summary()}"

STREAM_CLEAN_REVIEWS = f"""
SELECT review_id, customer_id, product_id, star_rating, review_body, n_sentences
FROM {sql.cleaned()}"""

STREAM_LATEST_REVIEWS = """
SELECT *, count(*) OVER (PARTITION BY review_id) AS n_received
FROM reviews WHERE review_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY review_id
  ORDER BY delivered_on DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
           star_rating DESC NULLS LAST, helpful_votes DESC NULLS LAST,
           verified_purchase DESC NULLS LAST, review_body DESC NULLS LAST,
           review_date DESC NULLS LAST)"""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

STREAM_MONTHLY_RATING_CLASSES = f"""
SELECT product_id, review_month, count(*) AS n_reviews,
       {sql.count_where("rating >= 4")} AS n_positive,
       {sql.count_where("rating < 3")} AS n_negative,
       {sql.count_where("delivered_on > review_month + INTERVAL 1 MONTH")} AS n_late
FROM (
  SELECT *, {sql.RATING} AS rating,
         date_trunc('month', TRY_CAST(review_date AS DATE))::DATE AS review_month
  FROM reviews WHERE product_id IS NOT NULL AND regexp_full_match(review_date, '{_DATE_PATTERN}'))
WHERE year(review_month) > 0 GROUP BY product_id, review_month"""

_MEAN_CLASS_DISTANCE_TEMPLATE = sql.rounded(
    f"avg({sql.COSINE_DISTANCE}) FILTER (WHERE b.polarity = '{{}}')"
)

STREAM_REVIEW_SCORING = f"""
WITH vectors AS MATERIALIZED (
  SELECT row_number() OVER () AS item, review_id, product_id, star_rating, vec,
         {sql.POLARITY} AS polarity
  FROM {sql.with_vector("reviews", "review_body")})
SELECT a.review_id, product_id, a.star_rating,
       {_MEAN_CLASS_DISTANCE_TEMPLATE.format("positive")} AS positive_distance,
       {_MEAN_CLASS_DISTANCE_TEMPLATE.format("negative")} AS negative_distance
FROM vectors a JOIN vectors b USING (product_id)
GROUP BY a.item, a.review_id, product_id, a.star_rating"""

STREAM_CLASS_CENTRES = f"""
WITH members AS MATERIALIZED {sql.ENCODED_MEMBERS},
components AS (
  SELECT product_id, polarity, i, count(*) AS class_size, {sql.rounded("avg(x / norm)")} AS mean
  FROM (SELECT product_id, polarity, norm, unnest(range(512)) AS i, unnest(vec) AS x
        FROM (SELECT *, sqrt(array_dot_product(vec, vec)) AS norm FROM members))
  GROUP BY ALL),
spreads AS (
  SELECT product_id, polarity, {sql.rounded(f"avg({sql.COSINE_DISTANCE})")} AS spread
  FROM members a JOIN members b USING (product_id, polarity) GROUP BY ALL)
SELECT product_id, polarity, class_size, list(mean ORDER BY i) AS centre, spread
FROM components JOIN spreads USING (product_id, polarity) GROUP BY ALL"""

STREAM_TAG_INDEX = f"""
SELECT tag, owner, count(*) AS n_uses, min(delivered_on) AS first_delivered,
       max(delivered_on) AS last_delivered
FROM {sql.TAG_USES} GROUP BY tag, owner"""

STREAM_PHOTO_LINE_AUDIT = f"""
SELECT file_name,
       CASE WHEN field = [''] THEN 'blank'
            WHEN len(field) < 6 THEN 'too_few_fields'
            WHEN len(field) > 6 THEN 'too_many_fields'
            WHEN {sql.strip("field[2]")} = '' THEN 'no_owner'
            WHEN {sql.strip("field[3]")} = '' THEN 'no_tags'
            ELSE 'indexed' END AS outcome,
       count(*) AS n_lines, min(line_id) AS first_line_id
FROM {sql.PHOTO_FIELDS} GROUP BY ALL"""

"""DuckDB SQL equivalents of the exact queries in :mod:`starsift.queries.texts`."""

from starsift.queries import shared_sql as sql

_POLARITY_COUNTS = """
count(*) FILTER (WHERE polarity = 'positive') AS n_positive,
count(*) FILTER (WHERE polarity = 'negative') AS n_negative"""

NUMBER_CLASS_REVIEWS = f"""
SELECT polarity,
       row_number() OVER (PARTITION BY polarity ORDER BY review_id NULLS LAST, text) - 1
         AS position,
       product_id, review_id, text
FROM (SELECT *, {sql.strip("review_body")} AS text FROM {sql.members(sql.top_product_reviews())})
WHERE text IS NOT NULL"""

DISTINCT_REVIEW_BODIES = f"""
SELECT {sql.strip("review_body")} AS text, max(review_id) AS review_id, count(*) AS n_reviews
FROM reviews WHERE review_body IS NOT NULL GROUP BY 1"""

REVIEW_SENTENCES = f"""
SELECT review_id, unnest(range(len(pieces)))::INTEGER AS pos, unnest(pieces) AS sentence
FROM (SELECT review_id, {sql.RAW_SENTENCES} AS pieces FROM reviews)"""

DISTINCT_CLASS_SENTENCES = (
    f"SELECT * FROM {sql.class_sentences('reviews', sql.RAW_SENTENCES)}"
)

_POLARITY_LOG_RATIO = """
ln((n_positive + 1) / (sum(n_positive) OVER () + 1))
- ln((n_negative + 1) / (sum(n_negative) OVER () + 1))"""

SENTENCE_POLARITY_CONTRAST = f"""
SELECT *, {sql.rounded(_POLARITY_LOG_RATIO)} AS leaning
FROM (
  SELECT sentence, count(DISTINCT product_id) AS n_products, {_POLARITY_COUNTS}
  FROM (SELECT *, unnest({sql.TRIMMED_SENTENCES}) AS sentence FROM {sql.members()})
  GROUP BY sentence)
QUALIFY n_products >= 2"""

REVIEW_WORD_INDEX = f"""
SELECT word, product_id, sum(uses)::BIGINT AS n_uses, count(*) AS n_reviews, {_POLARITY_COUNTS}
FROM (
  SELECT review, word, product_id, polarity, count(*) AS uses
  FROM (
    SELECT review, product_id, polarity, unnest({sql.words("review_body")}) AS word
    FROM (SELECT *, row_number() OVER () AS review, {sql.POLARITY} AS polarity FROM reviews)
    WHERE product_id IS NOT NULL)
  GROUP BY ALL)
GROUP BY word, product_id"""

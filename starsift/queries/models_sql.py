"""DuckDB reference SQL for the exact results of :mod:`starsift.queries.models`."""

from starsift.queries import shared_sql as sql
from starsift.queries.models import SEARCH_TEXTS

HASH_ENCODE_REVIEWS = f"""
WITH hashes AS (
  SELECT review_body, ('0x' || md5(token)[:8])::BIGINT AS h
  FROM (SELECT review_body, unnest({sql.tokens("lower(review_body)")}) AS token
        FROM (SELECT DISTINCT review_body FROM reviews))),
vectors AS (
  SELECT review_body, list(bucket ORDER BY bucket) AS buckets, list(total ORDER BY bucket) AS sums
  FROM (SELECT review_body, (h % 512)::INTEGER AS bucket,
               sum(CASE WHEN h < 2147483648 THEN 1 ELSE -1 END)::INTEGER AS total
        FROM hashes GROUP BY ALL)
  WHERE total <> 0 GROUP BY review_body)
SELECT review_id, coalesce(buckets, []) AS buckets, coalesce(sums, []) AS sums
FROM reviews LEFT JOIN vectors USING (review_body) WHERE review_body IS NOT NULL"""

_PAIRED_TEXTS = (
    "(SELECT left_text AS text FROM text_pairs UNION SELECT right_text FROM text_pairs)"
)

TEXT_PAIR_SIMILARITY = f"""
WITH vectors AS MATERIALIZED {sql.with_vector(_PAIRED_TEXTS, "text")}
SELECT pair_id, similarity FROM text_pairs LEFT JOIN (
  SELECT pair_id, {sql.rounded("array_cosine_similarity(a.vec, b.vec)")} AS similarity
  FROM text_pairs JOIN vectors a ON a.text = left_text JOIN vectors b ON b.text = right_text
) USING (pair_id)"""

_SAVED_SENTENCES = f"""(
SELECT polarity, sentence, true AS is_saved
FROM {sql.class_sentences(sql.top_product_reviews(), sql.RAW_SENTENCES)})"""

# Expected output of lookup_sentence_vectors, excluding the vectors, which depend on training.
FOUND_SENTENCES = f"""
WITH pieces AS (
  SELECT review_id, product_id, polarity, unnest(range(len(parts)))::INTEGER AS pos,
         unnest(parts) AS sentence
  FROM (SELECT *, {sql.POLARITY} AS polarity, {sql.RAW_SENTENCES} AS parts FROM reviews)
  WHERE polarity IS NOT NULL)
SELECT review_id, product_id, polarity, pos, sentence, is_saved IS NOT NULL AS found
FROM pieces LEFT JOIN {_SAVED_SENTENCES} USING (polarity, sentence)"""

SENTENCE_VECTOR_COVERAGE = f"""
SELECT product_id, polarity, count(DISTINCT sentence) AS n_sentences,
       count(DISTINCT sentence) FILTER (found) AS n_sentences_found,
       count(*) AS n_uses, {sql.count_where("found")} AS n_uses_found
FROM ({FOUND_SENTENCES}) WHERE product_id IS NOT NULL GROUP BY ALL"""

_RATED_TEXTS = f"""(
SELECT {sql.POLARITY} AS polarity, review_id, product_id, {sql.strip("review_body")} AS text
FROM reviews WHERE polarity IS NOT NULL)"""

_SEARCH_QUERIES = f"(SELECT unnest({list(SEARCH_TEXTS)}) AS search_text)"
_SIMILARITY_ORDER = "similarity DESC, review_id NULLS LAST, product_id NULLS LAST, text"

SEARCH_REVIEWS_BY_TEXT = f"""
WITH scored AS (
  SELECT search_text, polarity, review_id, product_id, text,
         {sql.rounded("array_cosine_similarity(a.vec, b.vec)")} AS similarity
  FROM {sql.with_vector(_SEARCH_QUERIES, "search_text")} a, {sql.with_vector(_RATED_TEXTS, "text")} b)
SELECT search_text, polarity, rank, review_id, product_id, text, similarity
FROM {sql.ranked("scored", "search_text, polarity", _SIMILARITY_ORDER)}"""

RECONCILE_REVIEW_VECTORS = """
WITH vectors AS MATERIALIZED (
  SELECT review_id, product_id,
         CASE WHEN embedding IS NULL THEN 'no_vector'
              WHEN len(embedding) <> 512 THEN 'wrong_length'
              WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 512 THEN 'not_finite'
              WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'all_zero'
              WHEN review_id IN (SELECT review_id FROM reviews) THEN 'usable'
              ELSE 'no_review' END AS outcome
  FROM review_vectors),
judged AS (
  SELECT 'vector' AS side, product_id, outcome FROM vectors
  UNION ALL
  SELECT 'review', product_id,
         CASE WHEN review_id IS NULL THEN 'no_id'
              WHEN review_body IS NULL THEN 'no_body'
              WHEN review_id IN (SELECT review_id FROM vectors WHERE outcome = 'usable')
                THEN 'encoded'
              WHEN review_id IN (SELECT review_id FROM vectors) THEN 'failed'
              ELSE 'pending' END
  FROM reviews)
SELECT side, product_id, outcome, count(*) AS n_rows FROM judged GROUP BY ALL"""

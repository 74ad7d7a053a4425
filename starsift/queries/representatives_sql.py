"""DuckDB reference SQL for the exact results of :mod:`starsift.queries.representatives`."""

from starsift.queries import shared_sql as sql

_CLASS_KEYS = "product_id, polarity"
_SENTENCE_COLUMNS = "review_id, sentence, weight, mean_distance"


def _central_reviews(table: str) -> str:
    text_expr = sql.strip("review_body")
    texts_sql = f"(SELECT {_CLASS_KEYS}, review_id, {text_expr} AS text FROM {sql.members(table)})"
    scored_sql = sql.with_mean_distance(sql.with_vector(texts_sql, "text"))
    return sql.ranked(
        scored_sql, _CLASS_KEYS, "mean_distance, review_id NULLS LAST, text"
    )


def _central_sentences(vectors_sql: str) -> str:
    scored_sql = sql.with_mean_distance(vectors_sql, weight="b.weight")
    return sql.ranked(scored_sql, _CLASS_KEYS, "mean_distance, sentence")


def _class_sentence_vectors(table: str, sentences_expr: str) -> str:
    return sql.with_vector(sql.class_sentences(table, sentences_expr), "sentence")


def _review_sentence_vectors(sentences_expr: str) -> str:
    sentences_sql = f"""(
SELECT review_id, sentence, count(*) AS weight
FROM (SELECT review_id, unnest({sentences_expr}) AS sentence FROM reviews WHERE review_id IS NOT NULL)
GROUP BY ALL)"""
    return sql.with_vector(sentences_sql, "sentence")


def _medoids(table: str) -> str:
    scored_sql = sql.with_mean_distance(table)
    return sql.ranked(scored_sql, _CLASS_KEYS, "mean_distance, review_id NULLS LAST", 1)


REPRESENTATIVE_REVIEWS = f"""
SELECT polarity, rank, product_id, review_id, text, mean_distance
FROM {sql.with_medoid_entry(_central_reviews(sql.top_product_reviews()))}"""

REPRESENTATIVE_REVIEWS_ALL_PRODUCTS = f"""
SELECT {_CLASS_KEYS}, rank, review_id, text, mean_distance FROM {_central_reviews(sql.cleaned())}"""

_KEYED_VECTOR = """list_transform(range(100), lambda i:
  ('0x' || md5(sentence || ':' || i)[:8])::BIGINT / 4294967296 - 0.5)"""

_TOP_SENTENCES = sql.class_sentences(sql.top_product_reviews(), sql.RAW_SENTENCES)

_KEYED_VECTORS = (
    f"(SELECT *, {_KEYED_VECTOR}::DOUBLE[100] AS vec FROM {_TOP_SENTENCES})"
)

REPRESENTATIVE_SENTENCES_KEYED = f"""
SELECT polarity, rank, product_id, {_SENTENCE_COLUMNS}
FROM {sql.with_medoid_entry(_central_sentences(_KEYED_VECTORS))}"""

_EARLIER_REVIEWS = "(SELECT * FROM reviews WHERE delivered_on < (SELECT max(delivered_on) FROM reviews))"

_SAVED_VECTORS = f"""(
SELECT *, {_KEYED_VECTOR}::FLOAT[]::DOUBLE[100] AS vec FROM {_TOP_SENTENCES}
SEMI JOIN {sql.class_sentences(sql.top_product_reviews(table=_EARLIER_REVIEWS), sql.RAW_SENTENCES)}
USING (polarity, sentence))"""

REPRESENTATIVE_SENTENCES_SAVED = f"""
SELECT polarity, rank, product_id, {_SENTENCE_COLUMNS}
FROM {sql.with_medoid_entry(_central_sentences(_SAVED_VECTORS))}"""

_TOP_TEN_VECTORS = _class_sentence_vectors(
    sql.top_product_reviews(10), sql.TRIMMED_SENTENCES
)

REPRESENTATIVE_SENTENCES_TOP_PRODUCTS = f"""
SELECT {_CLASS_KEYS}, rank, {_SENTENCE_COLUMNS} FROM {_central_sentences(_TOP_TEN_VECTORS)}"""

SENTENCE_MEAN_DISTANCES = f"""
WITH vectors AS {_class_sentence_vectors("reviews", sql.RAW_SENTENCES)}
SELECT {_CLASS_KEYS}, sentence, weight, mean_distance
FROM {sql.with_mean_distance("vectors", weight="b.weight")}"""

REVIEW_KEY_SENTENCES = f"""
WITH vectors AS {_review_sentence_vectors(sql.TRIMMED_SENTENCES)},
scored AS {sql.with_mean_distance("vectors", "review_id", "b.weight")}
SELECT review_id, sentence, total_weight AS n_sentences, mean_distance
FROM {sql.ranked("scored", "review_id", "mean_distance, sentence", 1)}"""

SENTENCE_DISTANCE_MATRIX = f"""
WITH vectors AS MATERIALIZED {_review_sentence_vectors(sql.RAW_SENTENCES)}
SELECT review_id, a.sentence AS sentence_a, b.sentence AS sentence_b,
       {sql.rounded(sql.COSINE_DISTANCE)} AS distance, b.weight
FROM vectors a JOIN vectors b USING (review_id)"""

CLASS_MEDOIDS_REFRESH = f"""
WITH vectors AS MATERIALIZED (
  SELECT {_CLASS_KEYS}, review_id, vec, delivered_on = (SELECT max(delivered_on) FROM reviews) AS is_new
  FROM {sql.with_vector(sql.members(), "review_body")}),
earlier AS (SELECT * FROM vectors WHERE NOT is_new),
statuses AS (
  SELECT {_CLASS_KEYS}, CASE WHEN bool_and(is_new) THEN 'inserted'
                        WHEN bool_or(is_new) THEN 'recomputed' ELSE 'untouched' END AS status
  FROM vectors GROUP BY ALL)
SELECT {_CLASS_KEYS}, latest.review_id, latest.mean_distance, previous.review_id AS previous_review_id,
       status
FROM statuses JOIN {_medoids("vectors")} latest USING ({_CLASS_KEYS})
LEFT JOIN {_medoids("earlier")} previous USING ({_CLASS_KEYS})"""

"""Exact DuckDB SQL reference queries for :mod:`starsift.queries.classes`."""

from starsift.queries import shared_sql as sql

_CLASS_KEYS = "product_id, polarity"

_SCORES_CTE = f"""
WITH members AS MATERIALIZED {sql.ENCODED_MEMBERS},
scored AS {sql.with_mean_distance("members")},
central AS {sql.ranked("scored", _CLASS_KEYS, "mean_distance, vector_id")}"""


def _mean_distance_where(condition: str) -> str:
    return sql.rounded(f"avg({sql.COSINE_DISTANCE}) FILTER (WHERE {condition})")


REVIEW_MEAN_DISTANCES = f"""{_SCORES_CTE}
SELECT vector_id, {_CLASS_KEYS}, total_weight AS class_size, mean_distance FROM scored"""

CLASS_MEDOIDS = f"""{_SCORES_CTE}
SELECT {_CLASS_KEYS}, vector_id, review_id, total_weight AS class_size, mean_distance
FROM central WHERE rank = 1"""

CENTRAL_REVIEWS_REPEAT_TIES = f"""{_SCORES_CTE}
SELECT {_CLASS_KEYS}, entry.rank, shown.vector_id, shown.review_id, mean_distance
FROM {sql.with_medoid_entry("central")} entry
JOIN {sql.ranked("scored", f"{_CLASS_KEYS}, mean_distance", "vector_id", 1)} shown
USING ({_CLASS_KEYS}, mean_distance)"""

CATALOG_REVIEW_REPORT = f"""{_SCORES_CTE},
texts AS (SELECT review_id, max({sql.strip("review_body")}) AS text FROM reviews GROUP BY 1),
reports AS (
  SELECT {_CLASS_KEYS},
         [if(polarity = 'positive', 'Positive Reviews', 'Negative Reviews'), ''] || flatten(
           list([coalesce(review_id, 'None') || ' : ' || coalesce(text, ''), ''] ORDER BY rank)
         ) AS lines
  FROM {sql.with_medoid_entry("central")} LEFT JOIN texts USING (review_id)
  GROUP BY {_CLASS_KEYS})
SELECT {_CLASS_KEYS}, unnest(range(1, len(lines) + 1))::INTEGER AS line_no, unnest(lines) AS line
FROM reports"""

MEDOID_NEAREST_REVIEWS = f"""{_SCORES_CTE},
around AS (
  SELECT {_CLASS_KEYS}, a.vector_id AS medoid_id, b.vector_id, b.review_id,
         {sql.rounded(sql.COSINE_DISTANCE)} AS distance
  FROM members a JOIN members b USING ({_CLASS_KEYS})
  WHERE a.vector_id IN (SELECT vector_id FROM central WHERE rank = 1)
    AND a.vector_id <> b.vector_id)
SELECT {_CLASS_KEYS}, rank, medoid_id, vector_id, review_id, distance
FROM {sql.ranked("around", _CLASS_KEYS, "distance, vector_id")}"""

REVIEW_DISTANCE_MATRIX = f"""
WITH members AS MATERIALIZED {sql.ENCODED_MEMBERS}
SELECT a.vector_id AS vector_a, b.vector_id AS vector_b, {_CLASS_KEYS},
       {sql.rounded(sql.COSINE_DISTANCE)} AS distance
FROM members a JOIN members b USING ({_CLASS_KEYS})"""

CLASS_SEPARATION = f"""
WITH members AS MATERIALIZED (SELECT *, polarity = 'positive' AS good FROM {sql.ENCODED_MEMBERS})
SELECT product_id,
       count(DISTINCT a.vector_id) FILTER (WHERE a.good) AS n_positive,
       count(DISTINCT a.vector_id) FILTER (WHERE NOT a.good) AS n_negative,
       {_mean_distance_where("a.good AND b.good")} AS within_positive,
       {_mean_distance_where("NOT a.good AND NOT b.good")} AS within_negative,
       {_mean_distance_where("a.good AND NOT b.good")} AS between_classes
FROM members a JOIN members b USING (product_id) GROUP BY product_id"""

RATING_TEXT_MISMATCHES = f"""
WITH members AS MATERIALIZED {sql.ENCODED_MEMBERS}
SELECT a.vector_id, a.review_id, product_id, a.polarity,
       {_mean_distance_where("a.polarity = b.polarity")} AS own_distance,
       {_mean_distance_where("a.polarity <> b.polarity")} AS other_distance
FROM members a JOIN members b USING (product_id) WHERE a.vector_id <> b.vector_id
GROUP BY 1, 2, 3, 4 HAVING other_distance < own_distance"""

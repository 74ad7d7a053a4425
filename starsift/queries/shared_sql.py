"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These are naive reference implementations: mean distances, for example, use an all-pairs self-join.
They are intended for validating results on small tables and should never be run on Spark.
"""

# Unicode whitespace, plus U+001C to U+001F.
WHITESPACE_CHARS = r"\t-\r\x{1c}-\x{1f}\x{85}\pZ"

RATING = r"""
CASE WHEN regexp_full_match(star_rating, ' *[+-]?[0-9]+(\.[0-9]+)? *')
     THEN TRY_CAST(trim(star_rating) AS DOUBLE) END"""

POLARITY = (
    f"CASE WHEN {RATING} >= 4 THEN 'positive' WHEN {RATING} < 3 THEN 'negative' END"
)

N_SENTENCES = (
    "len(list_filter(string_split(review_body, '.'), lambda s: s <> ''))::INTEGER"
)


def strip(text_expr: str) -> str:
    """Build an expression that trims leading and trailing whitespace."""
    return f"regexp_replace({text_expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def tokens(text_expr: str) -> str:
    """Build an expression that splits text into a list of whitespace-delimited tokens."""
    return f"regexp_extract_all({text_expr}, '[^{WHITESPACE_CHARS}]+')"


def words(text_expr: str) -> str:
    """Build an expression that extracts a list of lowercase words (sequences of letters)."""
    return rf"regexp_extract_all(lower({text_expr}), '\pL+')"


def rounded(score_expr: str) -> str:
    """Build an expression that rounds to nine decimal places and normalizes negative zero."""
    return f"(round({score_expr}, 9) + 0.0)"


def count_where(condition: str) -> str:
    """Build an aggregate expression that counts the rows matching ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


RAW_SENTENCES = f"string_split({strip('review_body')}, '.')"

TRIMMED_SENTENCES = f"""
list_filter(list_transform(string_split(review_body, '.'), lambda s: {strip("s")}),
            lambda s: s <> '')"""

COSINE_DISTANCE = "1 - array_cosine_similarity(a.vec, b.vec)"


def members(table: str = "reviews") -> str:
    """Add ``polarity`` and keep rows with a non-null product ID and polarity."""
    return f"""(
SELECT * FROM (SELECT *, {POLARITY} AS polarity FROM {table})
WHERE product_id IS NOT NULL AND polarity IS NOT NULL)"""


def top_product_reviews(n_products: int = 1, table: str = "reviews") -> str:
    """Select the reviews of the ``n_products`` most-reviewed products."""
    return f"""(
SELECT * FROM {table} WHERE product_id IN (
  SELECT product_id FROM {table} WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT {n_products}))"""


def cleaned(table: str = "reviews") -> str:
    """Select reviews with at least two sentences whose product has at least two reviews."""
    return f"""(
SELECT * FROM (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS n_reviews, {N_SENTENCES} AS n_sentences
  FROM {table})
WHERE product_id IS NOT NULL AND n_reviews >= 2 AND n_sentences >= 2)"""


def group_sizes(table: str = "reviews") -> str:
    """Count reviews per customer and per product."""
    return f"""(
SELECT 'customer' AS dimension, customer_id AS key_value, count(*) AS n FROM {table} GROUP BY 2
UNION ALL
SELECT 'product', product_id, count(*) FROM {table} GROUP BY 2)"""


def size_summary(table: str = "reviews") -> str:
    """Summarize group sizes per dimension, including a ``sizes`` list in descending order."""
    return f"""(
SELECT dimension, coalesce(sum(n), 0)::BIGINT AS n_reviews, count(n) AS n_keys,
       max(n) AS max_reviews, first(key_value ORDER BY n DESC, key_value NULLS LAST) AS top_key,
       median(n)::DOUBLE AS median_reviews, list(n ORDER BY n DESC) AS sizes
FROM (VALUES ('customer'), ('product')) AS dimensions(dimension)
LEFT JOIN {group_sizes(table)} USING (dimension)
GROUP BY dimension)"""


def class_sentences(table: str, sentences_expr: str) -> str:
    """Deduplicate sentences per class, with their count as ``weight`` and maximum review ID."""
    return f"""(
SELECT product_id, polarity, sentence, count(*) AS weight, max(review_id) AS review_id
FROM (SELECT *, unnest({sentences_expr}) AS sentence FROM {members(table)})
GROUP BY ALL)"""


def with_vector(table: str, text_expr: str) -> str:
    """Embed ``text_expr`` as ``vec`` with the bundled model, keeping rows with non-zero vectors."""
    return f"""(
WITH source AS MATERIALIZED (SELECT * FROM {table}),
known AS (
  SELECT encoded, list(weights::DOUBLE[]) AS terms
  FROM (SELECT encoded, unnest({words("encoded")}) AS token
        FROM (SELECT DISTINCT {text_expr} AS encoded FROM source))
  JOIN encoder_weights USING (token) GROUP BY encoded),
sums AS MATERIALIZED (
  SELECT encoded,
         list_reduce(terms, lambda x, y:
           list_transform(list_zip(x, y), lambda pair: pair[1] + pair[2]))::DOUBLE[512] AS vec
  FROM known)
SELECT source.*, vec FROM source JOIN sums ON encoded = {text_expr}
WHERE array_dot_product(vec, vec) > 0)"""


def with_mean_distance(
    table: str, group_keys: str = "product_id, polarity", weight: str = "1"
) -> str:
    """Add each row's weighted mean cosine distance to the rows in its group (aliased as ``b``)."""
    return f"""(
WITH items AS MATERIALIZED (SELECT *, row_number() OVER () AS item FROM {table})
SELECT * EXCLUDE (item, vec) FROM items JOIN (
  SELECT a.item, sum({weight})::BIGINT AS total_weight,
         {rounded(f"sum({weight} * ({COSINE_DISTANCE})) / sum({weight})")} AS mean_distance
  FROM items a JOIN items b USING ({group_keys}) GROUP BY a.item) USING (item))"""


def ranked(table: str, partition_keys: str, order_by: str, k: int = 10) -> str:
    """Select the top ``k`` rows per partition and add a ``rank`` column."""
    partition_clause = f"PARTITION BY {partition_keys}" if partition_keys else ""
    return f"""(
SELECT * FROM (
  SELECT *, row_number() OVER ({partition_clause} ORDER BY {order_by})::INTEGER AS rank FROM {table})
WHERE rank <= {k})"""


def with_medoid_entry(table: str) -> str:
    """Duplicate each rank 1 row as the medoid entry with rank 0."""
    return f"""(
SELECT * EXCLUDE (rank), unnest(CASE WHEN rank = 1 THEN [0, 1] ELSE [rank] END) AS rank
FROM {table})"""


ENCODED_MEMBERS = f"""(
SELECT vector_id, review_id, product_id, polarity, embedding::DOUBLE[512] AS vec
FROM {members("review_vectors")}
WHERE len(embedding) = 512 AND len(list_filter(embedding, lambda x: isfinite(x))) = 512
  AND len(list_filter(embedding, lambda x: x <> 0)) > 0)"""

PHOTO_FIELDS = (
    f"(SELECT *, string_split({strip('line')}, chr(9)) AS field FROM photo_lines)"
)

TAG_USES = f"""(
SELECT line_id, delivered_on, field[1] AS photo_id, {strip("field[2]")} AS owner,
       unnest({tokens("field[3]")}) AS tag, field[4] AS date_taken, field[5] AS place
FROM {PHOTO_FIELDS} WHERE len(field) = 6 AND {strip("field[2]")} <> '')"""

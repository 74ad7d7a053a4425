"""DuckDB reference SQL for :mod:`starsift.queries.dumps`."""

from starsift.queries import shared_sql as sql
from starsift.sources.dumps import DUMP_COLUMNS

_RECORDS = rf"""(
SELECT list_transform(
         regexp_extract_all(chr(9) || line, '\t((?:"[^"]*"?)?[^\t]*)', 1),
         lambda f: nullif(regexp_replace(f, '^"([^"]*)"?$', '\1'), '')) AS field
FROM review_lines
WHERE line NOT IN ('', array_to_string({list(DUMP_COLUMNS)}, chr(9))))"""

_NAMED_FIELDS = ", ".join(
    f"field[{i}] AS {name}" for i, name in enumerate(DUMP_COLUMNS, start=1)
)

LOAD_REVIEW_DUMP = f"SELECT {_NAMED_FIELDS} FROM {_RECORDS}"

PROFILE_REVIEW_DUMP = rf"""
WITH records AS {_RECORDS},
names AS (
  SELECT unnest({list(DUMP_COLUMNS)}) AS column_name, unnest(range(1, 9))::INTEGER AS position),
cells AS (
  SELECT position, field[position] AS value, true AS present
  FROM (SELECT field, unnest(range(1, 9)) AS position FROM records WHERE len(field) <= 8))
SELECT column_name, names.position,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, ' *[+-]?[0-9]+ *'))
                 AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(present) - count(value) AS n_nulls, count(present) AS n_rows,
       (SELECT count(*) FROM records WHERE len(field) > 8) AS n_skipped, 8 AS n_columns
FROM names LEFT JOIN cells USING (position)
GROUP BY column_name, names.position"""

REVIEW_DUMP_BATCH_RUN = f"""
WITH loaded AS ({LOAD_REVIEW_DUMP}), cleaned AS {sql.cleaned("loaded")}
SELECT stage, dimension, n_reviews, n_keys, max_reviews, median_reviews FROM (
  SELECT 'loaded' AS stage, * FROM {sql.size_summary("loaded")}
  UNION ALL
  SELECT 'cleaned', * FROM {sql.size_summary("cleaned")})"""

REVIEW_DUMP_AUDIT = r"""
WITH headed AS (
  SELECT *, arg_min(line, line_id) FILTER (line <> '') OVER (PARTITION BY file_name) AS header
  FROM review_lines),
settings(quoting, field) AS (VALUES ('off', '\t[^\t]*'), ('on', '\t("[^"]*"?)?[^\t]*')),
measured AS (
  SELECT *, len(regexp_extract_all(chr(9) || line, field))
            - len(regexp_extract_all(chr(9) || header, field)) AS surplus
  FROM headed, settings)
SELECT file_name, quoting,
       CASE WHEN line = '' THEN 'empty' WHEN line = header THEN 'header'
            WHEN surplus < 0 THEN 'short' WHEN surplus > 0 THEN 'long' ELSE 'whole' END AS outcome,
       count(*) AS n_lines
FROM measured GROUP BY ALL"""

_ALL_COLUMNS = ", ".join([*DUMP_COLUMNS, "delivered_on"])

PREVIEW_ROWS = (
    f"SELECT rank, {_ALL_COLUMNS} FROM {sql.ranked('reviews', '', _ALL_COLUMNS, 20)}"
)

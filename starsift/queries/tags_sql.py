"""DuckDB reference SQL for the exact results of :mod:`starsift.queries.tags`."""

from starsift.queries import shared_sql as sql

_WITH_POSTINGS = f"""
WITH RECURSIVE uses AS {sql.TAG_USES},
postings AS (SELECT tag, owner, count(*) AS n_uses FROM uses GROUP BY ALL)"""

_WITH_PAIRS = f"""{_WITH_POSTINGS},
on_line AS (
  SELECT *, count(*) OVER (PARTITION BY tag) AS tag_lines
  FROM (SELECT DISTINCT line_id, owner, tag FROM uses)),
pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_lines, count(DISTINCT a.owner) AS n_owners,
         max(a.tag_lines + b.tag_lines) - count(*) AS n_either
  FROM on_line a JOIN on_line b USING (line_id) WHERE a.tag < b.tag
  GROUP BY 1, 2 HAVING count(*) >= 2)"""

LOAD_PHOTO_LINES = f"""
SELECT field[1] AS photo_id, field[2] AS owner, field[3] AS tags, field[4] AS date_taken,
       field[5] AS place_id, field[6] AS accuracy
FROM {sql.PHOTO_FIELDS} WHERE len(field) = 6"""

TAG_OWNER_INDEX = f"""{_WITH_POSTINGS}
SELECT tag,
       tag || chr(9) || string_agg(owner || '=' || n_uses || ',', ' ' ORDER BY owner) AS index_line
FROM postings GROUP BY tag"""

EXPLODE_TAGS = f"SELECT tag, owner FROM {sql.TAG_USES}"

TAG_OWNER_COUNTS = f"{_WITH_POSTINGS} SELECT * FROM postings"

TAG_POSTINGS_PAGED = f"""{_WITH_POSTINGS}
SELECT tag, page, min(owner) AS first_owner,
       map(list(owner ORDER BY owner), list(n_uses ORDER BY owner)) AS owners, n_owners
FROM (
  SELECT *, ((row_number() OVER (PARTITION BY tag ORDER BY owner) - 1) // 100)::INTEGER AS page,
         count(*) OVER (PARTITION BY tag) AS n_owners
  FROM postings)
GROUP BY tag, page, n_owners"""

TAG_USAGE_SUMMARY = f"""{_WITH_POSTINGS}
SELECT tag, sum(p.n_uses)::BIGINT AS n_uses, n_photos, count(*) AS n_owners,
       first(owner ORDER BY p.n_uses DESC, owner) AS top_owner, max(p.n_uses) AS max_uses,
       median(p.n_uses)::DOUBLE AS median_uses
FROM postings p
JOIN (SELECT tag, count(DISTINCT photo_id) AS n_photos FROM uses GROUP BY tag) USING (tag)
GROUP BY tag, n_photos"""

TAG_INDEX_SEARCH = f"""{_WITH_POSTINGS}
SELECT owner, list(tag ORDER BY tag) AS matched_tags, count(*)::INTEGER AS n_matched,
       sum(n_uses)::BIGINT AS n_uses
FROM postings
WHERE tag IN (SELECT tag FROM postings GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 5)
GROUP BY owner HAVING count(*) >= 2"""

TAG_INDEX_MERGE = f"""{_WITH_POSTINGS}
SELECT tag, owner,
       {sql.count_where("delivered_on < (SELECT max(delivered_on) FROM photo_lines)")} AS n_before,
       count(*) AS n_uses,
       CASE n_before WHEN 0 THEN 'inserted' WHEN n_uses THEN 'unchanged' ELSE 'updated' END
         AS status
FROM uses GROUP BY tag, owner"""

OWNER_SIGNATURE_TAGS = f"""{_WITH_POSTINGS},
scored AS (
  SELECT *, {sql.rounded("n_uses * ln((SELECT count(DISTINCT owner) FROM uses) / n_owners)")}
              AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY tag) AS n_owners FROM postings))
SELECT owner, rank, tag, n_uses, n_owners, score
FROM {sql.ranked("scored", "owner", "score DESC, tag", 5)}"""

_TIMESTAMP = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

TOP_TAGS_BY_PLACE_AND_YEAR = f"""{_WITH_POSTINGS},
counts AS (
  SELECT {sql.strip("place")} AS place_id, date_taken[:4]::INTEGER AS year_taken, tag,
         count(DISTINCT owner) AS n_owners, count(*) AS n_uses
  FROM uses
  WHERE place_id <> '' AND regexp_full_match(date_taken, '{_TIMESTAMP}')
    AND year(TRY_CAST(date_taken AS TIMESTAMP)) > 0
  GROUP BY ALL)
SELECT place_id, year_taken, rank, tag, n_owners, n_uses
FROM {sql.ranked("counts", "place_id, year_taken", "n_owners DESC, n_uses DESC, tag")}"""

TAG_COOCCURRENCE = f"""{_WITH_PAIRS}
SELECT tag_a, tag_b, n_lines, n_owners, n_lines / n_either AS jaccard FROM pairs"""

RELATED_TAGS = f"""{_WITH_PAIRS},
suggestions AS (
  SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS related_tag, n_owners,
         n_lines / n_either AS jaccard
  FROM pairs WHERE n_owners >= 2)
SELECT tag, rank, related_tag, n_owners, jaccard
FROM {sql.ranked("suggestions", "tag", "jaccard DESC, related_tag", 5)}"""

TAG_GROUPS = f"""{_WITH_PAIRS},
links AS MATERIALIZED (
  SELECT unnest([tag_a, tag_b]) AS source, unnest([tag_b, tag_a]) AS target
  FROM pairs WHERE 5 * n_lines >= n_either),
reached(tag, other) AS (
  SELECT DISTINCT tag, tag FROM uses
  UNION
  SELECT tag, target FROM reached JOIN links ON source = other)
SELECT tag, min(other) AS group_tag, count(*) AS group_size FROM reached GROUP BY tag"""

_AUTHORITY_STEP = """
{side}_{step} AS MATERIALIZED (
  SELECT {side}, count(*) AS n_links, sum(score) / sum(sum(score)) OVER () AS score
  FROM postings JOIN {other}_{source} USING ({other}) GROUP BY {side})"""

_AUTHORITY_STEPS = ",".join(
    _AUTHORITY_STEP.format(side=side, step=step, other=other_side, source=source_step)
    for step in range(1, 11)
    for side, other_side, source_step in (
        ("tag", "owner", step - 1),
        ("owner", "tag", step),
    )
)

TAG_OWNER_AUTHORITY = f"""{_WITH_POSTINGS},
owner_0 AS (SELECT DISTINCT owner, 1::DOUBLE AS score FROM postings), {_AUTHORITY_STEPS}
SELECT 'tag' AS kind, tag AS node, n_links, score FROM tag_10
UNION ALL
SELECT 'owner', * FROM owner_10"""

IMPORT_TAG_INDEX = f"""
WITH lines AS (SELECT string_split({sql.strip("line")}, chr(9)) AS field FROM tag_index_lines),
entries AS (
  SELECT {sql.strip("field[1]")} AS tag,
         unnest(string_split(replace(field[2], ', ', ',' || chr(9)), chr(9))) AS entry
  FROM lines WHERE len(field) = 2),
parts AS (
  SELECT tag, regexp_extract(entry, '^(.*)=([0-9]{{1,12}}),$', ['name', 'digits']) AS part
  FROM entries)
SELECT tag, {sql.strip("part.name")} AS owner, sum(part.digits::BIGINT)::BIGINT AS n_uses
FROM parts WHERE owner <> '' AND TRY_CAST(part.digits AS BIGINT) > 0
GROUP BY ALL"""

COMPARE_TAG_INDEXES = f"""
SELECT tag, owner, coalesce(a.n_uses, 0) AS n_old, coalesce(b.n_uses, 0) AS n_new,
       CASE WHEN n_new = 0 THEN 'only_old' WHEN n_old = 0 THEN 'only_new'
            WHEN n_old = n_new THEN 'same' ELSE 'different' END AS status
FROM ({IMPORT_TAG_INDEX}) a FULL JOIN ({TAG_OWNER_COUNTS}) b USING (tag, owner)"""

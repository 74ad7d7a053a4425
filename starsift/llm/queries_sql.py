"""DuckDB reference SQL for a subset of the corpus report queries."""

_LOWERED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_LOWERED_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_LOWERED_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
ngrams AS (
    SELECT item_id, width,
        unnest([words[s + 1 : s + width] FOR s IN range(len(words) - width + 1)]) AS ngram
    FROM items WHERE width > 0),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM places),
hits AS (
    SELECT doc_id,
        len(list_distinct(flatten(list(range(place, place + width))))) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM windows JOIN ngrams ON word = ngram[1] AND ahead[1 : width] = ngram
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

BACKOFF_SCORES = f"""
WITH texts AS (SELECT doc_id, {_LOWERED_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS c, unnest(range(len(words))) AS place FROM texts),
ngrams AS (
    SELECT *, lag(c) OVER run AS b, lag(c, 2) OVER run AS a
    FROM places WINDOW run AS (PARTITION BY doc_id ORDER BY place)),
elsewhere AS (
    SELECT doc_id, place,
        count(c) OVER () - count(c) OVER (PARTITION BY doc_id) AS n0,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY c, doc_id) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS n3
    FROM ngrams),
scored AS (
    SELECT doc_id, n1 = 0 AS is_unknown,
        least(place + 1, 3) - sign(n1) - sign(n2) - sign(n3) AS dropped,
        dropped * log10(0.4) + log10(CASE
            WHEN n3 > 0 THEN n3 / lag(n2) OVER run
            WHEN n2 > 0 THEN n2 / lag(n1) OVER run
            ELSE greatest(n1, 1) / greatest(n0, 1) END) AS score
    FROM elsewhere WINDOW run AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(score) AS n_words,
    count(*) FILTER (dropped > 0) AS n_backed_off,
    count(*) FILTER (is_unknown) AS n_unknown,
    coalesce(sum(score), 0) AS log10_score,
    round(pow(10, -avg(score)), 3) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

REPEATED_WORD_RUNS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM places),
judged AS (
    SELECT *, len(ahead) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

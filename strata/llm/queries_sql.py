"""DuckDB reference SQL for the queries whose results can be reproduced exactly."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), judged AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original,
           strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS revisits
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN original END AS refers_to
FROM judged
"""

_WORDS = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS phrase
    FROM items WHERE len(words) > 0
), passages AS (
    SELECT doc, place, word, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM (SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
), hit_words AS (
    SELECT doc, item_id, unnest(range(place, place + width)) AS word
    FROM passages JOIN windows
      ON word = split_part(phrase, ' ', 1) AND starts_with(passage || ' ', phrase || ' ')
), hits AS (
    SELECT doc, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM hit_words GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256,
       coalesce(20 * hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

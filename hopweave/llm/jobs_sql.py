"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')),
located AS (
    SELECT row_number() OVER () AS number, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT row_number() OVER () AS number, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, text, false AS is_item FROM documents
          UNION ALL SELECT item_id, text, true FROM benchmark)),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT number, id, is_item, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 10)),
hits AS (
    SELECT own.number, item.id::VARCHAR AS item_id, unnest(range(own.first, own.first + own.size)) AS word
    FROM windows own JOIN windows item USING (phrase) WHERE item.is_item AND NOT own.is_item),
counted AS (
    SELECT number, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY number)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN counted USING (number) WHERE NOT is_item"""

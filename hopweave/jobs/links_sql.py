"""DuckDB reference queries for the jobs in ``links``."""

from hopweave.jobs.inputs_sql import LINK_GRAPH

READ_VERTICES = f"WITH {LINK_GRAPH} SELECT id, title FROM article_rows"

TAGGED_LINKS = (
    f"WITH {LINK_GRAPH} SELECT src, dst, 'References' AS relationship FROM link_rows"
)

LOAD_REPORT = f"""
WITH {LINK_GRAPH}
SELECT 'articles' AS input_name, 'loaded' AS outcome, count(*) AS line_count FROM articles
UNION ALL SELECT 'articles', 'malformed', count(*) FROM article_lines WHERE NOT contains(line, chr(9))
UNION ALL SELECT 'articles', 'repeated_id', count(*) - count(DISTINCT id) FROM article_rows
UNION ALL SELECT 'links', 'loaded', count(*) FROM links
UNION ALL SELECT 'links', 'malformed', count(*) FROM link_lines WHERE NOT contains(line, chr(9))
UNION ALL SELECT 'links', 'unknown_src', count(*) FROM link_rows WHERE src NOT IN (SELECT id FROM articles)
UNION ALL SELECT 'links', 'unknown_dst', count(*) FROM link_rows
          WHERE src IN (SELECT id FROM articles) AND dst NOT IN (SELECT id FROM articles)"""

VERTEX_DEGREES = f"""
WITH {LINK_GRAPH}
SELECT id,
       (SELECT count(*) FROM links WHERE dst = id) AS in_degree,
       (SELECT count(*) FROM links WHERE src = id) AS out_degree,
       (SELECT count(DISTINCT src) FROM links WHERE dst = id AND src <> dst) AS referrers,
       (SELECT count(DISTINCT dst) FROM links WHERE src = id AND src <> dst) AS targets
FROM articles"""

MISSING_ARTICLES = f"""
WITH {LINK_GRAPH}
SELECT dst, count(*) AS link_count, count(DISTINCT src) AS referrers, min(src) AS first_referrer
FROM link_rows
WHERE src IN (SELECT id FROM articles) AND dst NOT IN (SELECT id FROM articles)
GROUP BY dst"""

INDEXED_ADJACENCY = f"""
WITH {LINK_GRAPH},
numbered AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS idx FROM articles)
SELECT s.id, s.idx, coalesce(string_agg(d.idx::VARCHAR, ' ' ORDER BY d.idx), '') AS targets
FROM numbered s LEFT JOIN links ON src = s.id LEFT JOIN numbered d ON d.id = dst
GROUP BY s.id, s.idx"""

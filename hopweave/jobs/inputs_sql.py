"""DuckDB common table expressions (CTEs) equivalent to the graphs in ``inputs``."""

VALUED_VERTICES = """
listed AS (SELECT id, max(value) AS value FROM valued_vertices GROUP BY id),
ends AS (SELECT src AS id FROM weighted_edges UNION SELECT dst FROM weighted_edges),
vertices AS (
    SELECT id, value, false AS added FROM listed
    UNION ALL
    SELECT id, 1, true FROM ends ANTI JOIN listed USING (id))"""

LINK_GRAPH = """
article_rows AS (
    SELECT split_part(line, chr(9), 1) AS id, substr(line, strpos(line, chr(9)) + 1) AS title
    FROM article_lines WHERE contains(line, chr(9))),
link_rows AS (
    SELECT split_part(line, chr(9), 1) AS src, substr(line, strpos(line, chr(9)) + 1) AS dst
    FROM link_lines WHERE contains(line, chr(9))),
articles AS (SELECT id, max(title) AS title FROM article_rows GROUP BY id),
links AS (
    SELECT src, dst FROM link_rows
    WHERE src IN (SELECT id FROM articles) AND dst IN (SELECT id FROM articles))"""

PERSONS = """
persons AS (SELECT id, max(name) AS name, max(age) AS age FROM people WHERE id IS NOT NULL GROUP BY id)"""

FOLLOWS = """
follows AS (
    SELECT DISTINCT src, dst, created_at AT TIME ZONE 'UTC' AS created_at FROM social_edges
    WHERE relationship = 'follow' AND src <> dst AND created_at IS NOT NULL)"""

CHANGES = """
changes AS (
    SELECT DISTINCT change_id, src, dst, op, weight, changed_at AT TIME ZONE 'UTC' AS changed_at
    FROM edge_changes WHERE op IN ('put', 'delete')),
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""

"""DuckDB reference queries for the jobs in ``social``, using their default options."""

from hopweave.jobs.inputs_sql import PERSONS

GRAPH_VERTICES = f"WITH {PERSONS} SELECT id, name, age FROM persons"

GRAPH_EDGES = f"""
WITH {PERSONS}
SELECT src, dst, relationship, created_at AT TIME ZONE 'UTC' AS created_at,
       s.id IS NOT NULL AND d.id IS NOT NULL AS resolved
FROM social_edges LEFT JOIN persons s ON s.id = src LEFT JOIN persons d ON d.id = dst"""

PROPERTY_GRAPH = f"""
SELECT 'vertex' AS kind, id, name, age FROM ({GRAPH_VERTICES})
UNION ALL BY NAME
SELECT 'edge' AS kind, src, dst, relationship, resolved FROM ({GRAPH_EDGES})"""

TRIPLETS = f"""
WITH {PERSONS}
SELECT src, s.name AS src_name, s.age AS src_age, relationship, dst, d.name AS dst_name, d.age AS dst_age
FROM social_edges JOIN persons s ON s.id = src JOIN persons d ON d.id = dst"""

FRIEND_SUBGRAPH = f"""
WITH {PERSONS}, kept AS (SELECT id FROM persons WHERE age BETWEEN 30 AND 60)
SELECT src, dst, created_at AT TIME ZONE 'UTC' AS created_at
FROM social_edges
WHERE relationship = 'friend' AND src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)"""

AGE_BAND_GRAPH = f"""
WITH {PERSONS},
bands AS (SELECT id, CASE WHEN age BETWEEN 1 AND 119 THEN age // 10 * 10 ELSE -1 END AS band FROM persons)
SELECT s.band AS src_band, d.band AS dst_band, relationship,
       count(*) AS edge_count, count(DISTINCT (src, dst)) AS pair_count
FROM social_edges JOIN bands s ON s.id = src JOIN bands d ON d.id = dst
GROUP BY ALL"""

FRIEND_SUGGESTIONS = """
WITH directed AS (SELECT src, dst FROM social_edges WHERE relationship = 'friend' AND src <> dst),
friends AS (SELECT src, dst FROM directed UNION SELECT dst, src FROM directed),
mutual AS (
    SELECT a.src, b.dst, count(*) AS mutual_friends
    FROM friends a JOIN friends b ON b.src = a.dst
    WHERE a.src <> b.dst
    GROUP BY ALL)
SELECT src AS id, row_number() OVER (PARTITION BY src ORDER BY mutual_friends DESC, dst) AS position,
       dst AS candidate, mutual_friends
FROM mutual ANTI JOIN friends USING (src, dst)
QUALIFY position <= 5"""

SHARED_UNRETURNED_FOLLOWS = f"""
WITH {PERSONS},
friends AS (SELECT DISTINCT src, dst FROM social_edges WHERE relationship = 'friend' AND src <> dst),
follows AS (SELECT DISTINCT src, dst FROM social_edges WHERE relationship = 'follow' AND src <> dst),
unreturned AS (SELECT f.* FROM follows f ANTI JOIN follows back ON back.src = f.dst AND back.dst = f.src)
SELECT a.id AS a_id, b.id AS b_id, c.id AS c_id, c.name AS c_name
FROM friends
JOIN unreturned ac ON ac.src = friends.src
JOIN unreturned bc ON bc.src = friends.dst AND bc.dst = ac.dst
JOIN persons a ON a.id = friends.src
JOIN persons b ON b.id = friends.dst
JOIN persons c ON c.id = ac.dst
WHERE a.age > b.age"""

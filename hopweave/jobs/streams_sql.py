"""DuckDB reference queries for the results of the jobs in ``streams`` once all input has been processed."""

from hopweave.jobs.inputs_sql import CHANGES, FOLLOWS, VALUED_VERTICES
from hopweave.jobs.links_sql import VERTEX_DEGREES
from hopweave.jobs.values_sql import MAX_PROPAGATION_CTE

LINK_COUNTS = f"SELECT id, in_degree, out_degree FROM ({VERTEX_DEGREES}) WHERE in_degree + out_degree > 0"

EDGE_STATES = f"""
WITH {CHANGES}
SELECT src, dst, op = 'put' AS live, CASE WHEN op = 'put' THEN weight END AS weight, change_id, changed_at
FROM last_changes"""

OFFERED_MAXIMUM = f"""
WITH RECURSIVE {VALUED_VERTICES},
starts AS (
    SELECT id, greatest(vertices.value, max(msg)) AS value
    FROM vertices LEFT JOIN vertex_messages USING (id)
    GROUP BY id, vertices.value),
{MAX_PROPAGATION_CTE}
SELECT id, value FROM spread"""

DAILY_FOLLOWS = f"""
WITH {FOLLOWS},
gains AS (SELECT created_at::DATE AS follow_date, dst AS id, count(DISTINCT src) AS followers FROM follows GROUP BY ALL)
SELECT follow_date, row_number() OVER (PARTITION BY follow_date ORDER BY followers DESC, id) AS position, id, followers
FROM gains
QUALIFY position <= 10"""

FOLLOW_BACKS = f"""
WITH {FOLLOWS}
SELECT a.src AS starter, a.dst AS responder, a.created_at AS followed_at, b.created_at AS answered_at
FROM follows a JOIN follows b ON b.src = a.dst AND b.dst = a.src
WHERE b.created_at BETWEEN a.created_at AND a.created_at + INTERVAL 168 HOURS
  AND (a.created_at < b.created_at OR a.src < a.dst)"""

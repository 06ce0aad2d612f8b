"""DuckDB reference queries for the jobs in ``values``."""

from hopweave.jobs.inputs_sql import VALUED_VERTICES

# Recursive CTE for max propagation. Expects the initial values in a table named ``starts``.
MAX_PROPAGATION_CTE = """
spread(id, value) USING KEY (id) AS (
    SELECT id, value FROM starts
    UNION ALL
    SELECT e.dst, max(s.value)
    FROM spread s JOIN weighted_edges e ON e.src = s.id JOIN recurring.spread known ON known.id = e.dst
    WHERE s.value IS NOT NULL AND (known.value IS NULL OR s.value > known.value)
    GROUP BY e.dst)"""

VALUED_GRAPH = f"WITH {VALUED_VERTICES} SELECT id, value, added FROM vertices"

DOMINATING_EDGES = f"""
WITH {VALUED_VERTICES}
SELECT src, dst, s.value AS msg
FROM weighted_edges JOIN vertices s ON s.id = src JOIN vertices d ON d.id = dst
WHERE s.value IS NOT NULL AND (d.value IS NULL OR d.value < s.value)"""

AGGREGATE_MESSAGES = f"""
WITH {VALUED_VERTICES}
SELECT dst AS id, count(*) AS msg_count, min(value) AS msg_min, max(value) AS msg_max, sum(value)::BIGINT AS msg_sum
FROM weighted_edges JOIN vertices ON vertices.id = src
WHERE value IS NOT NULL
GROUP BY dst"""

UPDATE_VERTICES = f"""
WITH {VALUED_VERTICES}
SELECT id, value AS old_value, greatest(value, max(msg)) AS raised, least(value, min(msg)) AS lowered
FROM listed LEFT JOIN vertex_messages USING (id)
GROUP BY id, value"""

GRAPH_MAX = f"""
WITH {VALUED_VERTICES}
SELECT id, coalesce(label, id::VARCHAR) AS label, value
FROM vertices LEFT JOIN vertex_labels USING (id)
WHERE value = (SELECT max(value) FROM vertices)"""

PROPAGATE_MAX = f"""
WITH RECURSIVE {VALUED_VERTICES}, starts AS (SELECT id, value FROM vertices), {MAX_PROPAGATION_CTE}
SELECT id, value, (SELECT max(value) FROM vertices) AS graph_max FROM spread"""

"""DuckDB reference queries for the jobs in ``structure``."""

from hopweave.jobs.inputs_sql import VALUED_VERTICES

DEGREE_DISTRIBUTION = f"""
WITH {VALUED_VERTICES},
degrees AS (
    SELECT 'in' AS direction, count(dst) AS degree FROM vertices LEFT JOIN weighted_edges ON dst = id GROUP BY id
    UNION ALL
    SELECT 'out', count(src) FROM vertices LEFT JOIN weighted_edges ON src = id GROUP BY id)
SELECT direction, degree, count(*) AS vertex_count,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS at_least
FROM degrees
GROUP BY direction, degree"""

COLLAPSE_PARALLEL_EDGES = """
SELECT src, dst, count(*) AS edge_count, min(weight) AS min_weight, sum(weight)::BIGINT AS total_weight,
       EXISTS (SELECT 1 FROM weighted_edges back WHERE back.src = e.dst AND back.dst = e.src) AS two_way
FROM weighted_edges e
WHERE src <> dst
GROUP BY src, dst"""

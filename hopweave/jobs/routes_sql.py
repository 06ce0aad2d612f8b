"""DuckDB reference queries for the jobs in ``routes``, using the default source vertex."""

from hopweave.jobs.inputs_sql import VALUED_VERTICES

_LABELLED = f"""{VALUED_VERTICES},
labelled AS (SELECT id, coalesce(label, id::VARCHAR) AS label FROM vertices LEFT JOIN vertex_labels USING (id))"""

_COSTS = f"""{_LABELLED},
costs(id, cost) USING KEY (id) AS (
    SELECT id, 0::BIGINT FROM vertices WHERE id = 1
    UNION ALL
    SELECT e.dst, min(c.cost + e.weight)
    FROM costs c JOIN weighted_edges e ON e.src = c.id LEFT JOIN recurring.costs known ON known.id = e.dst
    WHERE e.weight IS NOT NULL AND (known.cost IS NULL OR c.cost + e.weight < known.cost)
    GROUP BY e.dst)"""

_TREE = f"""{_COSTS},
tight AS (
    SELECT DISTINCT src, dst FROM weighted_edges JOIN costs s ON s.id = src JOIN costs d ON d.id = dst
    WHERE s.cost + weight = d.cost),
depths(id, hops) USING KEY (id) AS (
    SELECT id, 0::BIGINT FROM costs WHERE id = 1
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM depths JOIN tight ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.depths)),
tree AS (
    SELECT dst AS id, min(src) AS pred
    FROM tight JOIN depths s ON s.id = src JOIN depths d ON d.id = dst
    WHERE d.hops - s.hops = 1
    GROUP BY dst)"""

_ROUTES = f"""{_TREE},
stops(id, text) AS (
    SELECT id, label FROM labelled WHERE id = 1
    UNION ALL
    SELECT tree.id, text || ', ' || label
    FROM stops JOIN tree ON pred = stops.id JOIN labelled ON labelled.id = tree.id),
routes AS (
    SELECT id, label, cost, '[' || text || ']' AS path
    FROM labelled LEFT JOIN costs USING (id) LEFT JOIN stops USING (id))"""

LABEL_VERTICES = f"WITH {_LABELLED} SELECT id, label FROM labelled"

ORDER_BY_VERTEX = f"""
WITH {VALUED_VERTICES}
SELECT row_number() OVER (ORDER BY id) AS position, id, value FROM vertices ORDER BY id"""

SEED_COSTS = f"WITH {VALUED_VERTICES} SELECT id, CASE WHEN id = 1 THEN 0::BIGINT END AS cost FROM vertices"

RELAX_EDGES = """
WITH estimates AS (
    SELECT id, min(value)::BIGINT AS cost FROM valued_vertices WHERE id <> 1 GROUP BY id
    UNION ALL
    SELECT 1, 0)
SELECT src, dst, d.cost AS old_cost, s.cost + weight AS new_cost
FROM weighted_edges JOIN estimates s ON s.id = src LEFT JOIN estimates d ON d.id = dst
WHERE new_cost IS NOT NULL AND (old_cost IS NULL OR new_cost < old_cost)"""

SHORTEST_COSTS = f"""
WITH RECURSIVE {_COSTS}
SELECT id, row_number() OVER (ORDER BY id) AS position, label, cost FROM labelled LEFT JOIN costs USING (id)"""

SHORTEST_PATH_TREE = f"""
WITH RECURSIVE {_TREE}
SELECT id, cost, hops, pred
FROM vertices LEFT JOIN costs USING (id) LEFT JOIN depths USING (id) LEFT JOIN tree USING (id)"""

SHORTEST_PATHS = f"WITH RECURSIVE {_ROUTES} SELECT id, label, cost, path FROM routes"

REPORT_LINES = f"""
WITH RECURSIVE {_ROUTES}
SELECT id,
       coalesce((SELECT label FROM vertex_labels WHERE id = 1), '1') || ' to ' || label
           || coalesce(' costs ' || cost || ' via ' || path, ' is unreachable') AS line
FROM routes"""

HOP_LIMITED_COSTS = """
WITH RECURSIVE walks(id, hops, cost) AS (
    SELECT 1::BIGINT, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT dst, hops + 1, min(cost + weight)
    FROM walks JOIN weighted_edges ON src = id
    WHERE weight >= 0 AND hops < 6
    GROUP BY dst, hops)
SELECT id, hops, cost FROM walks w
WHERE id <> 1 AND NOT EXISTS (SELECT 1 FROM walks v WHERE v.id = w.id AND v.hops < w.hops AND v.cost <= w.cost)"""

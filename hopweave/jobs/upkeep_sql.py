"""DuckDB reference queries for the jobs in ``upkeep``."""

from hopweave.jobs.inputs_sql import CHANGES

CHANGED_EDGES = f"""
WITH {CHANGES}
SELECT src, dst, weight, false AS changed FROM weighted_edges ANTI JOIN last_changes USING (src, dst)
UNION ALL
SELECT src, dst, weight, true FROM last_changes WHERE op = 'put'"""

EDGE_HISTORY = f"""
WITH {CHANGES}
SELECT change_id, src, dst, weight, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY src, dst ORDER BY changed_at, change_id) AS valid_to
FROM changes
QUALIFY op = 'put'"""

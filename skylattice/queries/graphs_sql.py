"""DuckDB SQL equivalents of the ``graphs`` queries."""

from skylattice.queries.shared_sql import EDGES, LEGS, MESSAGES, NETWORK

BUILD_FLIGHT_GRAPH = f"""
WITH {LEGS}
SELECT src, dst, distance, flight_id AS last_flight_id, count(*) OVER route AS records
FROM legs WINDOW route AS (PARTITION BY src, dst) QUALIFY flight_id = max(flight_id) OVER route
"""

MERGE_FLIGHT_GRAPH = f"""
WITH {EDGES}, {MESSAGES},
batch AS (
    SELECT src, dst, arg_max_null(distance, message_id) AS distance FROM messages GROUP BY src, dst
)
SELECT src, dst,
    CASE WHEN batch.src IS NULL THEN edges.distance ELSE batch.distance END AS distance,
    edges.distance AS previous_distance,
    CASE WHEN edges.src IS NULL THEN 'inserted'
        WHEN batch.src IS NOT NULL AND batch.distance IS DISTINCT FROM edges.distance THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM edges FULL JOIN batch USING (src, dst)
"""

CAPACITY_EDGES = f"""
WITH {EDGES} SELECT src, dst, 1::DOUBLE AS capacity, seats AS seat_capacity FROM edges
"""

ADJACENCY_LISTS = f"""
WITH {NETWORK}
SELECT airport,
    coalesce((SELECT list(dst ORDER BY dst) FROM edges WHERE src = airport), []) AS successors,
    coalesce((SELECT list(src ORDER BY src) FROM edges WHERE dst = airport), []) AS predecessors
FROM airports
"""

RESIDUAL_GRAPH = f"""
WITH {EDGES}
SELECT src, dst, 1::DOUBLE AS capacity FROM edges
UNION ALL
SELECT *, 0 FROM (SELECT dst, src FROM edges EXCEPT SELECT src, dst FROM edges)
"""

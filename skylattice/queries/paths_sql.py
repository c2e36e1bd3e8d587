"""DuckDB SQL equivalents of the ``paths`` queries."""

from skylattice.queries.defaults import BUSIEST_AIRPORT, ISLAND_AIRPORT, REMOTE_AIRPORT
from skylattice.queries.shared_sql import (
    ALL_PATHS,
    DAILY_WEIGHTED_EDGES,
    DISTANCES,
    EDGES,
    LEGS,
    NETWORK,
    PATHS,
    UNDATED_WEIGHTED_EDGES,
)

_SINGLE_SOURCE = f"""
sources AS (SELECT 0 AS day, airport AS source FROM airports WHERE airport = '{REMOTE_AIRPORT}')"""

_UNIT_WEIGHT_EDGES = (
    f"{NETWORK}, ways AS (SELECT 0 AS day, src, dst, 1 AS length FROM edges)"
)

ALL_PAIRS_SHORTEST_PATHS = f"""
WITH RECURSIVE {ALL_PATHS} SELECT source AS src, node AS dst, distance, path FROM paths
"""

SHORTEST_PATHS_FROM_AIRPORT = f"""
WITH RECURSIVE {UNDATED_WEIGHTED_EDGES}, {_SINGLE_SOURCE}, {PATHS}
SELECT node AS airport, distance, (len(path) - 1)::INT AS legs, path FROM paths
"""

SHORTEST_ROUTE = f"""
WITH RECURSIVE {UNDATED_WEIGHTED_EDGES}, {_SINGLE_SOURCE}, {PATHS}
SELECT '{REMOTE_AIRPORT}' AS from_airport, '{ISLAND_AIRPORT}' AS to_airport,
    coalesce(min(array_to_string(path, ' → ')), 'No route found') AS best_route,
    min(distance) AS distance
FROM paths WHERE node = '{ISLAND_AIRPORT}'
"""

PAIR_SHORTEST_PATHS = f"""
WITH RECURSIVE {UNDATED_WEIGHTED_EDGES},
sources AS (
    SELECT DISTINCT 0 AS day, from_airport AS source FROM airport_pairs WHERE source IS NOT NULL
), {PATHS}
SELECT pair_id, from_airport, to_airport,
    coalesce(array_to_string(path, ' → '), 'No route found') AS best_route, distance
FROM airport_pairs LEFT JOIN paths ON source = from_airport AND node = to_airport
"""

FEWEST_LEGS_FROM_AIRPORT = f"""
WITH RECURSIVE {_UNIT_WEIGHT_EDGES}, {_SINGLE_SOURCE}, {PATHS}
SELECT airport, distance::INT AS legs, path[-2] AS reached_from
FROM airports LEFT JOIN paths ON node = airport
"""

LEG_COUNT_DISTRIBUTION = f"""
WITH RECURSIVE {_UNIT_WEIGHT_EDGES}, sources AS (SELECT 0 AS day, airport AS source FROM airports),
{DISTANCES}
SELECT distance::INT AS legs, count(*) AS pairs,
    sum(count(*)) OVER (ORDER BY distance) / sum(count(*)) OVER () AS cumulative_share
FROM distances WHERE source <> node GROUP BY distance
"""

ONE_STOP_CONNECTIONS = f"""
WITH {EDGES}
SELECT a.src, b.dst, count(*) AS connections,
    first(a.dst ORDER BY a.length + b.length, a.dst) AS best_via,
    min(a.length + b.length) AS distance
FROM edges a JOIN edges b ON b.src = a.dst
ANTI JOIN edges direct ON direct.src = a.src AND direct.dst = b.dst
WHERE a.src <> a.dst AND b.src <> b.dst AND a.src <> b.dst
GROUP BY a.src, b.dst
"""

ROUTES_WITH_STOP_LIMIT = f"""
WITH RECURSIVE {EDGES},
walks (airport, distance, legs) AS (
    SELECT '{REMOTE_AIRPORT}', 0::DOUBLE, 0
    UNION ALL
    SELECT dst, min(w.distance + length), w.legs + 1
    FROM walks w JOIN edges ON src = airport WHERE w.legs < 4 GROUP BY dst, w.legs
)
SELECT airport, max_stops::INT AS max_stops, distance, legs
FROM walks JOIN range(4) limits (max_stops) ON legs <= max_stops + 1
WHERE airport <> '{REMOTE_AIRPORT}'
QUALIFY row_number() OVER (PARTITION BY airport, max_stops ORDER BY distance, legs) = 1
"""

NEAREST_HUB = f"""
WITH RECURSIVE {ALL_PATHS},
nearest AS (
    SELECT source AS airport, node AS hub, distance
    FROM distances JOIN airports ON airport = node AND is_hub
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY distance, node) = 1
)
SELECT airport, hub, distance FROM airports LEFT JOIN nearest USING (airport)
"""

DAILY_REACH_FROM_AIRPORT = f"""
WITH RECURSIVE {LEGS}, {DAILY_WEIGHTED_EDGES},
sources AS (SELECT DISTINCT day, '{REMOTE_AIRPORT}' AS source FROM ways WHERE day IS NOT NULL),
{DISTANCES}
SELECT day AS fly_date, count(*) - 1 AS reachable, sum(distance) AS total_distance,
    first(node ORDER BY distance DESC, node) FILTER (node <> source) AS farthest_airport,
    max(distance) FILTER (node <> source) AS farthest_distance
FROM distances GROUP BY day
"""

AIRPORT_CLOSURE_DETOURS = f"""
WITH RECURSIVE {NETWORK},
ways AS (
    SELECT 'before' AS day, src, dst, length FROM edges
    UNION ALL
    SELECT 'after', src, dst, length FROM edges WHERE '{BUSIEST_AIRPORT}' NOT IN (src, dst)
),
sources AS (
    SELECT unnest(['before', 'after']) AS day, airport AS source
    FROM airports WHERE airport = '{REMOTE_AIRPORT}'
), {DISTANCES}
SELECT node AS airport, min(distance) FILTER (day = 'before') AS distance_before,
    min(distance) FILTER (day = 'after') AS distance_after
FROM distances WHERE node <> '{BUSIEST_AIRPORT}'
GROUP BY node HAVING distance_after IS DISTINCT FROM distance_before
"""

"""DuckDB SQL that reproduces the final results of the ``streams`` queries."""

from skylattice.queries.shared_sql import (
    AIRPORTS,
    COMPONENTS,
    FLIGHT_RECORDS,
    GEOCODED_ENTRIES,
    LEGS,
    MESSAGES,
    RANKED_ROUTES,
)

STREAM_FLIGHT_FILES = f"""
WITH {FLIGHT_RECORDS}
SELECT fly_date, origin_airport, count(*) AS departures,
    coalesce(sum(distance) FILTER (distance > 0), 0) AS total_distance
FROM records GROUP BY fly_date, origin_airport
"""

STREAM_GEOCODE_QUEUE = f"""
WITH {GEOCODED_ENTRIES}
SELECT * FROM geocoded QUALIFY line_id = max(line_id) OVER (PARTITION BY airport_code)
"""

STREAM_EDGE_UPSERTS = f"""
WITH {MESSAGES}
SELECT src, dst, arg_max_null(distance, message_id) AS distance,
    max(message_id) AS last_message_id, count(*) AS messages
FROM messages GROUP BY src, dst
"""

STREAM_AIRPORT_DEGREES = f"""
WITH {LEGS}, {MESSAGES},
edges AS (SELECT src, dst FROM legs UNION SELECT src, dst FROM messages), {AIRPORTS},
historic AS (
    SELECT airport, count(*) AS degree
    FROM (SELECT unnest([src, dst]) AS airport FROM (SELECT DISTINCT src, dst FROM legs))
    GROUP BY airport
)
SELECT airport, in_degree, out_degree, total_degree - coalesce(degree, 0) AS degree_gain, is_hub
FROM airports LEFT JOIN historic USING (airport)
"""

STREAM_WEEKLY_DENSITY = f"""
WITH {MESSAGES},
edges AS (
    SELECT DISTINCT fly_date - unnest(range(7))::INT AS window_start, src, dst
    FROM messages WHERE fly_date IS NOT NULL
),
sizes AS (
    SELECT window_start, count(DISTINCT airport) AS airports, count(*) // 2 AS edges
    FROM (SELECT window_start, unnest([src, dst]) AS airport FROM edges) GROUP BY window_start
)
SELECT *, coalesce(2 * edges / nullif(airports * (airports - 1), 0), 0) AS density FROM sizes
"""

STREAM_COMPONENTS = f"""
WITH RECURSIVE {LEGS}, {MESSAGES},
links AS (
    SELECT unnest(['initial', 'final']) AS scope, src, dst FROM legs WHERE src <> dst
    UNION ALL SELECT 'final', src, dst FROM messages WHERE src <> dst
), {COMPONENTS}
SELECT airport, max(component) FILTER (scope = 'final') AS component,
    max(component) FILTER (scope = 'initial') AS initial_component
FROM members GROUP BY airport
"""

STREAM_ROUTE_REQUESTS = f"""
WITH RECURSIVE {RANKED_ROUTES}
SELECT request_id,
    CASE WHEN place IS NULL THEN 'no_service' WHEN distance IS NULL THEN 'no_route'
        ELSE 'found' END AS outcome,
    CASE WHEN outcome = 'found' THEN origin_city_airport END AS origin_city_airport,
    CASE WHEN outcome = 'found' THEN destination_city_airport END AS destination_city_airport,
    distance
FROM route_requests LEFT JOIN (SELECT * FROM placed WHERE place = 1) USING (request_id)
"""

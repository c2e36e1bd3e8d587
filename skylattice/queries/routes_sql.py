"""DuckDB SQL equivalents of the ``routes`` queries."""

from skylattice.queries.defaults import (
    BUSIEST_CITY,
    BUSIEST_DAY,
    BUSIEST_NEW_DAY,
    REMOTE_CITY,
)
from skylattice.queries.shared_sql import (
    DAILY_WEIGHTED_EDGES,
    DISTANCES,
    FLIGHT_RECORDS,
    LEGS,
    RANKED_ROUTES,
)

BEST_ROUTES = f"""
WITH RECURSIVE {FLIGHT_RECORDS},
flights AS (SELECT *, line_id AS flight_id FROM records),
route_requests (request_id, fly_date, origin_city, destination_city) AS (
    VALUES (1, DATE '{BUSIEST_NEW_DAY}', '{BUSIEST_CITY}', '{REMOTE_CITY}')
), {RANKED_ROUTES}
SELECT * EXCLUDE (request_id) FROM placed WHERE place <= 5
"""

BEST_ROUTES_FOR_REQUESTS = (
    f"WITH RECURSIVE {RANKED_ROUTES} SELECT * FROM placed WHERE place <= 5"
)

CITY_ROUTE_MATRIX = f"""
WITH RECURSIVE {LEGS}, {DAILY_WEIGHTED_EDGES},
sources AS (SELECT DISTINCT day, source FROM departures WHERE day = '{BUSIEST_DAY}'), {DISTANCES}
SELECT origin_city, destination_city, source AS origin_city_airport,
    node AS destination_city_airport, distance
FROM distances JOIN departures USING (day, source) JOIN arrivals USING (day, node)
WHERE origin_city <> destination_city
QUALIFY row_number() OVER (
    PARTITION BY origin_city, destination_city ORDER BY distance, source, node
) = 1
"""

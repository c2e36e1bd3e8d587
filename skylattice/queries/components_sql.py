"""DuckDB reference queries for ``components``."""

from skylattice.queries.defaults import (
    MONTH_END,
    MONTH_START,
    NEW_WEEK_END,
    NEW_WEEK_START,
    QUARTER_END,
    QUARTER_START,
)
from skylattice.queries.shared_sql import (
    COMPONENTS,
    EDGES,
    FLIGHT_RECORDS,
    LEGS,
    NETWORK,
)

_SUMMARY = f"""{COMPONENTS}
SELECT count(*) AS number_of_components,
    coalesce(list(size ORDER BY size DESC), []) AS component_sizes,
    max(size) AS largest_component_size,
    (
        SELECT coalesce(list(airport ORDER BY airport), [])
        FROM members JOIN components USING (component) WHERE place = 1
    ) AS largest_component_airports
FROM components
"""

WINDOW_COMPONENTS = f"""
WITH RECURSIVE {FLIGHT_RECORDS},
links AS (
    SELECT 0 AS scope, origin_airport AS src, destination_airport AS dst FROM records
    WHERE src <> dst AND fly_date BETWEEN '{NEW_WEEK_START}' AND '{NEW_WEEK_END}'
), {_SUMMARY}"""

WINDOW_COMPONENTS_WITH_LOOPS = f"""
WITH RECURSIVE {LEGS},
links AS (
    SELECT 0 AS scope, src, dst FROM legs WHERE fly_date BETWEEN '{MONTH_START}' AND '{MONTH_END}'
), {_SUMMARY}"""

COMPONENT_MEMBERSHIP = f"""
WITH RECURSIVE {LEGS},
links AS (
    SELECT 0 AS scope, src, dst FROM legs
    WHERE src <> dst AND fly_date BETWEEN '{QUARTER_START}' AND '{QUARTER_END}'
), {COMPONENTS}
SELECT airport, component, size AS component_size FROM members JOIN components USING (component)
"""

COMPONENT_PROFILES = f"""
WITH RECURSIVE {NETWORK}, links AS (SELECT 0 AS scope, src, dst FROM edges), {COMPONENTS}
SELECT component, count(*) AS airports, sum(in_degree)::BIGINT AS edges,
    coalesce(2 * sum(in_degree) / nullif(count(*) * (count(*) - 1), 0), 0) AS density,
    first(airport ORDER BY total_degree DESC, airport) AS top_airport
FROM members JOIN airports USING (airport) GROUP BY component
"""

LARGEST_COMPONENT_GRAPH = f"""
WITH RECURSIVE {EDGES},
links AS (SELECT 0 AS scope, src, dst FROM edges WHERE src <> dst), {COMPONENTS}
SELECT src, dst, distance
FROM edges JOIN members ON airport = dst JOIN components USING (component)
WHERE place = 1 AND src <> dst
"""

COMPONENTS_FOR_WINDOWS = f"""
WITH RECURSIVE {LEGS},
links AS (
    SELECT window_id AS scope, src, dst
    FROM legs JOIN date_windows ON fly_date BETWEEN start_date AND end_date WHERE src <> dst
), {COMPONENTS}
SELECT window_id, count(component) AS number_of_components,
    coalesce(sum(size), 0)::BIGINT AS airports, max(size) AS largest_component_size,
    max(component) FILTER (place = 1) AS largest_component,
    max(size) FILTER (place = 2) AS second_component_size
FROM date_windows LEFT JOIN components ON scope = window_id GROUP BY window_id
"""

DAILY_COMPONENTS = f"""
WITH RECURSIVE {LEGS},
links AS (
    SELECT fly_date AS scope, src, dst FROM legs WHERE src <> dst AND fly_date IS NOT NULL
), {COMPONENTS}
SELECT scope AS fly_date, sum(size)::BIGINT AS airports, count(*) AS number_of_components,
    max(size) AS largest_component_size, max(size) / sum(size) AS largest_share
FROM components GROUP BY scope
"""

STRONG_COMPONENTS = f"""
WITH RECURSIVE {NETWORK},
reaches (source, node) AS (
    SELECT airport, airport FROM airports
    UNION SELECT source, dst FROM reaches JOIN edges ON src = node
),
mutual AS (SELECT source, node FROM reaches INTERSECT SELECT node, source FROM reaches)
SELECT source AS airport, min(node) AS component, count(*) AS component_size
FROM mutual GROUP BY source
"""

COMPONENTS_WITHOUT_HUBS = f"""
WITH RECURSIVE {NETWORK},
kept AS (SELECT airport FROM airports WHERE NOT is_hub),
links AS (
    SELECT 0 AS scope, src, dst FROM edges WHERE src IN (FROM kept) AND dst IN (FROM kept)
    UNION ALL SELECT 0, airport, airport FROM kept
), {COMPONENTS}
SELECT component, size AS airports FROM components
"""

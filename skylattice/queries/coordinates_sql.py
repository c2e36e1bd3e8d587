"""DuckDB reference queries for ``coordinates``."""

from skylattice.queries.shared_sql import (
    BEST_HITS,
    COMPONENTS,
    GEOCODED_ENTRIES,
    LEGS,
    POSITIONS,
)

_FLOWN_AIRPORTS = """
spellings AS (
    SELECT airport_code, city, count(*) AS times
    FROM (
        SELECT origin_airport AS airport_code, origin_city AS city FROM flights
        UNION ALL SELECT destination_airport, destination_city FROM flights
    )
    WHERE airport_code IS NOT NULL GROUP BY airport_code, city
),
flown AS (
    SELECT airport_code, first(city ORDER BY times DESC, city) FILTER (city IS NOT NULL) AS city,
        sum(times)::BIGINT AS mentions
    FROM spellings GROUP BY airport_code
)"""

AIRPORTS_WITHOUT_COORDINATES = f"""
WITH {_FLOWN_AIRPORTS}, {POSITIONS}
SELECT flown.*, CASE WHEN usable IS NULL THEN 'unlisted' ELSE 'unusable' END AS reason
FROM flown LEFT JOIN positions USING (airport_code) WHERE usable IS NOT TRUE
"""

GEOCODE_AIRPORTS = f"WITH {GEOCODED_ENTRIES} SELECT * EXCLUDE (line_id) FROM geocoded"

GEOCODE_LOOKUP_OUTCOMES = f"""
WITH {GEOCODED_ENTRIES}
SELECT e.lookup_text, count(DISTINCT airport_code) AS airports,
    (SELECT count(DISTINCT hit_rank) FROM gazetteer g WHERE g.lookup_text = e.lookup_text) AS hits,
    CASE WHEN failed THEN 'failed' WHEN NOT failed THEN 'found' ELSE 'not_found' END AS outcome
FROM entries e LEFT JOIN best_hits USING (lookup_text) GROUP BY e.lookup_text, failed
"""

LOAD_COORDINATE_FILES = r"""
WITH typed AS (
    SELECT line_id, fields[1] AS airport_code, nullif(fields[2], '') AS region,
        nullif(fields[3], '') AS country, try_cast(fields[4] AS DOUBLE) AS latitude,
        try_cast(fields[5] AS DOUBLE) AS longitude
    FROM (SELECT *, string_split(line_text, ';') AS fields FROM coordinate_lines)
    WHERE regexp_full_match(line_text, '[^;]+;[^;]*;[^;]*(;-?\d+(\.\d+)?){2}')
),
updates AS (
    SELECT * EXCLUDE (line_id) FROM typed
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY airport_code)
)
SELECT *, CASE WHEN airport_code IN (SELECT airport_code FROM airport_coordinates)
    THEN 'replaced' ELSE 'inserted' END AS outcome
FROM updates
UNION ALL
SELECT *, 'kept' FROM airport_coordinates ANTI JOIN updates USING (airport_code)
"""

BACKFILL_COORDINATES = f"""
WITH {_FLOWN_AIRPORTS}, {POSITIONS}, {BEST_HITS},
found AS (
    SELECT airport_code, hit.region, country, latitude, longitude, 'geocoded' AS outcome
    FROM flown
    JOIN best_hits hit ON lookup_text = flown.city || ', USA'
    LEFT JOIN positions USING (airport_code)
    WHERE NOT failed AND usable IS NOT TRUE
)
SELECT * FROM found
UNION ALL
SELECT airport_code, listed.region, country, latitude, longitude,
    CASE WHEN usable THEN 'known' ELSE 'unresolved' END
FROM (SELECT airport_code FROM flown UNION SELECT airport_code FROM airport_coordinates)
LEFT JOIN airport_coordinates listed USING (airport_code)
LEFT JOIN positions USING (airport_code)
ANTI JOIN found USING (airport_code)
"""

FLIGHTS_WITH_COORDINATES = f"""
WITH {POSITIONS}
SELECT flight_id, origin_airport, a.region AS origin_region, a.lat AS origin_latitude,
    a.lng AS origin_longitude, destination_airport, b.region AS destination_region,
    b.lat AS destination_latitude, b.lng AS destination_longitude,
    (a.usable AND b.usable) IS TRUE AS mappable
FROM flights
LEFT JOIN positions a ON a.airport_code = origin_airport
LEFT JOIN positions b ON b.airport_code = destination_airport
"""

_HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"

REGISTER_GEOCODED_AIRPORTS = f"""
WITH {GEOCODED_ENTRIES},
findings AS (
    SELECT airport_code, nullif(region, '') AS region, nullif(country, '') AS country, latitude,
        longitude
    FROM geocoded WHERE airport_code <> '' AND {_HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (
        PARTITION BY airport_code ORDER BY latitude, longitude, geocoded.region, geocoded.country
    ) = 1
)
SELECT *, CASE WHEN airport_code IN (SELECT airport_code FROM airport_coordinates)
    THEN 'replaced' ELSE 'inserted' END AS outcome
FROM findings
UNION ALL
SELECT *, 'kept' FROM airport_coordinates ANTI JOIN findings USING (airport_code)
"""

REGION_TRAFFIC = f"""
WITH {LEGS},
routes AS (
    SELECT src, dst, count(*) AS flown, sum(greatest(coalesce(seats, 0), 0))::BIGINT AS offered
    FROM legs GROUP BY src, dst
)
SELECT coalesce(nullif(a.region, ''), 'unknown') AS origin_region,
    coalesce(nullif(b.region, ''), 'unknown') AS destination_region, sum(flown)::BIGINT AS records,
    count(*) AS routes, sum(offered)::BIGINT AS seats,
    first(src ORDER BY offered DESC, src, dst) AS busiest_src,
    first(dst ORDER BY offered DESC, src, dst) AS busiest_dst, max(offered) AS busiest_seats
FROM routes
LEFT JOIN airport_coordinates a ON a.airport_code = src
LEFT JOIN airport_coordinates b ON b.airport_code = dst
GROUP BY ALL
"""

PUBLISH_ROUTE_MAP = f"""
WITH {LEGS}, {_FLOWN_AIRPORTS}, {BEST_HITS},
placed AS (
    SELECT * FROM (
        SELECT airport_code, longitude, latitude, 1 AS choice FROM airport_coordinates
        UNION ALL
        SELECT airport_code, longitude, latitude, 2
        FROM flown JOIN best_hits ON lookup_text = flown.city || ', USA' WHERE NOT failed
    )
    WHERE {_HAS_VALID_COORDINATES} QUALIFY choice = min(choice) OVER (PARTITION BY airport_code)
),
touches AS (
    SELECT unnest([src, dst, least(src, dst)]) AS airport_a,
        unnest([src, dst, greatest(src, dst)]) AS airport_b
    FROM legs WHERE src <> dst
)
SELECT CASE WHEN airport_a = airport_b THEN 'Point' ELSE 'LineString' END AS geometry_type,
    airport_a, airport_b, a.longitude AS longitude_a, a.latitude AS latitude_a,
    b.longitude AS longitude_b, b.latitude AS latitude_b, count(*) AS records
FROM touches
JOIN placed a ON a.airport_code = airport_a JOIN placed b ON b.airport_code = airport_b
GROUP BY ALL
"""

CONNECT_ISOLATED_GROUPS = rf"""
WITH RECURSIVE {LEGS},
links AS (SELECT DISTINCT 0 AS scope, src, dst FROM legs WHERE src <> dst), {COMPONENTS},
stated AS (
    SELECT line_id, split_part(line_text, ';', 1) AS airport,
        try_cast(split_part(line_text, ';', 4) AS DOUBLE) AS latitude,
        try_cast(split_part(line_text, ';', 5) AS DOUBLE) AS longitude
    FROM coordinate_lines
    WHERE regexp_full_match(line_text, '[^;]*;[^;]*;[^;]*(;-?\d+(\.\d+)?){{2}}')
    UNION ALL SELECT NULL, airport_code, latitude, longitude FROM airport_coordinates
),
placed AS (
    SELECT airport, component, place, radians(latitude) AS lat, radians(longitude) AS lng
    FROM stated JOIN members USING (airport) JOIN components USING (component) WHERE {_HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY line_id DESC NULLS LAST) = 1
),
nearest AS (
    SELECT a.component, a.airport AS from_airport, b.airport AS to_airport,
        2 * 3958.8 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
            + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)))) AS miles
    FROM placed a JOIN placed b ON a.place > 1 AND b.place = 1
    QUALIFY miles <= min(miles) OVER (PARTITION BY a.component) + 1e-6
)
SELECT component, size AS airports, from_airport, to_airport, miles
FROM components LEFT JOIN nearest USING (component) WHERE place > 1
QUALIFY row_number() OVER (PARTITION BY component ORDER BY from_airport, to_airport) = 1
"""

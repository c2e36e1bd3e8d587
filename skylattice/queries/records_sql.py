"""DuckDB SQL equivalents of the ``records`` queries."""

from skylattice.queries.defaults import MONTH_END, MONTH_START
from skylattice.queries.shared_sql import FLIGHT_RECORDS, LEGS, POSITIONS

INGEST_FLIGHT_FILES = f"WITH {FLIGHT_RECORDS} SELECT * FROM records"

FLIGHT_FILE_AUDIT = f"""
WITH {FLIGHT_RECORDS},
classed AS (
    SELECT file_name, fly_date, CASE
        WHEN line_text = '' THEN 'blank'
        WHEN starts_with(line_text, 'Origin_airport,') THEN 'header'
        WHEN field_count <> 6 THEN 'fields'
        WHEN origin_airport IS NULL OR destination_airport IS NULL THEN 'airport'
        WHEN fly_date IS NULL THEN 'date'
        ELSE 'accepted' END AS class
    FROM lines
)
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (class = 'blank') AS blank_lines,
    count(*) FILTER (class = 'header') AS header_lines,
    count(*) FILTER (class = 'fields') AS bad_field_count,
    count(*) FILTER (class = 'airport') AS bad_airport,
    count(*) FILTER (class = 'date') AS bad_date,
    count(*) FILTER (class = 'accepted') AS accepted,
    min(fly_date) FILTER (class = 'accepted') AS first_date,
    max(fly_date) FILTER (class = 'accepted') AS last_date
FROM classed GROUP BY file_name
"""

REJECTED_FLIGHT_LINES = f"""
WITH {FLIGHT_RECORDS}
SELECT flight_lines.*, CASE
    WHEN field_count <> 6 THEN 'bad_field_count'
    WHEN origin_airport IS NULL OR destination_airport IS NULL THEN 'bad_airport'
    ELSE 'bad_date' END AS reason
FROM flight_lines JOIN lines USING (line_id, line_text) ANTI JOIN records USING (line_id)
WHERE line_text <> '' AND NOT starts_with(line_text, 'Origin_airport,')
"""

FLIGHT_QUALITY_PROFILE = """
WITH marked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY origin_airport, destination_airport, origin_city, destination_city,
                distance, fly_date, seats
            ORDER BY flight_id
        ) AS copy_no,
        max(fly_date) OVER (
            ORDER BY flight_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_before
    FROM flights
)
SELECT coalesce(strftime(fly_date, '%Y-%m'), 'unknown') AS fly_month, count(*) AS records,
    count(*) FILTER (origin_airport IS NULL OR destination_airport IS NULL) AS missing_airport,
    count(*) FILTER (origin_airport = destination_airport) AS self_loops,
    count(*) FILTER ((isfinite(distance) AND distance > 0) IS NOT TRUE) AS unusable_distance,
    count(*) FILTER (copy_no > 1) AS repeats,
    count(*) FILTER (latest_before - fly_date > 7) AS late_records
FROM marked GROUP BY fly_month
"""

FLIGHTS_IN_WINDOW = f"""
SELECT flight_id, origin_airport, destination_airport, fly_date FROM flights
WHERE fly_date BETWEEN '{MONTH_START}' AND '{MONTH_END}' AND origin_airport <> destination_airport
"""

CITY_AIRPORTS = """
WITH sides AS (
    SELECT origin_city AS city, origin_airport AS airport, true AS departs, fly_date FROM flights
    UNION ALL SELECT destination_city, destination_airport, false, fly_date FROM flights
)
SELECT city, airport, count(*) FILTER (departs) AS departures,
    count(*) FILTER (NOT departs) AS arrivals, min(fly_date) AS first_date,
    max(fly_date) AS last_date
FROM sides WHERE city IS NOT NULL AND airport IS NOT NULL GROUP BY city, airport
"""

ROUTE_DISTANCE_AUDIT = f"""
WITH {LEGS}, {POSITIONS},
routes AS (
    SELECT src, dst, arg_max_null(distance, flight_id) AS last_distance,
        median(usable_distance) AS median_distance
    FROM legs WHERE src <> dst GROUP BY src, dst
)
SELECT routes.*,
    2 * 3958.8 * asin(sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
    )) AS great_circle_miles,
    (last_distance BETWEEN median_distance / 2 AND 2 * median_distance) IS NOT TRUE AS suspect
FROM routes
LEFT JOIN positions a ON a.airport_code = src
LEFT JOIN positions b ON b.airport_code = dst
"""

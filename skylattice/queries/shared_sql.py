"""Common table expressions (CTEs) shared by the DuckDB SQL queries."""

# ``lines``: all flight lines, parsed into typed columns. ``records``: the valid lines.
FLIGHT_RECORDS = r"""
split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%'
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE field END
    ) AS fields
    FROM flight_lines
),
lines AS (
    SELECT line_id, file_name, line_text, len(fields) AS field_count,
        nullif(fields[1], '') AS origin_airport, nullif(fields[2], '') AS destination_airport,
        nullif(fields[3], '') AS origin_city, nullif(fields[4], '') AS destination_city,
        CASE WHEN regexp_full_match(fields[5], '-?\d+(\.\d+)?')
            THEN fields[5]::DOUBLE END AS distance,
        CASE WHEN regexp_matches(fields[6], '^\d{4}-\d\d-\d\d') AND fields[6] NOT LIKE '0000%'
            THEN try_cast(fields[6][:10] AS DATE) END AS fly_date
    FROM split
),
records AS (
    SELECT * EXCLUDE (file_name, line_text, field_count) FROM lines
    WHERE field_count = 6 AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
        AND fly_date IS NOT NULL
)"""

LEGS = """
legs AS (
    SELECT *, origin_airport AS src, destination_airport AS dst,
        CASE WHEN isfinite(distance) AND distance > 0 THEN distance END AS usable_distance
    FROM flights WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
)"""

MESSAGES = """
messages AS (
    SELECT DISTINCT message_id, origin_airport AS src, destination_airport AS dst, distance,
        fly_date
    FROM flight_feed WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
)"""

EDGES = f"""{LEGS},
edges AS (
    SELECT src, dst, arg_max_null(distance, flight_id) AS distance,
        coalesce(arg_max_null(usable_distance, flight_id), 1) AS length,
        sum(CASE WHEN seats > 0 THEN seats ELSE 0 END)::BIGINT AS seats
    FROM legs GROUP BY src, dst
)"""

# ``airports``: degrees and hub status per airport, derived from ``edges``.
AIRPORTS = """
degrees AS (
    SELECT airport, count(*) FILTER (incoming) AS in_degree,
        count(*) FILTER (NOT incoming) AS out_degree, count(*) AS total_degree
    FROM (SELECT src AS airport, false AS incoming FROM edges UNION ALL SELECT dst, true FROM edges)
    GROUP BY airport
),
airports AS (
    SELECT *, count(*) OVER () AS n, quantile_cont(total_degree, 0.9) OVER () AS hub_threshold,
        total_degree > hub_threshold + 1e-9 AS is_hub
    FROM degrees
)"""

NETWORK = f"{EDGES},{AIRPORTS}"

MONTHLY_EDGES = f"""{LEGS},
monthly_edges AS (
    SELECT DISTINCT date_trunc('month', fly_date)::DATE AS month_start, src, dst
    FROM legs WHERE fly_date IS NOT NULL
),
monthly_airports AS (
    SELECT month_start, airport, count(*) AS total_degree,
        count(*) OVER (PARTITION BY month_start) AS n
    FROM (SELECT month_start, unnest([src, dst]) AS airport FROM monthly_edges)
    GROUP BY month_start, airport
)"""

# ``distances``: shortest distances from ``sources (day, source)`` over the weighted edges in
# ``ways (day, src, dst, length)``.
DISTANCES = """
distances (day, source, node, distance) USING KEY (day, source, node) AS (
    SELECT day, source, source, 0::DOUBLE FROM sources
    UNION ALL
    SELECT d.day, d.source, w.dst, min(d.distance + w.length)
    FROM distances d
    JOIN ways w ON w.day = d.day AND w.src = d.node
    LEFT JOIN recurring.distances known
        ON known.day = d.day AND known.source = d.source AND known.node = w.dst
    WHERE known.distance IS NULL OR d.distance + w.length < known.distance
    GROUP BY d.day, d.source, w.dst
)"""

# ``paths``: ``distances`` plus the shortest path, reconstructed from predecessors.
PATHS = f"""{DISTANCES},
predecessors AS (
    SELECT b.day, b.source, b.node, b.distance, first(a.node ORDER BY a.distance, a.node) AS via
    FROM distances a
    JOIN ways w ON w.day = a.day AND w.src = a.node
    JOIN distances b ON b.day = a.day AND b.source = a.source AND b.node = w.dst
    WHERE a.distance + w.length = b.distance
    GROUP BY b.day, b.source, b.node, b.distance
),
paths (day, source, node, distance, path) AS (
    SELECT day, source, source, 0::DOUBLE, [source] FROM sources
    UNION ALL
    SELECT p.day, p.source, onward.node, onward.distance, list_append(p.path, onward.node)
    FROM paths p
    JOIN predecessors onward ON onward.day = p.day AND onward.source = p.source AND via = p.node
)"""

# Use a constant ``day`` key to treat the full flight history as a single graph.
UNDATED_WEIGHTED_EDGES = (
    f"{NETWORK}, ways AS (SELECT 0 AS day, src, dst, length FROM edges)"
)

ALL_PATHS = f"""{UNDATED_WEIGHTED_EDGES},
sources AS (SELECT 0 AS day, airport AS source FROM airports),{PATHS}"""

DAILY_WEIGHTED_EDGES = """
ways AS (
    SELECT fly_date AS day, src, dst,
        coalesce(arg_max_null(usable_distance, flight_id), 1) AS length
    FROM legs GROUP BY fly_date, src, dst
),
departures AS (SELECT DISTINCT fly_date AS day, origin_city, src AS source FROM legs),
arrivals AS (SELECT DISTINCT fly_date AS day, destination_city, dst AS node FROM legs)"""

# ``placed``: all candidate airport pairs per route request, ranked by shortest distance.
RANKED_ROUTES = f"""{LEGS},{DAILY_WEIGHTED_EDGES},
candidates AS (
    SELECT request_id, day, source, node
    FROM (SELECT *, fly_date AS day FROM route_requests)
    JOIN departures USING (day, origin_city) JOIN arrivals USING (day, destination_city)
),
sources AS (SELECT DISTINCT day, source FROM candidates),{PATHS},
placed AS (
    SELECT request_id,
        row_number() OVER (
            PARTITION BY request_id ORDER BY distance NULLS LAST, source, node
        )::INT AS place,
        source AS origin_city_airport, node AS destination_city_airport,
        coalesce(array_to_string(path, ' → '), 'No route found') AS best_route, distance
    FROM candidates LEFT JOIN paths USING (day, source, node)
)"""

# ``members``, ``components``: connected components of each graph in ``links (scope, src, dst)``.
COMPONENTS = """
neighbours AS (SELECT scope, src, dst FROM links UNION SELECT scope, dst, src FROM links),
members (scope, airport, component) USING KEY (scope, airport) AS (
    SELECT DISTINCT scope, src, src FROM neighbours
    UNION ALL
    SELECT m.scope, n.dst, min(m.component)
    FROM members m
    JOIN neighbours n ON n.scope = m.scope AND n.src = m.airport
    JOIN recurring.members known ON known.scope = m.scope AND known.airport = n.dst
    WHERE m.component < known.component
    GROUP BY m.scope, n.dst
),
components AS (
    SELECT scope, component, count(*) AS size,
        row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, component) AS place
    FROM members GROUP BY scope, component
)"""

# ``ranks``: PageRank after 100 iterations on the graphs in ``links (scope, src, dst)``.
RANKS = """
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY scope, src) AS share FROM links),
even AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY scope) AS share
    FROM (SELECT DISTINCT scope, unnest([src, dst]) AS airport FROM links)
),
iterations (step, scope, airport, pagerank) AS (
    SELECT 0, scope, airport, share FROM even
    UNION ALL
    SELECT step + 1, scope, airport, sum(part) FROM (
        SELECT step, scope, airport, 0.15 * share AS part
        FROM iterations JOIN even USING (scope, airport)
        UNION ALL
        SELECT step, i.scope, dst, 0.85 * pagerank * share
        FROM iterations i JOIN shares s ON s.scope = i.scope AND src = airport
    ) WHERE step < 100 GROUP BY step, scope, airport
),
ranks AS (SELECT scope, airport, pagerank FROM iterations WHERE step = 100)"""

# ``positions``: ``airport_coordinates`` with incomplete or (0, 0) coordinates set to null.
POSITIONS = """
positions AS (
    SELECT airport_code, region,
        latitude IS NOT NULL AND longitude IS NOT NULL
            AND NOT (latitude = 0 AND longitude = 0) AS usable,
        CASE WHEN usable THEN latitude END AS lat, CASE WHEN usable THEN longitude END AS lng
    FROM airport_coordinates
)"""

BEST_HITS = """
best_hits AS (
    SELECT lookup_text, coalesce(components.city, '') AS city,
        coalesce(components.state, '') AS region, coalesce(components.country, '') AS country,
        geometry.lat AS latitude, geometry.lng AS longitude,
        components IS NULL OR geometry.lat IS NULL OR geometry.lng IS NULL AS failed
    FROM gazetteer
    QUALIFY row_number() OVER (PARTITION BY lookup_text ORDER BY hit_rank) = 1
)"""

# ``entries``: parsed airport list lines. ``geocoded``: those entries, excluding failed lookups.
GEOCODED_ENTRIES = f"""{BEST_HITS},
entries AS (
    SELECT line_id, split_part(line_text, ';', 1) AS airport_code,
        split_part(line_text, ';', 2) || ', USA' AS lookup_text
    FROM airport_list_lines WHERE line_no > 1 AND len(string_split(line_text, ';')) >= 2
),
geocoded AS (
    SELECT airport_code, line_id, coalesce(city, '') AS city, coalesce(region, '') AS region,
        coalesce(country, 'USA') AS country, coalesce(latitude, 0) AS latitude,
        coalesce(longitude, 0) AS longitude
    FROM entries LEFT JOIN best_hits USING (lookup_text) WHERE failed IS NOT TRUE
)"""

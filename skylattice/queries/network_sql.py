"""DuckDB SQL equivalents of the ``network`` queries."""

from skylattice.queries.shared_sql import COMPONENTS, MONTHLY_EDGES, NETWORK, RANKS

NETWORK_REPORT = f"""
WITH {NETWORK}
SELECT count(*) AS airports, (SELECT count(*) FROM edges) AS edges,
    CASE WHEN count(*) > 1
        THEN 2 * (SELECT count(*) FROM edges) / (count(*) * (count(*) - 1)) ELSE 0 END AS density,
    max(hub_threshold) AS hub_threshold, count(*) FILTER (is_hub) AS hubs
FROM airports
"""

AIRPORT_DEGREES = f"""
WITH {NETWORK}
SELECT airport, in_degree, out_degree, total_degree,
    out_degree / nullif(n - 1, 0) AS degree_centrality
FROM airports
"""

HUB_TABLE = f"""
WITH {NETWORK}
SELECT row_number() OVER (ORDER BY total_degree DESC, airport) AS place, airport, in_degree,
    out_degree, total_degree, hub_threshold
FROM airports WHERE is_hub
"""

_FILTERED_DEGREES = f"""{NETWORK},
kept AS (
    SELECT * FROM (
        SELECT unnest(['in', 'out', 'total']) AS degree_kind,
            unnest([in_degree, out_degree, total_degree]) AS degree
        FROM airports
    ) WHERE degree <= 500
),
kinds AS (
    SELECT degree_kind, count(*) AS m, min(degree) AS low, max(degree) - min(degree) AS r,
        quantile_cont(degree, 0.75) - quantile_cont(degree, 0.25) AS q,
        stddev_samp(degree) * pow(count(*), -0.2) AS h
    FROM kept GROUP BY degree_kind
)"""

DEGREE_HISTOGRAM = f"""
WITH {_FILTERED_DEGREES},
sized AS (
    SELECT *, least(
        greatest(ceil(log2(m) + 1), CASE WHEN q > 0 THEN ceil(r * cbrt(m) / (2 * q)) ELSE 0 END),
        greatest(r, 1)
    )::BIGINT AS k
    FROM kinds
),
bins AS (SELECT *, unnest(range(k))::INT AS bin FROM sized)
SELECT degree_kind, bin, low + bin * r / k AS bin_start, low + (bin + 1) * r / k AS bin_end,
    count(*) FILTER (bin = least(k - 1, k * (degree - low) // greatest(r, 1))) AS airports
FROM bins JOIN kept USING (degree_kind) GROUP BY degree_kind, bin, low, r, k
"""

DEGREE_DENSITY_CURVE = f"""
WITH {_FILTERED_DEGREES},
points AS (SELECT *, unnest(range(200))::INT AS point_no FROM kinds WHERE r > 0),
heights AS (
    SELECT degree_kind, point_no, low + point_no * r / 199 AS x,
        avg(exp(-pow((low + point_no * r / 199 - degree) / h, 2) / 2) / h / sqrt(2 * pi())) AS y
    FROM points JOIN kept USING (degree_kind) GROUP BY degree_kind, point_no, low, r
)
SELECT degree_kind, point_no, x, CASE WHEN y < 1e-12 THEN 0 ELSE y END AS density FROM heights
"""

MONTHLY_NETWORK_TREND = f"""
WITH {MONTHLY_EDGES},
carried AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, src, dst FROM monthly_edges
),
opened AS (FROM monthly_edges EXCEPT FROM carried),
closed AS (FROM carried EXCEPT FROM monthly_edges),
months AS (
    SELECT month_start, n AS airports, (sum(total_degree) / 2)::BIGINT AS edges
    FROM monthly_airports GROUP BY month_start, n
)
SELECT *, CASE WHEN airports > 1 THEN 2 * edges / (airports * (airports - 1)) ELSE 0 END AS density,
    (SELECT count(*) FROM opened o WHERE o.month_start = m.month_start) AS opened,
    (SELECT count(*) FROM closed c WHERE c.month_start = m.month_start) AS closed
FROM months m
"""

MONTHLY_HUB_CHANGES = f"""
WITH {MONTHLY_EDGES},
status AS (
    SELECT month_start, airport, total_degree,
        quantile_cont(total_degree, 0.9) OVER (PARTITION BY month_start) AS threshold,
        total_degree > threshold + 1e-9 AS hub
    FROM monthly_airports
),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM status)
SELECT month_start, airport,
    CASE WHEN s.hub AND e.hub THEN 'kept' WHEN s.hub THEN 'new' ELSE 'lost' END AS hub_status,
    coalesce(s.total_degree, 0) AS total_degree, coalesce(e.total_degree, 0) AS previous_degree
FROM status s FULL JOIN earlier e USING (month_start, airport)
WHERE (s.hub OR e.hub) AND month_start IN (SELECT month_start FROM monthly_edges)
"""

PUBLISH_AIRPORT_PROFILES = f"""
WITH RECURSIVE {NETWORK}, links AS (SELECT 0 AS scope, src, dst FROM edges), {COMPONENTS}, {RANKS}
SELECT airport, in_degree, out_degree, is_hub, component, pagerank, region, latitude, longitude
FROM airports JOIN members USING (airport) JOIN ranks USING (airport)
LEFT JOIN airport_coordinates ON airport_code = airport
"""

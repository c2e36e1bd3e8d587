"""DuckDB reference queries for ``centrality``."""

from skylattice.queries.defaults import REMOTE_AIRPORT
from skylattice.queries.shared_sql import (
    ALL_PATHS,
    EDGES,
    MONTHLY_EDGES,
    NETWORK,
    RANKS,
)

_NETWORK_RANKS = f"links AS (SELECT 0 AS scope, src, dst FROM edges), {RANKS}"

_PATH_MEASURES = f"""{ALL_PATHS},
stopovers AS (SELECT unnest(path[2:-2]) AS airport, 1 AS one FROM paths),
betweenness AS (
    SELECT airport, count(one) AS paths_through,
        count(one) / greatest(1, (n - 1) * (n - 2)) AS betweenness_centrality
    FROM airports LEFT JOIN stopovers USING (airport) GROUP BY airport, n
),
closeness AS (
    SELECT source AS airport, count(*) - 1 AS reachable, sum(distance) AS total_distance,
        max(distance) AS farthest_distance,
        coalesce((count(*) - 1) / nullif(sum(distance), 0), 0) AS closeness_centrality
    FROM distances GROUP BY source
)"""

_SCORES = f"""{_PATH_MEASURES}, {_NETWORK_RANKS},
centralities AS (
    SELECT airport, betweenness_centrality, closeness_centrality,
        out_degree / nullif(n - 1, 0) AS degree_centrality, pagerank
    FROM airports
    JOIN betweenness USING (airport) JOIN closeness USING (airport) JOIN ranks USING (airport)
),
scores AS (
    FROM centralities UNPIVOT INCLUDE NULLS (
        score FOR measure
        IN (betweenness_centrality, closeness_centrality, degree_centrality, pagerank)
    )
),
ranges AS (
    SELECT measure, min(score) AS low, max(score) - min(score) AS span,
        max(score) - min(score) > 1e-9 * max(score) AS varies,
        stddev_samp(score) * pow(count(*), -0.2) AS h
    FROM scores WHERE score IS NOT NULL GROUP BY measure
)"""

COMPARE_CENTRALITIES = f"""
WITH RECURSIVE {_SCORES}
SELECT measure,
    row_number() OVER (
        PARTITION BY measure ORDER BY printf('%.8e', score)::DOUBLE DESC NULLS LAST, airport
    )::INT AS place,
    airport, score
FROM scores QUALIFY place <= 5
"""

AIRPORT_CENTRALITY = f"""
WITH RECURSIVE {_SCORES} SELECT * FROM centralities WHERE airport = '{REMOTE_AIRPORT}'
"""

BETWEENNESS_CENTRALITY = f"WITH RECURSIVE {_PATH_MEASURES} SELECT * FROM betweenness"

ROUTE_BETWEENNESS = f"""
WITH RECURSIVE {ALL_PATHS},
usage AS (
    SELECT src, dst, count(*) AS paths_using
    FROM (SELECT unnest(path[:-2]) AS src, unnest(path[2:]) AS dst FROM paths) GROUP BY src, dst
)
SELECT src, dst, coalesce(paths_using, 0) AS paths_using, d.distance < length AS beaten
FROM edges LEFT JOIN usage USING (src, dst) JOIN distances d ON source = src AND node = dst
WHERE src <> dst
"""

CLOSENESS_CENTRALITY = f"WITH RECURSIVE {_PATH_MEASURES} SELECT * FROM closeness"

PAGERANK = (
    f"WITH RECURSIVE {EDGES}, {_NETWORK_RANKS} SELECT airport, pagerank FROM ranks"
)

PAGERANK_CONVERGED = f"""
WITH RECURSIVE {NETWORK},
iterations (step, airport, pagerank) AS (
    SELECT 0, airport, 1 / n FROM airports
    UNION ALL
    SELECT step + 1, airport, sum(part) FROM (
        SELECT step, airport,
            (0.15 + 0.85 * sum(if(out_degree = 0, pagerank, 0)) OVER ()) / n AS part
        FROM iterations JOIN airports USING (airport)
        UNION ALL
        SELECT step, dst, 0.85 * pagerank / out_degree
        FROM iterations JOIN airports USING (airport) JOIN edges ON src = airport
    ) WHERE step < 200 GROUP BY step, airport
)
SELECT airport, pagerank FROM iterations WHERE step = 200
"""

MONTHLY_PAGERANK_LEADERS = f"""
WITH RECURSIVE {MONTHLY_EDGES},
links AS (SELECT month_start AS scope, src, dst FROM monthly_edges), {RANKS}
SELECT scope AS month_start,
    row_number() OVER (
        PARTITION BY scope ORDER BY printf('%.8e', pagerank)::DOUBLE DESC, airport
    )::INT AS place,
    airport, pagerank
FROM ranks QUALIFY place <= 5
"""

CENTRALITY_TABLE = f"WITH RECURSIVE {_SCORES} SELECT * FROM centralities"

CENTRALITY_HISTOGRAM = f"""
WITH RECURSIVE {_SCORES},
sized AS (SELECT *, CASE WHEN varies THEN 20 ELSE 1 END AS k, span / k AS width FROM ranges),
bins AS (SELECT *, unnest(range(k))::INT AS bin FROM sized)
SELECT measure, bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end,
    count(*) FILTER (NOT varies OR bin = least(19, floor((score - low) / width + 1e-9))) AS airports
FROM bins JOIN scores USING (measure) GROUP BY measure, bin, low, width
"""

CENTRALITY_DENSITY_CURVE = f"""
WITH RECURSIVE {_SCORES},
points AS (SELECT *, unnest(range(200))::INT AS point_no FROM ranges WHERE varies),
heights AS (
    SELECT measure, point_no, low + point_no * span / 199 AS x,
        avg(exp(-pow((low + point_no * span / 199 - score) / h, 2) / 2) / h / sqrt(2 * pi())) AS y
    FROM points JOIN scores USING (measure) GROUP BY measure, point_no, low, span
)
SELECT measure, point_no, x, CASE WHEN y < 1e-12 THEN 0 ELSE y END AS density FROM heights
"""

CENTRALITY_CORRELATION = f"""
WITH RECURSIVE {_SCORES},
measures (name) AS (
    VALUES ('betweenness_centrality'), ('closeness_centrality'), ('degree_centrality'), ('pagerank')
),
varying AS (SELECT * FROM scores JOIN ranges USING (measure) WHERE varies),
coefficients AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, corr(a.score, b.score) AS correlation
    FROM varying a JOIN varying b USING (airport) GROUP BY a.measure, b.measure
)
SELECT a.name AS measure_a, b.name AS measure_b, correlation
FROM measures a JOIN measures b ON a.name < b.name
LEFT JOIN coefficients c ON c.measure_a = a.name AND c.measure_b = b.name
"""

"""DuckDB equivalents of the ``structure`` queries that can be expressed in SQL."""

from skylattice.queries.shared_sql import LEGS

AIRPORT_TRIANGLES = f"""
WITH {LEGS},
links AS (
    SELECT DISTINCT unnest([src, dst]) AS airport, unnest([dst, src]) AS other
    FROM legs WHERE src <> dst
),
corners AS (
    SELECT a.airport, count(*) AS found
    FROM links a JOIN links b ON a.airport = b.airport AND a.other < b.other
    JOIN links c ON c.airport = a.other AND c.other = b.other
    GROUP BY a.airport
)
SELECT airport, count(*) AS neighbours, coalesce(max(found), 0) AS triangles,
    2 * triangles / greatest(neighbours * (neighbours - 1), 1) AS clustering_coefficient
FROM links LEFT JOIN corners USING (airport) GROUP BY airport
"""

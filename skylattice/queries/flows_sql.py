"""DuckDB equivalents of the ``flows`` queries that can be expressed in SQL."""

from skylattice.queries.defaults import BUSIEST_AIRPORT
from skylattice.queries.shared_sql import EDGES

WIDEST_ROUTES = f"""
WITH RECURSIVE {EDGES},
widest (airport, bottleneck) USING KEY (airport) AS (
    SELECT dst, seats FROM edges WHERE src = '{BUSIEST_AIRPORT}'
    UNION ALL
    SELECT dst, max(least(w.bottleneck, seats))
    FROM widest w JOIN edges ON src = w.airport
    LEFT JOIN recurring.widest known ON known.airport = dst
    WHERE known.airport IS NULL OR least(w.bottleneck, seats) > known.bottleneck
    GROUP BY dst
)
SELECT airport, bottleneck, seats AS direct_capacity
FROM widest LEFT JOIN edges ON src = '{BUSIEST_AIRPORT}' AND dst = airport
WHERE airport <> '{BUSIEST_AIRPORT}'
"""

"""Geographic views of traffic: region-to-region totals, and point and line geometries for maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from skylattice.functions.geo import is_on_globe
from skylattice.functions.text import empty_as_null
from skylattice.operators.components import with_endpoint_values
from skylattice.operators.edges import ROUTE, legs, to_undirected
from skylattice.operators.flights import airport_cities
from skylattice.operators.geocoding import geocode, with_positions
from skylattice.plans.checkpoints import save
from skylattice.plans.graph import Graph

UNKNOWN_REGION = "unknown"


def region_traffic(flights: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate flights, routes and seats per region pair, and find the route with the most seats.

    Flights are aggregated by route before joining the register. Null and negative seats count as 0.
    """
    total_seats = F.sum(greatest("seats", lit(0))).alias("seats")
    routes = legs(flights).groupBy(*ROUTE).agg(count("*").alias("records"), total_seats)
    enriched_routes = with_positions(
        routes, register, {"origin": "src", "destination": "dst"}
    )
    region_cols = [
        coalesce(empty_as_null(col(name)), lit(UNKNOWN_REGION)).alias(name)
        for name in ("origin_region", "destination_region")
    ]
    busiest_route = F.min(struct(-col("seats"), *ROUTE))
    return enriched_routes.groupBy(*region_cols).agg(
        F.sum("records").alias("records"),
        count("*").alias("routes"),
        F.sum("seats").alias("seats"),
        busiest_route.src.alias("busiest_src"),
        busiest_route.dst.alias("busiest_dst"),
        F.max("seats").alias("busiest_seats"),
    )


class RouteMap:
    """Map of flights between different airports, located via the register or geocoded by city.

    Positions are ``[longitude, latitude]`` arrays, and ``records`` counts flights in both directions.
    """

    def __init__(self, flights: DataFrame, register: DataFrame, gazetteer: DataFrame):
        record_count = count("*").alias("records")
        self._links = Graph(
            to_undirected(legs(flights)).groupBy(*ROUTE).agg(record_count)
        )
        endpoints = self._links.edges.select(
            explode(array(*ROUTE)).alias("airport_code"), "records"
        )
        airport_counts = endpoints.groupBy("airport_code").agg(
            F.sum("records").alias("records")
        )

        has_valid_coords = is_on_globe(col("latitude"), col("longitude"))
        registered = register.filter(has_valid_coords).withColumn(
            "outcome", lit("registered")
        )
        unmatched = airport_counts.join(registered, "airport_code", "left_anti")
        to_geocode = save(unmatched.join(airport_cities(flights), "airport_code")).frame
        airports = airport_counts.join(registered, "airport_code").unionByName(
            geocode(to_geocode, gazetteer), True
        )
        is_usable = has_valid_coords & (col("outcome") != "failed")
        position = when(is_usable, array("longitude", "latitude"))
        output_cols = [
            "airport_code",
            "records",
            "lookup_text",
            "outcome",
            position.alias("position"),
        ]
        self._airports = save(airports.select(*output_cols))

    def points(self) -> DataFrame:
        """Return ``(airport, records, coordinates)`` for every airport with a valid position."""
        located = self._airports.frame.filter("position IS NOT NULL")
        return located.selectExpr(
            "airport_code AS airport", "records", "position AS coordinates"
        )

    def lines(self) -> DataFrame:
        """Return ``(airport_a, airport_b, records, coordinates)`` per edge between located airports."""
        positions = self.points().selectExpr(
            "airport AS node", "coordinates AS position"
        )
        return with_endpoint_values(
            self._links, self._airports.view(positions), "position"
        ).selectExpr(
            "src AS airport_a",
            "dst AS airport_b",
            "records",
            "array(src_position, dst_position) AS coordinates",
        )

    def unplaced(self) -> DataFrame:
        """Return ``(airport, records, lookup_text, reason)`` for airports without a position.

        ``reason`` is one of ``not_found``, ``failed`` or ``unusable``.
        """
        reason = "if(outcome = 'found', 'unusable', outcome) AS reason"
        unlocated = self._airports.frame.filter("position IS NULL")
        return unlocated.selectExpr(
            "airport_code AS airport", "records", "lookup_text", reason
        )

"""City-to-city route queries for travel on or after a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.jobs.paths import find_best_routes, plan_arrivals
from skylattice.operators import routes
from skylattice.operators.flights import filter_date_window
from skylattice.plans.checkpoints import keep_result_only
from skylattice.queries.defaults import (
    BUSIEST_CITY,
    BUSIEST_DAY,
    BUSIEST_NEW_DAY,
    REMOTE_CITY,
)
from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import load, table_path, table_paths


def best_routes(
    spark: SparkSession,
    data_dir: str,
    day: str = BUSIEST_NEW_DAY,
    origin_city: str = BUSIEST_CITY,
    destination_city: str = REMOTE_CITY,
) -> DataFrame:
    """Find the five shortest routes between two cities on ``day``, using the raw flight files."""
    input_path = table_path(data_dir, "flight_lines")
    return find_best_routes(spark, input_path, day, origin_city, destination_city)


@keep_result_only
def best_routes_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five shortest routes for each route request."""
    return routes.best_routes_for_requests(
        load(spark, data_dir, "flights"), load(spark, data_dir, "route_requests")
    )


@keep_result_only
def city_route_matrix(
    spark: SparkSession, data_dir: str, day: str = BUSIEST_DAY
) -> DataFrame:
    """Return the shortest route's airports and distance per connected city pair on ``day``."""
    daily_flights = filter_date_window(load(spark, data_dir, "flights"), day, day)
    return (
        routes.CityRoutes(routes.timetable(daily_flights)).shortest().drop("fly_date")
    )


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival date for each route request, allowing waits for later flights."""
    input_paths = table_paths(data_dir, "flights", "route_requests")
    return plan_arrivals(spark, *input_paths, new_scratch_path(spark, "arrivals"))

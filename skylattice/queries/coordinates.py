"""Queries for the airport register, geocoding and route maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.jobs import coordinates as jobs
from skylattice.jobs.maps import propose_links, publish_map
from skylattice.operators import maps
from skylattice.operators.geocoding import lookup_outcomes
from skylattice.sources.airport_files import parse_airport_list
from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import load, table_paths


def airports_without_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports in the flight data that need geocoding, with their cities."""
    input_paths = table_paths(data_dir, "flights", "airport_coordinates")
    return jobs.list_missing_airports(
        spark, *input_paths, new_scratch_path(spark, "missing-airports")
    )


def geocode_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the airport lists into a coordinate file, using the best match for each city."""
    input_paths = table_paths(data_dir, "airport_list_lines", "gazetteer")
    return jobs.geocode_lists(spark, *input_paths, new_scratch_path(spark, "geocoded"))


def geocode_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct geocoding lookups for the airport lists and their outcomes."""
    entries_df = parse_airport_list(load(spark, data_dir, "airport_list_lines"))
    return lookup_outcomes(entries_df, load(spark, data_dir, "gazetteer"))


def load_coordinate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the manually edited coordinate files and return the updated register."""
    input_paths = table_paths(data_dir, "coordinate_lines", "airport_coordinates")
    return jobs.load_coordinates(
        spark, *input_paths, new_scratch_path(spark, "register")
    )


def backfill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode airports that have flights but no coordinates and return the updated register."""
    input_paths = table_paths(data_dir, "flights", "airport_coordinates", "gazetteer")
    return jobs.backfill_register(
        spark, *input_paths, new_scratch_path(spark, "register")
    )


def flights_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flight with the region and coordinates of its origin and destination."""
    input_paths = table_paths(data_dir, "flights", "airport_coordinates")
    return jobs.enrich_flights(spark, *input_paths, new_scratch_path(spark, "enriched"))


def register_geocoded_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the airport lists, upsert the results and return the updated register."""
    input_paths = table_paths(
        data_dir, "airport_list_lines", "gazetteer", "airport_coordinates"
    )
    return jobs.register_lists(spark, *input_paths, new_scratch_path(spark, "register"))


def region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight, route and seat totals and the busiest route for each pair of regions."""
    coordinates_df = load(spark, data_dir, "airport_coordinates")
    return maps.region_traffic(load(spark, data_dir, "flights"), coordinates_df)


def publish_route_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a GeoJSON map and read back its airport points and route lines."""
    input_paths = table_paths(data_dir, "flights", "airport_coordinates", "gazetteer")
    return publish_map(spark, *input_paths, new_scratch_path(spark, "map"))


def connect_isolated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the shortest new route from each isolated component to the largest component."""
    input_paths = table_paths(
        data_dir, "flights", "coordinate_lines", "airport_coordinates"
    )
    return propose_links(spark, *input_paths)

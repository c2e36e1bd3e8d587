"""Ingestion, audit and extract queries for flight files and flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.jobs.ingest import ingest_flights
from skylattice.operators import flights, quality
from skylattice.queries.defaults import MONTH_END, MONTH_START
from skylattice.sources.flight_files import parse_flight_lines, get_rejected_lines
from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import load, table_path


def ingest_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw flight files into a typed flight table, quarantining invalid lines."""
    input_path = table_path(data_dir, "flight_lines")
    return ingest_flights(spark, input_path, new_scratch_path(spark, "ingest"))


def flight_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, skipped and rejected lines in each flight file."""
    return quality.file_audit(parse_flight_lines(load(spark, data_dir, "flight_lines")))


def rejected_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that ingestion would quarantine, with file, line number and reason."""
    return get_rejected_lines(parse_flight_lines(load(spark, data_dir, "flight_lines")))


def flight_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and late-arriving flight records per month."""
    return quality.quality_profile(load(spark, data_dir, "flights"))


def flights_in_window(
    spark: SparkSession, data_dir: str, start: str = MONTH_START, end: str = MONTH_END
) -> DataFrame:
    """Return the flights between distinct airports within an inclusive date range."""
    filtered_flights = flights.filter_date_window(
        load(spark, data_dir, "flights"), start, end
    )
    return flights.filter_valid_endpoints(filtered_flights).select(
        "flight_id", "origin_airport", "destination_airport", "fly_date"
    )


def city_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports serving each city, with departure and arrival counts."""
    return flights.city_airports(load(spark, data_dir, "flights"))


def route_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's latest distance with its median and great-circle distances."""
    return quality.distance_audit(
        load(spark, data_dir, "flights"), load(spark, data_dir, "airport_coordinates")
    )

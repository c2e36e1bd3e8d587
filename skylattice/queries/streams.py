"""Queries that run the streaming jobs until all input in the data directory is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import table_paths
from skylattice.streaming import feed, files, requests


def stream_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily departures per airport from incoming flight files."""
    input_paths = table_paths(data_dir, "flight_lines")
    return files.follow_flight_files(
        spark, *input_paths, new_scratch_path(spark, "departures")
    )


def stream_geocode_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode incoming airport lists, keeping the latest coordinates for each airport."""
    input_paths = table_paths(data_dir, "airport_list_lines", "gazetteer")
    return files.follow_airport_lists(
        spark, *input_paths, new_scratch_path(spark, "geocode-queue")
    )


def stream_edge_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert routes from the flight feed into the edge table."""
    input_paths = table_paths(data_dir, "flight_feed")
    return feed.follow_edges(spark, *input_paths, new_scratch_path(spark, "feed-edges"))


def stream_airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update degrees and hub status as the feed adds routes to the historical graph."""
    input_paths = table_paths(data_dir, "flight_feed", "flights")
    return feed.follow_degrees(
        spark, *input_paths, new_scratch_path(spark, "feed-degrees")
    )


def stream_weekly_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network size and density over sliding seven-day windows of the feed."""
    input_paths = table_paths(data_dir, "flight_feed")
    return feed.follow_density(
        spark, *input_paths, new_scratch_path(spark, "feed-density")
    )


def stream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge connected components as the feed adds routes."""
    input_paths = table_paths(data_dir, "flight_feed", "flights")
    return feed.follow_components(
        spark, *input_paths, new_scratch_path(spark, "feed-components")
    )


def stream_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest distance for each incoming request, or the reason no route was found."""
    input_paths = table_paths(data_dir, "route_requests", "flights")
    return requests.follow_requests(
        spark, *input_paths, new_scratch_path(spark, "answers")
    )

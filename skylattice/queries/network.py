"""Queries for airport degrees, hubs, network density and degree distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.jobs.network import profile_airports, report_network
from skylattice.operators import degrees, distributions
from skylattice.operators.degrees import HUB_PERCENTILE
from skylattice.operators.distributions import DEGREE_LIMIT
from skylattice.operators.edges import route_edges
from skylattice.operators.flights import with_month
from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import load, table_path, table_paths


def network_report(
    spark: SparkSession,
    data_dir: str,
    hub_percentile: float = HUB_PERCENTILE,
    degree_limit: int = DEGREE_LIMIT,
) -> DataFrame:
    """Return a single-row summary of network size, density and hubs."""
    flights_path = table_path(data_dir, "flights")
    output_dir = new_scratch_path(spark, "report")
    return report_network(spark, flights_path, output_dir, hub_percentile, degree_limit)


def airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's in-degree, out-degree, total degree and degree centrality."""
    return degrees.with_degree_centrality(_load_degrees(spark, data_dir))


def hub_table(
    spark: SparkSession, data_dir: str, percentile: float = HUB_PERCENTILE
) -> DataFrame:
    """Rank the airports above the given percentile of total degree, highest degree first."""
    edges = route_edges(load(spark, data_dir, "flights"))
    return degrees.hub_table(degrees.hub_status(edges, percentile))


def degree_histogram(
    spark: SparkSession, data_dir: str, limit: int = DEGREE_LIMIT
) -> DataFrame:
    """Build auto-binned histograms of in, out and total degrees up to ``limit``."""
    frequencies = distributions.degree_frequencies(
        _load_degrees(spark, data_dir), limit
    )
    histogram = distributions.whole_number_histogram(frequencies)
    return histogram.withColumnRenamed("measure", "degree_kind")


def degree_density_curve(
    spark: SparkSession, data_dir: str, limit: int = DEGREE_LIMIT
) -> DataFrame:
    """Compute kernel density estimates of in, out and total degrees up to ``limit``."""
    frequencies = distributions.degree_frequencies(
        _load_degrees(spark, data_dir), limit
    )
    return distributions.density_curve(frequencies).withColumnRenamed(
        "measure", "degree_kind"
    )


def monthly_network_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly network size, density and counts of opened and closed routes."""
    return degrees.monthly_trend(_load_monthly_edges(spark, data_dir))


def monthly_hub_changes(
    spark: SparkSession, data_dir: str, percentile: float = HUB_PERCENTILE
) -> DataFrame:
    """Return the airports that gain, keep or lose hub status month over month."""
    return degrees.monthly_hub_changes(_load_monthly_edges(spark, data_dir), percentile)


def publish_airport_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each airport's degrees, hub status, component, PageRank and coordinates."""
    input_paths = table_paths(data_dir, "flights", "airport_coordinates")
    return profile_airports(spark, *input_paths, new_scratch_path(spark, "profiles"))


def _load_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.degrees(route_edges(load(spark, data_dir, "flights")))


def _load_monthly_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_edges(with_month(load(spark, data_dir, "flights")), ["month_start"])

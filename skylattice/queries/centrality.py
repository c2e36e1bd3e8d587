"""Centrality measures for airports and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.jobs import paths as jobs
from skylattice.operators import centrality, distributions
from skylattice.operators import pagerank as ranking
from skylattice.operators.edges import length_edges, route_edges
from skylattice.operators.flights import with_month
from skylattice.operators.trips import Trips
from skylattice.plans.checkpoints import keep_result_only
from skylattice.plans.graph import Graph
from skylattice.queries.defaults import REMOTE_AIRPORT
from skylattice.sources.folders import new_scratch_path
from skylattice.sources.tables import load, table_path


def compare_centralities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five airports for each of the four centrality measures."""
    flights_path = table_path(data_dir, "flights")
    return jobs.compare_centralities(
        spark, flights_path, new_scratch_path(spark, "centralities")
    )


def airport_centrality(
    spark: SparkSession, data_dir: str, airport: str = REMOTE_AIRPORT
) -> DataFrame:
    """Compute one airport's four centrality measures over the full network."""
    return jobs.score_airport(spark, table_path(data_dir, "flights"), airport)


@keep_result_only
def betweenness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shortest paths through each airport, using one path per ordered pair."""
    return centrality.betweenness(_trips(spark, data_dir))


@keep_result_only
def route_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shortest paths using each route and flag routes with a shorter indirect path."""
    return centrality.route_betweenness(_trips(spark, data_dir))


@keep_result_only
def closeness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's closeness, reachable airport count and farthest distance."""
    return centrality.closeness(_trips(spark, data_dir))


@keep_result_only
def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 100 iterations of PageRank without redistributing the rank of dangling nodes."""
    return ranking.pagerank(Graph(route_edges(load(spark, data_dir, "flights"))))


@keep_result_only
def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank as a probability, redistributing dangling-node rank to all airports."""
    return ranking.converged_pagerank(
        Graph(route_edges(load(spark, data_dir, "flights")))
    )


@keep_result_only
def monthly_pagerank_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five airports by PageRank in each month's route graph."""
    group_cols = ["month_start"]
    monthly_graph = Graph(
        route_edges(with_month(load(spark, data_dir, "flights")), group_cols),
        group_cols,
    )
    return centrality.top_airports(
        ranking.pagerank(monthly_graph), group_cols, "pagerank"
    )


@keep_result_only
def centrality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per airport with all four centrality measures."""
    return centrality.centrality_table(_trips(spark, data_dir))


def centrality_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each centrality measure with 20 equal-width bins."""
    return distributions.histogram(_centrality_frequencies(spark, data_dir))


def centrality_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each centrality measure."""
    return distributions.density_curve(_centrality_frequencies(spark, data_dir))


def centrality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the four centrality measures across airports."""
    return centrality.measure_correlations(centrality_table(spark, data_dir))


def _trips(spark: SparkSession, data_dir: str) -> Trips:
    return Trips(Graph(length_edges(load(spark, data_dir, "flights"))))


def _centrality_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.frequencies(
        centrality_table(spark, data_dir), centrality.MEASURES
    )

"""Undirected graph queries: articulation points, bridges, spanning forest, triangles, k-cores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.operators.cohesion import Triangles, core_numbers
from skylattice.operators.edges import legs, length_edges
from skylattice.operators.forests import backbone
from skylattice.operators.weak_points import WeakPoints
from skylattice.plans.checkpoints import keep_result_only
from skylattice.sources.tables import load


@keep_result_only
def critical_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articulation points and the number of airports disconnected by removing each."""
    return WeakPoints(legs(load(spark, data_dir, "flights"))).airports()


@keep_result_only
def critical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridges and the number of airports disconnected by removing each."""
    return WeakPoints(legs(load(spark, data_dir, "flights"))).links()


@keep_result_only
def network_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum spanning forest of the network, weighted by distance."""
    return backbone(length_edges(load(spark, data_dir, "flights")))


@keep_result_only
def airport_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triangle count and local clustering coefficient of each airport."""
    return Triangles(legs(load(spark, data_dir, "flights"))).per_airport()


@keep_result_only
def airport_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's core number from the k-core decomposition of the network."""
    return core_numbers(legs(load(spark, data_dir, "flights")))

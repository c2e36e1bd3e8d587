"""Jobs that find minimum cuts, bridges and articulation points. Output tables are versioned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.operators.cuts import CityCut, MinimumCut, PairCuts
from skylattice.operators.edges import capacity_edges, legs, unit_edges
from skylattice.operators.weak_points import WeakPoints
from skylattice.plans.checkpoints import discarding, keep_result_only
from skylattice.sources.flight_records import read_flights, read_network
from skylattice.sources.tables import read_table, require_columns
from skylattice.sources.versioned import publish_version


@discarding()
def split_pairs(
    spark: SparkSession, flights: str, capacity: str, pairs: str, output_dir: str
) -> DataFrame:
    """Find the minimum-capacity cut between each listed pair of airports.

    ``capacity`` names a numeric column required in every flight file, such as seats; fractional
    values are exact to 18 decimal places. Writes ``sides``, each airport's side of each cut, and
    ``cut``, the cut edges. Returns ``cut``.
    """
    flights_df = read_flights(spark, flights, numbers=[capacity.lower()])
    cuts = PairCuts(
        capacity_edges(flights_df, capacity), read_table(spark, pairs, "airport_pairs")
    )
    publish_version(cuts.sides(), output_dir, "sides")
    return publish_version(cuts.cut_edges(), output_dir, "cut")


@discarding()
def split_cities(
    spark: SparkSession,
    flights: str,
    origin_city: str,
    destination_city: str,
    output_dir: str,
) -> DataFrame:
    """Find the minimum cut from one city's airports to another's, weighted by seats per day.

    Writes ``sides``, each airport's side of the cut, and ``cut``, the cut edges. Returns ``cut``.
    """
    flights_df = read_flights(spark, flights, numbers=["seats"])
    require_columns(flights_df, flights, "origin_city", "destination_city", "fly_date")
    cut = CityCut(flights_df, origin_city, destination_city)
    publish_version(cut.sides(), output_dir, "sides")
    return publish_version(cut.cut_edges(), output_dir, "cut")


@keep_result_only
def profile_sides(
    spark: SparkSession, flights: str, source: str, sink: str
) -> DataFrame:
    """Profile the two subgraphs left by an unweighted minimum cut between two airports."""
    return MinimumCut(
        unit_edges(read_network(spark, flights)), source, sink
    ).side_profiles()


@discarding()
def find_weak_points(spark: SparkSession, flights: str, output_dir: str) -> DataFrame:
    """Find articulation points and bridges: airports and links whose removal splits a component.

    Writes ``critical_links`` and ``critical_airports``. Returns ``critical_airports``.
    """
    weak_points = WeakPoints(legs(read_network(spark, flights)))
    publish_version(weak_points.links(), output_dir, "critical_links")
    return publish_version(weak_points.airports(), output_dir, "critical_airports")

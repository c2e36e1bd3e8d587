"""Jobs that analyse the network as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skylattice.operators import distributions
from skylattice.operators.components import weak_components
from skylattice.operators.cuts import MinimumCut
from skylattice.operators.degrees import (
    HUB_PERCENTILE,
    degrees,
    hub_status,
    hub_table,
    network_summary,
    with_hub_status,
)
from skylattice.operators.edges import (
    ROUTE,
    legs,
    length_edges,
    route_edges,
    seat_edges,
    unit_edges,
)
from skylattice.operators.flights import as_date, filter_valid_endpoints
from skylattice.operators.fragmentation import component_summary
from skylattice.operators.pagerank import pagerank
from skylattice.operators.paths import shortest_distances, select_source
from skylattice.operators.sketches import day_summaries, window_estimates
from skylattice.plans.background import alongside
from skylattice.plans.checkpoints import discarding, keep_result_only
from skylattice.plans.graph import Graph
from skylattice.plans.sizing import small_broadcasts
from skylattice.sources.airport_files import read_register
from skylattice.sources.flight_records import read_flights, read_network, read_window
from skylattice.sources.tables import (
    compute_fingerprint,
    publish,
    publish_once,
    read_table,
    require_columns,
)
from skylattice.sources.versioned import VersionedTable, publish_version

_PROFILE_SCHEMA = (
    "airport string, in_degree bigint, out_degree bigint, is_hub boolean, component string, "
    "pagerank double, region string, latitude double, longitude double"
)


@discarding()
def report_network(
    spark: SparkSession,
    flights: str,
    output_dir: str,
    hub_percentile: float = HUB_PERCENTILE,
    degree_limit: int = distributions.DEGREE_LIMIT,
) -> DataFrame:
    """Summarise the network's size, density and hubs in one row.

    Writes the supporting tables ``degrees`` and ``hubs``, plus ``degree_histogram`` and
    ``degree_density_curve`` for degrees up to ``degree_limit``.
    """
    edges = route_edges(read_network(spark, flights))
    degrees_df = publish(degrees(edges), output_dir, "degrees")
    hub_status_df = with_hub_status(degrees_df, hub_percentile)
    publish(hub_table(hub_status_df), output_dir, "hubs")
    frequencies = distributions.degree_frequencies(degrees_df, degree_limit)
    tables = {
        "degree_histogram": distributions.whole_number_histogram(frequencies),
        "degree_density_curve": distributions.density_curve(frequencies),
    }
    for name, df in tables.items():
        publish(df.withColumnRenamed("measure", "degree_kind"), output_dir, name)
    return network_summary(hub_status_df)


@keep_result_only
def find_components(
    spark: SparkSession,
    flights: str,
    start: str,
    end: str,
    keep_self_loops: bool = False,
) -> DataFrame:
    """Summarise weakly connected components for flights from ``start`` to ``end``, inclusive.

    With ``keep_self_loops``, an airport that has only self-loops counts as its own component.
    """
    return component_summary(
        _compute_component_membership(spark, flights, start, end, keep_self_loops)
    )


@discarding()
def label_components(
    spark: SparkSession,
    flights: str,
    start: str,
    end: str,
    output_dir: str,
    keep_self_loops: bool = False,
) -> DataFrame:
    """Write the components from ``find_components`` to ``membership``, one row per airport."""
    membership = _compute_component_membership(
        spark, flights, start, end, keep_self_loops
    )
    return publish(membership, output_dir, "membership")


@discarding()
def label_network(spark: SparkSession, flights: str, output_dir: str) -> DataFrame:
    """Write the network's weakly connected components across all dates to ``membership``."""
    membership = weak_components(legs(read_network(spark, flights))).membership()
    return publish(membership, output_dir, "membership")


@discarding()
def split_network(
    spark: SparkSession,
    flights: str,
    source: str,
    sink: str,
    output_dir: str,
    by_seats: bool = False,
) -> DataFrame:
    """Find the minimum cut: the fewest routes whose removal disconnects ``sink`` from ``source``.

    With ``by_seats``, the cut minimises total seats instead, reported per route as ``capacity``.
    Writes ``sides``, each airport's side of the cut, and ``cut``, the cut edges. Returns ``cut``.
    """
    flights_df = read_network(spark, flights)
    edges = (
        seat_edges(require_columns(flights_df, flights, "seats"))
        if by_seats
        else unit_edges(flights_df)
    )
    cut = MinimumCut(edges, source, sink)
    publish(cut.sides(), output_dir, "sides")
    cut_edges = cut.cut_edges()
    return publish(
        cut_edges if by_seats else cut_edges.drop("capacity"), output_dir, "cut"
    )


@discarding()
def analyse_graph(
    spark: SparkSession,
    graph_dir: str,
    origin: str,
    source: str,
    sink: str,
    output_dir: str,
) -> DataFrame:
    """Compute degrees, components, shortest paths, PageRank and a minimum cut on a stored graph.

    Writes ``analysis``, with each airport's distance from ``origin`` and its side of the cut
    between ``source`` and ``sink``. The graph is read once, so all five use the same snapshot.
    """
    graph = Graph(length_edges(read_network(spark, graph_dir)))
    with small_broadcasts(spark), alongside(graph, pagerank) as pagerank_future:
        distances = shortest_distances(graph, select_source(graph, origin)).frame
        metric_dfs = [
            weak_components(graph.edges).membership(),
            distances.selectExpr("node AS airport", "distance"),
            MinimumCut(
                graph.edges.selectExpr(*ROUTE, "1L AS capacity"), source, sink
            ).sides(),
            pagerank_future.result(),
        ]
    airports = degrees(graph.edges)
    for metric_df in metric_dfs:
        airports = airports.join(metric_df, "airport", "left")
    columns = ["airport", "total_degree", "component", "distance", "pagerank", "side"]
    return publish_version(airports.select(*columns), output_dir, "analysis")


def summarise_days(spark: SparkSession, flights: str, summary_dir: str) -> DataFrame:
    """Write one compact, mergeable sketch of the network per day."""
    return publish(day_summaries(read_flights(spark, flights)), summary_dir, "days")


def estimate_windows(spark: SparkSession, summary_dir: str, windows: str) -> DataFrame:
    """Estimate size and density for a table of date windows from stored daily summaries."""
    summaries = spark.read.parquet(f"{summary_dir}/days")
    return window_estimates(summaries, read_table(spark, windows, "date_windows"))


def profile_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table published by ``profile_airports``."""
    return VersionedTable(spark, f"{output_dir}/profiles", _PROFILE_SCHEMA)


@discarding()
def profile_airports(
    spark: SparkSession, flights: str, register: str, output_dir: str
) -> DataFrame:
    """Publish degrees, hub status, component, PageRank and coordinates for every airport.

    The graph and each metric are checkpointed under ``stages`` as they finish. A restart on the
    same flight files reuses them, while changed files trigger a full recompute. Readers of
    ``profiles`` see the new table only once it is complete.
    """
    stages_dir = f"{output_dir}/stages/{compute_fingerprint(spark, flights)}"
    edges = publish_once(
        spark, stages_dir, "edges", lambda: route_edges(read_network(spark, flights))
    )
    metric_builders = {
        "degrees": lambda: hub_status(edges),
        "components": lambda: weak_components(edges).membership(),
        "pagerank": lambda: pagerank(Graph(edges)),
    }
    profiles, *metric_dfs = (
        publish_once(spark, stages_dir, *stage) for stage in metric_builders.items()
    )
    for metric_df in metric_dfs:
        profiles = profiles.join(metric_df, "airport")
    positions = read_register(spark, register)
    table = profile_table(spark, output_dir)
    table.replace(
        profiles.join(positions, col("airport") == col("airport_code"), "left")
    )
    return table.read()


def _compute_component_membership(
    spark: SparkSession, flights: str, start: str, end: str, keep_self_loops: bool
) -> DataFrame:
    flights_df = read_window(spark, flights, as_date(start), as_date(end))
    filtered_flights = (
        flights_df if keep_self_loops else filter_valid_endpoints(flights_df)
    )
    return weak_components(legs(filtered_flights)).membership()

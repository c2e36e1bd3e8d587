"""Tests for degrees, hubs, centrality measures and their distributions."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from skylattice.errors import NotSettledError, UnknownAirportError
from skylattice.operators import centrality, degrees, distributions
from skylattice.operators.pagerank import converged_pagerank, pagerank
from skylattice.operators.trips import Trips
from skylattice.plans.sizing import TASK_ROWS, settings
from tests import brute_force
from tests.support import (
    as_dict,
    frame,
    create_weighted_graph,
    generate_edges,
    collect_rows,
)


def test_betweenness_and_closeness_match_brute_force(spark, either_way):
    edges = generate_edges(seed=2)
    paths = brute_force.all_shortest_paths(edges)
    trips = Trips(create_weighted_graph(spark, edges))
    path_counts = as_dict(centrality.betweenness(trips), "airport", "paths_through")
    zero_counts = dict.fromkeys(brute_force.nodes_of(edges), 0)
    assert path_counts == zero_counts | brute_force.paths_through(paths)
    closeness = as_dict(centrality.closeness(trips), "airport", "closeness_centrality")
    assert closeness == pytest.approx(brute_force.closeness(paths))


def test_sources_are_batched_and_partitioned_by_output_size(spark):
    edges = {
        edge: 1 + n % 3 for n in range(150) for edge in (("H", f"S{n}"), (f"S{n}", "H"))
    }
    paths = brute_force.all_shortest_paths(edges)
    rows_per_task = []
    row_budget = len(paths) // (20 * spark.sparkContext.defaultParallelism)

    def compute_batch_reach(batch):
        assert not any(
            os.path.exists(directory.removeprefix("file:"))
            for directory in checkpoint_dirs
        )
        checkpoint_dirs.extend(batch.distances.folders)
        partition_counts_df = batch.distances.frame.groupBy(
            spark_partition_id()
        ).count()
        rows_per_task.append([count for _, count in collect_rows(partition_counts_df)])
        return centrality.reach_of_sources(batch)

    with settings(spark, {TASK_ROWS: str(row_budget)}):
        checkpoint_dirs = []
        trips = Trips(create_weighted_graph(spark, edges))
        closeness_df = trips.numbering.per_airport(*trips.reduce(compute_batch_reach))
        path_counts = as_dict(centrality.betweenness(trips), "airport", "paths_through")
    assert len(rows_per_task) > 1 and sum(map(sum, rows_per_task)) == len(paths)
    # A search is never split across tasks, so a task may exceed its row budget by a few searches.
    assert max(map(max, rows_per_task)) <= row_budget + 5 * 151
    actual = as_dict(closeness_df, "airport", "closeness_centrality")
    assert actual == pytest.approx(brute_force.closeness(paths))
    assert path_counts["H"] == sum(path_counts.values()) == 150 * 149


def test_betweenness_on_path_longer_than_checkpoint_interval(spark):
    edges = {(f"C{n:02}", f"C{n + 1:02}"): 1 for n in range(20)}
    actual = sorted(
        collect_rows(centrality.betweenness(Trips(create_weighted_graph(spark, edges))))
    )
    assert actual == [
        (f"C{n:02}", n * (20 - n), n * (20 - n) / (20 * 19)) for n in range(21)
    ]


def test_pagerank_matches_matrix_power_iteration(spark, either_way):
    edges = generate_edges(seed=3)
    codes = sorted(brute_force.nodes_of(edges))
    transition_matrix = np.array(
        [[(src, dst) in edges for src in codes] for dst in codes], dtype=float
    )
    transition_matrix /= np.maximum(transition_matrix.sum(axis=0), 1)
    ranks = np.full(len(codes), 1 / len(codes))
    for _ in range(23):
        ranks = 0.1 / len(codes) + 0.9 * transition_matrix @ ranks
    result_df = pagerank(
        create_weighted_graph(spark, edges), damping=0.9, iterations=23
    )
    expected = dict(zip(codes, ranks))
    assert as_dict(result_df, "airport", "pagerank") == pytest.approx(
        expected, rel=1e-12
    )
    assert ranks.sum() < 1


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(NotSettledError):
        converged_pagerank(
            create_weighted_graph(spark, "A>B B>A C>A"), max_iterations=3
        )


def test_unknown_airport_error_includes_airport_code(spark):
    with pytest.raises(UnknownAirportError, match="ZZZ"):
        centrality.airport_centrality(create_weighted_graph(spark, "A>B"), "ZZZ")


def test_ranking_ignores_float_noise_beyond_nine_digits(spark):
    rows = [
        ("m", "B", 0.3 + 1e-12),
        ("m", "A", 0.3),
        ("m", "0", None),
        ("m", "C", 0.300000001),
    ]
    scores_df = frame(spark, rows, "measure string, airport string, score double")
    airport_by_rank = as_dict(
        centrality.top_airports(scores_df, ["measure"], "score"), "place", "airport"
    )
    assert airport_by_rank == {1: "C", 2: "A", 3: "B", 4: "0"}


def test_constant_measure_has_null_correlation_empty_density_curve_and_one_bin(spark):
    rows = [(0.0, 1.0, 3.0, 0.25), (1.0, 3.0, 2.0, 0.25 + 1e-15), (2.0, 5.0, 1.0, 0.25)]
    measures_df = frame(
        spark, rows, ", ".join(f"{name} double" for name in centrality.MEASURES)
    )
    coefficients = [
        row[2]
        for row in sorted(collect_rows(centrality.measure_correlations(measures_df)))
    ]
    assert coefficients == pytest.approx([1.0, -1.0, None, -1.0, None, None])
    frequencies = distributions.frequencies(measures_df, ["pagerank"])
    assert distributions.density_curve(frequencies).isEmpty()
    assert collect_rows(distributions.histogram(frequencies)) == [
        ("pagerank", 0, 0.25, 0.25 + 1e-15, 3)
    ]


def test_hub_degree_strictly_exceeds_interpolated_percentile(spark):
    airports_df = frame(
        spark, zip("ABCD", (1, 2, 3, 10)), "airport string, total_degree bigint"
    )
    hubs = collect_rows(degrees.hub_table(degrees.with_hub_status(airports_df)))
    assert hubs == [(1, "D", 10, pytest.approx(7.9))]
    assert degrees.with_hub_status(airports_df, 100).filter("is_hub").isEmpty()
    with pytest.raises(ValueError, match="percentile"):
        degrees.with_hub_status(airports_df, 101)


def test_degrees_and_summary_for_single_self_loop(spark):
    edges = create_weighted_graph(spark, "A>A").edges
    assert collect_rows(degrees.with_degree_centrality(degrees.degrees(edges))) == [
        ("A", 1, 1, 2, None)
    ]
    assert collect_rows(degrees.network_summary(degrees.hub_status(edges))) == [
        (1, 1, 0.0, 2.0, 0)
    ]

"""Tests that iterative algorithms do not rebroadcast large tables through the driver per job."""

from __future__ import annotations

from itertools import combinations

import pytest

from skylattice.jobs import network
from skylattice.jobs.graphs import build_graph
from skylattice.operators import communities, pagerank
from skylattice.operators.sketches import estimate_reach
from skylattice.operators.trips import Trips
from skylattice.plans import propagation, sizing
from tests.awkward_data import write_tables
from tests.support import as_dict, parse_flight_rows, create_weighted_graph


@pytest.fixture
def plans_of(monkeypatch, capsys):
    """Return a function that captures the physical plans of a module's checkpoints.

    Sets the repeated-broadcast threshold to zero so every table is treated as large.
    """
    monkeypatch.setattr(sizing, "_REPEATED_BROADCAST_BYTES", 0)

    def capture_plans(module, metric_name):
        plans, original_save = [], module.save

        def explain_and_save(df, **metrics):
            if metric_name in metrics:
                df.explain()
                plans.append(capsys.readouterr().out)
            return original_save(df, **metrics)

        monkeypatch.setattr(module, "save", explain_and_save)
        return plans

    return capture_plans


def assert_no_broadcast(plans):
    assert plans and all(
        "Physical Plan" in plan and "Broadcast" not in plan for plan in plans
    )


def test_estimate_reach_does_not_broadcast_edges(spark, plans_of):
    plans = plans_of(propagation, "fresh")
    reach_df = estimate_reach(create_weighted_graph(spark, "A>B B>C"))
    assert as_dict(reach_df, "node", "reach") == {"A": 3, "B": 2, "C": 1}
    assert_no_broadcast(plans)


def test_pagerank_does_not_broadcast_edges(spark, plans_of):
    plans = plans_of(pagerank, "change")
    ranks_df = pagerank.pagerank(create_weighted_graph(spark, "A>B"), iterations=2)
    assert as_dict(ranks_df, "airport", "pagerank") == pytest.approx(
        {"A": 0.075, "B": 0.13875}
    )
    assert_no_broadcast(plans)


def test_analyse_graph_does_not_broadcast_stored_graph(spark, plans_of, tmp_path):
    data_dir = write_tables(tmp_path, {"flights": parse_flight_rows("A>B:2 B>C:3")})
    build_graph(spark, f"{data_dir}/flights.parquet", f"{data_dir}/graph")
    plans = plans_of(propagation, "fresh")
    result_df = network.analyse_graph(
        spark, f"{data_dir}/graph", "A", "A", "C", f"{data_dir}/out"
    )
    assert as_dict(result_df, "airport", "distance") == {"A": 0, "B": 2, "C": 5}
    assert_no_broadcast(plans)


def test_detect_communities_does_not_broadcast_memberships(spark, plans_of):
    plans = plans_of(communities, "gain")
    edges = dict.fromkeys(
        [*combinations("ABC", 2), *combinations("XYZ", 2), ("C", "X")], 1
    )
    communities_df = communities.detect_communities(
        create_weighted_graph(spark, edges).edges
    )
    assert as_dict(communities_df, "airport", "community") == dict(
        zip("ABCXYZ", "AAAXXX")
    )
    assert_no_broadcast(plans)


def test_reverse_reachability_search_does_not_broadcast_edges(spark, plans_of):
    plans = plans_of(propagation, "fresh")
    [block] = Trips(create_weighted_graph(spark, "A>B B>C C>D"), via="B").reduce(
        lambda block: block
    )
    assert_no_broadcast(plans)
    reachable_counts_df = block.distances.frame.groupBy("source").count()
    assert as_dict(reachable_counts_df, "source", "count") == {1: 4, 2: 3}


def test_pagerank_joins_final_ranks_to_airports_without_broadcast(
    spark, plans_of, capsys
):
    with sizing.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pagerank.pagerank(create_weighted_graph(spark, "A>B"), iterations=1).explain()
    assert_no_broadcast([capsys.readouterr().out])

"""Compare each study that has reference SQL against DuckDB, row by row."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from skylattice.queries.catalog import STUDIES
from tests.support import assert_matches_sql


def get_reference_sql(name: str) -> str | None:
    module_name = f"{STUDIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", [name for name in STUDIES if get_reference_sql(name)])
def test_study_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        STUDIES[name](spark, data_dir), data_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "best_routes",
        "best_routes_for_requests",
        "centrality_correlation",
        "components_for_windows",
        "geocode_airports",
        "leg_count_distribution",
        "network_report",
        "pagerank_converged",
        "pair_shortest_paths",
        "route_distance_audit",
        "shortest_route",
        "stream_airport_degrees",
        "stream_route_requests",
        "window_components",
    ],
)
def test_study_matches_reference_sql_with_no_flights(spark, empty_dir, name):
    assert_matches_sql(
        STUDIES[name](spark, empty_dir), empty_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "best_routes",
        "components_for_windows",
        "flights_with_coordinates",
        "geocode_airports",
        "monthly_hub_changes",
        "one_stop_connections",
        "route_distance_audit",
    ],
)
def test_study_matches_reference_sql_with_large_table_plans(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(
        STUDIES[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
    )


def test_every_study_has_reference_sql_or_dedicated_test():
    open_study_tests = import_module("tests.test_open_studies")
    for name in STUDIES:
        assert get_reference_sql(name) or hasattr(open_study_tests, f"test_{name}")

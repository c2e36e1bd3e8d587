"""Tests for batch job outputs and idempotency."""

from __future__ import annotations

from pathlib import Path

import pytest

from skylattice import cli
from skylattice.jobs import coordinates, graphs, ingest, network, paths
from skylattice.operators import searches
from skylattice.queries import centrality_sql, components_sql, network_sql, routes_sql
from skylattice.queries.defaults import (
    BUSIEST_CITY,
    BUSIEST_NEW_DAY,
    NEW_WEEK_END,
    NEW_WEEK_START,
    REMOTE_CITY,
)
from skylattice.sources.stored_graph import StoredGraph
from skylattice.sources.tables import table_path, table_paths
from tests.awkward_data import (
    COORDINATE_HEADER,
    FLIGHT_HEADER,
    generate_edge_case_tables,
)
from tests.support import (
    as_dict,
    assert_matches_sql,
    assert_same_rows,
    parse_feed_rows,
    parse_flight_rows,
    collect_rows,
    write_table,
)


def stored(spark, path: Path) -> list[tuple]:
    return collect_rows(spark.read.parquet(str(path)))


def text_of(directory: Path) -> list[str]:
    return [
        line
        for part in directory.glob("part*")
        for line in part.read_text("utf-8").splitlines()
    ]


def must_not_run(*arguments, **options):
    raise InterruptedError


@pytest.fixture
def flight_files(tmp_path):
    """Write the edge-case flight lines to text files and return their directory."""
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    for _, file_name, _, line in generate_edge_case_tables()["flight_lines"]:
        with open(input_dir / file_name, "a", encoding="utf-8") as file:
            print(line, file=file)
    return str(input_dir)


def test_ingest_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    # Synthetic lines, one for each validation outcome.
    lines = [
        FLIGHT_HEADER,
        "0530,B,,,5,2024-07-01",
        "",
        "A,B",
        ",B,,,5,2024-07-01",
        "A,B,,,5,soon",
    ]
    (tmp_path / "july.csv").write_text("\n".join(lines))
    for _ in range(2):
        flights_df = ingest.ingest_flights(
            spark, str(tmp_path / "july.csv"), str(tmp_path / "out")
        )
    assert [row[:3] for row in collect_rows(flights_df)] == [(1, "0530", "B")]
    quarantine_df = ingest.quarantine_table(spark, str(tmp_path / "out"))
    assert sorted(row[2:] for row in collect_rows(quarantine_df)) == [
        (4, lines[3], "bad_field_count"),
        (5, lines[4], "bad_airport"),
        (6, lines[5], "bad_date"),
    ]


def test_best_routes_from_text_files(spark, awkward_dir, flight_files):
    routes_df = paths.find_best_routes(
        spark, flight_files, BUSIEST_NEW_DAY, BUSIEST_CITY, REMOTE_CITY
    )
    assert_matches_sql(routes_df, awkward_dir, routes_sql.BEST_ROUTES)
    assert [row[0] for row in collect_rows(routes_df)] == [1, 2, 3, 4, 5]


def test_components_from_text_files_and_ingested_table(
    spark, awkward_dir, flight_files, tmp_path
):
    ingest.ingest_flights(spark, flight_files, str(tmp_path))
    summary_df = network.find_components(
        spark, flight_files, NEW_WEEK_START, NEW_WEEK_END
    )
    assert_matches_sql(summary_df, awkward_dir, components_sql.WINDOW_COMPONENTS)
    ingested_path = str(tmp_path / "lines")
    members_df = network.label_components(
        spark, ingested_path, NEW_WEEK_START, NEW_WEEK_END, str(tmp_path)
    )
    assert members_df.count() == sum(summary_df.first().component_sizes)


def test_wide_csv_and_ingested_table_build_same_graph(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "Fly_date,Crew,Origin_airport,Origin_city,Destination_airport,Destination_city,Distance\n"
        '2008-10-01,21,A,"Town, ZZ",1B1,,9\n'
        '2008-09-01,NA,A,"Town, ZZ",1B1,,4\n'
    )
    ingest.ingest_flights(spark, str(csv_path), str(tmp_path))
    assert collect_rows(ingest.quarantine_table(spark, str(tmp_path))) == []
    for flights_path in (csv_path, tmp_path / "lines"):
        edges_df = graphs.build_graph(spark, str(flights_path), str(tmp_path))
        assert collect_rows(edges_df) == [("A", "1B1", 4.0, 2, 2)]


def test_enrich_flights_accepts_coordinate_csv_as_register(spark, tmp_path):
    flights_path = write_table(
        tmp_path / "flights.parquet", "flights", parse_flight_rows("A>B")
    )
    register_path = tmp_path / "register.csv"
    register_path.write_text(
        f"{COORDINATE_HEADER}\nA;Old;Arvenia;1;2\nA;West;Arvenia;40.5;-100\n"
    )
    enriched_df = coordinates.enrich_flights(
        spark, flights_path, str(register_path), str(tmp_path)
    )
    assert collect_rows(enriched_df) == [
        (0, "A", "West", 40.5, -100.0, "B", None, None, None, False)
    ]


def test_merge_is_idempotent_and_rebuild_replaces_graph(spark, tmp_path):
    flights_path = write_table(
        tmp_path / "flights.parquet", "flights", parse_flight_rows("A>B:9 A>B:4 B>C:2")
    )
    feed_path = write_table(
        tmp_path / "feed.parquet", "flight_feed", parse_feed_rows("A>B:5 C>D:7 B>C:2")
    )
    graph_dir = str(tmp_path / "graph")
    graphs.build_graph(spark, flights_path, graph_dir)
    for expected_outcomes in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        report = sorted(collect_rows(graphs.merge_batch(spark, feed_path, graph_dir)))
        assert [row[-1] for row in report] == expected_outcomes
        graph = StoredGraph(spark, graph_dir)
        assert sorted(collect_rows(graph.airports())) == [
            ("A",),
            ("B",),
            ("C",),
            ("D",),
        ]
        assert sorted(collect_rows(graph.edges())) == [
            ("A", "B", 5.0, 1, 2),
            ("B", "C", 2.0, 2, 1),
            ("C", "D", 7.0, None, 0),
        ]
    graphs.build_graph(spark, flights_path, graph_dir)
    rebuilt_graph = StoredGraph(spark, graph_dir)
    assert (rebuilt_graph.airports().count(), rebuilt_graph.edges().count()) == (3, 2)
    assert (graph.airports().count(), graph.edges().count()) == (4, 3)


def test_report_network_writes_detail_tables(spark, tmp_path):
    flights_path = write_table(
        tmp_path / "flights.parquet", "flights", parse_flight_rows("H>A H>B H>C A>H")
    )
    options = {"hub_percentile": 50, "degree_limit": 2}
    report_df = network.report_network(spark, flights_path, str(tmp_path), **options)
    assert collect_rows(report_df) == [(4, 4, pytest.approx(2 / 3), 1.5, 2)]
    assert [row[:2] for row in stored(spark, tmp_path / "hubs")] == [(1, "H"), (2, "A")]
    assert len(stored(spark, tmp_path / "degrees")) == 4
    bins = stored(spark, tmp_path / "degree_histogram")
    assert (
        sum(
            airport_count
            for degree_type, *_, airport_count in bins
            if degree_type == "total"
        )
        == 3
    )
    assert {row[0] for row in stored(spark, tmp_path / "degree_density_curve")} == {
        "out",
        "total",
    }


def test_split_network_writes_both_sides_of_cut(spark, tmp_path):
    flights_path = write_table(
        tmp_path / "flights.parquet", "flights", parse_flight_rows("A>B A>C")
    )
    cut_df = network.split_network(spark, flights_path, "A", "B", str(tmp_path))
    assert collect_rows(cut_df) == [("A", "B", 1)]
    sides = dict(stored(spark, tmp_path / "sides"))
    assert sides == {"A": "reachable", "B": "non_reachable", "C": "reachable"}


def test_centralities_reuse_stored_paths(spark, awkward_dir, tmp_path, monkeypatch):
    flights_path = table_path(awkward_dir, "flights")
    paths.store_all_paths(spark, flights_path, str(tmp_path), include_unreachable=True)
    monkeypatch.setattr(searches, "shortest_distances", must_not_run)
    top_airports_df = paths.compare_centralities(
        spark, flights_path, str(tmp_path), str(tmp_path / "paths")
    )
    assert_matches_sql(
        top_airports_df, awkward_dir, centrality_sql.COMPARE_CENTRALITIES
    )
    for table_name, sql in {
        "centralities": centrality_sql.CENTRALITY_TABLE,
        "centrality_histogram": centrality_sql.CENTRALITY_HISTOGRAM,
        "centrality_density_curve": centrality_sql.CENTRALITY_DENSITY_CURVE,
    }.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / table_name)), awkward_dir, sql
        )


def test_profile_airports_resumes_from_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job_args = [
        *table_paths(awkward_dir, "flights", "airport_coordinates"),
        str(tmp_path),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(network, "pagerank", must_not_run)
        network.profile_airports(spark, *job_args)
    assert network.profile_table(spark, str(tmp_path)).read().isEmpty()

    for completed_stage in ("route_edges", "hub_status", "weak_components"):
        monkeypatch.setattr(network, completed_stage, must_not_run)
    profiles_df = network.profile_airports(spark, *job_args)
    assert_matches_sql(profiles_df, awkward_dir, network_sql.PUBLISH_AIRPORT_PROFILES)

    other_flights_path = write_table(
        tmp_path / "other.parquet", "flights", parse_flight_rows("A>B")
    )
    with pytest.raises(InterruptedError):
        network.profile_airports(spark, other_flights_path, *job_args[1:])


def test_missing_airport_list_is_valid_geocoder_input(spark, awkward_dir, tmp_path):
    flight_rows = [
        (1, "NEW", "QVAL", "Field 1, ZZ", None, 1.0, None, 1),
        (2, "F00", "ODD", "Field 2, ZZ", ' "Old" Town', 1.0, None, 1),
    ]
    flights_path = write_table(tmp_path / "flights.parquet", "flights", flight_rows)
    register_path, gazetteer_path = table_paths(
        awkward_dir, "airport_coordinates", "gazetteer"
    )
    coordinates.list_missing_airports(spark, flights_path, register_path, str(tmp_path))
    header, *entries = text_of(tmp_path / "airport_list")
    assert header == "Airport Code;City"
    assert sorted(entries) == ["F00;Field 2, ZZ", "NEW;Field 1, ZZ", 'ODD; "Old" Town']

    for _ in range(2):
        coordinates.geocode_lists(
            spark, str(tmp_path / "airport_list"), gazetteer_path, str(tmp_path)
        )
    header, *rows = text_of(tmp_path / "coordinates")
    assert header == "airport_code,city,region,country,latitude,longitude"
    assert sorted(rows) == ["NEW,,,,30.123456789,-1.0E-7", "ODD,,,USA,0.0,0.0"]
    unresolved_df = spark.read.parquet(str(tmp_path / "unresolved"))
    assert as_dict(unresolved_df, "airport_code", "outcome") == {
        "F00": "failed",
        "ODD": "not_found",
    }


def test_load_coordinates_is_idempotent(spark, awkward_dir, tmp_path):
    input_paths = table_paths(awkward_dir, "coordinate_lines", "airport_coordinates")
    job_args = [*input_paths, str(tmp_path)]
    assert_same_rows(
        *(
            collect_rows(coordinates.load_coordinates(spark, *job_args))
            for _ in range(2)
        )
    )
    assert [row[-1] for row in sorted(stored(spark, tmp_path / "quarantine"))] == [
        "out_of_range",
        "bad_number",
        "placeholder",
        "bad_field_count",
        "bad_field_count",
        "bad_number",
        "bad_code",
    ]


def test_backfill_register_is_idempotent(spark, awkward_dir, tmp_path):
    input_paths = table_paths(
        awkward_dir, "flights", "airport_coordinates", "gazetteer"
    )
    snapshots = []
    for _ in range(2):
        coordinates.backfill_register(spark, *input_paths, str(tmp_path))
        snapshots.append(
            collect_rows(coordinates.register_table(spark, str(tmp_path)).read())
        )
    assert_same_rows(*snapshots)
    assert len(snapshots[0]) > len(generate_edge_case_tables()["airport_coordinates"])


def test_cli_runs_study_with_options(spark, awkward_dir, tmp_path):
    output_path = tmp_path / "hubs"
    cli.main(
        [
            "study",
            "hub-table",
            awkward_dir,
            "--percentile",
            "99.5",
            "--save-as",
            str(output_path),
        ]
    )
    assert [row[1] for row in stored(spark, output_path)] == ["QVAL"]


def test_cli_exits_with_error_for_unknown_airport(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["score-airport", table_path(awkward_dir, "flights"), "GONE"])
    assert exc_info.value.code == 1 and "GONE" in capsys.readouterr().err

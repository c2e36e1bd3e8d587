"""Tests for every supported flight input layout, and for jobs that read other jobs' output."""

from __future__ import annotations

from datetime import date

import pytest

from skylattice.jobs import coordinates, graphs, ingest, network, paths
from skylattice.sources.airport_files import (
    parse_airport_list,
    read_register,
    write_airport_list,
)
from skylattice.sources.flight_records import read_flights, read_window
from skylattice.sources.lines import read_lines
from skylattice.sources.schemas import TABLE_SCHEMAS
from skylattice.sources.stored_graph import StoredGraph
from skylattice.sources.versioned import VersionedTable
from skylattice.streaming.files import follow_flight_files
from tests.awkward_data import COORDINATE_HEADER, FLIGHT_HEADER
from tests.support import (
    as_dict,
    parse_feed_rows,
    parse_flight_rows,
    frame,
    collect_rows,
    write_table,
)

MARCH = date(2024, 3, 10), date(2024, 3, 31)
INPUT_LAYOUTS = [
    "flat",
    "by_day",
    "nested",
    "files",
    "ingested/lines",
    "streamed/flights",
]


@pytest.fixture(scope="module")
def forms(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("forms")
    rows = parse_flight_rows("A>B:9 A>B:4 C>D:2 E>D:3") + parse_flight_rows(
        "B>C:7", date(2024, 4, 1), 4
    )
    flights_df = frame(spark, rows, TABLE_SCHEMAS["flights"])
    flights_df.write.parquet(str(base_dir / "flat"))
    flights_df.write.parquet(str(base_dir / "by_day"), partitionBy="fly_date")
    for i, row in enumerate(rows):
        write_table(base_dir / "nested" / str(i % 2) / f"{i}_0", "flights", [row])
    (base_dir / "files" / "later").mkdir(parents=True)
    for name, text in {
        "a.csv": f"{FLIGHT_HEADER}\nA,B,A,B,9,2024-03-15\n",
        "b.csv": "Destination_airport,Origin_airport,Origin_city,Destination_city,Distance,Fly_date"
        "\nB,A,A,B,4,2024-03-15\nD,C,C,D,2,2024-03-15\n",
        "c.csv": "E,D,E,D,3,2024-03-15\n",
        "later/d.csv": '"Fly_date","Crew","Origin_airport","Destination_airport","Distance"\n'
        '2024-04-01,"one, two",B,C,7\n',
    }.items():
        (base_dir / "files" / name).write_text(text)
    ingest.ingest_flights(spark, str(base_dir / "files"), str(base_dir / "ingested"))
    follow_flight_files(spark, str(base_dir / "files"), str(base_dir / "streamed"))
    return base_dir


@pytest.mark.parametrize("form", INPUT_LAYOUTS)
def test_all_layouts_produce_same_graph_and_components(spark, forms, tmp_path, form):
    edges = collect_rows(graphs.build_graph(spark, str(forms / form), str(tmp_path)))
    expected = [("A", "B", 4.0), ("B", "C", 7.0), ("C", "D", 2.0), ("E", "D", 3.0)]
    assert sorted(edge[:3] for edge in edges) == expected
    summary_df = network.find_components(spark, str(forms / form), *map(str, MARCH))
    assert collect_rows(summary_df) == [(2, [3, 2], 3, ["C", "D", "E"])]


@pytest.mark.parametrize(
    ("form", "column"), [("by_day", "fly_date"), (INPUT_LAYOUTS[4], "fly_month")]
)
def test_read_window_prunes_partitions(spark, forms, capsys, form, column):
    read_window(spark, str(forms / form), *MARCH).explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    [filters] = [line for line in plan if "PartitionFilters" in line]
    assert column in filters and "<= 2024-03-31" in filters


@pytest.mark.parametrize("kind", ["orc", "json", "csv", "parquet"])
def test_rejects_non_flight_input(spark, tmp_path, kind):
    spark.range(3).write.save(str(tmp_path / "other"), kind)
    with pytest.raises(ValueError, match="other"):
        read_flights(spark, str(tmp_path / "other"))
    with pytest.raises(ValueError, match="other"):
        read_window(spark, str(tmp_path / "other"), *MARCH)


def test_analyses_include_routes_merged_into_stored_graph(spark, tmp_path, monkeypatch):
    history_path = write_table(
        tmp_path / "flights.parquet", "flights", parse_flight_rows("A>B:9 B>C:2")
    )
    feed_path = write_table(
        tmp_path / "feed.parquet", "flight_feed", parse_feed_rows("A>B:5 C>D:7 A>D:20")
    )
    other_path = write_table(
        tmp_path / "other.parquet", "flights", parse_flight_rows("X>Y")
    )
    graph_dir = str(tmp_path / "graph")
    output_dir = str(tmp_path / "out")
    graphs.build_graph(spark, history_path, graph_dir)

    original_replace = VersionedTable.replace
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            VersionedTable, "replace", lambda *args: (original_replace(*args), 1 / 0)
        )
        graphs.build_graph(spark, other_path, graph_dir)
    assert sorted(collect_rows(StoredGraph(spark, graph_dir).airports())) == list(
        zip("ABC")
    )

    graphs.merge_batch(spark, feed_path, graph_dir)
    assert sorted(collect_rows(StoredGraph(spark, graph_dir).airports())) == list(
        zip("ABCD")
    )
    assert collect_rows(paths.find_route(spark, graph_dir, "A", "D")) == [
        ("A", "D", "A → B → C → D", 14.0)
    ]
    cut_df = network.split_network(spark, graph_dir, "A", "D", output_dir)
    assert sorted(collect_rows(cut_df)) == [("A", "B", 2), ("A", "D", 2)]
    assert {
        row[1:]
        for row in collect_rows(network.label_network(spark, graph_dir, output_dir))
    } == {("A", 4)}
    with pytest.raises(ValueError, match="stored graph"):
        network.find_components(spark, graph_dir, *map(str, MARCH))


def test_split_network_uses_csv_seats_as_capacity(spark, tmp_path):
    lines = ["Origin_airport,Destination_airport,Seats,Fly_date"]
    lines += [
        f"{leg},2024-01-01"
        for leg in ("S,A,50", "A,B,3", "A,B,4", "B,T,9", "A,T,1", "A,T,")
    ]
    (tmp_path / "seats.csv").write_text("\n".join(lines))
    cut_df = network.split_network(
        spark, str(tmp_path / "seats.csv"), "S", "T", str(tmp_path), True
    )
    assert sorted(collect_rows(cut_df)) == [("A", "B", 7, 8), ("A", "T", 1, 8)]


def test_airport_list_round_trips_verbatim(spark, tmp_path):
    valid_rows = [("#D", '"Old" Town, ZZ'), ("E", " \\ "), ("F", "")]
    invalid_rows = [("G", "x;y"), ("H\n", None)]
    airports_df = frame(
        spark, valid_rows + invalid_rows, "airport_code string, city string"
    ).repartition(3)
    assert (
        sorted(collect_rows(write_airport_list(airports_df, str(tmp_path), "list")))
        == invalid_rows
    )
    entries_df = parse_airport_list(read_lines(spark, str(tmp_path / "list")))
    assert sorted(row[1:] for row in collect_rows(entries_df)) == valid_rows


def test_geocoding_pipeline_upserts_into_changing_register(spark, tmp_path):
    def write_register(name: str, **latitudes: float) -> str:
        rows = [
            (code, "West", "Arvenia", latitude, 1.0)
            for code, latitude in latitudes.items()
        ]
        return write_table(tmp_path / f"{name}.parquet", "airport_coordinates", rows)

    flight_rows = [(1, "NEW", "LOST", '"Old" Town, ZZ', "Nowhere", 1.0, None, 1)]
    flights_path = write_table(tmp_path / "flights.parquet", "flights", flight_rows)
    address = {"city": '"Old" Town', "state": 'Far; "East", ZZ', "country": None}
    gazetteer_rows = [
        ('"Old" Town, ZZ, USA', 1, address, {"lat": 30.123456789, "lng": -1e-7})
    ]
    gazetteer_path = write_table(
        tmp_path / "gazetteer.parquet", "gazetteer", gazetteer_rows
    )
    output_dir = str(tmp_path / "out")
    initial_register = write_register("first", A=1.0, B=2.0, C=3.0)

    coordinates.list_missing_airports(spark, flights_path, initial_register, output_dir)
    coordinates.geocode_lists(
        spark, f"{output_dir}/airport_list", gazetteer_path, output_dir
    )
    geocoded = ("NEW", 'Far; "East", ZZ', None, 30.123456789, -1e-7)
    assert collect_rows(read_register(spark, f"{output_dir}/coordinates")) == [geocoded]
    loaded_df = coordinates.load_coordinates(
        spark, f"{output_dir}/coordinates", initial_register, output_dir
    )
    assert collect_rows(loaded_df.filter("outcome != 'kept'")) == [
        (*geocoded, "inserted")
    ]

    (tmp_path / "edits.csv").write_text(f"{COORDINATE_HEADER}\nB;West;Arvenia;22;1\n")
    updated_register = write_register("second", A=11.0, B=2.0, D=4.0)
    coordinates.load_coordinates(
        spark, str(tmp_path / "edits.csv"), updated_register, output_dir
    )
    latitudes = as_dict(
        read_register(spark, f"{output_dir}/register"), "airport_code", "latitude"
    )
    assert latitudes == {"A": 11.0, "B": 22.0, "D": 4.0, "NEW": 30.123456789}

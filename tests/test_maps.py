"""Tests for the route map, nearest-airport search and geocoding into the airport register."""

from __future__ import annotations

import json
import random
from math import asin, cos, radians, sin, sqrt
from pathlib import Path

from skylattice.functions.geo import EARTH_RADIUS_MILES
from skylattice.jobs.coordinates import register_lists
from skylattice.jobs.maps import get_latest_map_dir, publish_map
from skylattice.operators.maps import region_traffic
from skylattice.operators.nearest import nearest_airports
from skylattice.plans.checkpoints import discarding
from skylattice.sources.airport_files import read_register
from skylattice.sources.schemas import TABLE_SCHEMAS
from skylattice.sources.versioned import VersionedTable
from tests.support import as_dict, parse_flight_rows, frame, collect_rows, write_table

COORDINATES_SCHEMA = "airport string, latitude double, longitude double"
TOWN = {"city": "Town", "state": 'Far; "East",\nZZ', "country": None}


def miles(start, end):
    (lat1, lng1), (lat2, lng2) = (map(radians, row[1:]) for row in (start, end))
    lng_term = cos(lat1) * cos(lat2) * sin((lng2 - lng1) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_MILES
        * asin(min(1, sqrt(sin((lat2 - lat1) / 2) ** 2 + lng_term)))
    )


def gazetteer(directory, **latitudes):
    rows = [
        (f"{city}, USA", 1, TOWN, {"lat": lat, "lng": -1e-7})
        for city, lat in latitudes.items()
    ]
    return write_table(directory / "gazetteer.parquet", "gazetteer", rows)


def test_nearest_airports_match_brute_force(spark):
    rng = random.Random(2)
    airports = [(f"P{n}", rng.gauss(40, 3), rng.gauss(-90, 6)) for n in range(3000)]
    airports += [("WEST", 5.0, 179.5), ("EAST", 5.0, -179.5), ("EASTER", 5.0, -179.5)]
    points = [
        (f"Q{n}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for n in range(60)
    ]
    points += [(f"R{n}", rng.gauss(40, 3), rng.gauss(-90, 6)) for n in range(60)]
    points += [("LINE", 5.0, 180.0), ("POLE", 90.0, 0.0), ("SAME", *airports[0][1:])]
    with discarding() as checkpoints:
        nearest_df = nearest_airports(
            frame(spark, points, COORDINATES_SCHEMA),
            frame(spark, airports, COORDINATES_SCHEMA),
        )
        pairs = sorted(collect_rows(nearest_df.select("airport", "nearest")))
    expected = {
        (point[0], min(airports, key=lambda row: miles(point, row))[0])
        for point in points
    }
    assert pairs == sorted(expected | {("LINE", "EAST"), ("LINE", "WEST")})
    assert max(checkpoint.rows for checkpoint in checkpoints) <= len(airports)


def test_publish_map_writes_valid_geojson_and_rerun_replaces_it(spark, tmp_path):
    def read_features(layer):
        layer_dir = Path(
            get_latest_map_dir(spark, str(tmp_path)).removeprefix("file:"), layer
        )
        documents = [json.loads(file.read_text()) for file in layer_dir.glob("*.json")]
        assert {document["type"] for document in documents} == {"FeatureCollection"}
        return [feature for document in documents for feature in document["features"]]

    register_rows = [
        ("A", "West", "Arvenia", 10.0, 20.0),
        ("B", "West", "Arvenia", 91.0, 20.0),
    ]
    register_path = write_table(
        tmp_path / "register.parquet", "airport_coordinates", register_rows
    )
    job_args = register_path, gazetteer(tmp_path, A=1.0, B=30.5, C=99.0), str(tmp_path)
    flights_path = write_table(
        tmp_path / "a.parquet", "flights", parse_flight_rows("A>B B>A A>A A>C D>B")
    )
    assert sorted(
        collect_rows(publish_map(spark, flights_path, *job_args, features_per_file=1))
    ) == [
        ("LineString", "A", "B", 20.0, 10.0, -1e-7, 30.5, 2),
        ("Point", "A", "A", 20.0, 10.0, 20.0, 10.0, 3),
        ("Point", "B", "B", -1e-7, 30.5, -1e-7, 30.5, 3),
    ]
    assert len(read_features("airports")) == 2 and read_features("routes") == [
        {
            "type": "Feature",
            "geometry": {
                "type": "LineString",
                "coordinates": [[20.0, 10.0], [-1e-7, 30.5]],
            },
            "properties": {"airport_a": "A", "airport_b": "B", "records": 2},
        }
    ]
    unresolved_df = spark.read.parquet(
        f"{get_latest_map_dir(spark, str(tmp_path))}/unplaced"
    )
    assert as_dict(unresolved_df, "airport", "reason") == {
        "C": "unusable",
        "D": "not_found",
    }

    publish_map(
        spark,
        write_table(tmp_path / "b.parquet", "flights", parse_flight_rows("A>C")),
        *job_args,
    )
    assert (len(read_features("airports")), read_features("routes")) == (1, [])


def test_region_traffic_matches_hand_computed_results(spark):
    register_rows = [
        (code, region, None, None, None) for code, region in zip("ABC", ("W", "W", ""))
    ]
    flights_df = frame(
        spark, parse_flight_rows("B>A A>B A>C B>D B>D"), TABLE_SCHEMAS["flights"]
    )
    traffic_df = region_traffic(
        flights_df, frame(spark, register_rows, TABLE_SCHEMAS["airport_coordinates"])
    )
    assert sorted(collect_rows(traffic_df)) == [
        ("W", "W", 2, 2, 200, "A", "B", 100),
        ("W", "unknown", 3, 2, 300, "B", "D", 200),
    ]


def test_register_lists_geocodes_airports_and_reflects_register_changes(
    spark, tmp_path
):
    (tmp_path / "list.csv").write_text(
        "Airport Code;City\nNEW;Low\nNEW;High\nOLD;Lost\nBAD;Off\n"
    )
    input_paths = str(tmp_path / "list.csv"), gazetteer(
        tmp_path, Low=1.5, High=2.5, Off=95.0
    )
    geocoded_row = ("NEW", TOWN["state"], None, 1.5, -1e-7)
    for name, latitude in (("first", 7.0), ("first", 7.0), ("second", 8.0)):
        existing_row = ("OLD", "West", "Arvenia", latitude, 1.0)
        register_path = write_table(
            tmp_path / f"{name}.parquet", "airport_coordinates", [existing_row]
        )
        result_df = register_lists(spark, *input_paths, register_path, str(tmp_path))
        assert sorted(collect_rows(result_df)) == [
            (*geocoded_row, "inserted"),
            (*existing_row, "kept"),
        ]
    assert sorted(collect_rows(read_register(spark, str(tmp_path / "register")))) == [
        geocoded_row,
        existing_row,
    ]
    rejected_df = VersionedTable.at(spark, str(tmp_path / "refused")).read()
    reasons = as_dict(rejected_df, "airport_code", "reason")
    assert reasons == {"OLD": "placeholder", "BAD": "out_of_range"}

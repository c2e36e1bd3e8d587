"""Tests for text file ingestion, versioned tables, predicate pushdown and column pruning."""

from __future__ import annotations

import csv
import gzip
import io
import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from skylattice.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from skylattice.functions.text import parse_decimal
from skylattice.plans.checkpoints import save
from skylattice.plans.sizing import settings
from skylattice.queries.records import flights_in_window
from skylattice.sources.flight_files import get_accepted_records, parse_flight_lines
from skylattice.sources.lines import read_lines, scan_lines
from skylattice.sources.versioned import VersionedTable
from tests.support import as_dict, frame, collect_rows

SCORES_SCHEMA = "airport string, score int"


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    csv_lines = [f"line {n}" if n % 9 else "" for n in range(300)]
    file_lines = {"a.csv": csv_lines, "b.csv.gz": ["x", "", "y"]}
    (tmp_path / "a.csv").write_text("\r\n".join(file_lines["a.csv"]))
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(file_lines["b.csv.gz"]).encode())
    )
    expected = [
        (name, line_no, text)
        for name in file_lines
        for line_no, text in enumerate(file_lines[name], start=1)
    ]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        lines = sorted(collect_rows(read_lines(spark, str(tmp_path))))
        scanned_df = (
            scan_lines(spark, str(tmp_path)).orderBy("line_id").select("line_text")
        )
        assert collect_rows(scanned_df) == [(text,) for *_, text in expected]
    assert [line[0] for line in lines] == list(range(303))
    assert [
        (path.rpartition("/")[2], line_no, text) for _, path, line_no, text in lines
    ] == expected


def test_flight_csv_round_trip_preserves_special_characters(spark):
    rng = random.Random(10)
    # Generate random fields from characters that CSV parsers often mishandle.
    rows = [
        ["".join(rng.choices('a,"\\ #\té0', k=4)) for _ in range(4)] for _ in range(400)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [*fields, "12.5", "2024-07-05 10:00"] for fields in rows
    )
    numbered_lines = enumerate(buffer.getvalue().splitlines())
    lines_df = frame(spark, numbered_lines, "line_id int, line_text string")
    records = sorted(collect_rows(get_accepted_records(parse_flight_lines(lines_df))))
    assert records == [
        (i, *fields, 12.5, date(2024, 7, 5)) for i, fields in enumerate(rows)
    ]


def test_parse_decimal_accepts_only_plain_decimal_notation(spark):
    expected = {"7": 7.0, "-0.50": -0.5, "007": 7.0}
    expected |= dict.fromkeys(
        ["", "+7", "7.", ".5", "1e3", " 7", "7\n", "NaN", "7d", "٣"]
    )
    input_df = frame(spark, zip(expected), "text string")
    parsed_df = input_df.withColumn("value", parse_decimal(col("text")))
    assert as_dict(parsed_df, "text", "value") == expected


def test_great_circle_distance_for_identical_antipodal_and_null_points(spark):
    coordinates = [
        (12.3, 4.0, 12.3, 4.0),
        (12.3, 4.0, -12.3, -176.0),
        (1.0, None, 2.0, 3.0),
    ]
    points_df = frame(spark, coordinates, "a double, b double, c double, d double")
    miles = collect_rows(points_df.select(great_circle_miles(*map(col, "abcd"))))
    assert miles == [(0.0,), (pytest.approx(math.pi * EARTH_RADIUS_MILES),), (None,)]


def test_date_filter_is_pushed_down_and_columns_are_pruned(spark, awkward_dir, capsys):
    flights_in_window(spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(fly_date,2024-03-01)" in plan and "origin_city" not in plan
    )


def test_upserts_are_compacted_and_earlier_versions_remain_readable(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCORES_SCHEMA, ["airport"], changes_per_snapshot=2
    )
    assert table.read().isEmpty()
    for rows in (
        [("A", 1), ("B", 1)],
        [("A", 2)],
        [("A", None), ("C", 3)],
        [("D", 4)],
        [("C", 5)],
    ):
        table.commit(frame(spark, rows, SCORES_SCHEMA))
    assert dict(collect_rows(table.read())) == {"A": None, "B": 1, "C": 5, "D": 4}
    assert dict(collect_rows(table.read(before=2))) == {"A": 2, "B": 1}
    assert [path.name for path in tmp_path.glob("*snapshot")] == ["0000000003-snapshot"]


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCORES_SCHEMA)
    table.commit(frame(spark, [("A", 1)], SCORES_SCHEMA), 0)
    table.commit(frame(spark, [("half written", 0)], SCORES_SCHEMA), 1)
    (tmp_path / "0000000001-changes" / "_SUCCESS").unlink()
    assert collect_rows(table.read()) == [("A", 1)]
    for _ in range(2):
        table.commit(frame(spark, [("B", 2)], SCORES_SCHEMA), 1)
    assert sorted(collect_rows(table.read())) == [("A", 1), ("B", 2)]
    assert collect_rows(
        table.matching(save(frame(spark, [("B", 2), ("B", 3)], SCORES_SCHEMA)))
    ) == [("B", 2)]

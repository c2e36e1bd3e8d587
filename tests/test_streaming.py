"""Test that streaming jobs match batch results regardless of batching, input order or restarts."""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from skylattice.queries import records_sql, streams_sql
from skylattice.sources import schemas
from skylattice.sources.partitioned import PartitionedSet
from skylattice.sources.tables import table_paths
from skylattice.sources.versioned import VersionedTable
from skylattice.streaming import feed, files, requests
from skylattice.streaming.batches import Pace
from tests.awkward_data import FLIGHT_HEADER, generate_edge_case_tables
from tests.support import as_dict, assert_matches_sql, collect_rows, write_table

STREAM_CASES = [
    (files.follow_flight_files, "flight_lines", [], streams_sql.STREAM_FLIGHT_FILES),
    (
        files.follow_airport_lists,
        "airport_list_lines",
        ["gazetteer"],
        streams_sql.STREAM_GEOCODE_QUEUE,
    ),
    (feed.follow_edges, "flight_feed", [], streams_sql.STREAM_EDGE_UPSERTS),
    (
        feed.follow_degrees,
        "flight_feed",
        ["flights"],
        streams_sql.STREAM_AIRPORT_DEGREES,
    ),
    (feed.follow_density, "flight_feed", [], streams_sql.STREAM_WEEKLY_DENSITY),
    (feed.follow_components, "flight_feed", ["flights"], streams_sql.STREAM_COMPONENTS),
    (
        requests.follow_requests,
        "route_requests",
        ["flights"],
        streams_sql.STREAM_ROUTE_REQUESTS,
    ),
]


@pytest.mark.parametrize(
    ("follow", "streamed", "static", "sql"),
    STREAM_CASES,
    ids=[case[0].__name__ for case in STREAM_CASES],
)
def test_out_of_order_stream_recovers_from_mid_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch, follow, streamed, static, sql
):
    rows = generate_edge_case_tables()[streamed]
    random.Random(11).shuffle(rows)
    input_dir = tmp_path / "inbox"
    job_args = [
        str(input_dir),
        *table_paths(awkward_dir, *static),
        str(tmp_path / "out"),
    ]
    for part in range(2):
        write_table(input_dir / f"{part}.parquet", streamed, rows[part::3])

    original_commits = {
        table_cls: table_cls.commit for table_cls in (VersionedTable, PartitionedSet)
    }

    def commit_then_fail(table, changes, version=None):
        original_commits[type(table)](table, changes, version)
        if version == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        for table_cls in original_commits:
            patch.setattr(table_cls, "commit", commit_then_fail)
        follow(spark, *job_args, pace=Pace(max_files=1))

    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(
        write_table(input_dir / "2.parquet", streamed, rows[2::3]),
        (one_year_ago, one_year_ago),
    )
    assert_matches_sql(
        follow(spark, *job_args, pace=Pace(max_files=1)), awkward_dir, sql
    )


def test_lines_are_ingested_exactly_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        files.follow_flight_files(
            spark, *table_paths(awkward_dir, "flight_lines"), str(tmp_path)
        )
    flights_table = VersionedTable(
        spark, str(tmp_path / "flights"), schemas.FLIGHT_RECORDS_SCHEMA
    )
    assert_matches_sql(
        flights_table.read(), awkward_dir, records_sql.INGEST_FLIGHT_FILES
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "*"))
    assert_matches_sql(quarantine_df, awkward_dir, records_sql.REJECTED_FLIGHT_LINES)


def test_text_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, distance in (("first.csv", "5"), ("second.csv", "7.5")):
        # Write a synthetic file with a truncated last line.
        (input_dir / name).write_text(
            f"{FLIGHT_HEADER}\nA,B,,,{distance},2024-07-01\nA,B,"
        )
        departures_df = files.follow_flight_files(spark, str(input_dir), str(tmp_path))
    assert [row[1:] for row in collect_rows(departures_df)] == [("A", 2, 12.5)]
    rejected_rows = sorted(
        collect_rows(spark.read.parquet(str(tmp_path / "quarantine" / "*")))
    )
    assert [
        (path.rpartition("/")[2], line_no) for _, path, line_no, *_ in rejected_rows
    ] == [
        ("first.csv", 3),
        ("second.csv", 3),
    ]


def test_failed_geocode_lookup_is_retried_in_next_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    address = {"city": "Town", "state": "West", "country": "Arvenia"}
    latitudes = []
    for code, geometry in (("A", None), ("B", {"lat": 1.0, "lng": 2.0})):
        gazetteer_rows = [("Town, USA", 1, address, geometry)]
        gazetteer_path = write_table(
            tmp_path / f"{code}.parquet", "gazetteer", gazetteer_rows
        )
        (input_dir / f"{code}.csv").write_text(f"Airport Code;City\n{code};Town\n")
        result_df = files.follow_airport_lists(
            spark, str(input_dir), gazetteer_path, str(tmp_path)
        )
        latitudes.append(as_dict(result_df, "airport_code", "latitude"))
    assert latitudes == [{}, {"A": 1.0, "B": 1.0}]

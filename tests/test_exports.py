"""Tests for export directories with mixed formats, layouts and headers.

All files, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import csv
import gzip
import random
from datetime import date
from itertools import islice, permutations
from math import inf, nan

import pyarrow.parquet as pq
import pytest

from skylattice.jobs import graphs, ingest, network, paths
from skylattice.jobs.exports import consolidate_exports, export_table, follow_exports
from skylattice.plans.sizing import settings
from skylattice.sources.flight_files import FIELDS
from skylattice.sources.flight_records import (
    FIRST_ASSIGNED_ID,
    read_flights,
    read_window,
)
from skylattice.sources.schemas import FLIGHT_TYPES
from skylattice.sources.stored_graph import StoredGraph
from skylattice.sources.versioned import VersionedTable
from skylattice.streaming.batches import Pace
from skylattice.streaming.files import follow_flight_files
from tests.support import (
    create_arrow_table,
    parse_feed_rows,
    parse_flight_rows,
    collect_rows,
    write_table,
)

DAY = date(2024, 3, 15)


def write_csv(path, rows, columns=FIELDS, **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    with (gzip.open if path.suffix == ".gz" else open)(path, "wt", newline="") as file:
        writer = csv.writer(file, **options)
        writer.writerow(name.capitalize() for name in columns)
        writer.writerows(
            [dict(zip(FIELDS, row)).get(name, "?") for name in columns] for row in rows
        )


def write_parquet(path, rows, drop_columns=(), **type_overrides):
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in {**FLIGHT_TYPES, **type_overrides}.items()
    )
    pq.write_table(
        create_arrow_table(rows, schema).drop_columns(list(drop_columns)), path
    )


def stored(spark, output_dir, table_name, *columns):
    table_df = export_table(spark, str(output_dir), table_name).read()
    selected_df = table_df.selectExpr(
        "substring_index(file_name, '/', -1) AS name", *columns
    )
    return sorted(collect_rows(selected_df), key=lambda row: row[:2])


@pytest.fixture
def exports(tmp_path):
    """Write every supported file type across two directories; return the paths and expected rows."""
    rows = parse_flight_rows("A>B:1 B>C:2 C>D:3 0530>E:4 E>F:5 F>G:6 G>H:7 X>Y:8")
    files_dir = tmp_path / "files [new]"
    tables_dir = tmp_path / "tables"
    write_csv(files_dir / "a b.csv", rows[:1], FIELDS[:-1])
    write_csv(files_dir / "later" / "b.csv.gz", rows[1:2], [*reversed(FIELDS), "crew"])
    write_parquet(files_dir / "c.parquet", rows[2:3])
    write_parquet(
        tables_dir / "origin_airport=0530" / "d.parquet", rows[3:4], ["origin_airport"]
    )
    write_parquet(tables_dir / f"fly_date={DAY}" / "e.parquet", rows[4:5], ["fly_date"])
    write_parquet(tables_dir / "f_0", rows[5:6], ["seats"])
    mistyped_rows = [(*rows[6][:5], 7, str(DAY), 100)]
    write_parquet(
        tables_dir / "g[1].parquet", mistyped_rows, distance="int", fly_date="string"
    )
    write_csv(tables_dir / "h", rows[7:], quoting=csv.QUOTE_ALL)
    expected = [(*row[:-1], None if row[0] in (0, 5) else 100) for row in rows]
    return [str(tmp_path / "files*"), str(tables_dir)], expected


def test_consolidation_loads_each_file_once_and_records_metadata(
    spark, tmp_path, exports
):
    input_dirs, expected = exports
    output_dir = tmp_path / "out"
    consolidate_exports(spark, input_dirs[0], str(output_dir))
    assert (
        sorted(collect_rows(consolidate_exports(spark, input_dirs, str(output_dir))))
        == expected
    )
    assert stored(
        spark, output_dir, "files", "format", "partitioned_by", "columns[0]", "accepted"
    ) == [
        ("a%20b.csv", "text", [], "flight_id", 1),
        ("b.csv.gz", "text", [], "seats", 1),
        ("c.parquet", "parquet", [], "flight_id", 1),
        ("d.parquet", "parquet", ["origin_airport"], "flight_id", 1),
        ("e.parquet", "parquet", ["fly_date"], "flight_id", 1),
        ("f_0", "parquet", [], "flight_id", 1),
        ("g%5B1%5D.parquet", "parquet", [], "flight_id", 1),
        ("h", "text", [], "flight_id", 1),
    ]
    flights_path = str(output_dir / "flights")
    assert graphs.build_graph(spark, flights_path, str(tmp_path / "graph")).count() == 8
    assert collect_rows(
        network.find_components(spark, flights_path, str(DAY), str(DAY))
    )[0][1] == [5, 4, 2]
    assert (
        collect_rows(paths.find_best_routes(spark, flights_path, str(DAY), "A", "D"))[
            0
        ][-1]
        == 6.0
    )
    with pytest.raises(ValueError, match="batch job"):
        follow_exports(spark, input_dirs, str(output_dir))


def test_stream_ingests_exactly_once_across_restart(
    spark, tmp_path, exports, monkeypatch
):
    (input_dirs, expected), output_dir, original_commit = (
        exports,
        tmp_path / "out",
        VersionedTable.commit,
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(
            VersionedTable, "commit", lambda *args: (original_commit(*args), 1 / 0)
        )
        follow_exports(spark, input_dirs, str(output_dir), Pace(max_files=5))
    new_rows = parse_flight_rows("A>Z:9", first_id=1) + parse_flight_rows(
        "Y>Z:9", first_id=8
    )
    write_csv(tmp_path / "tables" / "again.csv", new_rows)
    assert (
        sorted(collect_rows(follow_exports(spark, input_dirs, str(output_dir))))
        == expected + new_rows[1:]
    )
    assert stored(spark, output_dir, "quarantine", "record_no", "reason") == [
        ("again.csv", 2, "repeated_id")
    ]
    assert len(stored(spark, output_dir, "files")) == 9
    with pytest.raises(ValueError, match="stream"):
        consolidate_exports(spark, input_dirs, str(output_dir))


def test_jobs_read_all_files_in_mixed_format_directory(spark, exports):
    (_, tables_dir), expected = exports
    assert (
        sorted(collect_rows(read_window(spark, tables_dir, DAY, DAY).select(*FIELDS)))
        == expected[3:]
    )


def test_special_characters_and_finite_numbers_round_trip(spark, tmp_path):
    rng = random.Random(3)
    distances = [1e7, 1.5e-300, -0.1, 97.0, inf, nan, None]
    text_rows = (
        ["".join(rng.choices('a,,""\\ \n\n\ré#', k=3)) for _ in range(4)]
        for _ in range(600)
    )
    rows = [
        (i - 9, *text_fields, rng.choice(distances), DAY, i)
        for i, text_fields in enumerate(text_rows)
    ]
    write_csv(tmp_path / "in" / "a.csv", rows[:300])
    write_csv(tmp_path / "in" / "b.csv", rows[300:], [*FIELDS[4:], *FIELDS[:4]])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        flights_df = consolidate_exports(
            spark, [str(tmp_path / "in")], str(tmp_path / "out")
        )
    expected = [
        (*row[:5], row[5] if row[5] in distances[:4] else None, *row[6:])
        for row in rows
    ]
    assert sorted(collect_rows(flights_df)) == expected


def test_rejected_records_are_quarantined_with_source_and_reason(
    spark, tmp_path, either_way
):
    header = "Flight_id,Origin_airport,Destination_airport,Fly_date,Origin_city"
    lines = [header, '1,A,B,"Cut', f"2,A,B,{DAY},", "", header, '3,A,B,"']
    lines += [
        f"4,,B,{DAY},",
        "5,A,B,2024-02-30,",
        f"six,A,B,{DAY},",
        "7,A,B",
        f",C,D,{DAY},",
    ]
    rows = [(2, "X", "Y", "", None, nan, DAY, 1)] * 40 + [
        (4, "", "Y", None, None, 1.0, DAY, 1)
    ]
    write_parquet(
        tmp_path / "in" / "b.parquet", rows + [(5, "X", "Y", "", "Y", inf, DAY, 1)]
    )
    (tmp_path / "in" / "a.csv").write_text("\n".join(lines))

    assert sorted(
        collect_rows(consolidate_exports(spark, [str(tmp_path / "in")], str(tmp_path)))
    ) == [
        (2, "A", "B", None, None, None, DAY, None),
        (5, "X", "Y", None, "Y", None, DAY, 1),
        (FIRST_ASSIGNED_ID + 11, "C", "D", None, None, None, DAY, None),
    ]
    rejected = stored(
        spark, tmp_path, "quarantine", "record_no", "reason", "record_text"
    )
    reasons = {
        2: "bad_field_count",
        6: "bad_field_count",
        7: "bad_airport",
        8: "bad_date",
    }
    reasons |= {9: "bad_id", 10: "bad_field_count"}
    assert rejected[:6] == [
        ("a.csv", record_no, reason, lines[record_no - 1])
        for record_no, reason in reasons.items()
    ]
    assert [row[1:3] for row in rejected[6:]] == [
        *((record_no, "repeated_id") for record_no in range(1, 41)),
        (41, "bad_airport"),
    ]
    counts = stored(spark, tmp_path, "files", "accepted", "rejected")
    assert counts == [("a.csv", 2, 6), ("b.parquet", 1, 41)]


@pytest.mark.parametrize(
    "odd", ["odd.csv", "odd.json", "odd.orc", "odd.parquet", "odd/x.parquet"]
)
def test_invalid_file_fails_job_before_writing_output(spark, tmp_path, odd):
    input_dir = tmp_path / "in"
    rows = parse_flight_rows("A>B")
    write_parquet(input_dir / "good.parquet", rows)
    if odd == "odd.csv":
        write_csv(input_dir / odd, rows, FIELDS[:3])
    elif odd == "odd/x.parquet":
        write_parquet(input_dir / odd, rows, ["fly_date"])
    else:
        (input_dir / odd).write_bytes(
            b"ORC\0\1" if odd == "odd.orc" else b'{"flights": []}'
        )
    with pytest.raises(
        ValueError, match="not Parquet" if odd == "odd.parquet" else odd
    ):
        consolidate_exports(spark, [str(input_dir)], str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_empty_directory_produces_empty_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        consolidate_exports(spark, [str(tmp_path / "in")], str(tmp_path)).count() == 0
    )


def test_read_flights_handles_many_distinct_headers(spark, tmp_path):
    rows = parse_flight_rows(" ".join(f"A{i}>B:{i + 1}" for i in range(260)))
    for row, columns in zip(rows, islice(permutations(FIELDS), 0, None, 97)):
        write_csv(
            tmp_path / f"{row[0]}.csv", [row], [*columns, *["spare"] * (row[0] % 4)]
        )
    assert (
        sorted(collect_rows(read_flights(spark, str(tmp_path)).select(*FIELDS))) == rows
    )


def test_latest_record_is_selected_by_highest_explicit_id(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    rows = parse_flight_rows("A>B:100", first_id=9) + parse_flight_rows(
        "A>B:700", first_id=3
    )
    write_csv(tmp_path / "in" / "a.csv", rows)
    ingest.ingest_flights(spark, input_dir, output_dir)
    follow_flight_files(spark, input_dir, output_dir)
    for flights_path in (input_dir, f"{output_dir}/lines", f"{output_dir}/flights"):
        assert collect_rows(graphs.build_graph(spark, flights_path, output_dir)) == [
            ("A", "B", 100.0, 9, 2)
        ]
    latest_df = read_window(spark, input_dir, DAY, DAY).selectExpr(
        "max_by(distance, flight_id)"
    )
    assert collect_rows(latest_df) == [(100.0,)]


@pytest.mark.parametrize("job", [ingest.ingest_flights, follow_flight_files])
def test_flight_file_jobs_reject_parquet_input(spark, tmp_path, job):
    write_parquet(tmp_path / "in" / "b.parquet", parse_flight_rows("A>B"))
    for _ in ("alone", "beside a flight file"):
        with pytest.raises(ValueError, match="has no"):
            job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        write_csv(tmp_path / "in" / "a.csv", parse_flight_rows("C>D"))


def test_merge_rejects_records_without_message_ids(spark, tmp_path):
    history_path = write_table(
        tmp_path / "feed" / "b.parquet", "flights", parse_flight_rows("A>B:700")
    )
    write_table(tmp_path / "feed" / "a.parquet", "flight_feed", parse_feed_rows("C>D"))
    graphs.build_graph(spark, history_path, str(tmp_path))
    for feed_path in (history_path, str(tmp_path / "feed")):
        with pytest.raises(ValueError, match="no message_id"):
            graphs.merge_batch(spark, feed_path, str(tmp_path))
    assert collect_rows(StoredGraph(spark, str(tmp_path)).edges()) == [
        ("A", "B", 700.0, 0, 1)
    ]


def test_stale_paths_are_rejected_after_merge(spark, tmp_path):
    history_path = write_table(
        tmp_path / "flights.parquet", "flights", parse_flight_rows("A>B B>C")
    )
    feed_path = write_table(
        tmp_path / "feed.parquet", "flight_feed", parse_feed_rows("A>C")
    )
    graph_dir = str(tmp_path / "graph")
    graphs.build_graph(spark, history_path, graph_dir)
    paths.store_all_paths(spark, graph_dir, str(tmp_path))
    graphs.merge_batch(spark, feed_path, graph_dir)
    with pytest.raises(ValueError, match="another network"):
        paths.score_airport(spark, graph_dir, "B", str(tmp_path / "paths"))

"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylattice.plans.graph import Graph
from skylattice.sources.schemas import TABLE_SCHEMAS

Edges = dict[tuple[str, str], float]


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def count_shuffled_rows(spark: SparkSession) -> int:
    """Return the total number of shuffle records the application has written so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    registry = (
        context.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    return registry.counter("shuffleRecordsWritten").getCount()


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Write rows to a single Parquet file using the schema of input table ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[table_name]), path)
    return str(path)


def parse_flight_rows(
    spec: str, flight_date: date | None = date(2024, 3, 15), first_id: int = 0
) -> list[tuple]:
    """Parse ``A1>B1:5 ...`` into flights in load order. An airport's city is its first letter."""
    rows = []
    for flight_id, token in enumerate(spec.split(), start=first_id):
        [((src, dst), distance)] = parse_edges(token).items()
        rows.append(
            (flight_id, src, dst, src[0], dst[0], float(distance), flight_date, 100)
        )
    return rows


def parse_feed_rows(
    spec: str, flight_date: date | None = date(2024, 7, 1), first_id: int = 0
) -> list[tuple]:
    """Parse flights like ``parse_flight_rows`` and return them as flight feed messages."""
    return [
        (row[0], datetime(2024, 8, 1), *row[1:-1])
        for row in parse_flight_rows(spec, flight_date, first_id)
    ]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    rows = collect_rows(df.select(key, value))
    assert len(rows) == len(dict(rows))
    return dict(rows)


def parse_edges(spec: str) -> Edges:
    """Parse edges written as ``A>B:5 B>C``. The weight defaults to 1."""
    edges = {}
    for token in spec.split():
        route, _, value = token.partition(":")
        edges[tuple(route.split(">"))] = int(value or 1)
    return edges


def generate_edges(
    seed: int, nodes: int = 30, count: int = 90, largest: int = 4
) -> Edges:
    """Generate a graph with many tied weights, some self-loops and a hub on a third of the edges."""
    rng = random.Random(seed)
    codes = [f"N{i}" for i in range(nodes)]
    edges = {}
    for i in range(count):
        endpoints = [codes[7] if i % 3 == 0 else rng.choice(codes), rng.choice(codes)]
        rng.shuffle(endpoints)
        edges[tuple(endpoints)] = rng.randint(1, largest)
    return edges


def create_weighted_graph(spark: SparkSession, edges: Edges | str) -> Graph:
    edges = parse_edges(edges) if isinstance(edges, str) else edges
    rows = [(*route, float(length)) for route, length in edges.items()]
    return Graph(frame(spark, rows, "src string, dst string, length double"))


def create_capacity_df(spark: SparkSession, edges: Edges | str) -> DataFrame:
    edges = parse_edges(edges) if isinstance(edges, str) else edges
    rows = [(*route, capacity) for route, capacity in edges.items()]
    return frame(spark, rows, "src string, dst string, capacity bigint")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert _normalize_type_name(actual_type) == _normalize_type_name(expected_type)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-13) or repr(
            got
        ) == repr(wanted)
    return got == wanted

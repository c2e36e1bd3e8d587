"""Read flights from any combination of flight CSV files, line tables and typed tables.

Input without the required flight data raises ``ValueError`` instead of being read as an empty
network. No file in a directory is silently skipped.
"""

from __future__ import annotations

import os.path
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from skylattice.sources.flight_files import (
    REQUIRED_FIELDS,
    get_accepted_records,
    is_header_with_fields,
    parse_flight_lines,
)
from skylattice.sources.lines import (
    get_first_lines,
    number_lines,
    sortable_lines,
    with_file_metadata,
)
from skylattice.sources.manifest import FILE, ROW, Manifest
from skylattice.sources.schemas import FLIGHT_TYPES
from skylattice.sources.stored_graph import StoredGraph
from skylattice.sources.tables import require_columns

# Partition columns of the ingest output.
VERDICT, MONTH = "verdict", "fly_month"

# When mixed with source IDs, generated flight IDs start at this offset so that they sort last.
FIRST_ASSIGNED_ID = 2**62

DateRange = tuple[date, date]


def read_flights(
    spark: SparkSession, path: str, numbers: Sequence[str] = ()
) -> DataFrame:
    """Read all flights at ``path``, generating ``flight_id`` in load order where it is missing.

    ``numbers`` lists the lowercase names of numeric columns required in every file.
    """
    return _read(spark, path, numbers, None)


def read_window(spark: SparkSession, path: str, start: date, end: date) -> DataFrame:
    """Read flights from ``start`` to ``end``, inclusive; ``flight_id`` sorts in load order.

    Tables partitioned by day or month are pruned to the partitions in the date range.
    """
    flights = require_columns(_read(spark, path, (), (start, end)), path, "fly_date")
    return flights.filter(col("fly_date").between(start, end))


def read_network(spark: SparkSession, path: str) -> DataFrame:
    """Read flights like ``read_flights``, but also accept a stored graph.

    A stored graph yields one flight per route, without dates or cities.
    """
    graph = StoredGraph(spark, path)
    if not graph.exists():
        return read_flights(spark, path)
    return graph.edges().selectExpr(
        "0L AS flight_id",
        "src AS origin_airport",
        "dst AS destination_airport",
        "distance",
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the ID, route and distance of flight messages; every file must have these columns."""
    required_columns = (
        "message_id",
        "origin_airport",
        "destination_airport",
        "distance",
    )
    return normalize_flight_schema(Manifest(spark, path).table(*required_columns), path)


def normalize_flight_schema(table: DataFrame, path: str) -> DataFrame:
    """Return a stored table's accepted flights with standard column names and types."""
    table = table.toDF(*(name.lower() for name in table.columns))
    require_columns(table, path, "origin_airport", "destination_airport")
    if VERDICT in table.columns:
        table = table.filter(col(VERDICT) == "accepted")
    expected_types = {**FLIGHT_TYPES, "message_id": "bigint", MONTH: "date"}
    columns_to_cast = [
        name for name, dtype in table.dtypes if expected_types.get(name, dtype) != dtype
    ]
    table = table.withColumns(
        {name: col(name).try_cast(expected_types[name]) for name in columns_to_cast}
    )
    return _with_flight_id(
        table.drop(VERDICT, "file_name", "line_no", "line_text", "reason"), True
    )


def _read(
    spark: SparkSession, path: str, numbers: Sequence[str], date_range: DateRange | None
) -> DataFrame:
    if StoredGraph(spark, path).exists():
        raise ValueError(
            f"{path} is a stored graph, but this job needs days, cities or records"
        )
    manifest = Manifest(spark, path)
    tables = manifest.tables("flight_id", "line_text", *REQUIRED_FIELDS, *numbers)
    text_df, dfs = manifest.text(), []
    is_single_source = len(tables) + (text_df is not None) == 1
    for table in (table.drop(FILE, ROW) for table in tables):
        if "line_text" in table.columns and "origin_airport" not in table.columns:
            dfs.append(
                _with_flight_id(
                    _parse_records(table, numbers, date_range, check=False),
                    is_single_source,
                )
            )
        else:
            dfs.append(
                _prune_month_partitions(
                    normalize_flight_schema(table, path), date_range
                )
            )
    if text_df is not None:
        lines = (sortable_lines if date_range and is_single_source else number_lines)(
            with_file_metadata(text_df)
        )
        dfs.append(
            _with_flight_id(
                _parse_records(lines, numbers, date_range, check=True), is_single_source
            )
        )
    if not dfs:
        raise ValueError(f"There are no files at {path}")
    for df in dfs:
        require_columns(
            df, path, *numbers, *(() if is_single_source else ("flight_id", "fly_date"))
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _prune_month_partitions(
    flights: DataFrame, date_range: DateRange | None
) -> DataFrame:
    if date_range and MONTH in flights.columns:
        flights = flights.filter(
            col(MONTH).between(date_range[0].replace(day=1), date_range[1])
        )
    return flights.drop(MONTH)


def _parse_records(
    lines: DataFrame, numbers: Sequence[str], date_range: DateRange | None, check: bool
) -> DataFrame:
    """Parse lines and return the valid flight records.

    Invalid lines are not quarantined here, so ``check`` requires each file to start like a
    flight file.
    """
    text = col("line_text")
    first_lines = get_first_lines(lines)
    if check:
        invalid_df = parse_flight_lines(first_lines, first_lines).filter(
            "problem IS NOT NULL AND filler IS NULL"
        )
        for row in invalid_df.take(1):
            raise ValueError(
                f"{row.file_name} begins with neither a flight header nor a flight"
            )
    if numbers:
        for row in first_lines.filter(~is_header_with_fields(text, *numbers)).take(1):
            raise ValueError(f"{row.file_name} has no {', '.join(numbers)}")
    if date_range:
        # Prefilter on the common date prefix to avoid parsing most lines outside the range.
        lines = lines.filter(
            text.contains(os.path.commonprefix([*map(date.isoformat, date_range)]))
        )
    return get_accepted_records(parse_flight_lines(lines, first_lines, numbers))


def _with_flight_id(records: DataFrame, is_single_source: bool) -> DataFrame:
    """Derive ``flight_id`` from ``line_id`` for records that have no ID."""
    if "line_id" not in records.columns or (
        is_single_source and "flight_id" not in records.columns
    ):
        return records.withColumnRenamed("line_id", "flight_id")
    existing_id = col("flight_id") if "flight_id" in records.columns else lit(None)
    if isinstance(records.schema["line_id"].dataType, StructType):
        flight_id = struct(coalesce(existing_id, lit(FIRST_ASSIGNED_ID)), "line_id")
    else:
        flight_id = coalesce(existing_id, col("line_id") + FIRST_ASSIGNED_ID)
    return records.withColumn("flight_id", flight_id).drop("line_id")

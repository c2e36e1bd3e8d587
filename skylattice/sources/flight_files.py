"""Parsing, validation and rejection reasons for flight CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, array_size, col, isnull, lit, when

from skylattice.functions.text import (
    empty_as_null,
    parse_finite_number,
    parse_date_prefix,
    parse_decimal,
)
from skylattice.sources.csv_fields import parse_header_names, read_headers, split_fields
from skylattice.sources.schemas import FLIGHT_TYPES

# The fields of a standard flight file, in order.
HEADER = (
    "Origin_airport",
    "Destination_airport",
    "Origin_city",
    "Destination_city",
    "Distance",
    "Fly_date",
)

REQUIRED_FIELDS = ("origin_airport", "destination_airport", "fly_date")
TEXT_FIELDS = (
    "origin_airport",
    "destination_airport",
    "origin_city",
    "destination_city",
)
FIELDS = ("flight_id", *TEXT_FIELDS, "distance", "fly_date", "seats")

SKIP_REASONS = ("blank_lines", "header_lines")
REJECTION_REASONS = ("bad_field_count", "bad_airport", "bad_date")


def parse_flight_lines(
    lines: DataFrame,
    first_lines: DataFrame | None = None,
    numeric_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse each line into typed columns and two status columns, both null for a valid record.

    ``problem`` is the first of ``REJECTION_REASONS`` that applies to the line. ``filler``
    is one of ``SKIP_REASONS`` for blank and header lines.

    If a file's line in ``first_lines`` is a header with all ``REQUIRED_FIELDS``, its fields are
    resolved by name, in any order and with extra fields allowed. Other files use the standard
    layout. ``flight_id`` and ``seats`` are included if any file has them, and additional
    ``numeric_fields`` are parsed as doubles.
    """
    text, fields = col("line_text"), col("fields")
    extra_fields = [name for name in numeric_fields if name not in FIELDS]
    headers, optional_fields = None, []
    if first_lines is not None:
        is_custom_header = (text != ",".join(HEADER)) & is_header_with_fields(
            text, *REQUIRED_FIELDS
        )
        headers = read_headers(
            first_lines.filter(is_custom_header), [*FIELDS, *extra_fields]
        )
        is_present = dict(zip(FIELDS, headers.stats["fields"]))
        optional_fields = [name for name in ("flight_id", "seats") if is_present[name]]
    split_df = split_fields(
        lines, [*FIELDS, *extra_fields], headers, [name.lower() for name in HEADER]
    )
    typed_df = split_df.select(
        "*",
        *(empty_as_null(fields[name]).alias(name) for name in TEXT_FIELDS),
        parse_decimal(fields.distance).alias("distance"),
        parse_date_prefix(fields.fly_date).alias("fly_date"),
        *(
            fields[name].try_cast(FLIGHT_TYPES[name]).alias(name)
            for name in optional_fields
        ),
        *(parse_finite_number(fields[name]).alias(name) for name in extra_fields),
    )
    is_header = text.startswith(f"{HEADER[0]},") | (text == col("header"))
    status_columns = {
        "problem": when(fields.misshapen, "bad_field_count").otherwise(
            get_rejection_reason()
        ),
        "filler": when(text == "", "blank_lines").when(is_header, "header_lines"),
    }
    return typed_df.withColumns(status_columns).drop("fields", "header")


def is_header_with_fields(text: Column, *fields: str) -> Column:
    """Check whether ``text`` is a header containing all the given lowercase field names."""
    missing_fields = array_except(lit(list(fields)), parse_header_names(text))
    return array_size(missing_fields).eqNullSafe(0)


def get_rejection_reason() -> Column:
    """Return the rejection reason for a typed flight row, or null if it is valid.

    Empty strings must already have been converted to null.
    """
    is_missing_airport = isnull("origin_airport") | isnull("destination_airport")
    return when(is_missing_airport, "bad_airport").when(isnull("fly_date"), "bad_date")


def get_record_columns(parsed_df: DataFrame) -> list[str]:
    """Return ``line_id`` and the names of the flight columns present in ``parsed_df``."""
    return ["line_id", *(name for name in FIELDS if name in parsed_df.columns)]


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the flight records that passed validation."""
    accepted_df = parsed_df.filter(col("problem").isNull())
    return accepted_df.drop("file_name", "line_no", "line_text", "problem", "filler")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with their source location and reason, excluding blanks and headers."""
    rejected_df = parsed_df.filter(col("problem").isNotNull() & col("filler").isNull())
    reason = col("problem").alias("reason")
    return rejected_df.select("line_id", "file_name", "line_no", "line_text", reason)

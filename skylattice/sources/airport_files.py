"""Airport file I/O: semicolon-delimited lists and coordinate files, and geocoded CSV output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    from_csv,
    get,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
    when,
)

from skylattice.functions.geo import is_usable_position
from skylattice.functions.text import empty_as_null, parse_decimal
from skylattice.plans.checkpoints import save
from skylattice.sources.lines import get_first_lines, scan_lines, with_headers
from skylattice.sources.manifest import Manifest
from skylattice.sources.tables import one_row

# Headers of coordinate files and airport lists, and columns of the register and geocoded outputs.
_COORDINATE_HEADER = "airport_code;region;country;latitude;longitude"
_LIST_HEADER = "Airport Code;City"
REGISTER_COLUMNS = ["airport_code", "region", "country", "latitude", "longitude"]
GEOCODED_COLUMNS = [
    "airport_code",
    "city",
    "region",
    "country",
    "latitude",
    "longitude",
]
GEOCODED_SCHEMA = (
    "airport_code string, city string, region string, country string, "
    "latitude double, longitude double"
)

_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def parse_airport_list(lines: DataFrame) -> DataFrame:
    """Return ``(line_id, airport_code, city)`` for each non-header line with two or more fields."""
    entries = lines.filter((col("line_no") > 1) & col("line_text").contains(";"))
    return entries.select(
        "line_id", _field(0).alias("airport_code"), _field(1).alias("city")
    )


def write_airport_list(airports: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``airport_code`` and ``city`` verbatim, in the format ``parse_airport_list`` reads.

    The format has no quoting, so rows with a semicolon or line break in either column are skipped.
    Returns the skipped rows.
    """
    has_delimiter = concat_ws("", "airport_code", "city").rlike("[;\r\n]")
    line = concat_ws(";", "airport_code", coalesce("city", lit("")))
    # The lower 33 bits of the ID are the row index within a partition; each partition is one file.
    header = when(monotonically_increasing_id() % 2**33 == 0, _LIST_HEADER)
    lines = airports.filter(~has_delimiter).select(concat_ws("\n", header, line))
    if lines.isEmpty():
        lines = one_row(airports.sparkSession, line=_LIST_HEADER)
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        f"{output_dir}/{name}"
    )
    return airports.filter(has_delimiter)


def parse_coordinate_lines(lines: DataFrame) -> DataFrame:
    """Parse coordinate lines into typed columns, with a rejection ``reason`` for invalid rows.

    Headers and blank lines are dropped. Files with the ``write_geocoded`` header are parsed in
    that format.
    """
    text = col("line_text")
    geocoded_header = ",".join(GEOCODED_COLUMNS)
    fields = split(text, ";")
    geocoded_files = save(get_first_lines(lines).filter(text == geocoded_header))
    if geocoded_files.rows:
        lines = with_headers(lines, geocoded_files)
        fields = when(isnull("header"), fields).otherwise(_geocoded_fields(text))
    data_lines = lines.filter(~text.isin("", _COORDINATE_HEADER, geocoded_header))
    typed_df = data_lines.withColumn("fields", fields).select(
        "*",
        get("fields", 0).alias("airport_code"),
        empty_as_null(get("fields", 1)).alias("region"),
        empty_as_null(get("fields", 2)).alias("country"),
        parse_decimal(get("fields", 3)).alias("latitude"),
        parse_decimal(get("fields", 4)).alias("longitude"),
    )
    reason = when(size("fields") != 5, "bad_field_count").otherwise(
        register_rejection_reason()
    )
    return typed_df.withColumn("reason", reason).drop("header", "fields")


def register_rejection_reason() -> Column:
    """Return the rejection reason for a row with ``REGISTER_COLUMNS``, or null if it is valid."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        when(col("airport_code") == "", "bad_code")
        .when(latitude.isNull() | longitude.isNull(), "bad_number")
        .when((F.abs(latitude) > 90) | (F.abs(longitude) > 180), "out_of_range")
        .when(~is_usable_position(latitude, longitude), "placeholder")
    )


def get_latest_coordinates(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate to one register row per airport code, keeping the last valid line."""
    latest_row = max_by(struct(*REGISTER_COLUMNS), "line_id").alias("row")
    return (
        parsed_df.filter("reason IS NULL")
        .groupBy("airport_code")
        .agg(latest_row)
        .select("row.*")
    )


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport register from a table or from hand-edited or geocoded coordinate files."""
    manifest = Manifest(spark, path)
    if all("line_text" in table.columns for table in manifest.tables()):
        return get_latest_coordinates(parse_coordinate_lines(scan_lines(spark, path)))
    return manifest.table(*REGISTER_COLUMNS)


def write_geocoded(coordinates: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write geocoded airports as UTF-8 CSV with a header, and read them back."""
    path = f"{output_dir}/{name}"
    writer = coordinates.select(*GEOCODED_COLUMNS).write.mode("overwrite")
    writer.csv(path, escape='"', emptyValue="", **_VERBATIM_CSV_OPTIONS)
    return read_geocoded(coordinates.sparkSession, path)


def read_geocoded(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_geocoded``, returning empty text fields as empty strings."""
    df = spark.read.csv(
        path, GEOCODED_SCHEMA, escape='"', multiLine=True, **_VERBATIM_CSV_OPTIONS
    )
    return df.fillna("")


def _geocoded_fields(text: Column) -> Column:
    """Convert a geocoded CSV line to coordinate file fields, avoiding scientific notation."""

    def to_field_array(row: Column) -> Column:
        text_fields = [coalesce(row[name], lit("")) for name in REGISTER_COLUMNS[:3]]
        return array(
            *text_fields,
            *(format_string("%.40f", row[name]) for name in REGISTER_COLUMNS[3:]),
        )

    return transform(
        array(from_csv(text, GEOCODED_SCHEMA, {"escape": '"'})), to_field_array
    )[0]


def _field(index: int) -> Column:
    return get(split("line_text", ";"), index)

"""Read flight records exported by other systems into a common schema.

Text is preserved verbatim, including line breaks in quoted fields. Empty cities, non-finite
distances and columns missing from a file become null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from skylattice.functions.numbers import finite_or_null
from skylattice.functions.text import (
    empty_as_null,
    parse_finite_number,
    parse_date_prefix,
)
from skylattice.plans.checkpoints import save
from skylattice.plans.joins import union_all
from skylattice.sources.csv_fields import (
    read_headers,
    split_fields,
    merge_multiline_records,
    strip_carriage_return,
)
from skylattice.sources.flight_files import (
    REQUIRED_FIELDS,
    FIELDS,
    TEXT_FIELDS,
    is_header_with_fields,
    get_rejection_reason,
)
from skylattice.sources.flight_records import normalize_flight_schema
from skylattice.sources.lines import get_first_lines, number_lines, with_file_metadata
from skylattice.sources.manifest import FILE, ROW, Manifest
from skylattice.sources.schemas import FLIGHT_TYPES
from skylattice.sources.tables import require_columns

_RECORD_TYPES = {
    **FLIGHT_TYPES,
    "file_name": "string",
    "header": "string",
    "record_no": "bigint",
    "record_text": "string",
    "reason": "string",
}
_EXTENDED_DATE_PATTERN = r"\A[-+]?[0-9]{4,7}-[0-9]{2}-[0-9]{2}\z"


def read_export_records(manifests: Sequence[Manifest]) -> DataFrame:
    """Read all records from all files, with the flight table columns and source metadata.

    ``header`` lists the columns the file was read with, and ``record_no`` is the record's line or
    row number in that file. Invalid records have a rejection ``reason`` and, for text sources, the
    raw ``record_text``. Blank lines and repeated headers are skipped.

    Raises ``ValueError`` if a file has an unknown format or lacks an airport or date column.
    """
    null_columns = (
        lit(None).cast(dtype).alias(name) for name, dtype in _RECORD_TYPES.items()
    )
    empty_df = manifests[0].spark.range(0).select(*null_columns)
    dfs = (
        df.select(*_RECORD_TYPES) for manifest in manifests for df in _parts(manifest)
    )
    return union_all([empty_df, *dfs])


def _parts(manifest: Manifest) -> Iterator[DataFrame]:
    for table in manifest.tables(*REQUIRED_FIELDS):
        yield _parse_table_records(table, manifest.path)
    if (text_df := manifest.text(line_end="\n")) is not None:
        yield _parse_text_records(number_lines(with_file_metadata(text_df)))


def _parse_table_records(table: DataFrame, path: str) -> DataFrame:
    flights = normalize_flight_schema(
        require_columns(table, path, *REQUIRED_FIELDS), path
    )
    missing_columns = [name for name in FIELDS if name not in flights.columns]
    flights = flights.withColumns(
        {name: lit(None).cast(FLIGHT_TYPES[name]) for name in missing_columns}
    )
    column_exprs = {name: empty_as_null(col(name)) for name in TEXT_FIELDS}
    column_exprs |= {
        "distance": finite_or_null(col("distance")),
        "file_name": col(FILE),
        "header": lit(",".join(table.drop(FILE, ROW).columns)),
        "record_no": col(ROW),
        "record_text": lit(None).cast("string"),
    }
    return flights.withColumns(column_exprs).withColumn(
        "reason", get_rejection_reason()
    )


def _parse_text_records(lines: DataFrame) -> DataFrame:
    text, fields = col("line_text"), col("fields")
    first_lines = save(
        get_first_lines(lines).withColumn("line_text", strip_carriage_return(text))
    ).frame
    for row in first_lines.filter(
        ~is_header_with_fields(text, *REQUIRED_FIELDS) | text.contains("\r")
    ).take(1):
        raise ValueError(
            f"{row.file_name} has no header with {', '.join(REQUIRED_FIELDS)}"
        )
    headers = read_headers(first_lines, FIELDS)
    split_df = split_fields(
        merge_multiline_records(lines, headers), FIELDS, headers, REQUIRED_FIELDS
    )
    typed_df = split_df.filter((text != "") & (text != col("header"))).select(
        "*",
        col("line_no").cast("bigint").alias("record_no"),
        *(
            fields[name].try_cast(FLIGHT_TYPES[name]).alias(name)
            for name in ("flight_id", "seats")
        ),
        *(empty_as_null(fields[name]).alias(name) for name in TEXT_FIELDS),
        parse_finite_number(fields.distance).alias("distance"),
        _parse_extended_date(fields.fly_date).alias("fly_date"),
    )
    reason = (
        when(fields.misshapen, "bad_field_count")
        .when(isnull("flight_id") & (fields.flight_id != ""), "bad_id")
        .otherwise(get_rejection_reason())
    )
    validated_df = typed_df.withColumn("reason", reason)
    return validated_df.withColumn("record_text", when(isnotnull("reason"), text))


def _parse_extended_date(text: Column) -> Column:
    return coalesce(
        parse_date_prefix(text),
        when(text.rlike(_EXTENDED_DATE_PATTERN), text.try_cast("date")),
    )

"""Ingest raw flight files into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, trunc, when

from skylattice.plans.checkpoints import discarding
from skylattice.sources import schemas
from skylattice.sources.flight_files import parse_flight_lines, get_record_columns
from skylattice.sources.flight_records import MONTH, VERDICT
from skylattice.sources.lines import get_first_lines, read_lines
from skylattice.sources.tables import publish

_RAW_COLUMNS = ("file_name", "line_no", "line_text")


@discarding()
def ingest_flights(
    spark: SparkSession, flight_files: str, output_dir: str
) -> DataFrame:
    """Validate flight files and publish their records.

    Writes ``lines`` in one pass, partitioned by ``verdict`` and ``fly_month``. Returns the accepted
    lines as typed flight records, which other jobs also read from that table. Rejected lines keep
    their file name, line number, raw text and rejection reason. A rerun overwrites the table.
    """
    lines = read_lines(spark, flight_files)
    parsed = parse_flight_lines(lines, get_first_lines(lines)).withColumnRenamed(
        "problem", "reason"
    )
    is_valid = isnull("reason")
    validated = parsed.filter(is_valid | isnull("filler")).select(
        *get_record_columns(parsed),
        *(when(~is_valid, col(name)).alias(name) for name in _RAW_COLUMNS),
        "reason",
        when(is_valid, "accepted").otherwise("rejected").alias(VERDICT),
        when(is_valid, trunc("fly_date", "month")).alias(MONTH),
    )
    published = publish(validated, output_dir, "lines", partition_by=[VERDICT, MONTH])
    return published.filter(col(VERDICT) == "accepted").select(
        *get_record_columns(parsed)
    )


def quarantine_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the lines rejected by ``ingest_flights``."""
    schema = f"{schemas.LINES_SCHEMA}, reason string, {VERDICT} string, {MONTH} date"
    lines = spark.read.schema(schema).parquet(f"{output_dir}/lines")
    return lines.filter(col(VERDICT) == "rejected").drop(VERDICT, MONTH)

"""Streaming ingestion of text files: flight files and airport lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, max_by, struct, when

from skylattice.operators.geocoding import geocode
from skylattice.plans.checkpoints import save, save_table
from skylattice.sources import schemas
from skylattice.sources.airport_files import parse_airport_list
from skylattice.sources.flight_files import (
    get_accepted_records,
    parse_flight_lines,
    get_rejected_lines,
)
from skylattice.sources.lines import get_first_lines
from skylattice.sources.tables import read_table
from skylattice.sources.versioned import VersionedTable
from skylattice.streaming.batches import Pace, consume_lines

_DEPARTURE_KEYS = ["fly_date", "origin_airport"]
_FLIGHTS_SCHEMA = f"{schemas.FLIGHT_RECORDS_SCHEMA}, flight_id bigint"
_REJECTED_SCHEMA = f"{schemas.LINES_SCHEMA}, reason string"
_DEPARTURES_SCHEMA = (
    "fly_date date, origin_airport string, departures bigint, total_distance double"
)
_ENTRIES_SCHEMA = "line_id bigint, airport_code string, city string"
_COORDINATES_SCHEMA = (
    "airport_code string, line_id bigint, city string, region string, country string, "
    "latitude double, longitude double"
)


def follow_flight_files(
    spark: SparkSession, flight_files: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Ingest flight files as they arrive and maintain daily departure totals.

    Appends to ``flights`` and ``quarantine``, then updates and returns ``departures``.
    """
    flights = VersionedTable(spark, f"{output_dir}/flights", _FLIGHTS_SCHEMA)
    quarantine = VersionedTable(spark, f"{output_dir}/quarantine", _REJECTED_SCHEMA)
    departures = VersionedTable(
        spark, f"{output_dir}/departures", _DEPARTURES_SCHEMA, _DEPARTURE_KEYS
    )

    def process_batch(lines: DataFrame, version: int) -> None:
        rejected_text = when(col("problem").isNotNull(), col("line_text"))
        parsed = parse_flight_lines(lines, get_first_lines(lines))
        parsed = save_table(parsed.withColumn("line_text", rejected_text))
        records = get_accepted_records(parsed.frame)
        if "flight_id" not in records.columns:
            records = records.withColumn("flight_id", lit(None).cast("bigint"))
        flights.commit(records, version)
        quarantine.commit(get_rejected_lines(parsed.frame), version)
        batch_totals = save(
            records.groupBy(*_DEPARTURE_KEYS).agg(
                count("*").alias("departures"),
                F.sum(greatest("distance", lit(0.0))).alias("total_distance"),
            )
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("departures", "total_distance")
        ]
        combined = batch_totals.frame.unionByName(
            departures.matching(batch_totals, version)
        )
        departures.commit(combined.groupBy(*_DEPARTURE_KEYS).agg(*sum_exprs), version)

    consume_lines(spark, flight_files, output_dir, process_batch, pace)
    return departures.read()


def follow_airport_lists(
    spark: SparkSession,
    list_files: str,
    gazetteer: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Geocode airport lists as they arrive and keep the latest result for each airport.

    Updates and returns ``coordinates``. Entries whose lookup fails are queued in ``retry``.
    Every batch reloads the gazetteer and retries them.
    """
    coordinates = VersionedTable(
        spark, f"{output_dir}/coordinates", _COORDINATES_SCHEMA, ["airport_code"]
    )
    retry_queue = VersionedTable(spark, f"{output_dir}/retry", _ENTRIES_SCHEMA)

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*coordinates.schema.names), "line_id").alias("row")
        return df.groupBy("airport_code").agg(latest_row).select("row.*")

    def process_batch(lines: DataFrame, version: int) -> None:
        entries = parse_airport_list(lines).unionByName(retry_queue.read(version))
        entries = entries.withColumn("listed_city", col("city"))
        geocoded = save(geocode(entries, read_table(spark, gazetteer, "gazetteer")))
        failed = geocoded.frame.filter("outcome = 'failed'")
        retry_queue.replace(failed.withColumn("city", col("listed_city")), version)
        updates = save(get_latest_records(geocoded.frame.filter("outcome != 'failed'")))
        combined = updates.frame.unionByName(coordinates.matching(updates, version))
        coordinates.commit(get_latest_records(combined), version)

    consume_lines(spark, list_files, output_dir, process_batch, pace)
    return coordinates.read()

"""Streaming job that answers route search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylattice.operators.routes import answer_requests, timetable
from skylattice.plans.checkpoints import discarding, save_table
from skylattice.sources.flight_records import read_flights
from skylattice.sources.versioned import VersionedTable
from skylattice.streaming.batches import Pace, consume, stream_table

_RESPONSES_SCHEMA = (
    "request_id bigint, outcome string, origin_city_airport string, "
    "destination_city_airport string, distance double"
)


@discarding()
def follow_requests(
    spark: SparkSession,
    requests: str,
    flights: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Answer each route request once, with the shortest distance or the reason no route exists.

    Appends to the ``answers`` table and returns its contents. The flight history is aggregated into
    a timetable once at startup; each micro-batch reads only the dates its requests refer to.
    """
    answers_table = VersionedTable(spark, f"{output_dir}/answers", _RESPONSES_SCHEMA)
    timetable_df = timetable(read_flights(spark, flights))
    saved_timetable = save_table(timetable_df.sortWithinPartitions("fly_date"))

    def process_batch(batch_df: DataFrame, version: int) -> None:
        answers_table.commit(answer_requests(saved_timetable.frame, batch_df), version)

    consume(
        stream_table(spark, requests, "route_requests", pace),
        output_dir,
        process_batch,
        pace,
    )
    return answers_table.read()

"""Data quality audits for flight files, flight records and route distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    expr,
    lit,
    max_by,
    unix_date,
    when,
)

from skylattice.functions.numbers import finite_positive_or_null
from skylattice.operators.edges import ROUTE, legs
from skylattice.operators.flights import filter_valid_endpoints
from skylattice.operators.geocoding import with_great_circle
from skylattice.plans.checkpoints import save
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import with_exclusive_prefix_sum
from skylattice.sources.flight_files import SKIP_REASONS, REJECTION_REASONS

LATE_AFTER_DAYS = 7


def file_audit(parsed_lines: DataFrame) -> DataFrame:
    """Count skipped, rejected and accepted lines per file, with the accepted date range."""
    status = col("verdict")
    classified = parsed_lines.withColumn(
        "verdict", coalesce("filler", "problem", lit("accepted"))
    )
    accepted_date = when(status == "accepted", col("fly_date"))
    return classified.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        *[
            count_if(status == name).alias(name)
            for name in (*SKIP_REASONS, *REJECTION_REASONS, "accepted")
        ],
        F.min(accepted_date).alias("first_date"),
        F.max(accepted_date).alias("last_date"),
    )


def quality_profile(
    flights: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count late-arriving records and those that graphs drop, default or deduplicate, by month."""
    dedup_columns = [name for name in flights.columns if name != "flight_id"]
    deduplicated = (
        lookup_join(
            flights,
            save(_load_deadlines(flights, late_after_days)),
            ["fly_date"],
            "left",
        )
        .groupBy(*dedup_columns)
        .agg(count("*").alias("copies"), expr("count_if(flight_id > deadline) AS late"))
    )
    origin = col("origin_airport")
    destination = col("destination_airport")
    violations = {
        "missing_airport": origin.isNull() | destination.isNull(),
        "self_loops": origin == destination,
        "unusable_distance": finite_positive_or_null(col("distance")).isNull(),
    }
    month = coalesce(date_format("fly_date", "yyyy-MM"), lit("unknown"))
    record_count = col("copies")
    return deduplicated.groupBy(month.alias("fly_month")).agg(
        F.sum(record_count).alias("records"),
        *[
            F.sum(when(condition, record_count).otherwise(0)).alias(name)
            for name, condition in violations.items()
        ],
        F.sum(record_count - 1).alias("repeats"),
        F.sum("late").alias("late_records"),
    )


def route_distances(flights: DataFrame) -> DataFrame:
    """Return ``last_distance``, exact ``median_distance`` and ``first_date`` for each route.

    The median is computed from cumulative counts of the distinct distances, which avoids
    collecting all records of a high-volume route in a single task.
    """
    valid_distance = finite_positive_or_null(col("distance")).alias("usable")
    distance_counts = save(
        legs(filter_valid_endpoints(flights))
        .groupBy(*ROUTE, valid_distance)
        .agg(
            count("*").alias("records"),
            F.max("flight_id").alias("last_id"),
            max_by("distance", "flight_id").alias("distance"),
            F.min("fly_date").alias("first_date"),
        )
    ).frame
    route_stats = save(
        distance_counts.groupBy(*ROUTE).agg(
            max_by("distance", "last_id").alias("last_distance"),
            F.min("first_date").alias("first_date"),
            expr("sum(records) FILTER (WHERE usable IS NOT NULL) AS total"),
            count("*").alias("distances"),
        ),
        most_distances=coalesce(F.max("distances"), lit(0)),
    )
    cumulative_counts = with_exclusive_prefix_sum(
        distance_counts.select(*ROUTE, "usable", "records").dropna(),
        "before",
        col("records"),
        ROUTE,
        ["usable"],
        largest_group=route_stats.stats["most_distances"],
    )
    medians = (
        lookup_join(cumulative_counts, route_stats.select(*ROUTE, "total"), ROUTE)
        .filter("before <= total div 2 AND before + records > (total - 1) div 2")
        .groupBy(*ROUTE)
        .agg(avg("usable").alias("median_distance"))
    )
    return route_stats.frame.join(medians, ROUTE, "left").select(
        *ROUTE, "last_distance", "median_distance", "first_date"
    )


def distance_audit(flights: DataFrame, airport_registry: DataFrame) -> DataFrame:
    """Return each route's latest, median and great-circle distances.

    A route is ``suspect`` if its latest distance is invalid, more than twice the median or less
    than half of it.
    """
    latest = finite_positive_or_null(col("last_distance"))
    median = col("median_distance")
    is_suspect = latest.isNull() | (latest > 2 * median) | (latest < median / 2)
    return with_great_circle(route_distances(flights), airport_registry).select(
        *ROUTE,
        "last_distance",
        "median_distance",
        "great_circle_miles",
        is_suspect.alias("suspect"),
    )


def _load_deadlines(flights: DataFrame, late_after_days: int) -> DataFrame:
    """For each date, return the lowest ID of flights dated more than ``late_after_days`` later.

    A record is late if and only if its ID exceeds this cutoff, which avoids sorting the flights
    by ID. The unpartitioned window processes only one row per calendar day.
    """
    by_date = flights.dropna(subset=["fly_date"]).groupBy("fly_date")
    later_dates_window = Window.orderBy(-unix_date("fly_date")).rangeBetween(
        Window.unboundedPreceding, -late_after_days - 1
    )
    first_ids = by_date.agg(F.min("flight_id").alias("first_id"))
    return first_ids.select(
        "fly_date", F.min("first_id").over(later_dates_window).alias("deadline")
    )

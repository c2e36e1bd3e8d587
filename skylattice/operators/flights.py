"""Filters and aggregations applied to flight records before any graph is built."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    month,
    sequence,
    struct,
    trunc,
    year,
)

from skylattice.plans.checkpoints import save
from skylattice.plans.joins import lookup_join

DateLike = date | str

PERIOD = ["start_date", "end_date"]


def as_date(value: DateLike) -> date:
    """Convert a date, datetime or ISO string to a date, dropping any time component."""
    return date.fromisoformat(str(value)[:10])


def filter_date_window(flights: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Keep flights dated from ``start`` to ``end``, inclusive."""
    return flights.filter(col("fly_date").between(as_date(start), as_date(end)))


def filter_valid_endpoints(flights: DataFrame) -> DataFrame:
    """Keep flights whose origin and destination airports are non-null and different."""
    return flights.filter(col("origin_airport") != col("destination_airport"))


def with_month(flights: DataFrame) -> DataFrame:
    """Drop flights with a null date and add ``month_start``, the first day of the month."""
    dated_flights = flights.filter(col("fly_date").isNotNull())
    return dated_flights.withColumn("month_start", trunc("fly_date", "month"))


def join_periods(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each row to every distinct ``PERIOD`` in ``windows`` that contains its ``fly_date``.

    Periods are exploded into the months they overlap, turning the range join into an equi-join.
    """
    start, end = map(col, PERIOD)
    months = explode(sequence(_month_number(start), _month_number(end))).alias("_month")
    periods = save(
        windows.select(*PERIOD).filter(start <= end).distinct().select("*", months)
    )
    keyed = df.withColumn("_month", _month_number(col("fly_date")))
    matched = lookup_join(keyed, periods, ["_month"]).filter(
        col("fly_date").between(start, end)
    )
    return matched.drop("_month")


def mentions(flights: DataFrame) -> DataFrame:
    """Unpivot flight endpoints to ``(airport, city, departs, fly_date)``; drop null airports."""
    endpoints = [
        struct(
            col(f"{prefix}_airport").alias("airport"),
            col(f"{prefix}_city").alias("city"),
            lit(prefix == "origin").alias("departs"),
        )
        for prefix in ("origin", "destination")
    ]
    return flights.select(inline(array(*endpoints)), "fly_date").dropna(
        subset=["airport"]
    )


def city_airports(flights: DataFrame) -> DataFrame:
    """Return departure and arrival counts and first and last flight dates per city and airport."""
    return (
        mentions(flights)
        .dropna(subset=["city"])
        .groupBy("city", "airport")
        .agg(
            count_if(col("departs")).alias("departures"),
            count_if(~col("departs")).alias("arrivals"),
            F.min("fly_date").alias("first_date"),
            F.max("fly_date").alias("last_date"),
        )
    )


def airport_cities(flights: DataFrame) -> DataFrame:
    """Return ``(airport_code, city, mentions)`` with each airport's most frequent city."""
    city_counts = mentions(flights).groupBy("airport", "city").count()
    sort_key = struct(col("city").isNull(), -col("count"), "city")
    return city_counts.groupBy(col("airport").alias("airport_code")).agg(
        F.min(sort_key).city.alias("city"), F.sum("count").alias("mentions")
    )


def _month_number(date_col: Column) -> Column:
    return year(date_col) * 12 + month(date_col)

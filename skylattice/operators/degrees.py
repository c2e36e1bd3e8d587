"""Degree, hub, size and density metrics for a network, overall and by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from skylattice.functions.numbers import density
from skylattice.operators.edges import ROUTE
from skylattice.plans.checkpoints import save
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import with_row_number

# Hubs are the airports above this percentile of total degree.
HUB_PERCENTILE = 90.0


def degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute in-, out- and total degree per airport; a self-loop counts in both directions."""
    endpoints = edges.selectExpr(
        *by, "stack(2, src, false, dst, true) AS (airport, incoming)"
    )
    return endpoints.groupBy(*by, "airport").agg(
        count_if(col("incoming")).alias("in_degree"),
        count_if(~col("incoming")).alias("out_degree"),
        count("*").alias("total_degree"),
    )


def with_degree_centrality(airport_degrees: DataFrame) -> DataFrame:
    """Add ``degree_centrality``: out-degree / (n - 1) for n airports, or null if n is 1."""
    saved_degrees = save(airport_degrees)
    centrality = try_divide(col("out_degree"), lit(saved_degrees.rows - 1))
    return saved_degrees.frame.withColumn("degree_centrality", centrality)


def hub_thresholds(
    airport_degrees: DataFrame,
    percentile: float = HUB_PERCENTILE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each graph's ``hub_threshold`` as a percentile of total degree.

    The percentile is exact, linearly interpolated and computed from a frequency table. Degrees sum
    to twice the number of edges E, so that table has fewer than 2 * sqrt(E) rows.
    """
    if not 0 <= percentile <= 100:
        raise ValueError(
            f"The hub percentile must lie between 0 and 100, not {percentile}"
        )
    threshold = F.percentile("total_degree", percentile / 100, col("count"))
    frequencies = airport_degrees.groupBy(*by, "total_degree").count()
    return frequencies.groupBy(*by).agg(threshold.alias("hub_threshold"))


def with_hub_status(
    saved_degrees: DataFrame, percentile: float = HUB_PERCENTILE, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``hub_threshold`` and ``is_hub`` (total degree > threshold). Reads the input twice."""
    thresholds = hub_thresholds(saved_degrees, percentile, by)
    if by:
        airports = lookup_join(saved_degrees, save(thresholds), by)
    else:
        threshold = lit(thresholds.first()["hub_threshold"]).cast("double")
        airports = saved_degrees.withColumn("hub_threshold", threshold)
    return airports.withColumn("is_hub", col("total_degree") > col("hub_threshold"))


def hub_status(
    edges: DataFrame, percentile: float = HUB_PERCENTILE, by: Sequence[str] = ()
) -> DataFrame:
    """Return each airport with its degrees, ``hub_threshold`` and ``is_hub`` flag."""
    return with_hub_status(save(degrees(edges, by)).frame, percentile, by)


def hub_table(status: DataFrame) -> DataFrame:
    """Rank the hubs in a ``hub_status`` result by descending total degree, then airport code."""
    hubs = save(status.filter("is_hub").drop("is_hub"))
    ranked = with_row_number(
        hubs.frame, "place", [], [desc("total_degree"), "airport"], hubs.rows
    )
    return ranked.select("place", *hubs.frame.columns).orderBy("place")


def network_summary(status: DataFrame) -> DataFrame:
    """Aggregate a ``hub_status`` result into one row: size, density, threshold and hub count."""
    num_airports = count("*")
    num_edges = coalesce(F.sum("out_degree"), lit(0))
    return status.agg(
        num_airports.alias("airports"),
        num_edges.alias("edges"),
        density(num_airports, num_edges).alias("density"),
        F.max("hub_threshold").alias("hub_threshold"),
        count_if("is_hub").alias("hubs"),
    )


def network_sizes(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the airport count, edge count and density of each graph."""
    num_airports = count("*")
    num_edges = F.sum("out_degree")
    return (
        degrees(edges, by)
        .groupBy(*by)
        .agg(
            num_airports.alias("airports"),
            num_edges.alias("edges"),
            density(num_airports, num_edges).alias("density"),
        )
    )


def monthly_trend(monthly_edges: DataFrame) -> DataFrame:
    """Return monthly size, density and month-over-month counts of opened and closed routes."""
    edges = save(monthly_edges).frame
    route_activity = _join_previous_month(
        edges.withColumn("flown", lit(1)), ROUTE, "flown"
    )
    changes = route_activity.groupBy("month_start").agg(
        count_if(col("before").isNull()).alias("opened"),
        count_if(col("now").isNull()).alias("closed"),
    )
    return network_sizes(edges, ["month_start"]).join(changes, "month_start")


def monthly_hub_changes(
    monthly_edges: DataFrame, percentile: float = HUB_PERCENTILE
) -> DataFrame:
    """Classify hubs as ``new``, ``kept`` or ``lost`` relative to the previous month."""
    by = ["month_start"]
    status = hub_status(monthly_edges, percentile, by)
    snapshots = status.withColumn("standing", struct("total_degree", "is_hub"))
    is_hub = col("now.is_hub")
    was_hub = col("before.is_hub")
    hubs = _join_previous_month(snapshots, ["airport"], "standing").filter(
        is_hub | was_hub
    )
    return lookup_join(
        hubs, save(status.select(*by).distinct()), by, "left_semi"
    ).select(
        "month_start",
        "airport",
        when(is_hub & was_hub, "kept")
        .when(is_hub, "new")
        .otherwise("lost")
        .alias("hub_status"),
        coalesce("now.total_degree", lit(0)).alias("total_degree"),
        coalesce("before.total_degree", lit(0)).alias("previous_degree"),
    )


def _join_previous_month(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Full outer join each key's monthly ``value`` (``now``) to the prior month's (``before``)."""
    current = df.select("month_start", *keys, col(value).alias("now"))
    next_month = add_months("month_start", 1).alias("month_start")
    previous = df.select(next_month, *keys, col(value).alias("before"))
    return current.join(previous, ["month_start", *keys], "full")

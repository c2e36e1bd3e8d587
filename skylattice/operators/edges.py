"""Build edge tables from flight records.

A route is an ordered pair of airports. Flights with a null airport are dropped, self-loops are
kept, and codes are compared byte by byte. All builders aggregate before the shuffle, so skewed
routes cost no more than any other. Passing ``by`` columns builds one graph per key, such as one
per day, and excludes flights with a null key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sort_array,
    when,
)
from pyspark.sql.types import IntegralType

from skylattice.functions.numbers import edge_length, finite_positive_or_null

ROUTE = ["src", "dst"]


def legs(flights: DataFrame) -> DataFrame:
    """Rename the airport columns to ``src`` and ``dst`` and drop flights where either is null."""
    renamed = flights.withColumnsRenamed(
        {"origin_airport": "src", "destination_airport": "dst"}
    )
    return renamed.filter(col("src").isNotNull() & col("dst").isNotNull())


def route_edges(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one unweighted edge per route."""
    return _drop_null_graph_keys(legs(flights), by).select(*by, *ROUTE).distinct()


def get_latest_edges(
    flights: DataFrame, order_col: str = "flight_id", apart: Sequence[str] = ()
) -> DataFrame:
    """Return each route's latest ``distance``, its ``last_id`` and its ``records`` count.

    ``apart`` lists additional grouping columns, in which null is a valid key.
    """
    return (
        legs(flights)
        .groupBy(*apart, *ROUTE)
        .agg(
            max_by("distance", order_col).alias("distance"),
            F.max(order_col).alias("last_id"),
            count("*").alias("records"),
        )
    )


def length_edges(
    flights: DataFrame,
    order_col: str = "flight_id",
    by: Sequence[str] = (),
    pick: str = "last",
) -> DataFrame:
    """Return one edge per route with a positive ``length``, the weight used in path searches.

    ``pick`` selects the route's ``"last"`` record by ``order_col`` or its ``"shortest"`` distance.
    """
    distance_aggs = {
        "last": max_by("distance", order_col),
        "shortest": F.min(finite_positive_or_null(col("distance"))),
    }
    if pick not in distance_aggs:
        raise ValueError(f"pick must be one of {sorted(distance_aggs)}, not {pick!r}")
    by_route = _drop_null_graph_keys(legs(flights), by).groupBy(*by, *ROUTE)
    return by_route.agg(edge_length(distance_aggs[pick]).alias("length"))


def unit_edges(flights: DataFrame) -> DataFrame:
    """Return one edge per route with ``capacity`` 1, regardless of flight count."""
    return route_edges(flights).withColumn("capacity", lit(1).cast("bigint"))


def seat_edges(flights: DataFrame) -> DataFrame:
    """Sum the seats per route as ``capacity``, treating null or negative values as 0."""
    return (
        legs(flights)
        .groupBy(*ROUTE)
        .agg(F.sum(greatest("seats", lit(0))).alias("capacity"))
    )


def capacity_edges(flights: DataFrame, column: str) -> DataFrame:
    """Return one edge per route with the exact sum of a numeric ``column`` as ``capacity``.

    Values that are not finite and positive count as 0. Integers are summed as bigint; other types
    are summed using their printed decimal representation, to 18 decimal places.
    """
    value = col(f"`{column}`")
    is_integral = isinstance(flights.select(value).schema[0].dataType, IntegralType)
    valid_value = when(
        finite_positive_or_null(value.try_cast("double")).isNotNull(), value
    )
    amount = coalesce(
        valid_value.cast("bigint" if is_integral else "decimal(38, 18)"), lit(0)
    )
    return legs(flights).groupBy(*ROUTE).agg(F.sum(amount).alias("capacity"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges between different airports."""
    return edges.filter(col("src") != col("dst"))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that ``src < dst``."""
    return drop_self_loops(edges).withColumns(
        {"src": least(*ROUTE), "dst": greatest(*ROUTE)}
    )


def symmetrize_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one edge per direction for each adjacent pair; ``edges`` may contain duplicates."""
    sorted_endpoints = [least(*ROUTE).alias("a"), greatest(*ROUTE).alias("b")]
    pairs = _drop_null_graph_keys(edges, by).select(*by, *sorted_endpoints).distinct()
    endpoints = pairs.select("*", explode(array_distinct(array("a", "b"))).alias("src"))
    dst = when(col("src") == col("a"), col("b")).otherwise(col("a"))
    return endpoints.select(*by, "src", dst.alias("dst"))


def vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct edge endpoints as ``airport``."""
    return edges.select(*by, explode(array(*ROUTE)).alias("airport")).distinct()


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return each airport's sorted ``successors`` and ``predecessors``.

    The lists are collected in full, so row size grows with degree, but not with flight count.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, dst, NULL, dst, NULL, src) AS (airport, next, previous)"
    )
    return endpoints.groupBy("airport").agg(
        sort_array(collect_list("next")).alias("successors"),
        sort_array(collect_list("previous")).alias("predecessors"),
    )


def residual_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with ``capacity`` and reverse capacity (``opposite``).

    A direction missing from ``edges`` has capacity 0.
    """
    arcs = edges.selectExpr(
        "stack(2, src, dst, capacity, 0L, dst, src, 0L, capacity) AS (src, dst, capacity, opposite)"
    )
    return arcs.groupBy(*ROUTE).agg(
        F.sum("capacity").alias("capacity"), F.sum("opposite").alias("opposite")
    )


def merge_edges(existing_edges: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``existing_edges`` and return every route with its ``outcome``.

    The batch's ``distance`` takes precedence, even if null. ``outcome`` is inserted, updated or
    unchanged.
    """
    target = existing_edges.selectExpr(
        *ROUTE, "distance AS previous_distance", "true AS known"
    )
    updates = batch.selectExpr(*ROUTE, "distance", "true AS sent")
    previous_distance = col("previous_distance")
    distance = when(col("sent"), col("distance")).otherwise(previous_distance)
    outcome = (
        when(col("known").isNull(), "inserted")
        .when(distance.eqNullSafe(previous_distance), "unchanged")
        .otherwise("updated")
    )
    return target.join(updates, ROUTE, "full").select(
        *ROUTE, distance.alias("distance"), previous_distance, outcome.alias("outcome")
    )


def _drop_null_graph_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(by)) if by else df

"""Streaming jobs that incrementally update tables from the flight message feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    max_by,
    sequence,
)

from skylattice.operators.components import weak_components
from skylattice.operators.degrees import (
    HUB_PERCENTILE,
    degrees,
    hub_status,
    network_sizes,
    with_hub_status,
)
from skylattice.operators.edges import (
    ROUTE,
    get_latest_edges,
    legs,
    route_edges,
    vertices,
)
from skylattice.operators.flights import filter_valid_endpoints, filter_date_window
from skylattice.plans.checkpoints import discarding, save
from skylattice.plans.joins import lookup_join
from skylattice.sources.flight_records import read_network
from skylattice.sources.partitioned import PartitionedSet
from skylattice.sources.versioned import VersionedTable
from skylattice.streaming.batches import INITIAL_VERSION, Pace, consume, stream_table

_ROUTES_SCHEMA = "src string, dst string"
_DAILY_ROUTES_SCHEMA = f"fly_date date, {_ROUTES_SCHEMA}"
_EDGES_SCHEMA = (
    f"{_ROUTES_SCHEMA}, distance double, last_message_id bigint, messages bigint"
)
_DEGREES_SCHEMA = "airport string, in_degree bigint, out_degree bigint, degree_gain bigint, is_hub boolean"
_WINDOWS_SCHEMA = "window_start date, airports bigint, edges bigint, density double"
_MEMBERS_SCHEMA = "airport string, component string, initial_component string"

_ID_PARTITION_EXPR = "shiftright(message_id, 26)"
_WEEK_PARTITION_EXPR = "floor(unix_date(fly_date) / 7)"


def follow_edges(
    spark: SparkSession, feed: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain an edge table, taking each route's distance from its message with the highest id.

    Updates and returns ``edges``. ``seen`` stores all processed message ids, so duplicates are
    dropped however late they arrive; a batch reads only the partitions containing its own ids.
    """
    edges = VersionedTable(spark, f"{output_dir}/edges", _EDGES_SCHEMA, ROUTE)
    seen_ids = PartitionedSet(
        spark, f"{output_dir}/seen", "message_id bigint", _ID_PARTITION_EXPR
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        deduplicated = (
            legs(batch_df).select("message_id", *ROUTE, "distance").distinct()
        )
        messages = save(deduplicated, low=F.min("message_id"), high=F.max("message_id"))
        in_id_range = col("message_id").between(
            messages.stats["low"], messages.stats["high"]
        )
        new_messages = save(seen_ids.lacking(messages, version, within=in_id_range))
        seen_ids.commit(new_messages, version)
        batch_edges = save(
            get_latest_edges(new_messages.frame, "message_id").toDF(*edges.schema.names)
        )
        by_route = batch_edges.frame.unionByName(
            edges.matching(batch_edges, version)
        ).groupBy(*ROUTE)
        updates = by_route.agg(
            max_by("distance", "last_message_id").alias("distance"),
            F.max("last_message_id").alias("last_message_id"),
            F.sum("messages").alias("messages"),
        )
        edges.commit(updates, version)

    consume(_stream_messages(spark, feed, pace), output_dir, process_batch, pace)
    return edges.read()


@discarding()
def follow_degrees(
    spark: SparkSession,
    feed: str,
    flights: str,
    output_dir: str,
    hub_percentile: float = HUB_PERCENTILE,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain degrees and hub status as the feed adds routes to the flight history.

    Appends to ``routes``, then updates and returns ``degrees``. A batch upserts the airports that
    gained a route and those whose hub status changed because the threshold moved.
    """
    routes = PartitionedSet(spark, f"{output_dir}/routes", _ROUTES_SCHEMA)
    degree_table = VersionedTable(
        spark, f"{output_dir}/degrees", _DEGREES_SCHEMA, ["airport"]
    )
    if degree_table.next_version() == INITIAL_VERSION:
        routes.commit(save(route_edges(read_network(spark, flights))), INITIAL_VERSION)
        initial_degrees = hub_status(routes.read(), hub_percentile)
        degree_table.commit(
            initial_degrees.withColumn("degree_gain", expr("0L")), INITIAL_VERSION
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_routes = save(routes.lacking(save(route_edges(batch_df)), version))
        routes.commit(new_routes, version)
        deltas = save(
            degrees(new_routes.frame).withColumnRenamed("total_degree", "degree_gain")
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("in_degree", "out_degree", "degree_gain")
        ]
        combined = deltas.frame.unionByName(
            degree_table.matching(deltas, version).drop("is_hub")
        )
        unchanged_degrees = degree_table.read(version).join(
            deltas.hinted, "airport", "left_anti"
        )
        current = unchanged_degrees.withColumnRenamed(
            "is_hub", "stored_status"
        ).unionByName(
            combined.groupBy("airport").agg(*sum_exprs), allowMissingColumns=True
        )
        current = current.withColumn(
            "total_degree", col("in_degree") + col("out_degree")
        )
        status_df = with_hub_status(current, hub_percentile)
        degree_table.commit(
            status_df.filter("stored_status IS DISTINCT FROM is_hub"), version
        )

    consume(_stream_messages(spark, feed, pace), output_dir, process_batch, pace)
    return degree_table.read()


def follow_density(
    spark: SparkSession,
    feed: str,
    output_dir: str,
    window_days: int = 7,
    pace: Pace = Pace(),
) -> DataFrame:
    """Monitor network size and density over sliding windows with a one-day slide.

    Appends to ``daily_routes``, then updates and returns ``windows``. Only windows containing a
    date with a new route are recomputed, including for late data, and only their weekly partitions
    are read.
    """
    daily_routes = PartitionedSet(
        spark, f"{output_dir}/daily_routes", _DAILY_ROUTES_SCHEMA, _WEEK_PARTITION_EXPR
    )
    windows = VersionedTable(
        spark, f"{output_dir}/windows", _WINDOWS_SCHEMA, ["window_start"]
    )
    padding = timedelta(days=window_days - 1)
    window_starts = explode(sequence(date_sub("fly_date", padding.days), "fly_date"))
    window_starts = window_starts.alias("window_start")
    window_dates = explode(
        sequence("window_start", date_add("window_start", padding.days))
    )
    date_bounds = {"first": F.min("fly_date"), "last": F.max("fly_date")}

    def process_batch(batch_df: DataFrame, version: int) -> None:
        batch_routes = save(route_edges(batch_df, ["fly_date"]), **date_bounds)
        in_date_range = col("fly_date").between(
            batch_routes.stats["first"], batch_routes.stats["last"]
        )
        new_routes = save(
            daily_routes.lacking(batch_routes, version, within=in_date_range),
            **date_bounds,
        )
        if not new_routes.rows:
            return
        daily_routes.commit(new_routes, version)
        affected_windows = save(
            new_routes.frame.select("fly_date")
            .distinct()
            .select(window_starts)
            .distinct()
        )
        stored_routes = daily_routes.read(
            near=affected_windows.frame.select(window_dates.alias("fly_date"))
        )
        routes = filter_date_window(
            stored_routes,
            new_routes.stats["first"] - padding,
            new_routes.stats["last"] + padding,
        )
        edges = lookup_join(
            routes.select(window_starts, *ROUTE),
            affected_windows,
            ["window_start"],
            "left_semi",
        )
        windows.commit(network_sizes(edges.distinct(), ["window_start"]), version)

    consume(_stream_messages(spark, feed, pace), output_dir, process_batch, pace)
    return windows.read()


@discarding()
def follow_components(
    spark: SparkSession, feed: str, flights: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the weakly connected components of the airport graph as new flights merge them.

    Updates and returns ``members``. A batch runs only on the contracted graph of the affected
    components, and upserts the airports that are new or whose component label changed.
    """
    members = VersionedTable(
        spark, f"{output_dir}/members", _MEMBERS_SCHEMA, ["airport"]
    )
    if members.next_version() == INITIAL_VERSION:
        historical_edges = legs(filter_valid_endpoints(read_network(spark, flights)))
        initial_members = weak_components(historical_edges).membership()
        members.commit(
            initial_members.selectExpr("*", "component AS initial_component"),
            INITIAL_VERSION,
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        edges = save(route_edges(filter_valid_endpoints(batch_df))).frame
        airports = save(vertices(edges))
        stored_labels = members.matching(airports, version).selectExpr(
            "airport", "component AS known"
        )
        labels = airports.frame.join(stored_labels, "airport", "left")
        labels = save(labels.withColumn("component", coalesce("known", "airport")))
        for endpoint in ROUTE:
            endpoint_labels = labels.select(f"airport AS {endpoint}", "component")
            edges = lookup_join(edges, endpoint_labels, [endpoint]).withColumnRenamed(
                "component", f"{endpoint}_group"
            )
        components = weak_components(
            edges.selectExpr("src_group AS src", "dst_group AS dst")
        )
        label_mapping = save(
            components.membership().selectExpr(
                "airport AS component", "component AS merged"
            )
        )

        changed_labels = label_mapping.view(
            label_mapping.frame.filter("merged != component")
        )
        relabeled_members = lookup_join(
            members.read(version), changed_labels, ["component"]
        )
        new_members = lookup_join(
            labels.frame.filter("known IS NULL"), label_mapping, ["component"]
        )
        updates = relabeled_members.unionByName(new_members, allowMissingColumns=True)
        members.commit(updates.withColumn("component", col("merged")), version)

    consume(_stream_messages(spark, feed, pace), output_dir, process_batch, pace)
    return members.read()


def _stream_messages(spark: SparkSession, feed: str, pace: Pace) -> DataFrame:
    """Stream the feed without unused columns, since ``foreachBatch`` is too late for column pruning."""
    messages = stream_table(spark, feed, "flight_feed", pace)
    return messages.drop("sent_at", "origin_city", "destination_city")

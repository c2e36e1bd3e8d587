"""Maximum flow and minimum cut queries for one or many airport pairs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    sequence,
    split,
    struct,
    when,
)

from skylattice.functions.numbers import density
from skylattice.operators.chains import relax_far
from skylattice.operators.components import with_endpoint_values
from skylattice.operators.degrees import degrees
from skylattice.operators.edges import ROUTE, legs, vertices
from skylattice.operators.flow import MAX_PHASES, PAIR, max_flows
from skylattice.operators.fractional import (
    decimal_fraction,
    leaving,
    quotient,
    source_side,
)
from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import with_row_number
from skylattice.plans.sizing import sized_for
from skylattice.sources.tables import one_row

REACHABLE, NON_REACHABLE = SIDES = "reachable", "non_reachable"


class MinimumCut:
    """Maximum flow and minimum cut from ``source`` to ``sink``.

    ``edges`` must have a bigint ``capacity``. The minimum cut with the smallest source side is
    used. It is unique, so results do not depend on how the flow was found.
    """

    def __init__(
        self, edges: DataFrame, source: str, sink: str, max_phases: int = MAX_PHASES
    ):
        if source == sink:
            raise ValueError(f"Source and sink must differ, but both are {source!r}")
        self.source, self.sink = source, sink
        self._table = save(edges)
        self.edges = self._table.frame
        pair = one_row(edges.sparkSession, source=source, sink=sink)
        self._flows = max_flows(self.edges, pair, max_phases)

    @cached_property
    def max_flow(self) -> int:
        """The maximum flow value, which equals the capacity of the cut."""
        return self._flows.values().first()["max_flow"]

    def cut_edges(self) -> DataFrame:
        """Return ``(src, dst, capacity, max_flow)`` for the edges leaving the source side."""
        cut = leaving(self.edges, self._side)
        return cut.select(*ROUTE, "capacity", self._value().alias("max_flow"))

    def sides(self) -> DataFrame:
        """Label each airport's ``side`` by reachability from the source in the residual graph."""
        return _assign_cut_sides(vertices(self.edges), self._side.frame)

    def side_profiles(self) -> DataFrame:
        """Return the size, density and highest-degree airport of each side, even an empty one."""
        sides = save(self.sides())
        labeled = with_endpoint_values(
            Graph(self._table), sides.select("airport AS node", "side"), "side"
        )
        internal_degrees = degrees(labeled.filter("src_side = dst_side"))
        airports = sides.frame.join(internal_degrees, "airport", "left").fillna(0)
        cross_edges = labeled.filter("src_side != dst_side").selectExpr(
            "src_side AS side", "dst"
        )
        all_sides = one_row(sides.spark, sides=list(SIDES)).select(
            explode("sides").alias("side")
        )
        combined = airports.unionByName(cross_edges, True).unionByName(all_sides, True)

        num_airports = count("airport")
        num_edges = coalesce(F.sum("out_degree"), lit(0))
        sort_key = when(isnotnull("airport"), struct(-col("total_degree"), "airport"))
        return combined.groupBy("side").agg(
            num_airports.alias("airports"),
            num_edges.alias("edges"),
            count("dst").alias("leaving_edges"),
            density(num_airports, num_edges).alias("density"),
            F.min(sort_key).airport.alias("top_airport"),
            F.max("total_degree").alias("top_degree"),
        )

    def assignment(self) -> DataFrame:
        """Return ``(src, dst, capacity, flow, max_flow)`` for every edge, including unused ones."""
        flows = self._used.frame.select(*ROUTE, "flow")
        edge_flows = self.edges.join(flows, ROUTE, "left").fillna({"flow": 0})
        return edge_flows.select(
            *ROUTE, "capacity", "flow", self._value().alias("max_flow")
        )

    def disjoint_routes(self) -> DataFrame:
        """Decompose a unit-capacity flow into paths, as ``(route_no, path, route_count)``.

        At each airport, the k-th incoming flow edge is matched to the k-th outgoing one. If a path
        revisits an airport, the cycle is removed.
        """
        flow_edges = self._used
        with sized_for(flow_edges.spark, flow_edges.rows):
            ranked = with_row_number(
                flow_edges.frame, "out_gate", ["src"], ["dst"], flow_edges.rows
            )
            ranked = with_row_number(
                ranked, "in_gate", ["dst"], ["src"], flow_edges.rows
            )
            path_graph = Graph(
                ranked.selectExpr(
                    "named_struct('airport', src, 'gate', out_gate) AS src",
                    "named_struct('airport', dst, 'gate', in_gate) AS dst",
                )
            )
            source_edges = path_graph.edges.filter(col("src.airport") == self.source)
            seeds = save(
                source_edges.selectExpr("src AS node", "array(src.airport) AS path")
            )
        extend_path_sql = (
            "if(array_contains(path, {leg}),"
            " slice(path, 1, int(array_position(path, {leg}))),"
            " concat(path, array({leg})))"
        )
        paths = relax_far(
            path_graph, seeds, "path", extend_path_sql, "dst.airport"
        ).frame
        return paths.filter(col("node.airport") == self.sink).select(
            col("node.gate").cast("int").alias("route_no"),
            "path",
            self._value().alias("route_count"),
        )

    @cached_property
    def _side(self) -> SavedFrame:
        return save(self._flows.source_side.select(col("node").alias("airport")))

    @cached_property
    def _used(self) -> SavedFrame:
        return self._flows.balanced()

    def _value(self) -> Column:
        return lit(self.max_flow).cast("bigint")


class PairCuts:
    """Independent minimum cuts of ``edges`` for each row of ``pairs``, computed in one batch.

    ``capacity`` is a bigint or a decimal. ``pairs`` has ``pair_id``, ``from_airport`` and
    ``to_airport`` columns. Pairs with null or equal endpoints have no cut; duplicates share one.
    """

    def __init__(
        self, edges: DataFrame, pairs: DataFrame, max_phases: int = MAX_PHASES
    ):
        saved_edges = save(edges, fractions=expr("count_if(capacity % 1 != 0)"))
        renamed_pairs = pairs.selectExpr(
            "pair_id", "from_airport AS source", "to_airport AS sink"
        )
        self._rows = save(renamed_pairs.filter("source != sink"))
        distinct_pairs = self._rows.frame.select(*PAIR).distinct()
        self._pairs = save(
            with_row_number(distinct_pairs, "no", [], PAIR, self._rows.rows)
        )
        self._kind = "double" if saved_edges.stats["fractions"] else "bigint"
        self._graph = Graph(saved_edges)
        if saved_edges.stats["fractions"]:
            self._side = save(self._fractional_sides(max_phases))
        else:
            integer_edges = saved_edges.frame.selectExpr(
                *ROUTE, "bigint(capacity) AS capacity"
            )
            self._side = save(
                max_flows(integer_edges, distinct_pairs, max_phases).source_side
            )

    def cut_edges(self) -> DataFrame:
        """Return ``(pair_id, src, dst, capacity, max_flow, source_side_size)`` for each cut edge.

        Capacities and flows are bigints if all capacities are integers, and doubles otherwise.
        """
        with sized_for(self._graph.spark, self._side.rows + self._graph.table.rows):
            out_edges = self._graph.follow(self._side.frame, self._pairs.rows)
            reachable = self._side.select(*PAIR, "node AS dst")
            cut = save(
                lookup_join(out_edges, reachable, [*PAIR, "dst"], "left_anti")
            ).frame
            flows = cut.groupBy(*PAIR).agg(
                F.sum("capacity").cast(self._kind).alias("max_flow")
            )
            sizes = self._side.frame.groupBy(*PAIR).agg(
                count("*").alias("source_side_size")
            )
            cut_with_stats = lookup_join(cut, save(flows.join(sizes, PAIR)), PAIR)
        return lookup_join(cut_with_stats, self._rows, PAIR).select(
            "pair_id",
            *ROUTE,
            col("capacity").cast(self._kind),
            "max_flow",
            "source_side_size",
        )

    def sides(self) -> DataFrame:
        """Return ``(pair_id, airport, side)`` for all network airports and the pair's endpoints."""
        terminals = self._pairs.frame.select(
            *PAIR, explode(array(*PAIR)).alias("airport")
        )
        pair_nodes = lookup_join(
            self._per_pair(vertices(self._graph.edges)), self._pairs, ["no"]
        )
        airports = pair_nodes.select(*terminals.columns).union(terminals).distinct()
        sides = _assign_cut_sides(
            airports, self._side.frame.withColumnRenamed("node", "airport")
        )
        return lookup_join(sides, self._rows, PAIR).select("pair_id", "airport", "side")

    def _fractional_sides(self, max_phases: int) -> DataFrame:
        """Replicate the network per pair and solve a single multi-source, multi-sink cut."""

        def prefix_pair_no(*columns: str) -> dict[str, Column]:
            return {name: concat_ws(" ", "no", name) for name in columns}

        edges = self._per_pair(
            self._graph.edges.withColumns(decimal_fraction("capacity"))
        )
        terminals = self._pairs.frame.withColumns(prefix_pair_no(*PAIR))
        terminals = terminals.selectExpr(
            "stack(2, source, true, sink, false) AS (airport, is_source)"
        )
        side = source_side(
            edges.withColumns(prefix_pair_no(*ROUTE)), terminals, max_phases=max_phases
        ).frame
        pair_no, node = (split("airport", " ", 2)[i] for i in range(2))
        pair_nodes = side.select(pair_no.cast("bigint").alias("no"), node.alias("node"))
        return lookup_join(pair_nodes, self._pairs, ["no"]).drop("no")

    def _per_pair(self, df: DataFrame) -> DataFrame:
        pair_no = explode(sequence(lit(0), lit(self._pairs.rows)).cast("array<bigint>"))
        return df.withColumn("no", pair_no).filter("no > 0")


class CityCut:
    """Minimum cut of daily seat capacity from all airports of one city to all of another.

    A route's capacity is its seats divided by its number of operating days, as an exact fraction.
    An airport that serves both cities is a source. Results are empty without a source or a sink.
    """

    def __init__(self, flights: DataFrame, origin_city: str, destination_city: str):
        dated_flights = legs(flights).dropna(subset="fly_date")
        routes = save(
            dated_flights.groupBy(*ROUTE).agg(
                F.sum(greatest("seats", lit(0))).alias("seats"),
                count_distinct("fly_date").alias("days"),
                bool_or(col("origin_city") == origin_city).alias("departs"),
                bool_or(col("destination_city") == destination_city).alias("arrives"),
            )
        ).frame
        stack_sql = (
            "stack(2, if(departs, src, NULL), true, if(arrives, dst, NULL), false)"
        )
        by_airport = (
            routes.selectExpr(f"{stack_sql} AS (airport, departs)")
            .dropna()
            .groupBy("airport")
        )
        has_source_and_sink = expr("any(is_source) AND any(NOT is_source)")
        terminals = save(
            by_airport.agg(bool_or("departs").alias("is_source")),
            both=has_source_and_sink,
        )
        if terminals.stats["both"]:
            self._edges = routes.withColumns(quotient("seats", "days"))
            self._side = source_side(self._edges, terminals.frame)
        else:
            self._edges = routes.limit(0)
            self._side = terminals.view(terminals.frame.select("airport").limit(0))

    def cut_edges(self) -> DataFrame:
        """Return ``(src, dst, capacity, max_flow, source_side_size)`` for each cut edge."""
        cut = leaving(self._edges, self._side).selectExpr(
            *ROUTE, "seats / days AS capacity"
        )
        max_flow = cut.agg(F.sum("capacity")).scalar().alias("max_flow")
        source_side_size = lit(self._side.rows).cast("bigint").alias("source_side_size")
        return cut.select("*", max_flow, source_side_size)

    def sides(self) -> DataFrame:
        """Return each airport's ``side``; the origin city is on the reachable side."""
        return _assign_cut_sides(vertices(self._edges), self._side.frame)


def flows_for_pairs(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``max_flow`` and ``source_side_size`` to each ``(from_airport, to_airport)`` row.

    Both are null if an endpoint is null or the endpoints are equal. Pairs are solved independently
    and do not compete for capacity.
    """
    keyed_pairs = pairs.withColumns(
        {"source": col("from_airport"), "sink": col("to_airport")}
    )
    return lookup_join(
        keyed_pairs, save(max_flows(edges, keyed_pairs).values()), PAIR, "left"
    ).drop(*PAIR)


def _assign_cut_sides(airports: DataFrame, reachable: DataFrame) -> DataFrame:
    labeled = airports.join(
        reachable.withColumn("side", lit(REACHABLE)), airports.columns, "full"
    )
    return labeled.fillna({"side": NON_REACHABLE})

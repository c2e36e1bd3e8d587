"""Earliest arrivals for travellers who may wait for flights on later days.

Cities are modelled as nodes alongside airports: each flight also adds edges from its origin city
and to its destination city, but no path passes through a city. Every search advances one leg per
step, and a node propagates again whenever its arrival day improves. A node's successive
``(day, legs)`` labels are therefore exactly its Pareto-optimal labels, and each one is propagated.
This is why a later stopover is still considered when it reduces the number of legs.

Deep searches switch to shortcut edges along chains of airports. Labels then arrive out of order,
so each node stores its full Pareto front, with at most one label per day.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
)

from skylattice.operators.chains import PLAIN_STEPS, leg_by_leg, with_shortcuts
from skylattice.operators.edges import ROUTE, legs, drop_self_loops
from skylattice.operators.region_search import earliest_labels
from skylattice.operators.regions import find_regions
from skylattice.operators.routes import SEARCH, distinct_searches
from skylattice.operators.searches import search_in_blocks
from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.frontier import SearchBound
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import with_row_number
from skylattice.plans.propagation import propagate, relax
from skylattice.plans.sizing import sized_for

# The days of each period are stored as a bigint bitmask.
_PERIOD = 62
_STEPS_PER_CHECKPOINT = 4
_JOURNEY = ["start", "source"]

# A label packs the day (high 32 bits) and leg count (low 32 bits), so the minimum label is the best.
_DAY = "shiftright(label, 32)"
_LEGS = "(label & 4294967295)"
_ORIGIN = "concat('from ', origin_city)"
_DESTINATION = "concat('to ', destination_city)"


def _lowest_set_bit(bits: str) -> str:
    return f"bit_count(~{bits} & ({bits} - 1))"


def _next_label(days: str, later_day: str) -> str:
    """Build SQL for the label after the next flight, given the edge's row for the current period."""
    remaining_days = f"shiftright({days}, int({_DAY} % {_PERIOD}))"
    departure_day = f"if({remaining_days} = 0, {later_day}, {_DAY} + {_lowest_set_bit(remaining_days)})"
    return f"shiftleft({departure_day}, 32) + {_LEGS} + 1"


# Pareto filter: given entries sorted by day, keep those with fewer legs than every earlier entry.
_UNBEATEN = """aggregate(
    entries,
    slice(entries, 1, 1),
    (kept, entry) -> if(entry.legs < element_at(kept, -1).legs, kept || array(entry), kept)
)"""


class Departures(Graph):
    """Edges with their operating days, structured for an as-of join to the next departure.

    ``flown`` holds a bitmask of the ``days`` on which an edge operates in a ``period``. Each edge
    is expanded to one row per period up to its last, with ``later`` holding its first operating day
    in any later period. An equi-join then matches one row per edge, regardless of calendar length.
    """

    def __init__(self, flown: DataFrame):
        route_window = Window.partitionBy(*ROUTE).orderBy("period")
        first_day = expr(f"period * {_PERIOD} + {_lowest_set_bit('days')}")
        period_ranges = flown.select(
            *ROUTE,
            "days",
            col("period").alias("flown_in"),
            first_day.alias("first_day"),
            lead(first_day).over(route_window).alias("later"),
            (lag("period", 1, -1).over(route_window) + 1).alias("since"),
        )
        periods = period_ranges.selectExpr(
            "*", "explode(sequence(since, flown_in)) AS period"
        )
        super().__init__(
            periods.selectExpr(
                *ROUTE,
                "period",
                "if(period = flown_in, days, 0) AS days",
                "if(period = flown_in, later, first_day) AS later",
            )
        )
        self._by_period = Graph(self.table, ["period"])

    def prepare(self) -> None:
        self._by_period.prepare()

    def offers(self, state: DataFrame, crowd: int = 1) -> DataFrame:
        period = expr(f"int({_DAY} div {_PERIOD})")
        return self._by_period.offers(state.withColumn("period", period), crowd)

    def timetables(self) -> Graph:
        """Return one row per edge, with a ``timetable`` of ``days`` and ``later`` per period."""
        periods = sort_array(collect_list(struct("period", "days", "later")))
        with self.sized():
            return Graph(self.edges.groupBy(*ROUTE).agg(periods.alias("timetable")))


def earliest_arrivals(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(request_id, arrival_date, days_late, legs)`` per request; nulls if unreachable.

    A journey is one or more flights between different airports, each departing from where the
    previous one landed, on the same day or later. It starts with a flight listed under the request's
    ``origin_city``, on or after its ``fly_date``, and ends with one listed under its
    ``destination_city``. ``legs`` is the minimum over journeys that arrive on the earliest day.
    Requests with the same origin city and date share a search.
    """
    searches = distinct_searches(requests)
    first_day = lit(searches.stats["first_day"])
    flown = drop_self_loops(legs(flights)).filter(col("fly_date") >= first_day)
    date_index = _build_date_index(
        flown.select("fly_date").union(searches.frame.select("fly_date"))
    )
    service_edges = _build_service_edges(flown, date_index, searches)
    with sized_for(searches.spark, service_edges.rows + searches.rows):
        nodes = _nodes(service_edges)
        departures = Departures(_encode_nodes(service_edges.frame, nodes, *ROUTE))
        city_searches = searches.frame.selectExpr(
            "*", f"{_ORIGIN} AS source", f"{_DESTINATION} AS node"
        )
        indexed_searches = city_searches.join(
            broadcast(date_index), "fly_date"
        ).withColumnRenamed("day", "start")
        # Drop destinations with no remaining arrivals so they do not keep a search running.
        candidates = lookup_join(
            indexed_searches, nodes.select("name AS node", "last_arrival"), ["node"]
        )
        targets = save(
            _encode_nodes(
                candidates.filter("start <= last_arrival"), nodes, "source", "node"
            )
        )
        labels = _compute_all_labels(departures, targets, nodes.rows)
        arrivals = labels.selectExpr(
            *SEARCH, f"int({_DAY}) AS day", f"int({_LEGS}) AS legs"
        )
        arrival_dates = broadcast(
            date_index.withColumnRenamed("fly_date", "arrival_date")
        )
        results = save(arrivals.join(arrival_dates, "day"))
    return lookup_join(requests, results, SEARCH, "left").selectExpr(
        "request_id",
        "arrival_date",
        "datediff(arrival_date, fly_date) AS days_late",
        "legs",
    )


def _compute_all_labels(
    departures: Departures, targets: SavedFrame, nodes: int
) -> DataFrame:
    """Add destination labels to ``targets``, searching by region if possible, otherwise in blocks."""
    cities = save(targets.frame.select("source").distinct())
    route_graph = departures.view(departures.edges.filter("period = 0"))
    if regions := find_regions(departures, cities, route_graph):
        target_keys = targets.frame.select(*_JOURNEY, "node")
        region_targets = lookup_join(
            target_keys, cities.view(regions.sources), ["source"]
        )
        search_fn = partial(earliest_labels, period_days=_PERIOD)
        labels = regions.apply(
            search_fn,
            region_targets,
            regions.edges,
            dict(target_keys.dtypes, label="bigint"),
        )
        return labels.join(targets.hinted, target_keys.columns)
    sources = targets.frame.select(*_JOURNEY).distinct().withColumn("reach", lit(nodes))
    return search_in_blocks(
        sources, lambda block: _compute_labels(departures, block, targets), departures
    )


def _compute_labels(
    departures: Departures, sources: SavedFrame, all_targets: SavedFrame
) -> DataFrame:
    """Return the rows of ``all_targets`` for these ``sources``, with their destination labels."""
    seeds = sources.select(
        *_JOURNEY, "source AS node", "shiftleft(bigint(start), 32) AS label"
    )
    targets = all_targets.view(
        lookup_join(all_targets.frame, sources, _JOURNEY, "left_semi")
    )
    options = {"stride": _STEPS_PER_CHECKPOINT, "expected": sources.stats["reach"]}
    next_label = _next_label("days", "later")
    reached = relax(
        departures,
        seeds,
        "label",
        next_label,
        _JOURNEY,
        PLAIN_STEPS,
        targets,
        **options,
    )
    if reached.stats["fresh"]:
        # Superseded labels have already been propagated, so only the latest is needed.
        labelled = reached.frame.dropna(subset="label")
        pareto_fronts = labelled.selectExpr(
            "*", "array(label) AS front", "array(label) AS news"
        )
        shortcut_graph = with_shortcuts(departures.timetables(), "timetable")
        seeds = replace(reached, frame=pareto_fronts)
        bound = SearchBound(targets, _JOURNEY, "label")
        reached = propagate(
            shortcut_graph,
            seeds,
            _merge_pareto_fronts,
            _JOURNEY,
            horizon=bound,
            **options,
        )
    labels = reached.frame.select(*_JOURNEY, "node", "label")
    return labels.join(targets.hinted, [*_JOURNEY, "node"])


def _merge_pareto_fronts(offers: DataFrame) -> DataFrame:
    """Compute each node's Pareto ``front``, its newly added labels (``news``) and best ``label``."""
    current_period = f"get({{leg}}, int({_DAY} div {_PERIOD}))"
    next_label = leg_by_leg(
        "label", _next_label(f"{current_period}.days", f"{current_period}.later")
    )
    labels = offers.selectExpr(
        *_JOURNEY,
        "coalesce(dst, node) AS node",
        "dst IS NOT NULL AS offered",
        f"explode(if(dst IS NULL, front, transform(news, label -> {next_label}))) AS label",
    )
    per_day = labels.dropna(subset="label").groupBy(*_JOURNEY, "node", expr(_DAY))
    best_per_day = per_day.agg(
        expr(f"min(struct(label, offered, {_LEGS} AS legs)) AS entry")
    )
    nodes = best_per_day.groupBy(*_JOURNEY, "node").agg(
        expr("sort_array(collect_list(entry)) entries")
    )
    return nodes.withColumn("unbeaten", expr(_UNBEATEN)).selectExpr(
        *_JOURNEY,
        "node",
        "unbeaten[0].label AS label",
        "unbeaten.label AS front",
        "filter(unbeaten, entry -> entry.offered).label AS news",
        "array_contains(unbeaten.offered, true) AS fresh",
    )


def _build_date_index(dates: DataFrame) -> DataFrame:
    """Assign distinct dates a dense, zero-based ``day`` index so outlier dates leave no large gaps.

    There is at most one row per calendar day, so it is safe to sort in one task and broadcast.
    """
    day = row_number().over(Window.orderBy("fly_date")) - 1
    return save(dates.distinct().withColumn("day", day)).frame


def _build_service_edges(
    flown: DataFrame, date_index: DataFrame, searches: SavedFrame
) -> SavedFrame:
    """Build ``(src, dst, period, days)`` edges between airports and the requested cities."""
    days_mask = bit_or("days").alias("days")
    indexed_legs = flown.join(broadcast(date_index), "fly_date").selectExpr(
        *ROUTE,
        *SEARCH[1:],
        f"int(day div {_PERIOD}) AS period",
        f"shiftleft(1L, day % {_PERIOD}) AS days",
    )
    routes = indexed_legs.groupBy(*ROUTE, *SEARCH[1:], "period").agg(days_mask)
    for endpoint_col, city_col, name_expr in zip(
        ROUTE, SEARCH[1:], (_ORIGIN, _DESTINATION)
    ):
        requested_cities = searches.view(
            searches.frame.selectExpr(city_col, f"{name_expr} AS asked").distinct()
        )
        node_name = explode(array(concat(lit("at "), endpoint_col), "asked"))
        routes = (
            lookup_join(routes, requested_cities, [city_col], "left")
            .withColumn(endpoint_col, node_name)
            .drop("asked")
        )
    return save(routes.dropna(subset=ROUTE).groupBy(*ROUTE, "period").agg(days_mask))


def _nodes(service_edges: SavedFrame) -> SavedFrame:
    """Return ``(name, id, last_arrival)``; 32-bit IDs let Spark pack node and period into one key."""
    last_day = f"period * {_PERIOD} + length(bin(days)) - 1"
    endpoints = service_edges.frame.selectExpr(
        f"stack(2, src, NULL, dst, {last_day}) AS (name, day)"
    )
    last_arrivals = endpoints.groupBy("name").agg(F.max("day").alias("last_arrival"))
    max_nodes = 2 * service_edges.rows
    ids = with_row_number(last_arrivals, "id", [], ["name"], max_nodes)
    return save(
        ids.withColumn("id", col("id").cast("int" if max_nodes < 2**31 else "bigint"))
    )


def _encode_nodes(rows: DataFrame, nodes: SavedFrame, *columns: str) -> DataFrame:
    for column in columns:
        rows = lookup_join(rows, nodes.select(f"name AS {column}", "id"), [column])
        rows = rows.drop(column).withColumnRenamed("id", column)
    return rows

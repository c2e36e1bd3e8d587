"""Shortest routes between cities using the flights of a single day.

A search consists of a date, an origin city and a destination city. It pairs every departure airport
of the origin city on that date with every arrival airport of the destination city. Any number of
searches, across any dates, are processed in one batch. Each departure airport is used as a source
only once per date, and traversal goes no farther than its requested destination cities. Searches
run in blocks of consecutive dates; each block uses the routes for its own dates and retains only
its best airport pairs. When there are many source airports, they are instead processed in a single
pass over their regions, provided those regions are small enough.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    lit,
    struct,
    when,
)

from skylattice.functions.text import format_route
from skylattice.operators.edges import get_latest_edges, length_edges
from skylattice.operators.flights import DateLike, as_date, filter_date_window
from skylattice.operators.paths import paths_between, shortest_distances
from skylattice.operators.regions import Regions, find_regions
from skylattice.operators.searches import search_in_blocks
from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import top_n_per_group
from skylattice.plans.sizing import sized_for, small_broadcasts, task_rows
from skylattice.sources.tables import one_row

SEARCH = ["fly_date", "origin_city", "destination_city"]
ROUTES_SHOWN = 5

_ORIGIN = ["fly_date", "origin_city"]
_DESTINATION = ["fly_date", "destination_city"]
_PAIR = ["fly_date", "source", "node"]
_PAIR_NAMES = {"source": "origin_city_airport", "node": "destination_city_airport"}


def timetable(flights: DataFrame, order: str = "flight_id") -> DataFrame:
    """Return the latest record per date, route and city pair, which is all that searches need."""
    dated_flights = flights.filter(col("fly_date").isNotNull())
    return get_latest_edges(dated_flights, order, apart=SEARCH).drop("records")


def single_search(
    spark: SparkSession, day: DateLike, origin_city: str, destination_city: str
) -> SavedFrame:
    """Build a single search with the same schema as ``distinct_searches``."""
    cities = {"origin_city": origin_city, "destination_city": destination_city}
    return save(one_row(spark, fly_date=as_date(day), **cities))


def distinct_searches(requests: DataFrame) -> SavedFrame:
    """Return the deduplicated searches in ``requests``, dropping those with null keys."""
    searches = requests.select(*SEARCH).dropna().distinct()
    return save(searches, first_day=F.min("fly_date"), last_day=F.max("fly_date"))


def filter_search_days(rows: DataFrame, searches: SavedFrame) -> DataFrame:
    """Filter rows to the dates from ``distinct_searches``, pushing the date range down to the scan."""
    if not searches.rows:
        return rows.limit(0)
    in_range = filter_date_window(
        rows, searches.stats["first_day"], searches.stats["last_day"]
    )
    # The broadcast is small: at most one row per calendar day.
    return in_range.join(
        broadcast(searches.frame.select("fly_date").distinct()), "fly_date", "semi"
    )


@dataclass(frozen=True)
class _RouteBlock:
    """One block's connected airport ``pairs``, stored row count and ``paths`` lookup function."""

    pairs: DataFrame
    rows: int
    paths: Callable[[DataFrame], DataFrame]


class CityRoutes:
    """Shortest routes on a ``timetable`` for the given searches, or for all city pairs by default."""

    def __init__(self, table: DataFrame, searches: SavedFrame | None = None):
        saved_table = save(table)
        self.searches = searches
        with sized_for(saved_table.spark, saved_table.rows):
            self.graph = Graph(
                length_edges(saved_table.frame, "last_id", ["fly_date"]), ["fly_date"]
            )
            self.departures = self._serving(saved_table.frame, _ORIGIN, "src AS source")
            self.arrivals = self._serving(
                saved_table.frame, _DESTINATION, "dst AS node"
            )

    def shortest(self) -> DataFrame:
        """Return the airport pair with the shortest ``distance`` per date and connected city pair."""
        best_pair = F.min(struct("distance", "source", "node")).alias("best")
        best_per_block = self._connected_pairs(
            lambda block: block.pairs.groupBy(*SEARCH).agg(best_pair)
        )
        best_per_search = best_per_block.groupBy(*SEARCH).agg(
            F.min("best").alias("best")
        )
        flattened = best_per_search.select(
            *SEARCH, "best.source", "best.node", "best.distance"
        )
        return flattened.withColumnsRenamed(_PAIR_NAMES)

    def outcomes(self) -> DataFrame:
        """Return ``shortest`` for searches with service in both cities, labeled found or no_route."""
        served_searches = (
            self._first_pairs(1).select(*SEARCH).join(self.shortest(), SEARCH, "left")
        )
        outcome = when(col("distance").isNull(), "no_route").otherwise("found")
        return served_searches.withColumn("outcome", outcome)

    def best(self, places: int = ROUTES_SHOWN) -> DataFrame:
        """Return the top ``places`` airport pairs per search by distance, with formatted routes.

        Unreachable pairs sort last, ordered by airport code.
        """
        order = [asc_nulls_last("distance"), "source", "node"]
        max_candidate_pairs = self.searches.rows * places**2

        def get_top_pairs_with_paths(block: _RouteBlock) -> DataFrame:
            with sized_for(self.graph.spark, block.rows + max_candidate_pairs):
                top_pairs = save(
                    top_n_per_group(block.pairs, SEARCH, order, places)
                ).frame
                paths = block.paths(top_pairs.select(*_PAIR).distinct())
                return _join_answers(top_pairs, paths.drop("distance"), _PAIR)

        pairs = (
            self._connected_pairs(get_top_pairs_with_paths)
            .unionByName(self._first_pairs(places), allowMissingColumns=True)
            .groupBy(*SEARCH, "source", "node")
            .agg(F.min("distance").alias("distance"), F.min("path").alias("path"))
        )
        routes = top_n_per_group(pairs, SEARCH, order, places)
        best_route = format_route(col("path")).alias("best_route")
        routes = routes.select(
            *SEARCH, "place", "source", "node", best_route, "distance"
        )
        return routes.withColumnsRenamed(_PAIR_NAMES)

    def _connected_pairs(
        self,
        reduce_block: Callable[[_RouteBlock], DataFrame] = lambda block: block.pairs,
    ) -> DataFrame:
        """Union the output of ``reduce_block`` for each block (all connected pairs by default)."""
        sources = self.departures.frame.select("fly_date", "source").distinct()
        fits_in_one_task = self.departures.rows * self.graph.table.rows <= task_rows(
            self.graph.spark
        )
        with self.graph.sized():
            if regions := find_regions(self.graph, self.departures.view(sources)):
                return reduce_block(self._search_regions(regions))
            if fits_in_one_task:
                sources = sources.withColumn("reach", lit(self.graph.table.rows))
            else:
                # The airport count for a date is an upper bound on each source's reachable nodes.
                airport_counts = (
                    self.graph.nodes()
                    .groupBy("fly_date")
                    .agg(count("*").alias("reach"))
                )
                sources = lookup_join(sources, save(airport_counts), ["fly_date"])
            shared_graph = self.graph if self.graph.table.small else None
            return search_in_blocks(
                sources, lambda batch: reduce_block(self._search(batch)), shared_graph
            )

    def _search_regions(self, regions: Regions) -> _RouteBlock:
        pairs = self._pairs(
            regions.trips(), self.departures, self._asked(self.departures)
        )
        return _RouteBlock(pairs, self.graph.table.rows, regions.paths)

    def _search(self, sources: SavedFrame) -> _RouteBlock:
        graph = self.graph
        source_keys = ["fly_date", "source"]
        if not graph.table.small:
            days = broadcast(sources.frame.select("fly_date").distinct())
            graph = Graph(graph.edges.join(days, "fly_date", "semi"), graph.by)
        departures = self.departures.view(
            self.departures.frame.join(sources.hinted, source_keys, "semi")
        )
        requested, targets = self._asked(departures), None
        if requested is not None:
            requested_pairs = lookup_join(requested.frame, self.arrivals, _DESTINATION)
            targets = save(requested_pairs.select(*_PAIR).distinct())
        expected_rows = sources.stats["reach"]
        distances = shortest_distances(
            graph, sources, targets=targets, expected=expected_rows
        )
        pairs = self._pairs(distances.frame, departures, requested)
        return _RouteBlock(
            pairs, distances.rows, partial(paths_between, graph, distances)
        )

    def _asked(self, departures: SavedFrame) -> SavedFrame | None:
        if self.searches is None:
            return None
        return save(lookup_join(self.searches.frame, departures, _ORIGIN))

    def _pairs(
        self, distances: DataFrame, departures: SavedFrame, requested: SavedFrame | None
    ) -> DataFrame:
        """Join distances to cities, limiting each source to its ``requested`` destinations if given."""
        reached = lookup_join(distances, self.arrivals, ["fly_date", "node"])
        if requested is not None:
            return lookup_join(reached, requested, [*_DESTINATION, "source"])
        pairs = lookup_join(reached, departures, ["fly_date", "source"])
        return pairs.filter("origin_city != destination_city")

    def _serving(self, table: DataFrame, city: list[str], airport: str) -> SavedFrame:
        city_airports = table.selectExpr(*city, airport).dropna().distinct()
        if self.searches is not None:
            requested_cities = self.searches.view(
                self.searches.frame.select(*city).distinct()
            )
            city_airports = lookup_join(
                city_airports, requested_cities, city, "left_semi"
            )
        return save(city_airports)

    def _first_pairs(self, places: int) -> DataFrame:
        """Build candidate pairs from each city's first ``places`` airports in code order.

        These include the first ``places`` pairs in code order. No other unreachable pair can rank
        in the results, so this avoids a full cross join for cities with many airports.
        """
        pairs = self.searches.frame
        sides = (
            (self.departures, _ORIGIN, "source"),
            (self.arrivals, _DESTINATION, "node"),
        )
        for city_airports, city_keys, airport_col in sides:
            first_airports = top_n_per_group(
                city_airports.frame, city_keys, [airport_col], places
            ).drop("place")
            pairs = lookup_join(pairs, city_airports.view(first_airports), city_keys)
        return pairs


def best_routes_for_requests(
    flights: DataFrame, requests: DataFrame, places: int = ROUTES_SHOWN
) -> DataFrame:
    """Return the ``places`` shortest routes per request; duplicate requests share one search."""
    searches = distinct_searches(requests)
    routes = CityRoutes(
        timetable(filter_search_days(flights, searches)), searches
    ).best(places)
    return _join_answers(requests, routes, SEARCH).drop(*SEARCH)


def answer_requests(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's shortest distance on a ``timetable``, or the reason no route exists."""
    searches = distinct_searches(requests)
    outcomes = CityRoutes(filter_search_days(table, searches), searches).outcomes()
    answers = _join_answers(requests, outcomes, SEARCH, "left").fillna(
        {"outcome": "no_service"}
    )
    return answers.select("request_id", "outcome", *_PAIR_NAMES.values(), "distance")


def _join_answers(
    rows: DataFrame, answers: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``answers`` to ``rows``; both sides are similar in size, so only broadcast when small."""
    saved_answers = save(answers)
    with small_broadcasts(saved_answers.spark):
        return lookup_join(rows, saved_answers, on, how)

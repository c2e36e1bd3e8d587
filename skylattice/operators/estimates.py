"""Path-based metrics estimated from a sample of shortest-path searches.

Airports are sampled with known, unequal probabilities, and searches are combined by inverse
probability weighting. The sample size is derived from the ``error`` tolerance, which corresponds to
2.5 standard errors. If that sample size covers the network, every airport is selected and the
result is exact. In larger networks the cost stays at about that many rows per airport instead of
growing with the number of connected pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from skylattice.operators.centrality import count_other_pairs, reach_of_sources
from skylattice.operators.edges import drop_self_loops
from skylattice.operators.numbering import IndexedGraph
from skylattice.operators.searches import (
    SearchBlock,
    RegionBlock,
    plan_blocks,
    reduce_blocks,
)
from skylattice.operators.sketches import estimate_reach
from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import with_exclusive_prefix_sum
from skylattice.plans.sizing import sized_for

PERCENTILES = (10, 25, 50, 75, 90)

_STANDARD_ERRORS = 2.5
_PIVOTS = 16
# Number of log-scale buckets between any distance and twice that distance.
_BANDS_PER_DOUBLING = 2**13
# Floating-point tolerance for cumulative weights that fall exactly on a percentile.
_ROUNDING = 1e-9


def approximate_betweenness(
    graph: Graph, error: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return ``(airport, betweenness_estimate)``, within ``error`` times the largest exact value.

    The estimate is 0 for airports that no path passes through. Sources that reach few nodes are
    cheap to search and always sampled. Sources of a large fraction of all trips are also included.
    """
    indexed = IndexedGraph(graph)
    sample_size = _searches(error)
    nodes = _with_reach(indexed.graph)
    probability = sample_size * greatest(1 / col("reach"), _trip_fraction(nodes))
    sample = _sample(nodes, probability, seed)

    def count_transit_paths(block: SearchBlock) -> DataFrame:
        if isinstance(block, RegionBlock):
            sums = block.regions.node_sums(stopovers=True, weights=sample.frame)
            return sums.select("node", "paths")
        weighted = lookup_join(
            block.descendants.filter("node != source"), sample, ["source"]
        )
        return weighted.groupBy("node").agg(expr("sum(descendants * weight) AS paths"))

    estimate = F.sum("paths") / count_other_pairs(indexed.ids.rows)
    by_airport = _search_and_reduce(
        indexed.graph, sample, indexed, count_transit_paths
    ).groupBy("node")
    return indexed.per_airport(by_airport.agg(estimate.alias("betweenness_estimate")))


def approximate_closeness(graph: Graph, error: float = 0.1, seed: int = 0) -> DataFrame:
    """Return ``(airport, closeness_estimate)`` based on distances to sampled destinations.

    Destinations are sampled in proportion to their normalized distance from a few pivots, so any
    that would dominate the sums are always included (Chechik, Cohen and Kaplan, 2015). Airports
    that reach few sampled destinations, or whose relative error may exceed ``error``, fall back to
    an exact search.
    """
    indexed = IndexedGraph(graph)
    sample_size = _searches(error)
    reversed_graph = indexed.graph.reversed()
    nodes = _with_reach(reversed_graph)
    nodes = nodes.view(
        nodes.frame.join(_max_normalized_pivot_distance(indexed, seed), "node", "left")
    )
    # Always sample destinations that no pivot reaches, since their distances are unknown.
    pivot_distance = coalesce("remoteness", lit(float("inf")))
    sample = _sample(
        nodes, sample_size / col("reach") * greatest(pivot_distance / 2, lit(1)), seed
    )

    def aggregate_block(block: SearchBlock) -> DataFrame:
        moments = [
            f"sum(weight * (weight - 1) * pow(distance, {n})) moment{n}"
            for n in range(3)
        ]
        totals = [
            "count(*) AS seen",
            "sum(weight) AS reached",
            "sum(weight * distance) AS total",
        ]
        return (
            _weighted_trips(block, sample)
            .groupBy("node")
            .agg(*map(expr, totals + moments))
        )

    partials = _search_and_reduce(reversed_graph, sample, indexed, aggregate_block)
    totals = partials.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in partials.columns[1:])
    )
    mean = col("total") / col("reached")
    variance = col("moment2") - 2 * mean * col("moment1") + mean * mean * col("moment0")
    within_tolerance = variance <= F.pow(error / _STANDARD_ERRORS * col("total"), 2)
    reliable_totals = totals.filter((col("seen") >= sample_size / 2) & within_tolerance)
    estimates = save(
        reliable_totals.select("node", (1 / mean).alias("closeness_estimate"))
    ).frame

    fallback_nodes = indexed.ids.frame.selectExpr("id AS node").join(
        estimates, "node", "left_anti"
    )
    exact = _search_and_reduce(
        indexed.graph, save(fallback_nodes.toDF("source")), indexed, reach_of_sources
    )
    return indexed.per_airport(
        estimates.union(exact.select("node", "closeness_centrality"))
    )


def trip_percentiles(
    graph: Graph,
    percentiles: Sequence[int] = PERCENTILES,
    error: float = 0.03,
    seed: int = 0,
) -> DataFrame:
    """Return ``(percentile_no, distance_estimate)`` for shortest paths between connected airports.

    ``error`` bounds the rank error, measured as the fraction of trips below an estimate. Sources
    are sampled in proportion to the number of trips that originate from them.

    Nearly every trip may have a distinct length, so trips are first aggregated into narrow buckets.
    If a percentile falls in a bucket with multiple lengths, a second pass refines it.
    """
    indexed = IndexedGraph(graph)
    nodes = _with_reach(indexed.graph)
    # The standard deviation of a proportion is at most 0.5.
    sample = _sample(nodes, _searches(2 * error) * _trip_fraction(nodes), seed)
    blocks = plan_blocks(indexed.graph, sample, indexed.ids.rows)
    bucket = floor(log2("distance") * _BANDS_PER_DOUBLING)

    buckets = _aggregate_trips(blocks, sample, bucket)
    fraction_below = col("below") / lit(buckets.stats["all"]).cast("double")
    within_percentile = 100 * fraction_below <= col("percentile_no") + _ROUNDING
    target_buckets = save(
        with_exclusive_prefix_sum(
            buckets.frame, "below", col("weight"), [], ["distance"], buckets.rows
        )
        .withColumn("percentile_no", explode(lit(list(percentiles))))
        .filter(within_percentile)
        .groupBy("percentile_no")
        .agg(*(F.max(name).alias(name) for name in ("below", "distance", "longest")))
        .withColumn("band", bucket),
        mixed=expr("count_if(distance < longest)"),
    )
    candidates = target_buckets.frame
    if target_buckets.stats["mixed"]:
        in_target_bucket = bucket.isin([row.band for row in candidates.collect()])
        lengths = _aggregate_trips(
            blocks, sample, when(in_target_bucket, col("distance"))
        )
        bucketed = lengths.frame.withColumn("band", bucket)
        candidates = (
            with_exclusive_prefix_sum(
                bucketed, "nearer", col("weight"), ["band"], ["distance"], lengths.rows
            )
            .join(
                target_buckets.select("percentile_no", "band", "below").hinted, "band"
            )
            .withColumn("below", col("below") + col("nearer"))
            .filter(within_percentile)
        )
    return candidates.groupBy("percentile_no").agg(
        F.max("distance").alias("distance_estimate")
    )


def _searches(error: float) -> int:
    """Return the sample size for a relative ``error``, assuming a coefficient of variation of 1."""
    if error <= 0:
        raise ValueError(f"The error must be positive, not {error}")
    return ceil((_STANDARD_ERRORS / error) ** 2)


def _with_reach(graph: Graph) -> SavedFrame:
    """Return estimated ``reach`` and nearest ``neighbour`` for nodes with a non-loop out-edge."""
    reach = estimate_reach(graph)
    with graph.sized():
        nearest = drop_self_loops(graph.edges).groupBy(col("src").alias("node"))
        nearest = nearest.agg(F.min(struct("length", "dst")).dst.alias("neighbour"))
        return save(reach.join(nearest, "node"), total=F.sum("reach"))


def _trip_fraction(nodes: SavedFrame) -> Column:
    return col("reach") / lit(nodes.stats["total"]).cast("double")


def _max_normalized_pivot_distance(indexed: IndexedGraph, seed: int) -> DataFrame:
    """Return each node's maximum ratio of pivot distance to that pivot's mean distance."""
    pivots = _sample(_with_reach(indexed.graph), _PIVOTS / col("reach"), seed + 1)

    def compute_max_ratios(block: SearchBlock) -> DataFrame:
        closeness = save(
            reach_of_sources(block).selectExpr("node AS source", "closeness_centrality")
        )
        trips = lookup_join(block.distances.frame, closeness, ["source"])
        return trips.groupBy("node").agg(
            expr("max(distance * closeness_centrality) AS ratio")
        )

    ratios = _search_and_reduce(indexed.graph, pivots, indexed, compute_max_ratios)
    return ratios.groupBy("node").agg(F.max("ratio").alias("remoteness"))


def _sample(nodes: SavedFrame, chance: Column, seed: int) -> SavedFrame:
    """Sample ``_with_reach`` rows with probability ``chance`` and return ``(source, weight)``.

    Uses systematic sampling. Nodes with similar reach and the same nearest neighbour have similar
    trips, so they are sorted together. A node is selected whenever the cumulative probability
    crosses an integer.
    """
    candidates = nodes.frame.withColumn("chance", least(chance, lit(1.0)))
    hash_keys = [xxhash64(name, lit(seed)) for name in ("neighbour", "node")]
    sort_keys = [F.round(log2("reach")), *hash_keys]
    with sized_for(nodes.spark, nodes.rows):
        cumulative = with_exclusive_prefix_sum(
            candidates, "before", col("chance"), [], sort_keys, nodes.rows
        )
        sampled = cumulative.filter(
            "chance = 1 OR floor(before + chance) > floor(before)"
        )
        return save(sampled.selectExpr("node AS source", "1 / chance AS weight"))


def _search_and_reduce(
    graph: Graph,
    sources: SavedFrame,
    indexed: IndexedGraph,
    reducer: Callable[[SearchBlock], DataFrame],
) -> DataFrame:
    return reduce_blocks(plan_blocks(graph, sources, indexed.ids.rows), reducer)[0]


def _weighted_trips(block: SearchBlock, sample: SavedFrame) -> DataFrame:
    return lookup_join(
        block.distances.frame.filter("node != source"), sample, ["source"]
    )


def _aggregate_trips(
    blocks: list[SearchBlock], sample: SavedFrame, key: Column
) -> SavedFrame:
    """Return the total weight and the minimum and maximum trip distance per non-null ``key``."""
    agg_exprs = [
        "sum(weight) AS weight",
        "min(distance) AS distance",
        "max(longest) AS longest",
    ]

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(*map(expr, agg_exprs))

    def aggregate_block(block: SearchBlock) -> DataFrame:
        columns = {"key": key, "longest": col("distance")}
        return aggregate_by_key(
            _weighted_trips(block, sample)
            .withColumns(columns)
            .filter("key IS NOT NULL")
        )

    return save(
        aggregate_by_key(*reduce_blocks(blocks, aggregate_block)), all=F.sum("weight")
    )

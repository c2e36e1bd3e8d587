"""Approximate distinct counts using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    posexplode,
    xxhash64,
)

from skylattice.functions.numbers import density
from skylattice.operators.edges import ROUTE, legs
from skylattice.operators.flights import PERIOD, join_periods
from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.propagation import merge_by, propagate

# A sketch of precision p takes up to 2 ** p bytes and has a standard error of 1.04 / 2 ** (p / 2).
ROUGH_PRECISION = 8
REACH_PRECISION = 11
DAY_PRECISION = 14

# Propagate a rough reach estimate only when it exceeds the last value sent by this factor.
_MIN_GROWTH_RATIO = 1.02

_UNION = "hll_union_agg(sketch) AS sketch"
_ESTIMATE = "hll_sketch_estimate(hll_union_agg(sketch))"


def reach_by_legs(
    graph: Graph, max_legs: int = 4, precision: int = REACH_PRECISION
) -> DataFrame:
    """Estimate how many airports each airport reaches in 1 to ``max_legs`` legs, including itself.

    An airport's sketch for k legs is the union of its own and its successors' sketches for k - 1
    legs (Boldi, Rosa and Vigna's HyperANF), so airport pairs are never materialized.
    """
    prev_expr = "first(if(dst IS NULL, estimates, NULL), true)"
    estimates_expr = f"array_append({prev_expr}, greatest({_ESTIMATE}, array_max({prev_expr}))) AS estimates"
    merge = merge_by(graph, [], _UNION, estimates_expr, "true AS fresh")
    initial_state = _init_node_sketches(graph, precision).select(
        "*", "array(1L) AS estimates"
    )
    sketches_df = propagate(
        graph.reversed(), initial_state, merge, steps=max_legs
    ).frame
    by_legs = posexplode("estimates").alias("max_legs", "reach_estimate")
    return sketches_df.select(col("node").alias("airport"), by_legs).filter(
        "max_legs > 0"
    )


def estimate_reach(graph: Graph) -> DataFrame:
    """Return rough reachable-node counts as ``(node, reach)``, accurate enough to plan a sample."""
    last_sent_expr = "max(if(dst IS NULL, sent, NULL))"
    should_send = f"{_ESTIMATE} > {_MIN_GROWTH_RATIO}d * {last_sent_expr}"
    sent_expr = f"if({should_send}, {_ESTIMATE}, {last_sent_expr}) AS sent"
    merge = merge_by(graph, [], _UNION, sent_expr, f"{should_send} AS fresh")
    initial_state = _init_node_sketches(graph, ROUGH_PRECISION).select(
        "*", "1L AS sent"
    )
    with graph.reversed().looping() as reversed_graph:
        sketches_df = propagate(reversed_graph, initial_state, merge).frame
    return sketches_df.select("node", hll_sketch_estimate("sketch").alias("reach"))


def day_summaries(flights: DataFrame, precision: int = DAY_PRECISION) -> DataFrame:
    """Return each day's exact ``records`` count and its ``airports`` and ``edges`` sketches."""
    src_sketch, dst_sketch = (
        hll_sketch_agg(xxhash64(column), precision) for column in ROUTE
    )
    return (
        legs(flights)
        .filter(col("fly_date").isNotNull())
        .groupBy("fly_date")
        .agg(
            count("*").alias("records"),
            hll_union(src_sketch, dst_sketch).alias("airports"),
            hll_sketch_agg(xxhash64(*ROUTE), precision).alias("edges"),
        )
    )


def window_estimates(summaries: DataFrame, windows: DataFrame) -> DataFrame:
    """Estimate network size and density per date window using only ``day_summaries`` output."""
    airport_count = hll_sketch_estimate(hll_union_agg("airports"))
    edge_count = hll_sketch_estimate(hll_union_agg("edges"))
    metrics = {
        "records": F.sum("records"),
        "airports_estimate": airport_count,
        "edges_estimate": edge_count,
        "density_estimate": density(airport_count, edge_count),
    }
    by_period = join_periods(summaries, windows).groupBy(*PERIOD)
    estimates = save(
        by_period.agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    return (
        lookup_join(windows, estimates, PERIOD, "left")
        .drop(*PERIOD)
        .fillna(0, list(metrics))
    )


def _init_node_sketches(graph: Graph, precision: int) -> SavedFrame:
    # Codes are hashed first because a sketch would ignore the empty string.
    sketch = hll_sketch_agg(xxhash64("node"), precision).alias("sketch")
    with graph.sized():
        return save(graph.nodes().groupBy("node").agg(sketch))

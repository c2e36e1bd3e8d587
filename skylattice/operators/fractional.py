"""Exact minimum cuts between two sets of airports, with fractional capacities.

A common denominator would quickly overflow any integer type, and floating point cannot reliably
detect ties such as 1/3 + 2/3 = 1. Capacities are therefore scaled iteratively. Each round multiplies
them by as many denominators as fit, then computes a maximum flow on the integer parts.

If no edge in the resulting cut has a fractional part, the cut is exact. Otherwise its ``k``
fractional edges admit less than ``k`` additional flow, so an edge with residual capacity of at
least ``k`` cannot be in a minimum cut. Airports connected to the source or sink by such edges are
contracted into that terminal, and the next round runs on the remaining residual capacities, which
are small again. Every round permanently eliminates a factor of some denominator.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from skylattice.errors import NotSettledError
from skylattice.operators.chains import relax_far
from skylattice.operators.edges import ROUTE
from skylattice.operators.flow import MAX_PHASES, max_flows
from skylattice.plans.checkpoints import SavedFrame, save, save_table
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join, union_all
from skylattice.plans.sizing import sized_for
from skylattice.sources.tables import one_row

MAX_ROUNDS = 200

# A capacity is ``whole + rest / denominator``; all three columns are bigints.
FRACTION_COLUMNS = ["whole", "rest", "denominator"]

_TOTAL_CAPACITY = 2**61
_DECIMAL_PLACES = 18
# Maximum number of denominators considered per round; far fewer fit into one scale factor.
_DENOMINATORS = 200
_SMALL_PRIMES = 2 * 3 * 5 * 7 * 11 * 13
# Airport codes are prefixed with a colon so they cannot collide with these terminal names.
_SOURCE, _SINK = "source", "sink"


def quotient(numerator: str, denominator: str) -> dict[str, Column]:
    """Return the ``FRACTION_COLUMNS`` for the quotient of two bigint columns."""
    exprs = [
        f"{numerator} div {denominator}",
        f"{numerator} % {denominator}",
        denominator,
    ]
    return {
        name: F.expr(expr).cast("bigint") for name, expr in zip(FRACTION_COLUMNS, exprs)
    }


def decimal_fraction(number: str) -> dict[str, Column]:
    """Return the ``FRACTION_COLUMNS`` for a number's decimal form, to 18 places (0.1 is exactly 1/10)."""
    decimal_expr = f"cast({number} AS decimal(38, {_DECIMAL_PLACES}))"
    denominator = 10**_DECIMAL_PLACES
    exprs = [
        f"floor({decimal_expr})",
        f"{decimal_expr} % 1 * {denominator}",
        str(denominator),
    ]
    return {
        name: F.expr(expr).cast("bigint") for name, expr in zip(FRACTION_COLUMNS, exprs)
    }


def source_side(
    edges: DataFrame,
    terminals: DataFrame,
    max_rounds: int = MAX_ROUNDS,
    max_phases: int = MAX_PHASES,
) -> SavedFrame:
    """Return each ``airport`` on the smallest source side of a minimum cut between sources and sinks.

    ``edges`` must have non-negative ``FRACTION_COLUMNS``. ``terminals`` has one row per ``airport``,
    with ``is_source`` true for sources and false for sinks. Raises ``NotSettledError`` rather than
    returning a cut that is not proven exact.
    """
    terminals = terminals.selectExpr("concat(':', airport) AS node", "is_source")
    prefixed_edges = edges.selectExpr(
        *(f"concat(':', {endpoint}) AS {endpoint}" for endpoint in ROUTE),
        *FRACTION_COLUMNS,
    )
    assignments = [save(terminals)]
    capacities, scale = _contract_decided_nodes(prefixed_edges, assignments[0]), 1
    denominators = _denominators(capacities.frame)
    for _ in range(max_rounds):
        missing_factors = [
            denominator // gcd(denominator, scale) for denominator in denominators
        ]
        factor = _choose_scale_factor(
            missing_factors, max(1, _TOTAL_CAPACITY // capacities.stats["total"])
        )
        scaled, scale = (
            capacities.view(_scale_terms(capacities.frame, factor)),
            scale * factor,
        )
        integer_edges = scaled.frame.selectExpr(*ROUTE, "whole AS capacity")
        flows = max_flows(
            integer_edges,
            one_row(capacities.spark, source=_SOURCE, sink=_SINK),
            max_phases,
        )
        with sized_for(capacities.spark, capacities.rows):
            reachable = save(flows.source_side.select("node"))
            if slack := leaving(scaled.frame.filter("rest > 0"), reachable).count():
                residuals = save(
                    _residual_capacities(integer_edges, flows.preflow.frame, slack)
                )
                assignments.append(
                    _find_terminal_connected_nodes(
                        residuals.frame.filter(col("whole") == slack)
                    )
                )
                fractions = scaled.frame.filter("rest > 0").withColumn("whole", lit(0))
                capacities = _contract_decided_nodes(
                    residuals.frame.unionByName(fractions), assignments[-1]
                )
            if not slack or not (
                denominators := _denominators(leaving(capacities.frame, reachable))
            ):
                parts = [
                    reachable.frame,
                    *(part.frame.filter("is_source") for part in assignments),
                ]
                nodes = union_all(part.select("node") for part in parts).filter(
                    "node LIKE ':%'"
                )
                return save(
                    nodes.selectExpr("substring(node, 2) AS airport").distinct()
                )
    raise NotSettledError(
        f"The cut is not known to be the least after {max_rounds} rounds"
    )


def leaving(edges: DataFrame, nodes: SavedFrame) -> DataFrame:
    """Return the ``edges`` that start in the single-column set ``nodes`` and end outside it."""
    src_nodes, dst_nodes = (
        nodes.view(nodes.frame.toDF(endpoint)) for endpoint in ROUTE
    )
    return lookup_join(
        lookup_join(edges, src_nodes, ["src"], "left_semi"),
        dst_nodes,
        ["dst"],
        "left_anti",
    )


def _contract_decided_nodes(edges: DataFrame, assignments: SavedFrame) -> SavedFrame:
    """Contract assigned nodes into the source or sink, and drop edges that cannot affect the cut choice."""
    for endpoint in ROUTE:
        terminal_map = assignments.select(
            f"node AS {endpoint}", f"if(is_source, '{_SOURCE}', '{_SINK}') AS known"
        )
        edges = lookup_join(edges, terminal_map, [endpoint], "left")
        edges = edges.withColumn(endpoint, coalesce("known", endpoint)).drop("known")
    src, dst = map(col, ROUTE)
    is_irrelevant = (
        (src == _SINK)
        | (dst == _SOURCE)
        | ((src == _SOURCE) & (dst == _SINK))
        | (src == dst)
    )
    return save_table(
        edges.filter(~is_irrelevant), total=F.expr("coalesce(sum(whole + 1), 1)")
    )


def _denominators(edges: DataFrame) -> list[int]:
    """Return the top denominators of edges with a fractional part, most frequent first."""
    counts = edges.filter("rest > 0").groupBy("denominator").count()
    most_frequent = counts.orderBy(desc("count"), "denominator").take(_DENOMINATORS)
    return [row.denominator for row in most_frequent]


def _choose_scale_factor(denominators: list[int], max_factor: int) -> int:
    """Choose a factor at or near ``max_factor`` that greedily cancels the ``denominators``."""
    factor = 1
    for denominator in denominators:
        while (missing_factor := denominator // gcd(denominator, factor)) > 1:
            multiplier = (
                missing_factor
                if factor * missing_factor <= max_factor
                else gcd(missing_factor, _SMALL_PRIMES)
            )
            if multiplier == 1 or factor * multiplier > max_factor:
                break
            factor *= multiplier
    return factor * (max_factor // factor)


def _scale_terms(edges: DataFrame, factor: int) -> DataFrame:
    product = f"(cast(rest AS decimal(19)) * cast({factor} AS decimal(19)))"
    return edges.selectExpr(
        *ROUTE,
        f"whole * {factor} + {product} div denominator AS whole",
        f"bigint({product} % denominator) AS rest",
        "denominator",
    )


def _residual_capacities(
    integer_edges: DataFrame, preflow: DataFrame, max_capacity: int
) -> DataFrame:
    """Compute residual capacities, capped at ``max_capacity``. Deficits count as edges to the sink."""
    negated_flows = preflow.selectExpr(*ROUTE, "-flow AS capacity")
    non_terminal_flows = preflow.filter(~col("src").isin(_SOURCE, _SINK))
    deficits = non_terminal_flows.selectExpr(
        "src", f"'{_SINK}' AS dst", "flow AS capacity"
    )
    residuals = (
        union_all([integer_edges, negated_flows, deficits])
        .groupBy(*ROUTE)
        .agg(F.sum("capacity").alias("whole"))
    )
    capped = f"least(whole, {max_capacity}) AS whole"
    return residuals.filter("whole > 0").selectExpr(
        *ROUTE, capped, "0L AS rest", "1L AS denominator"
    )


def _find_terminal_connected_nodes(edges: DataFrame) -> SavedFrame:
    """Return ``(node, is_source)`` for nodes reachable from the source or able to reach the sink."""
    bidirectional_expr = (
        "stack(2, true, src, dst, false, dst, src) AS (is_source, src, dst)"
    )
    terminals_expr = (
        f"stack(2, true, '{_SOURCE}', false, '{_SINK}') AS (is_source, node)"
    )
    seeds = save(one_row(edges.sparkSession, tied=0).selectExpr(terminals_expr, "tied"))
    reached = relax_far(
        Graph(edges.selectExpr(bidirectional_expr), ["is_source"]),
        seeds,
        "tied",
        "tied",
    )
    return reached.select("node", "is_source")

"""Iterative message passing for all graph searches: propagate values until convergence."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.frontier import SearchBound, SettledState
from skylattice.plans.graph import Graph
from skylattice.plans.joins import lookup_join
from skylattice.plans.sizing import settings, sized_for, tasks_for

# Checkpoint interval, in steps, when the edge table is broadcast.
STRIDE = 8

# Preserve partitioning by search across checkpoints and let joins on (search, node) reuse it.
_KEEP_LAYOUT = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def propagate(
    graph: Graph,
    seeds: SavedFrame,
    merge: Callable[[DataFrame], DataFrame],
    searches: Sequence[str] = (),
    steps: float = inf,
    horizon: SearchBound | None = None,
    stride: int = STRIDE,
    expected: int = 0,
) -> SavedFrame:
    """Send messages along the edges of active rows and ``merge`` them until no row is active.

    The state has one row per graph, search and ``node``, and the ``fresh`` column flags active
    rows. It starts as ``seeds``, which may be a previous result, with every row active.
    ``searches`` lists the key columns that identify independent searches on one graph. ``merge``
    receives the output of ``Graph.offers`` and returns the next state, including ``fresh``. It must
    not change inactive rows that received no message.

    The state is checkpointed every ``stride`` steps. Large graphs are checkpointed every step, but
    a step shuffles and writes only the frontier and the rows it reaches; settled rows are stored
    separately.

    ``steps`` caps the number of iterations, and each search stops at its ``horizon``. In the
    result, ``stats["fresh"]`` is 0 if the state converged, and ``stats["searches"]`` is the number
    of searches. Tasks are sized for the ``expected`` final row count.
    """
    state = seeds.select("*", "true AS fresh")
    keys = [*graph.by, *searches]
    search_count = seeds.stats.get("searches", seeds.rows) if searches else 1
    metrics = _progress_metrics(keys)
    settled = SettledState(keys)
    peak_searches = 0
    finished_states: list[SavedFrame] = []
    while True:
        batch_steps = min(stride if graph.table.small else 1, steps)
        sizing_state = replace(state, rows=max(state.rows + settled.rows, expected))
        with laid_out(graph, sizing_state, searches, search_count) as state_df:
            state_df = repeat(
                lambda df: merge(settled.wake(graph.offers(df, search_count))),
                state_df,
                batch_steps,
            )
            next_state = save(state_df, **metrics)
            state.discard()
            state, steps = next_state, steps - batch_steps
            if horizon and state.stats["fresh"]:
                state_df = horizon.limit(state)
                metrics_df = state_df.agg(
                    *(metric.alias(name) for name, metric in metrics.items())
                )
                state = replace(
                    state, frame=state_df, stats=metrics_df.first().asDict()
                )
            if not state.stats["fresh"] or not steps:
                state = settled.release(state)
                break
            peak_searches = max(peak_searches, state.stats.get("held", 0))
            if _should_split_finished(graph, state, peak_searches, settled.rows):
                expected, peak_searches = (
                    expected * state.stats["busy"] // peak_searches,
                    0,
                )
                state, finished_state = _split_finished(settled.release(state), keys)
                finished_states.append(finished_state)
            elif not graph.table.small:
                state = settled.take_from(state)
    result = state.plus(finished_states)
    stats = {"fresh": state.stats["fresh"], "searches": search_count}
    return replace(result, frame=result.frame.drop("fresh"), stats=stats)


def relax(
    graph: Graph,
    seeds: SavedFrame,
    value: str,
    across: str,
    searches: Sequence[str] = (),
    steps: float = inf,
    targets: SavedFrame | None = None,
    stride: int = STRIDE,
    expected: int = 0,
) -> SavedFrame:
    """Compute the minimum ``value`` over all paths from the seeds to each reachable node.

    ``across`` is a SQL expression for the value after traversing an edge, e.g.
    ``distance + length``. If ``targets`` gives the target nodes of each search, only values up to
    those of the targets are final.
    """
    min_expr = f"min(if(dst IS NULL, {value}, {across}))"
    current_expr = f"min(if(dst IS NULL, {value}, NULL))"
    merge = merge_by(
        graph,
        searches,
        f"{min_expr} AS {value}",
        f"NOT ({min_expr} <=> {current_expr}) AS fresh",
    )
    horizon = SearchBound(targets, [*graph.by, *searches], value) if targets else None
    return propagate(graph, seeds, merge, searches, steps, horizon, stride, expected)


def merge_by(
    graph: Graph, searches: Sequence[str], *aggregates: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``merge`` function applying SQL ``aggregates`` to each node's row and messages."""
    keys = [*map(col, [*graph.by, *searches]), expr("coalesce(dst, node) AS node")]
    agg_cols = [expr(aggregate) for aggregate in aggregates]
    return lambda messages_df: messages_df.groupBy(*keys).agg(*agg_cols)


def repeat(
    step: Callable[[DataFrame], DataFrame], frame: DataFrame, times: int
) -> DataFrame:
    """Apply ``step`` repeatedly within a single query plan.

    Observing the row count between steps creates a whole-stage codegen boundary. The steps then
    share one compiled class instead of being fused into a large one in which every part needs its
    own JIT warm-up.
    """
    count_expr = expr("count(1)")
    for i in range(times):
        frame = step(frame.observe(f"rows_after_step_{i}", count_expr) if i else frame)
    return frame


@contextmanager
def laid_out(
    graph: Graph, state: SavedFrame, searches: Sequence[str] = (), count: int = 1
) -> Iterator[DataFrame]:
    """Size shuffles for ``count`` searches that may each traverse every edge; yield the state."""
    edge_count = graph.table.rows
    with sized_for(
        graph.spark, state.rows + edge_count, work=count * edge_count
    ) as task_count:
        if task_count == 1:
            # The measured row and edge counts are too small to justify a shuffle per step.
            yield state.frame.coalesce(1)
        elif graph.table.small and count >= min(
            task_count, graph.spark.sparkContext.defaultParallelism
        ):
            # A search has at most one row per node and the graph is known to be small, so each
            # search fits in one partition and its steps and joins need no shuffle.
            with settings(graph.spark, _KEEP_LAYOUT):
                yield state.frame.repartition(task_count, *graph.by, *searches)
        else:
            yield state.frame


def _progress_metrics(keys: Sequence[str]) -> dict[str, Column]:
    metrics = {"fresh": expr("count_if(fresh)")}
    if keys:
        search_hash = f"xxhash64({', '.join(keys)})"
        metrics["held"] = expr(f"approx_count_distinct({search_hash}, 0.2)")
        metrics["busy"] = expr(
            f"approx_count_distinct(if(fresh, {search_hash}, NULL), 0.2)"
        )
    return metrics


def _should_split_finished(
    graph: Graph, state: SavedFrame, peak_searches: int, settled_rows: int
) -> bool:
    """Return whether to split off finished searches; it pays off sooner if each step scans them."""
    if (
        "busy" not in state.stats
        or tasks_for(state.spark, state.rows + settled_rows) == 1
    ):
        return False
    return state.stats["busy"] < peak_searches / (8 if graph.table.small else 4)


def _split_finished(
    state: SavedFrame, keys: Sequence[str]
) -> tuple[SavedFrame, SavedFrame]:
    """Split the state into active and finished searches so later steps skip the finished ones."""
    active_keys = save(state.frame.filter("fresh").select(*keys).distinct())
    active_state = save(lookup_join(state.frame, active_keys, keys, "left_semi"))
    finished_df = lookup_join(state.frame, active_keys, keys, "left_anti")
    finished_rows = state.rows - active_state.rows
    finished_bytes = state.bytes - active_state.bytes
    return active_state, replace(
        state, frame=finished_df, rows=finished_rows, bytes=finished_bytes
    )

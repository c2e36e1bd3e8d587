"""Pointer jumping: resolve pointer chains to their roots in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql.functions import count, expr, lit

from skylattice.plans.checkpoints import SavedFrame, save_table
from skylattice.plans.joins import lookup_join
from skylattice.plans.sizing import sized_for

# Jumps per iteration when the pointer table is broadcast; each iteration then reaches 12x as far.
_BROADCAST_JUMPS = 11

_SHOULD_UPDATE_ANCHOR = "next IS NOT NULL AND (further IS NULL OR its_anchor < anchor)"
_POINTER_JUMP_EXPRS = [
    "item",
    "further AS next",
    "span + coalesce(its_span, 0) AS span",
    f"if({_SHOULD_UPDATE_ANCHOR}, its_anchor, anchor) AS anchor",
    f"if({_SHOULD_UPDATE_ANCHOR}, span + its_steps, steps) AS steps",
    f"moved OR ({_SHOULD_UPDATE_ANCHOR}) AS moved",
]


def follow_pointers(pointers: SavedFrame) -> SavedFrame:
    """Resolve each item's pointer chain and return ``(item, anchor, steps)``.

    Each input row has a unique ``item`` and a nullable ``next`` item. ``anchor`` is the last item
    in the chain or, if the chain enters a cycle, the minimum item in that cycle. ``steps`` is the
    number of hops to the anchor. Each iteration joins every path segment to its successors.
    """
    state = pointers.select(
        "item", "next", "1L AS span", "item AS anchor", "0L AS steps"
    )
    while not state.stats or (state.stats["open"] and state.stats["moved"]):
        alias_exprs = (f"{name} AS its_{name}" for name in ("span", "anchor", "steps"))
        successors = state.select("item AS next", "next AS further", *alias_exprs)
        segments_df = state.frame.withColumn("moved", lit(False))
        with sized_for(state.spark, state.rows):
            for _ in range(_BROADCAST_JUMPS if state.small else 1):
                segments_df = lookup_join(
                    segments_df, successors, ["next"], "left"
                ).selectExpr(*_POINTER_JUMP_EXPRS)
            next_state = save_table(
                segments_df, open=count("next"), moved=expr("count_if(moved)")
            )
        state.discard()
        state = next_state
    return state.select("item", "anchor", "steps")

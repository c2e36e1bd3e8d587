"""Limit search work to the frontier by offloading settled rows and pruning by search radius."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, expr, lit, max_by, struct, when

from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.joins import lookup_join, union_all
from skylattice.plans.sizing import group_limit, settings, tasks_for

# Approximate number of state rows allowed per active row before settled rows are offloaded.
_MAX_CARRIED_PER_ACTIVE_ROW = 4


class SettledState:
    """Search state rows that have stopped changing, stored separately to avoid reshuffling them.

    Rows are partitioned and sorted by search and node once. Each iteration shuffles only the keys
    it touches, and matching rows rejoin the working state. Rows are stored in layers, each less
    than half the size of the previous one, and the latest row for a key takes precedence.
    """

    def __init__(self, searches: Sequence[str]):
        self._searches = list(searches)
        self._layers: list[SavedFrame] = []

    @property
    def rows(self) -> int:
        """The total row count across all layers."""
        return sum(layer.rows for layer in self._layers)

    def take_from(self, state: SavedFrame) -> SavedFrame:
        """Offload settled rows if they dominate ``state``, and return the remaining state."""
        num_active = state.stats["fresh"]
        if state.rows <= _MAX_CARRIED_PER_ACTIVE_ROW * num_active + group_limit(
            state.spark
        ):
            return state
        settled_df = self._keyed(state.frame.filter("NOT fresh"))
        to_compact = [SavedFrame(settled_df, state.rows - num_active, state.bytes)]
        while self._layers and self._layers[-1].rows <= 2 * sum(
            saved.rows for saved in to_compact
        ):
            to_compact.insert(0, self._layers.pop())
        num_partitions = tasks_for(state.spark, sum(saved.rows for saved in to_compact))
        num_partitions = max(
            num_partitions, int(state.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        # Disable AQE so the checkpoint preserves its partitioning and sort order.
        conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        with settings(state.spark, conf):
            latest_df = _get_latest_by_key([saved.frame for saved in to_compact])
            layer = save(
                latest_df.repartition(num_partitions, "_key").sortWithinPartitions(
                    "_key"
                )
            )
        self._layers.append(replace(layer, stats={"tasks": num_partitions}))
        for saved in to_compact:
            saved.discard()
        size_bytes = state.bytes * num_active // state.rows
        return replace(
            state, frame=state.frame.filter("fresh"), rows=num_active, bytes=size_bytes
        )

    def wake(self, messages: DataFrame) -> DataFrame:
        """Add the settled row of each receiving node to the output of ``Graph.offers``."""
        if not self._layers:
            return messages
        key = struct(*self._searches, expr("coalesce(dst, node) AS node")).alias("_key")
        message_keys = messages.groupBy(key).agg(
            expr("every(dst IS NOT NULL) AS absent")
        )
        lookup_keys = message_keys.filter("absent").select("_key")
        matches = [
            layer.frame.join(
                lookup_keys.repartition(layer.stats["tasks"], "_key"),
                "_key",
                "left_semi",
            )
            for layer in self._layers
        ]
        return messages.unionByName(
            _flatten_key(_get_latest_by_key(matches)), allowMissingColumns=True
        )

    def release(self, state: SavedFrame) -> SavedFrame:
        """Merge the settled rows back into ``state``, whose rows take precedence."""
        if not self._layers:
            return state
        dfs = [*(layer.frame for layer in self._layers), self._keyed(state.frame)]
        merged_state = save(
            _flatten_key(_get_latest_by_key(dfs)).select(*state.frame.columns)
        )
        for saved in (*self._layers, state):
            saved.discard()
        self._layers = []
        return replace(merged_state, stats=state.stats)

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Pack the key columns into a struct so that null search keys also match in joins."""
        keys = [*self._searches, "node"]
        return df.withColumn("_key", struct(*keys)).drop(*keys)


class SearchBound:
    """Prunes each search beyond its farthest target once all its targets have been reached.

    ``targets`` holds distinct rows with the ``searches`` columns and ``node``. ``value`` must never
    decrease along an edge, which keeps all values up to that of the farthest target exact.
    """

    def __init__(self, targets: SavedFrame, searches: Sequence[str], value: str):
        self._searches = list(searches)
        self._value = value
        self._targets = targets.select(*searches, "node")
        self._best = targets.select(*searches, "node", f"NULL AS {value}")

    def limit(self, state: SavedFrame) -> DataFrame:
        """Return ``state`` with ``fresh`` set to false for rows beyond the search radius."""
        keys = [*self._searches, "node"]
        value = col(self._value)
        reached_df = state.frame.join(self._targets.hinted, keys, "left_semi").select(
            *keys, value
        )
        by_target = reached_df.unionByName(self._best.frame).groupBy(*keys)
        self._best = save(by_target.agg(F.min(value).alias(self._value)))
        radius = when(every(value.isNotNull()), F.max(value)).alias("_radius")
        radii = self._best.view(self._best.frame.groupBy(*self._searches).agg(radius))
        is_active = col("fresh") & coalesce(value <= col("_radius"), lit(True))
        joined_df = lookup_join(
            state.frame, radii, self._searches, "left", most=state.rows
        )
        return joined_df.withColumn("fresh", is_active).drop("_radius")


def _get_latest_by_key(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the row for each ``_key`` from the last DataFrame in ``dfs`` that contains it."""
    if len(dfs) == 1:
        return dfs[0]
    versioned_df = union_all(
        df.withColumn("_age", lit(version)) for version, df in enumerate(dfs)
    )
    value_cols = (name for name in dfs[0].columns if name != "_key")
    return versioned_df.groupBy("_key").agg(
        *(max_by(name, "_age").alias(name) for name in value_cols)
    )


def _flatten_key(df: DataFrame) -> DataFrame:
    return df.select("_key.*", "*").drop("_key")

"""Intermediate tables materialized in a directory shared by all executors."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame

from skylattice.plans.checkpoints import SavedFrame, save, save_results, save_table
from skylattice.plans.sizing import broadcast_limit, settings

_STEP_SETTINGS = {
    # Shuffle files are never read after a step is stored, and can be twice the size of the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process small blocks anyway, and both JVM and Python buffers grow to the largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
_TASK_BYTES = 32 * 2**20


class StoredTable(SavedFrame):
    """A materialized table joined only once or twice, too few to justify a large broadcast."""

    @cached_property
    def small(self) -> bool:
        """Whether the measured size is within both the library's and Spark's broadcast limit."""
        threshold = self.spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
        number, unit = re.match(r"\s*(-?\d+)\s*([kmgtp]?)", threshold).groups()
        threshold_bytes = int(number) * 1024 ** " kmgtp".index(unit)
        return self.bytes <= min(threshold_bytes, broadcast_limit(self.spark))


def store(frame: DataFrame, **stats: Column) -> StoredTable:
    """Checkpoint a narrow DataFrame, computing its size and ``stats`` aggregates in the same pass.

    Small checkpoint partitions are coalesced on read, as Spark does with a table's small files.
    """
    with settings(frame.sparkSession, _STEP_SETTINGS):
        saved = save(frame, **stats)
    num_partitions = max(
        saved.spark.sparkContext.defaultParallelism, saved.bytes // _TASK_BYTES
    )
    return _stored(replace(saved, frame=saved.frame.coalesce(num_partitions)))


def store_table(frame: DataFrame, **stats: Column) -> StoredTable:
    """Like ``store``, but write Parquet, which costs more per task but suits many or wide rows."""
    with settings(frame.sparkSession, _STEP_SETTINGS):
        return _stored(save_table(frame, **stats))


def store_and_cleanup(build: Callable[[], DataFrame]) -> StoredTable:
    """Store the result of ``build`` as a table and clean up the intermediates it created."""
    return _stored(*save_results(build() for _ in range(1)))


def _stored(saved: SavedFrame) -> StoredTable:
    return StoredTable(saved.frame, saved.rows, saved.bytes, saved.stats, saved.folders)

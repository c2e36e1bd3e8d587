"""Size limits and session settings for iterative algorithms, based on measured row counts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.skylattice.broadcastBytes"
TASK_ROWS = "spark.skylattice.taskRows"

# Below this many rows, the overhead of launching another task outweighs the benefit.
_WORTHWHILE_ROWS = 25_000
_REPEATED_BROADCAST_BYTES = 8 * 2**20

_LOOP_SETTINGS = {
    # Size estimates are unreliable after a few iterations, so broadcast by measured size only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Generate the same class in every iteration so it is compiled and warmed up only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # These features add per-operator overhead to long plans and bring no benefit in a loop.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS, "1000000"))


def group_limit(spark: SparkSession) -> int:
    """Return the row count above which a skewed join or window key is split."""
    return max(1, task_rows(spark) // 10)


def tasks_for(spark: SparkSession, rows: int, work: int = 0) -> int:
    """Return the task count for ``rows`` stored rows that expand to at most ``work`` rows.

    Counts above the number of cores are rounded up to a multiple of it to avoid idle cores in the
    last wave of tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    useful_parallelism = min(cores, max(rows, work) // _WORTHWHILE_ROWS)
    task_count = max(1, useful_parallelism, ceil(rows / task_rows(spark)))
    return task_count if task_count <= cores else cores * ceil(task_count / cores)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the broadcast threshold.

    Every job collects its broadcast tables to the driver again, so loops pay that cost repeatedly.
    """
    limit = min(broadcast_limit(spark), _REPEATED_BROADCAST_BYTES)
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        yield


@contextmanager
def sized_for(spark: SparkSession, rows: int, work: int = 0) -> Iterator[int]:
    """Temporarily set shuffle partitions for the measured data size and yield the task count.

    Adaptive query execution (AQE) replans after every shuffle. The session's AQE setting is kept
    when a stage needs more than one wave of tasks. Otherwise AQE is disabled, because replanning
    would take longer than the stage itself.
    """
    task_count = tasks_for(spark, rows, work)
    overrides = {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(task_count)}
    if task_count <= spark.sparkContext.defaultParallelism:
        overrides["spark.sql.adaptive.enabled"] = "false"
    with settings(spark, overrides):
        yield task_count

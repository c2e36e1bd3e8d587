"""Reliable checkpoints that survive executor loss and carry size statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cached_property, reduce, wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from skylattice.plans.sizing import broadcast_limit
from skylattice.sources.folders import (
    remove_scratch,
    new_scratch_path,
    get_checkpoint_dir,
)

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8

_scoped_checkpoints: ContextVar[list[SavedFrame]] = ContextVar("made_in_block")

P = ParamSpec("P")


@dataclass(frozen=True)
class SavedFrame:
    """A DataFrame materialized in shared storage, with metrics collected during the write."""

    frame: DataFrame
    rows: int
    bytes: int
    stats: dict[str, Any] = field(default_factory=dict)
    folders: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        """The session that the DataFrame belongs to."""
        return self.frame.sparkSession

    @cached_property
    def small(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.bytes <= broadcast_limit(self.spark)

    @cached_property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small enough, for joins without skew."""
        return broadcast(self.frame) if self.small else self.frame

    def view(self, frame: DataFrame) -> SavedFrame:
        """Reuse these size statistics for ``frame``, which has similar width and no more rows."""
        return type(self)(frame, self.rows, self.bytes)

    def select(self, *expressions: str) -> SavedFrame:
        """Return a view that projects the given SQL expressions."""
        return self.view(self.frame.selectExpr(*expressions))

    def plus(self, others: Sequence[SavedFrame]) -> SavedFrame:
        """Return the union of this frame and ``others``, matching columns by name."""
        parts = [self, *others]
        return SavedFrame(
            reduce(
                lambda left, right: left.unionByName(right),
                (part.frame for part in parts),
            ),
            sum(part.rows for part in parts),
            sum(part.bytes for part in parts),
            folders=tuple(path for part in parts for path in part.folders),
        )

    def discard(self) -> None:
        """Delete the backing files (a view owns none). The frame must not be read afterwards."""
        for path in self.folders:
            remove_scratch(self.spark, path)


def save(frame: DataFrame, **stats: Column) -> SavedFrame:
    """Checkpoint ``frame``, computing its size and the ``stats`` aggregates in the same pass."""
    get_checkpoint_dir(frame.sparkSession)
    observed_df, observation = _observe(frame, stats)
    checkpointed_df = observed_df.checkpoint()
    path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    return _build_saved_frame(checkpointed_df, observation, path)


def save_table(frame: DataFrame, **stats: Column) -> SavedFrame:
    """Materialize ``frame`` like ``save``, but as a Parquet table.

    A checkpoint inherits the optimizer's size estimate, whose digit count multiplies with each
    self-join in a loop until query planning stalls. Such loops periodically write a table to reset
    the estimate to the actual size.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    observed_df, observation = _observe(frame, stats)
    observed_df.write.parquet(path, compression="zstd")
    return _build_saved_frame(
        spark.read.schema(frame.schema).parquet(path), observation, path
    )


@contextmanager
def discarding() -> Iterator[list[SavedFrame]]:
    """On exit, delete everything saved inside the ``with`` block or decorated function."""
    checkpoints: list[SavedFrame] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield checkpoints
    finally:
        _scoped_checkpoints.reset(token)
        for saved in checkpoints:
            saved.discard()


def save_results(dfs: Iterable[DataFrame]) -> list[SavedFrame]:
    """Save each DataFrame from a generator as a table, then delete the generator's checkpoints."""
    with discarding() as checkpoints:
        results = [save_table(df) for df in dfs]
        for result in results:
            checkpoints.remove(result)
    _scoped_checkpoints.get([]).extend(results)
    return results


def keep_result_only(study: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Wrap ``study`` to save its result and delete its much larger intermediate checkpoints."""

    @wraps(study)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with discarding() as checkpoints:
            result = save(study(*args, **kwargs))
            checkpoints.remove(result)
        return result.frame

    return wrapper


def _observe(
    frame: DataFrame, stats: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = [
        F.expr("count(1) AS _rows"),
        F.expr(f"{_total_bytes(frame.schema)} AS _bytes"),
    ]
    metrics += [expr.alias(name) for name, expr in stats.items()]
    return frame.observe(observation, *metrics), observation


def _total_bytes(schema: StructType) -> str:
    terms = [f"count(1) * {_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)}"]
    for column in schema:
        data_type = column.dataType
        name = column.name.replace("`", "``")
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            terms.append(f"coalesce(sum(array_size(`{name}`)), 0) * {_FIELD_BYTES}")
        elif isinstance(
            data_type, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            terms.append(f"coalesce(sum(octet_length(cast(`{name}` AS string))), 0)")
    return " + ".join(terms)


def _build_saved_frame(
    frame: DataFrame, observation: Observation, path: str
) -> SavedFrame:
    stats = dict(observation.get)
    saved = SavedFrame(frame, stats.pop("_rows"), stats.pop("_bytes"), stats, (path,))
    _scoped_checkpoints.get([]).append(saved)
    return saved

"""Batched shuffle of small per-word records that avoids Spark's per-row overhead.

Each task serializes all its records for a hash bucket into one compressed blob, called a parcel.
Spark shuffles the parcels, and the receiving task deserializes them into NumPy columns. This takes
a single exchange at any scale. Parcels shrink as the bucket count grows, degrading in the limit to
one uncompressed row per record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skylattice.llm.arrays import (
    to_byte_string_array,
    counts_to_offsets,
    run_offsets,
    mix64,
)

BUCKET_TEXT_BYTES = "spark.skylattice.llm.bucketTextBytes"

_BUCKETS_PER_TASK = 16
# Below this many records, compression saves too little to justify a call per parcel.
_COMPRESSION_THRESHOLD = 32
# Small parcels are coalesced into batches of at least this size for the receiver.
_BATCH_BYTES = 4 * 2**20

PARCEL_SCHEMA = "target int, kind int, compressed boolean, parcel binary"

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[np.ndarray]


class RecordType:
    """A record's type tag (``kind``) and NumPy field dtypes. Lower kinds are delivered first."""

    def __init__(self, kind: int, **fields: type):
        self.kind = kind
        self.types = [np.dtype(field) for field in fields.values()]

    def none(self) -> Columns:
        """Return an empty column for each field."""
        return [np.empty(0, dtype) for dtype in self.types]

    def write(self, *columns: np.ndarray) -> pa.RecordBatch:
        """Serialize the records in ``columns`` into a single parcel for storage."""
        planes = [
            _to_byte_planes(column.astype(dtype))
            for column, dtype in zip(columns, self.types)
        ]
        return _pack_parcels(
            self.kind, np.zeros(len(columns[0]), np.int32), np.concatenate(planes)
        )

    def read(self, batch: pa.RecordBatch, after: Columns | None = None) -> Columns:
        """Deserialize the records of this kind from ``batch``, appended to ``after`` if given."""
        widths = [dtype.itemsize for dtype in self.types]
        planes = np.split(
            _unpack_parcels(batch, self.kind, sum(widths)), np.cumsum(widths)[:-1]
        )
        columns = [_from_byte_planes(*field) for field in zip(planes, self.types)]
        return (
            columns
            if after is None
            else [np.concatenate(pair) for pair in zip(after, columns)]
        )


@dataclass(frozen=True)
class Shuffle:
    """Hash-partitions records by key into the given number of ``buckets``.

    Each bucket fits in memory, and each of the ``tasks`` processes its buckets sequentially.
    """

    buckets: int
    tasks: int

    @classmethod
    def for_text(cls, spark: SparkSession, text_bytes: int) -> Shuffle:
        """Create a shuffle sized for about one record per word in ``text_bytes`` of text."""
        bytes_per_bucket = int(spark.conf.get(BUCKET_TEXT_BYTES, str(8 * 2**20)))
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(num_partitions, ceil(text_bytes / bytes_per_bucket))
        return cls(
            num_buckets, max(num_partitions, ceil(num_buckets / _BUCKETS_PER_TASK))
        )

    def pack(
        self, record_type: RecordType, keys: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize ``columns`` into one parcel per hash bucket of ``keys``. Runs inside a task."""
        bucket_ids = ((mix64(keys) >> 32) * np.uint64(self.buckets) >> 32).astype(
            np.int32
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        fields = (
            column.astype(dtype, copy=False)
            for column, dtype in zip(columns, record_type.types)
        )
        planes = np.concatenate([_to_byte_planes(field[order]) for field in fields])
        return _pack_parcels(record_type.kind, bucket_ids[order], planes)

    def deliver(
        self,
        parcels: DataFrame,
        receive: Callable[[Batches], Batches],
        schema: str = PARCEL_SCHEMA,
    ) -> DataFrame:
        """Shuffle parcels and stream each non-empty bucket to ``receive``, sorted by kind."""
        partitioned = parcels.repartitionById(self.tasks, col("target") % self.tasks)
        sorted_parcels = partitioned.sortWithinPartitions("target", "kind")
        return sorted_parcels.mapInArrow(partial(_process_buckets, receive), schema)


def _process_buckets(
    receive: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch["target"].to_numpy()).tolist())
    )
    for _, bucket in groupby(runs, _target_bucket):
        yield from receive(_coalesce_batches(bucket))


def _coalesce_batches(batches: Batches) -> Batches:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= _BATCH_BYTES:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered = []
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _target_bucket(batch: pa.RecordBatch) -> int:
    return batch["target"][0].as_py()


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    """Transpose to one row per byte position, so the high bytes of small values compress well."""
    return np.ascontiguousarray(column.view(np.uint8).reshape(-1, column.itemsize).T)


def _from_byte_planes(planes: np.ndarray, kind: np.dtype) -> np.ndarray:
    return np.stack(list(planes), axis=1).view(kind).ravel()


def _pack_parcels(kind: int, targets: np.ndarray, planes: np.ndarray) -> pa.RecordBatch:
    compress = zstandard.ZstdCompressor(level=1).compress
    bounds = run_offsets(targets)
    starts = bounds[:-1]
    stops = bounds[1:]
    counts = np.diff(bounds)
    is_large = counts >= _COMPRESSION_THRESHOLD
    compressed = [
        compress(planes[:, a:b].copy())
        for a, b in zip(starts[is_large], stops[is_large])
    ]
    raw_bytes = np.ascontiguousarray(planes[:, np.repeat(~is_large, counts)].T)
    uncompressed = to_byte_string_array(
        counts_to_offsets(counts[~is_large]) * len(planes), raw_bytes, pa.binary()
    )
    return pa.record_batch(
        {
            "target": targets[np.concatenate([starts[is_large], starts[~is_large]])],
            "kind": np.full(len(starts), kind, np.int32),
            "compressed": np.arange(len(starts)) < len(compressed),
            "parcel": pa.concat_arrays(
                [pa.array(compressed, pa.binary()), uncompressed]
            ),
        }
    )


def _unpack_parcels(batch: pa.RecordBatch, kind: int, width: int) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    matches_kind = pc.equal(batch["kind"], kind)
    planes = [
        np.frombuffer(decompress(parcel.as_buffer()), np.uint8).reshape(width, -1)
        for parcel in batch["parcel"].filter(pc.and_(matches_kind, batch["compressed"]))
    ]
    uncompressed = batch["parcel"].filter(pc.and_not(matches_kind, batch["compressed"]))
    raw_bytes = np.frombuffer(
        uncompressed.buffers()[2], np.uint8, uncompressed.total_values_length
    )
    return np.concatenate([raw_bytes.reshape(-1, width).T, *planes], axis=1)

"""Read WARC archives in parallel byte ranges by validating the chain of record boundaries.

A task that starts mid-archive cannot distinguish a real record from one embedded in a payload, so
it only emits candidates, each with the offset where its successor would start. The real records
are those reachable from the start of the file. They are found by pointer jumping in two phases:
first within each range, to resolve every candidate's exit offset, and then across those exits.
The number of iterations is logarithmic in the number of ranges in the largest archive.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylattice.llm.parcels import Batches
from skylattice.llm.storage import store_table
from skylattice.llm.warc_records import open_range, parse_record
from skylattice.llm.words import BLOCK_BYTES

_CANDIDATE_SCHEMA = "path string, offset long, successor long, exit long"
_RECORD_SCHEMA = "path string, offset long, fields map<string, string>, http_head binary, payload binary"
_RANGES_PER_TASK = 8


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 16 * 2**20, strict: bool = True
) -> DataFrame:
    """Read the WARC records at ``path`` as ``(path, offset, fields, http_head, payload)`` rows.

    Archives must be uncompressed or have one gzip member per record, and be on a file system that
    both Spark and Arrow support: a local mount, HDFS, S3, GCS or Azure. ``fields`` holds the WARC
    headers with lower-cased names. Empty files produce no records. If the record chain breaks
    before the end of a file, the job fails; with ``strict=False`` the preceding records are
    returned instead.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    ranges = files.selectExpr(
        "path", "length", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
    )
    stop_expr = f"least(start + {range_bytes}, length) AS stop"
    ranges = store_table(ranges.selectExpr("path", "start", stop_expr))
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(ranges.rows, parallelism), ceil(ranges.rows / _RANGES_PER_TASK)
    )
    candidates = store_table(
        ranges.frame.repartition(num_partitions).mapInArrow(_scan, _CANDIDATE_SCHEMA)
    ).frame
    entry_offsets = _find_reachable_exits(candidates)
    entry_offsets = entry_offsets.withColumn(
        "start", col("offset") - col("offset") % range_bytes
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    reachable_ranges = ranges.frame.join(entry_offsets, ["path", "start"]).repartition(
        num_partitions
    )
    return reachable_ranges.mapInArrow(
        partial(_read, to_arrow_schema(schema), strict), schema
    )


def _find_reachable_exits(candidates: DataFrame) -> DataFrame:
    """Return each ``(path, offset)`` where the record chain starting at offset 0 enters a range.

    After ``n`` iterations, the first ``2**n`` entry offsets are marked as reached and ``target``
    points ``2**n`` hops ahead.
    """
    nodes = candidates.selectExpr(
        "path", "explode(array(0L, exit)) AS offset"
    ).distinct()
    pointers = nodes.join(candidates, ["path", "offset"], "left")
    pointers = pointers.selectExpr(
        "path", "offset", "exit AS target", "offset = 0 AS reached"
    )
    pending_count = expr("count(if(reached, target, null))")
    while (state := store_table(pointers, open=pending_count)).stats["open"]:
        reached_targets = state.frame.filter("reached").selectExpr(
            "path", "target AS offset", "true AS hit"
        )
        next_pointers = state.frame.selectExpr(
            "path", "offset AS target", "target AS further"
        )
        pointers = state.frame.join(reached_targets, ["path", "offset"], "left")
        pointers = pointers.join(next_pointers, ["path", "target"], "left").selectExpr(
            "path",
            "offset",
            "further AS target",
            "reached OR hit IS NOT NULL AS reached",
        )
    return state.frame.filter("reached").select("path", "offset")


def _scan(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the candidate records in each range.

    A range without candidates emits a row of null offsets so that its file is not skipped.
    """
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_range(row["path"], row["start"], row["stop"]) as archive:
            offsets, successors = (
                np.array(list(archive.candidates()), np.int64).reshape(-1, 2).T
            )
        columns = [offsets, successors, _find_exit_offsets(offsets, successors)]
        columns = columns if len(offsets) else [pa.nulls(1, pa.int64())] * 3
        paths = pa.repeat(row["path"], len(columns[0]))
        yield pa.record_batch(
            [paths, *columns], names=["path", "offset", "successor", "exit"]
        )


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Follow each candidate's chain to the first offset that is not a candidate in this range."""
    indices = np.arange(len(offsets))
    pointers = np.where(
        np.isin(successors, offsets), np.searchsorted(offsets, successors), indices
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def _read(
    schema: pa.Schema, strict: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        for offset, record in _iter_records(
            row["path"], row["offset"], row["stop"], strict
        ):
            records.append(
                dict(zip(schema.names, (row["path"], offset, *parse_record(record))))
            )
            buffered_bytes += len(record)
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _iter_records(
    path: str, offset: int, stop: int, strict: bool
) -> Iterator[tuple[int, bytes]]:
    with open_range(path, offset, stop) as archive:
        while offset < stop:
            record, end = archive.record_at(offset)
            if end is None and strict:
                raise ValueError(f"{path} has no whole WARC record at byte {offset}")
            if end is None:
                return
            yield offset, record
            offset = end

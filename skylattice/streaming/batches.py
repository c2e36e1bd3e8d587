"""Shared streaming utilities: file sources, triggers and exactly-once micro-batches.

Each job stores its state in versioned tables next to the stream's checkpoint. A batch reads the
tables as they were before its own version and commits that version to each, so replay after a
failure is idempotent and performs only the missing writes. There is no watermark, so late records
are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skylattice.plans.checkpoints import discarding
from skylattice.plans.joins import union_all
from skylattice.sources import schemas
from skylattice.sources.folders import has_match, is_file
from skylattice.sources.lines import read_line_table, number_lines, with_file_metadata
from skylattice.sources.manifest import LISTING_SCHEMA, Manifest, listed

# Version 0 of a table holds the job's initial state; batch versions start at 1.
INITIAL_VERSION = 0

# Each batch of text files gets its own range of line ids, above those of all earlier batches.
IDS_PER_BATCH = 2**40

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    Without an ``interval``, such as ``"1 minute"``, the job processes the available data and stops.
    A batch is limited to ``max_files`` files if set, otherwise to approximately ``max_bytes``.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 * 2**30


def stream_table(spark: SparkSession, path: str, name: str, trigger: Pace) -> DataFrame:
    """Stream Parquet files from ``path`` with the declared schema of table ``name``."""
    return (
        _create_stream_reader(spark, trigger)
        .schema(schemas.TABLE_SCHEMAS[name])
        .parquet(_resolve_stream_path(spark, path))
    )


def stream_listing(
    spark: SparkSession, paths: Sequence[str], trigger: Pace
) -> DataFrame:
    """Stream one row per new file of any format under ``paths``, without opening the files."""
    reader = (
        _create_stream_reader(spark, trigger)
        .format("binaryFile")
        .schema(LISTING_SCHEMA)
    )
    sources = (
        reader.load(_resolve_stream_path(spark, path), recursiveFileLookup=True)
        for path in paths
    )
    return union_all(map(listed, sources))


def has_stream_started(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` contains a streaming checkpoint."""
    return has_match(spark, f"{output_dir}/progress")


def consume(
    stream: DataFrame, output_dir: str, handler: BatchHandler, trigger: Pace
) -> None:
    """Call ``handler(batch_df, version)`` for each batch not yet checkpointed in ``output_dir``."""

    @discarding()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, INITIAL_VERSION + 1 + batch_id)

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_lines(
    spark: SparkSession,
    path: str,
    output_dir: str,
    handler: BatchHandler,
    trigger: Pace,
) -> None:
    """Call ``handler(lines, version)`` for each batch of new text files or line table files."""

    def process_text_batch(text_df: DataFrame, version: int) -> None:
        handler(number_lines(text_df, version * IDS_PER_BATCH), version)

    reader = _create_stream_reader(spark, trigger)
    stream_path = _resolve_stream_path(spark, path)
    if _holds_line_table(spark, path):
        consume(
            reader.schema(schemas.LINES_SCHEMA).parquet(stream_path),
            output_dir,
            handler,
            trigger,
        )
    else:
        text_df = reader.text(stream_path, recursiveFileLookup=True)
        consume(with_file_metadata(text_df), output_dir, process_text_batch, trigger)


def _holds_line_table(spark: SparkSession, path: str) -> bool:
    """Detect a line table from its files, or the path suffix if there are none. Reject other tables."""
    manifest = Manifest(spark, path)
    if not has_match(spark, path) or not manifest.layouts:
        return path.rstrip("/").endswith(".parquet")
    return bool(manifest.tables() and read_line_table(manifest).columns)


def _create_stream_reader(spark: SparkSession, trigger: Pace) -> DataStreamReader:
    # By default Spark would skip a file that arrives with a timestamp more than a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if trigger.max_files is not None:
        return reader.option("maxFilesPerTrigger", trigger.max_files)
    return reader.option("maxBytesPerTrigger", trigger.max_bytes)


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file path to a glob, since file streams require a directory or glob."""
    parent_dir, separator, name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}" if is_file(spark, path) else path

"""Read text files as DataFrames with one row per line.

Every job that takes files accepts plain text files as well as a line table: Parquet data with the
columns of ``schemas.LINES_SCHEMA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from skylattice.plans.checkpoints import SavedFrame, save, save_table
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import top_n_per_group, with_exclusive_prefix_sum
from skylattice.sources.manifest import Manifest

_LINE_COLUMNS = ["line_id", "file_name", "line_no", "line_text"]
_SPLIT_KEYS = ["file_name", "split_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines recursively from a file, directory or glob, numbered within and across files.

    Rejects tables that are not line tables, and line tables mixed with text files.
    """
    manifest = Manifest(spark, path)
    return (
        read_line_table(manifest)
        if manifest.tables()
        else number_lines(_read_text_lines(manifest))
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_lines``, but in a single pass.

    For text files, ``line_no`` is omitted and ``line_id`` is only a sort key.
    """
    manifest = Manifest(spark, path)
    return (
        read_line_table(manifest)
        if manifest.tables()
        else sortable_lines(_read_text_lines(manifest))
    )


def read_line_table(manifest: Manifest) -> DataFrame:
    """Read ``manifest`` as a line table; all of its files must belong to that table."""
    return manifest.table(*_LINE_COLUMNS)


def sortable_lines(lines: DataFrame) -> DataFrame:
    """Assign ``with_file_metadata`` rows a ``line_id`` that sorts in read order."""
    line_id = struct(*_SPLIT_KEYS, "position").alias("line_id")
    return _with_position(lines).select(line_id, "file_name", "line_text")


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, line_text)`` for the first line of each file."""
    if "line_no" in lines.columns:
        return lines.filter("line_no = 1").select("file_name", "line_text")
    first_split_lines = lines.filter("line_id.split_start = 0")
    first_lines = top_n_per_group(
        first_split_lines, ["file_name"], ["line_id.position"], 1
    )
    return save(first_lines.select("file_name", "line_text")).frame


def with_headers(lines: DataFrame, headers: SavedFrame) -> DataFrame:
    """Add a ``header`` column with each file's first line, or null for files not in ``headers``."""
    file_headers = headers.frame.groupBy("file_name").agg(
        F.min("line_text").alias("header")
    )
    return lookup_join(lines, headers.view(file_headers), ["file_name"], "left")


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and input split offset to each row of a text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def number_lines(lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Convert ``with_file_metadata`` rows to a line table, assigning IDs in file name order.

    A line's number is its position in its split plus the line count of all preceding splits, so
    large files are read in parallel and the text is never sorted.
    """
    staged_df = save_table(_with_position(lines)).frame
    splits = save(
        staged_df.groupBy(*_SPLIT_KEYS).agg(
            count("*").alias("lines"), F.min("position").alias("first")
        )
    )
    line_count = col("lines")
    offsets = with_exclusive_prefix_sum(
        splits.frame, "before_all", line_count, [], _SPLIT_KEYS, splits.rows
    )
    offsets = with_exclusive_prefix_sum(
        offsets, "before", line_count, ["file_name"], ["split_start"], splits.rows
    )
    index_in_split = col("position") - col("first")
    return lookup_join(staged_df, save(offsets), _SPLIT_KEYS).select(
        (col("before_all") + index_in_split + first_id).alias("line_id"),
        "file_name",
        (col("before") + index_in_split + 1).cast("int").alias("line_no"),
        "line_text",
    )


def _read_text_lines(manifest: Manifest) -> DataFrame:
    return with_file_metadata(
        manifest.spark.read.text(manifest.path, recursiveFileLookup=True)
    )


def _with_position(lines: DataFrame) -> DataFrame:
    return lines.withColumn("position", monotonically_increasing_id())

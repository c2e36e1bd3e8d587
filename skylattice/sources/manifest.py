"""File manifest for a directory of text files and flat or partitioned Parquet.

Each file is classified independently. Spark lists the files, detects their formats and reads the
Parquet footers in parallel. Files with the same layout are then read together, so one directory
can mix text files with flat and partitioned tables without losing partition pruning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from skylattice.plans.checkpoints import save
from skylattice.plans.joins import union_all
from skylattice.plans.sizing import settings
from skylattice.sources.folders import read_first_bytes, is_file, escape_glob
from skylattice.sources.tables import one_row, require_columns
from skylattice.sources.versioned import VersionedTable

PARQUET, TEXT = "parquet", "text"
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Lineage columns: a row's source file and its 1-based row number in that file.
FILE, ROW = "_file", "_row"

# Formats are detected by file extension, falling back to magic bytes.
_EXTENSION_PATTERNS = {
    PARQUET: r"(?i)\.parquet$",
    TEXT: r"(?i)\.(csv|txt)(\.(gz|bz2|deflate|lz4|zst))?$",
}
_MAGIC_BYTES = {
    PARQUET: b"PAR1",
    "ORC": b"ORC",
    "Avro": b"Obj",
    "sequence": b"SEQ",
    "zip": b"PK",
}

# Matches a base path, its ``name=value`` partition directories, and the rest of the path.
_PARTITIONED_PATH_PATTERN = r"^(.*?)((?:/[^/=]+=[^/]*)+)(?:/[^/=]*)*/[^/]*$"

# One sentinel per data type, chosen so that it does not occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff\U0010ffff'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.7E308D",
    "date": "DATE '+200000-01-01'",
    "timestamp": "TIMESTAMP '+200000-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+200000-01-01'",
}


@dataclass(frozen=True)
class Layout:
    """Files read together, sharing a format, ``base`` path and partition columns (``keys``)."""

    format: str
    paths: Sequence[str]
    base: str = ""
    keys: Sequence[str] = ()

    def parquet(
        self, spark: SparkSession, schema: StructType | None = None
    ) -> DataFrame:
        """Read the files as one table. Partition values stay strings to preserve codes like ``0530``."""
        options = (
            {"basePath": self.base} if self.keys else {"recursiveFileLookup": "true"}
        )
        with settings(
            spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
        ):
            return spark.read.load(
                list(self.paths), PARQUET, schema, mergeSchema=True, **options
            )


class Manifest:
    """An index of the files under ``path`` (a file, directory or glob), or only those in ``listing``.

    Hidden and empty files are ignored. Formats other than text and Parquet raise a ``ValueError``
    on the first read.
    """

    def __init__(
        self, spark: SparkSession, path: str, listing: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path
        self._listing = listing
        self._versioned = VersionedTable.at(spark, path) if listing is None else None

    @cached_property
    def files(self) -> DataFrame:
        """``(path, file_name, bytes, format, base, partitioned_by)``, one row per file."""
        listing = (
            _list_files(self.spark, [self.path])
            if self._listing is None
            else self._listing
        )
        if self._versioned:
            table_entry = one_row(
                self.spark, path=self.path, file_name=self.path, format=PARQUET
            )
            return _with_layout(
                table_entry.withColumn("bytes", listing.agg(F.sum("bytes")).scalar())
            )
        format_cases = (
            when(col("path").rlike(pattern), fmt)
            for fmt, pattern in _EXTENSION_PATTERNS.items()
        )
        classified = save(
            listing.withColumn("format", coalesce(*format_cases)), told=count("format")
        )
        files = classified.frame.filter("format IS NOT NULL")
        if classified.stats["told"] < classified.rows:
            files = files.unionByName(
                save(
                    _with_detected_format(classified.frame.filter("format IS NULL"))
                ).frame
            )
        return _with_layout(files)

    @cached_property
    def layouts(self) -> list[Layout]:
        """The files grouped by format and partitioning. Paths are collected only if these differ."""
        if self._versioned:
            return []
        if self._listing is None and is_file(self.spark, self.path):
            for fmt in (
                fmt
                for fmt, pattern in _EXTENSION_PATTERNS.items()
                if re.search(pattern, self.path)
            ):
                return [Layout(fmt, [self.path])]
        layout_cols = ["format", "base", "partitioned_by"]
        groups = (
            self.files.groupBy(*layout_cols)
            .agg(F.min("path").alias("example"))
            .collect()
        )
        for unsupported in (
            group for group in groups if group.format not in (PARQUET, TEXT)
        ):
            raise ValueError(
                f"Only text and Parquet can be read; {unsupported.example} is {unsupported.format}"
            )
        if self._listing is None and len(groups) == 1:
            return [
                Layout(
                    groups[0].format,
                    [self.path],
                    groups[0].base,
                    groups[0].partitioned_by,
                )
            ]
        paths: dict[tuple, list[str]] = {}
        for fmt, base, keys, path in self.files.select(*layout_cols, "path").collect():
            paths.setdefault((fmt, base, tuple(keys)), []).append(escape_glob(path))
        return [
            Layout(fmt, paths[fmt, base, keys], base, keys) for fmt, base, keys in paths
        ]

    def tables(self, *strict_cols: str) -> list[DataFrame]:
        """Read the Parquet data with ``FILE`` and ``ROW``, one DataFrame per layout and merged schema.

        A column present in only some of a DataFrame's files is null for the others. If that column
        is in ``strict_cols``, a ``ValueError`` is raised instead.
        """
        if self._versioned:
            lineage_cols = {
                FILE: lit(self.path),
                ROW: monotonically_increasing_id() + 1,
            }
            return [self._versioned.read().withColumns(lineage_cols)]
        lineage_cols = {
            FILE: col("_metadata.file_path"),
            ROW: col("_metadata.row_index") + 1,
        }
        for layout, df in self._tables:
            if len(layout.paths) > 1 or not is_file(self.spark, layout.paths[0]):
                _require_columns_in_every_file(layout, df, strict_cols)
        return [df.withColumns(lineage_cols) for _, df in self._tables]

    def table(self, *required_cols: str) -> DataFrame:
        """Read ``required_cols`` from all files, which must be Parquet and contain those columns."""
        dfs = [
            require_columns(df, self.path, *required_cols)
            for df in self.tables(*required_cols)
        ]
        if not dfs or self.text() is not None:
            raise ValueError(f"{self.path} must hold Parquet data and nothing else")
        return union_all(df.select(*required_cols) for df in dfs)

    def text(self, line_end: str | None = None) -> DataFrame | None:
        """Read the text files with Spark's text source, or return None if there are none."""
        for layout in (layout for layout in self.layouts if layout.format == TEXT):
            return self.spark.read.text(
                layout.paths, lineSep=line_end, recursiveFileLookup=True
            )
        return None

    @cached_property
    def _tables(self) -> list[tuple[Layout, DataFrame]]:
        layouts = (layout for layout in self.layouts if layout.format == PARQUET)
        return [
            group
            for layout in layouts
            for group in _split_by_schema(self.spark, layout)
        ]


def listed(files: DataFrame) -> DataFrame:
    """Build a manifest ``listing`` from a ``binaryFile`` source without opening any files."""
    return files.selectExpr(
        "path", "_metadata.file_path AS file_name", "length AS bytes"
    )


def _list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return listed(spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True))


def _collect_paths(files: DataFrame) -> list[str]:
    """Collect sorted, glob-escaped paths. Spark's file index holds as much on the driver for any scan."""
    return sorted(escape_glob(file.path) for file in files.select("path").collect())


def _with_layout(files: DataFrame) -> DataFrame:
    parquet_path = when(col("format") == PARQUET, col("path")).otherwise("")
    base, partition_dirs = (
        regexp_extract(parquet_path, _PARTITIONED_PATH_PATTERN, group)
        for group in (1, 2)
    )
    partition_cols = regexp_extract_all(partition_dirs, lit("/([^/=]+)="), 1)
    return files.withColumns({"base": base, "partitioned_by": partition_cols})


def _with_detected_format(files: DataFrame) -> DataFrame:
    """Return ``files`` with ``format`` detected from each file's content."""
    spark = files.sparkSession
    paths = _collect_paths(files)
    # Parquet files often lack an extension; checking their footers avoids a full text scan.
    if read_first_bytes(spark, files.first().path, 4) == _MAGIC_BYTES[PARQUET]:
        if not _is_unreadable(spark, Layout(PARQUET, paths)):
            return files.withColumn("format", lit(PARQUET))
    lines = spark.read.text(paths, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "hex(substring(binary(value), 1, 64)) AS start",
    )
    file_headers = lines.groupBy("file_name").agg(
        min_by("start", "place").alias("start"),
        bool_or(col("start").rlike("^(..)*0[0-8]")).alias("is_binary"),
    )
    format_cases = (
        when(col("is_binary") & col("start").startswith(magic.hex().upper()), fmt)
        for fmt, magic in _MAGIC_BYTES.items()
    )
    formats = file_headers.select("file_name", coalesce(*format_cases).alias("format"))
    return (
        files.drop("format").join(formats, "file_name", "left").fillna({"format": TEXT})
    )


def _is_unreadable(spark: SparkSession, layout: Layout) -> bool:
    try:
        _split_by_schema(spark, layout)
    except ValueError:
        return True
    return False


def _split_by_schema(
    spark: SparkSession, layout: Layout
) -> list[tuple[Layout, DataFrame]]:
    """Recursively bisect ``layout`` into groups of files with mergeable schemas."""
    try:
        return [(layout, layout.parquet(spark))]
    except (Py4JJavaError, PySparkException) as error:
        if "FILE_FOOTER" in str(error):
            raise ValueError(
                f"A file at or beside {layout.paths[0]} is not Parquet"
            ) from error
        if "CANNOT_MERGE" not in str(error):
            raise
    paths = _collect_paths(_list_files(spark, layout.paths))
    paths_by_schema = {}
    for half in (paths[: len(paths) // 2], paths[len(paths) // 2 :]):
        for group, df in _split_by_schema(spark, replace(layout, paths=half)):
            paths_by_schema.setdefault(df.schema, []).extend(group.paths)
    groups = (replace(layout, paths=paths) for paths in paths_by_schema.values())
    return [
        (group, group.parquet(spark, schema))
        for group, schema in zip(groups, paths_by_schema)
    ]


def _require_columns_in_every_file(
    layout: Layout, df: DataFrame, columns: Sequence[str]
) -> None:
    """Raise ``ValueError`` if any of ``columns`` is in ``df`` but missing from one of its files.

    Missing columns default to a sentinel value. Parquet statistics exclude the sentinel for files
    that have all the columns, so only their footers are read.
    """
    fields = [
        StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
        for field in df.schema
        if field.name.lower() in columns and field.name not in layout.keys
        if (sentinel := _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString()))
    ]
    if not fields:
        return
    predicates = {
        f.name: f"`{f.name}` = {f.metadata['EXISTS_DEFAULT']}" for f in fields
    }
    missing_col = coalesce(
        *(when(expr(predicate), name) for name, predicate in predicates.items())
    )
    probe_df = layout.parquet(df.sparkSession, StructType(fields))
    invalid_df = probe_df.filter(" OR ".join(predicates.values()))
    if violation := invalid_df.agg(
        F.min(struct("_metadata.file_path", missing_col))
    ).first()[0]:
        raise ValueError(
            f"{violation[0]} has no {violation[1]}, unlike the files beside it"
        )

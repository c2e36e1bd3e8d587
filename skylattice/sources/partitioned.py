"""Append-only sets of rows, stored as Parquet partitioned by id or date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.sizing import task_rows
from skylattice.sources.tables import create_empty_df, publish
from skylattice.sources.versioned import VersionedTable

# Ranges map to partitions modulo this count, so sparse ids cannot create one directory each.
NUM_PARTITIONS = 1024
_SMALL_FOLDERS_PER_PARTITION = 7


class PartitionedSet:
    """A set of distinct rows without nulls; ``partition_expr`` is SQL for a row's range number.

    A batch reads and writes only the partitions its rows belong to. It adds one directory to each,
    and compacts a partition's small directories into it once there are seven. A directory with
    enough rows to fill a task is never rewritten, so write volume does not grow with the set.

    The directory index is committed last, so an interrupted batch can safely be retried.
    Directories that it no longer references are left for retention policies to expire.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: str = "0"
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._part = expr(f"int(pmod({partition_expr}, {NUM_PARTITIONS})) AS part")
        self._folders = VersionedTable(
            spark, f"{path}/folders", "part int, version bigint, rows bigint"
        )

    def read(
        self, near: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the set, optionally ``before`` a version and pruned to the partitions of ``near``."""
        folders = self._folders.read(before)
        if near is not None:
            folders = folders.join(
                broadcast(near.select(self._part).distinct()), "part", "semi"
            )
        return self._scan(folders)

    def lacking(
        self,
        candidates: SavedFrame,
        before: int | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Return the ``candidates`` not in the set, with all their columns. Input must be distinct.

        ``within`` is a predicate that all candidates satisfy; it enables file skipping in the scan.
        """
        stored = self.read(candidates.frame, before)
        if within is not None:
            stored = stored.filter(within)
        matched = save(stored.join(candidates.hinted, self.schema.names, "semi"))
        return candidates.frame.join(matched.hinted, self.schema.names, "anti")

    def commit(self, new_rows: SavedFrame, version: int) -> None:
        """Append ``new_rows``, which must not be in the set. No-op if the version already exists."""
        if not new_rows.rows or version < self._folders.next_version():
            return
        new_counts = new_rows.frame.groupBy(self._part).agg(count("*").alias("rows"))
        folders = save(
            self._regrouped(new_counts.withColumn("version", lit(version)), version)
        ).frame
        rows_to_compact = self._scan(folders.filter(f"written AND version < {version}"))
        output_df = (
            new_rows.frame.select(self.schema.names)
            .union(rows_to_compact)
            .select("*", self._part)
        )
        # Sorting spreads a skewed partition across tasks and gives each file a narrow min/max range.
        publish(
            output_df.orderBy("part", *self.schema.names),
            self.path,
            _version_subdir(version),
            ["part"],
        )
        target_version = (
            when(col("written"), version).otherwise(col("version")).alias("version")
        )
        row_counts = folders.groupBy("part", target_version).agg(
            F.sum("rows").alias("rows")
        )
        self._folders.replace(row_counts, version)

    def _regrouped(self, new_folders: DataFrame, version: int) -> DataFrame:
        """Return the index plus ``new_folders``, flagging new and compacted entries as ``written``."""
        window = Window.partitionBy("part")
        is_new = col("version") == version
        is_small = ~is_new & (col("rows") < task_rows(self.spark))
        needs_compaction = (
            count_if(is_small).over(window) >= _SMALL_FOLDERS_PER_PARTITION
        )
        should_write = is_new | is_small & needs_compaction & bool_or(is_new).over(
            window
        )
        return (
            self._folders.read()
            .unionByName(new_folders)
            .withColumn("written", should_write)
        )

    def _scan(self, folders: DataFrame) -> DataFrame:
        """Read ``folders``. The driver collects only directory names, fewer than the files a scan lists."""
        paths = [
            f"{self.path}/{_version_subdir(row.version)}/part={row.part}"
            for row in folders.collect()
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def _version_subdir(version: int) -> str:
    return f"rows/{version:010d}"

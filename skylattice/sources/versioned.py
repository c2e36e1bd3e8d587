"""Versioned Parquet tables with exactly-once appends and upserts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from skylattice.plans.checkpoints import SavedFrame
from skylattice.plans.joins import union_all
from skylattice.sources.folders import is_file, glob_paths
from skylattice.sources.tables import SUCCESS_MARKER, create_empty_df, publish

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class VersionedTable:
    """A table stored as one numbered Parquet subdirectory per write.

    Readers see only committed versions, and a committed version is never rewritten, so an
    interrupted job can safely be retried. Without ``keys`` the table is the union of its versions.
    With ``keys`` it is merge-on-read, keeping the latest row per key: a write stores only the
    changed rows, and after ``changes_per_snapshot`` such writes the next stores a full snapshot
    to limit read amplification. Superseded subdirectories are left for retention policies
    to expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        changes_per_snapshot: int = 15,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.changes_per_snapshot = changes_per_snapshot

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> VersionedTable | None:
        """Open the table at ``path`` using its stored schema and keys, or return None if absent."""
        for _, version_dir in _iter_complete_versions(spark, path):
            schema = spark.read.parquet(version_dir).schema
            keys = [field.name for field in schema if field.metadata.get("key")]
            return cls(spark, path, schema.toDDL(), keys)
        return None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return next(
            (
                version + 1
                for version, _ in _iter_complete_versions(self.spark, self.path)
            ),
            0,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        version_dirs = self._live_folders(before)
        if not version_dirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if not self.keys:
            return reader.parquet(*version_dirs)
        base, *changes = (reader.parquet(version_dir) for version_dir in version_dirs)
        return self._overlay(base, changes)

    def matching(self, rows: SavedFrame, before: int | None = None) -> DataFrame:
        """Return stored rows whose key is in ``rows``, avoiding a table shuffle if ``rows`` is small."""
        return self.read(before).join(
            rows.hinted, self.keys or self.schema.names, "left_semi"
        )

    def commit(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows``, or upsert them if the table has keys. No-op if the version exists."""
        version = self.next_version() if version is None else version
        rows = rows.select(*self.schema.names)
        if self.keys and len(self._live_folders(version)) > self.changes_per_snapshot:
            self.replace(self._overlay(self.read(), [rows]), version)
        else:
            self._write(rows, version, _CHANGES)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``. Readers see the old version until the write commits."""
        self._write(rows, version, _SNAPSHOT)

    def _write(self, rows: DataFrame, version: int | None, commit_type: str) -> None:
        next_version = self.next_version()
        target_version = next_version if version is None else version
        if target_version >= next_version:
            metadata_by_col = {
                name: {"key": name in self.keys} for name in self.schema.names
            }
            columns = [
                col(name).alias(name, metadata=metadata)
                for name, metadata in metadata_by_col.items()
            ]
            publish(
                rows.select(*columns), self.path, f"{target_version:010d}-{commit_type}"
            )

    def _live_folders(self, before: int | None) -> list[str]:
        """Return the version directories needed to reconstruct the table, oldest first."""
        live_dirs = []
        upper_bound = inf if before is None else before
        for version, version_dir in _list_versions(self.spark, self.path):
            if version < upper_bound and _is_complete(self.spark, version_dir):
                live_dirs.append(version_dir)
                if version_dir.endswith(_SNAPSHOT):
                    break
        return live_dirs[::-1]

    def _overlay(self, base: DataFrame, changes: list[DataFrame]) -> DataFrame:
        """Upsert ``changes`` into ``base``. Only changes are grouped, so small ones avoid a base shuffle."""
        if not changes:
            return base
        latest_changes = changes[0]
        if len(changes) > 1:
            sequenced = union_all(
                df.withColumn("_no", lit(i)) for i, df in enumerate(changes)
            )
            latest_row = max_by(struct(*self.schema.names), "_no").alias("row")
            latest_changes = (
                sequenced.groupBy(*self.keys).agg(latest_row).select("row.*")
            )
        return latest_changes.unionByName(
            base.join(latest_changes, self.keys, "left_anti")
        )


def publish_version(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Atomically overwrite table ``name`` in ``output_dir`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, f"{output_dir}/{name}", df.schema.toDDL())
    table.replace(df)
    return table.read()


def _list_versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """List versions newest first with a single glob; callers check success markers only as needed."""
    version_dirs = glob_paths(
        spark, f"{path}/{'[0-9]' * 10}-{{{_SNAPSHOT},{_CHANGES}}}"
    )
    return sorted(
        ((int(name.rpartition("/")[2][:10]), name) for name in version_dirs),
        reverse=True,
    )


def _iter_complete_versions(
    spark: SparkSession, path: str
) -> Iterator[tuple[int, str]]:
    return (
        entry for entry in _list_versions(spark, path) if _is_complete(spark, entry[1])
    )


def _is_complete(spark: SparkSession, version_dir: str) -> bool:
    return is_file(spark, f"{version_dir}/{SUCCESS_MARKER}")

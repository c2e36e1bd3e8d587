"""Jobs that consolidate directories of mixed-format flight exports into one flight table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skylattice.operators.consolidation import Consolidation
from skylattice.plans.checkpoints import discarding
from skylattice.plans.joins import union_all
from skylattice.sources import schemas
from skylattice.sources.exports import read_export_records
from skylattice.sources.flight_records import FIRST_ASSIGNED_ID
from skylattice.sources.manifest import Manifest
from skylattice.sources.versioned import VersionedTable
from skylattice.streaming.batches import (
    IDS_PER_BATCH,
    Pace,
    consume,
    has_stream_started,
    stream_listing,
)

_TABLES = {
    "quarantine": (
        "file_name string, record_no bigint, flight_id bigint, record_text string, reason string"
    ),
    "files": (
        "file_name string, bytes bigint, format string, partitioned_by array<string>, "
        "columns array<string>, accepted bigint, rejected bigint"
    ),
    "flights": schemas.TABLE_SCHEMAS["flights"],
}


def export_table(
    spark: SparkSession, output_dir: str, name: str = "flights"
) -> VersionedTable:
    """Return the ``flights``, ``quarantine`` or ``files`` table maintained by these jobs."""
    return VersionedTable(spark, f"{output_dir}/{name}", _TABLES[name])


@discarding()
def consolidate_exports(
    spark: SparkSession, folders: Sequence[str], output_dir: str
) -> DataFrame:
    """Consolidate flight files with varying headers and flat or partitioned tables into one table.

    Writes ``flights``, deduplicated by flight_id and readable by all jobs; ``quarantine``, the
    rejected records with source and reason; and ``files``, a per-file audit table. Returns
    ``flights``. A rerun overwrites all three. Nothing is written if any file has an unknown format
    or lacks the airport or date columns.
    """
    if has_stream_started(spark, output_dir):
        raise ValueError(
            f"{output_dir} is kept by a stream; consolidate into another folder"
        )
    manifests = [Manifest(spark, folder) for folder in _as_list(folders)]
    consolidation = Consolidation(read_export_records(manifests))
    _write_tables(consolidation, manifests, output_dir, VersionedTable.replace)
    return export_table(spark, output_dir).read()


def follow_exports(
    spark: SparkSession, folders: Sequence[str], output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the ``consolidate_exports`` tables as files arrive in ``folders``.

    Micro-batches are append-only. A flight whose id is already in the table is quarantined as a
    duplicate. An invalid file stops the stream before its batch is written and must be fixed
    before the stream can resume.
    """
    flights_table, folders = export_table(spark, output_dir), _as_list(folders)
    if flights_table.next_version() and not has_stream_started(spark, output_dir):
        raise ValueError(
            f"{output_dir} was written by a batch job; follow into another folder"
        )

    def process_batch(listing: DataFrame, version: int) -> None:
        manifests = [Manifest(listing.sparkSession, ", ".join(folders), listing)]
        first_id = FIRST_ASSIGNED_ID + version * IDS_PER_BATCH
        consolidation = Consolidation(
            read_export_records(manifests), flights_table.read(version), first_id
        )
        _write_tables(
            consolidation,
            manifests,
            output_dir,
            lambda table, df: table.commit(df, version),
        )

    consume(stream_listing(spark, folders, pace), output_dir, process_batch, pace)
    return flights_table.read()


def _as_list(folders: Sequence[str]) -> list[str]:
    if not folders:
        raise ValueError("Name at least one folder of exports")
    return [folders] if isinstance(folders, str) else list(folders)


def _write_tables(
    consolidation: Consolidation,
    manifests: Sequence[Manifest],
    output_dir: str,
    write: Callable[[VersionedTable, DataFrame], None],
) -> None:
    """Write the output tables, with flights last so their audit records are visible first."""
    tables = {
        "quarantine": consolidation.quarantine(),
        "files": consolidation.audit(
            union_all(manifest.files for manifest in manifests)
        ),
        "flights": consolidation.flights(),
    }
    for name, df in tables.items():
        write(export_table(df.sparkSession, output_dir, name), df)

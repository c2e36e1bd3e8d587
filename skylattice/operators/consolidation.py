"""Deduplicate export records to one row per ``flight_id``, tracking every rejected record.

Only IDs are shuffled to find duplicates. Full records are shuffled only if there are too many
duplicate IDs to broadcast, in which case skewed IDs are salted across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from skylattice.plans.checkpoints import SavedFrame, save, save_table
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import with_exclusive_prefix_sum
from skylattice.sources.csv_fields import parse_header_names
from skylattice.sources.flight_files import FIELDS
from skylattice.sources.flight_records import FIRST_ASSIGNED_ID

_IS_VALID = "reason IS NULL"


class Consolidation:
    """Splits the output of ``exports.read_export_records`` into flights and rejected records.

    Flights without an ID are assigned one from ``first_id`` in read order. For each ID, the first
    record by file name and position is kept, unless the ID already exists in the ``known`` table.
    The rest are rejected as ``repeated_id``.
    """

    def __init__(
        self,
        records: DataFrame,
        known: DataFrame | None = None,
        first_id: int = FIRST_ASSIGNED_ID,
    ):
        checkpoint = save_table(
            records.withColumn("serial", monotonically_increasing_id()),
            unnumbered=expr(f"count_if({_IS_VALID} AND flight_id IS NULL)"),
            lowest=F.min("flight_id"),
            highest=F.max("flight_id"),
        )
        self._records = checkpoint.frame
        if checkpoint.stats["unnumbered"]:
            self._records = _with_assigned_ids(self._records, first_id)
        if known is not None:
            # The range filter enables data skipping for files outside this ID range.
            id_range = (lit(checkpoint.stats[bound]) for bound in ("lowest", "highest"))
            known = known.filter(col("flight_id").between(*id_range))
        if (duplicate_ids := _find_duplicate_ids(self._records, known)).rows:
            self._records = _reject_duplicate_ids(self._records, duplicate_ids)

    def flights(self) -> DataFrame:
        """Return the new flights, one row per ``flight_id``."""
        return self._records.filter(_IS_VALID).select(*FIELDS)

    def quarantine(self) -> DataFrame:
        """Return rejected records with their source, reason and raw text, falling back to JSON."""
        record_text = coalesce("record_text", to_json(struct(*FIELDS))).alias(
            "record_text"
        )
        rejected = self._records.filter("reason IS NOT NULL")
        return rejected.select(
            "file_name", "record_no", "flight_id", record_text, "reason"
        )

    def audit(self, files: DataFrame) -> DataFrame:
        """Return the manifest ``files`` with their columns and accepted and rejected record counts."""
        counts = self._records.groupBy("file_name", "header").agg(
            expr(f"count_if({_IS_VALID}) AS accepted"),
            count("reason").alias("rejected"),
        )
        file_stats = files.distinct().join(counts, "file_name", "left").fillna(0)
        columns = parse_header_names(col("header")).alias("columns")
        return file_stats.select(
            "file_name",
            "bytes",
            "format",
            "partitioned_by",
            columns,
            "accepted",
            "rejected",
        )


def _with_assigned_ids(records: DataFrame, first_id: int) -> DataFrame:
    records_without_id = records.filter(f"{_IS_VALID} AND flight_id IS NULL")
    files = save(
        records_without_id.groupBy("file_name").agg(F.max("record_no").alias("room"))
    )
    offsets = with_exclusive_prefix_sum(
        files.frame, "start", col("room"), [], ["file_name"], files.rows
    )
    joined = lookup_join(
        records, save(offsets.drop("room")), ["file_name"], "left", salt=["serial"]
    )
    assigned_id = when(expr(_IS_VALID), col("start") + col("record_no") + first_id)
    return joined.withColumn("flight_id", coalesce("flight_id", assigned_id)).drop(
        "start"
    )


def _find_duplicate_ids(records: DataFrame, known: DataFrame | None) -> SavedFrame:
    """Return IDs that are duplicated in valid records or already in ``known``, flagging the latter."""
    ids = records.filter(_IS_VALID).selectExpr("flight_id", "false AS known")
    if known is not None:
        existing = known.join(
            save(ids.select("flight_id").distinct()).hinted, "flight_id", "semi"
        )
        ids = ids.unionByName(existing.selectExpr("flight_id", "true AS known"))
    id_counts = ids.groupBy("flight_id").agg(
        expr("count(*) AS times"), expr("any(known) known")
    )
    return save(id_counts.filter("times > 1").drop("times"))


def _reject_duplicate_ids(records: DataFrame, duplicate_ids: SavedFrame) -> DataFrame:
    duplicates = lookup_join(
        records.filter(_IS_VALID), duplicate_ids, ["flight_id"], salt=["serial"]
    )
    serial_to_keep = expr(
        "if(any(known), -1, min(struct(file_name, record_no, serial)).serial) AS winner"
    )
    retained_serials = save(duplicates.groupBy("flight_id").agg(serial_to_keep))
    reason = coalesce("reason", when(col("serial") != col("winner"), "repeated_id"))
    joined = lookup_join(
        records, retained_serials, ["flight_id"], "left", salt=["serial"]
    )
    return joined.withColumn("reason", reason).drop("winner")

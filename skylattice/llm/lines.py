"""Incremental line deduplication that supports inserting and deleting documents.

Lines end at ``\\n``. A line's key is the 128-bit digest of the line after trimming whitespace and
lower-casing A-Z. A key that meets the length and document frequency thresholds is *common*: its
lines are dropped, except in the document with the largest id that contains it (the ``keeper``).

A null or empty text counts as one empty line. Rows with the same id are one document, and a null id
sorts before all others. A document that loses all its lines gets an empty text. Empty input changes
nothing and gives empty output. Texts and lines are compared in full, whatever their length.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    max_by,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from skylattice.llm.arrays import to_list_array, counts_to_offsets, run_offsets
from skylattice.llm.corpus import Corpus
from skylattice.llm.cuckoo import CuckooFilter
from skylattice.llm.parcels import Batches
from skylattice.llm.storage import StoredTable, store, store_table
from skylattice.llm.words import WHITESPACE, block_slices, blocks
from skylattice.plans.joins import (
    explode_salt_buckets,
    find_hot_keys,
    lookup_join,
    salt_bucket,
    with_salt_bucket_count,
)
from skylattice.plans.sizing import broadcast_limit, group_limit
from skylattice.sources.folders import glob_paths, new_scratch_path
from skylattice.sources.tables import SUCCESS_MARKER, one_row, publish, publish_once

_TEXT_BYTES_PER_SHARD = 2**34
_FILTER_SCHEMA = "shard int, slots binary"


@dataclass(frozen=True)
class CommonLineThresholds:
    """The minimum length (in code points) and document frequency for a line to be common."""

    min_length: int = 20
    min_documents: int = 3


def remove_common_lines(
    docs: DataFrame, rule: CommonLineThresholds = CommonLineThresholds()
) -> DataFrame:
    """Remove common lines from ``docs``, building their index in the shared scratch folder."""
    corpus = Corpus.of(docs)
    partitions = int(corpus.spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(partitions, ceil(corpus.bytes / _TEXT_BYTES_PER_SHARD))
    index = LineIndex(
        corpus.spark, new_scratch_path(corpus.spark, "lines"), rule, shards
    )
    lines = index._long_lines(corpus)
    index._add(lines)
    return index._drop(corpus, lines)


class LineIndex:
    """A versioned line-to-document index stored in ``folder``. Supports one writer at a time.

    Each update writes a version with three tables that contain only its changes. ``references``
    has the occurrence count deltas per document and key; summed over all versions, they give the
    exact reference counts. ``common`` has the keys whose common status or ``keeper`` changed, and
    ``filters`` has the cuckoo filter of each shard that gained or lost a common key; in both, the
    latest row takes precedence. Writing the filters last commits the version, so an interrupted
    update has no effect. Files are sorted by shard, and an update skips unaffected shards.

    An existing index keeps its original number of ``shards`` and rejects a different ``rule``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: CommonLineThresholds = CommonLineThresholds(),
        shards: int = 256,
    ):
        build_settings = partial(one_row, spark, **asdict(rule), shards=shards)
        stored = (
            publish_once(spark, folder, "settings", build_settings).first().asDict()
        )
        self.spark = spark
        self.folder = folder
        self.rule = rule
        self.shards = stored.pop("shards")
        if CommonLineThresholds(**stored) != rule:
            raise ValueError(
                f"The index in {folder} was made for {CommonLineThresholds(**stored)}"
            )

    def insert(self, docs: DataFrame) -> None:
        """Add the lines of ``docs`` to the index. A reinserted document still counts once."""
        self._add(self._long_lines(Corpus.of(docs)))

    def delete(self, ids: DataFrame) -> None:
        """Remove the documents whose ``doc_id`` is in ``ids``, as if they were never inserted."""
        if self._versions():
            deleted_ids = store(
                ids.select(col("doc_id").alias("gone")).distinct()
            ).hinted
            references = self._stored("references").join(
                deleted_ids, expr("doc_id <=> gone"), "left_semi"
            )
            self._update(
                _net_reference_counts(references).withColumn("count", -col("count"))
            )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove currently common lines from ``text``, and add ``n_lines`` and ``n_dropped``.

        Rerunning on the original texts after a deletion restores lines that are no longer common.
        """
        if not self._versions():
            self.insert(docs.limit(0))
        corpus = Corpus.of(docs)
        return self._drop(corpus, self._long_lines(corpus))

    def _long_lines(self, corpus: Corpus) -> StoredTable:
        texts = corpus.select("doc_id", "text")
        schema = StructType(
            [*texts.schema[:2], *StructType.fromDDL("line int, key binary")]
        )
        return store_table(
            texts.mapInArrow(partial(_extract_line_keys, self.rule.min_length), schema)
        )

    def _add(self, lines: StoredTable) -> None:
        self._update(lines.frame.groupBy("key", "doc_id").count())

    def _update(self, changes: DataFrame) -> None:
        """Recount the keys in ``changes``; update the filters for those crossing the threshold."""
        version = len(self._versions())
        folder = f"{self.folder}/{version:010d}-{uuid.uuid4().hex}"

        def write(df: DataFrame, table: str) -> DataFrame:
            sorted_df = df.withColumn("version", lit(version)).sortWithinPartitions(
                "shard"
            )
            return publish(sorted_df, folder, table)

        changes = write(changes.withColumn("shard", self._shard()), "references")
        if version:
            changed_keys = write(self._moved_keys(changes), "common")
            write(self._changed_filters(changed_keys), "filters")
        else:
            common_keys = (
                self._counted(changes).filter("now").withColumn("was", lit(False))
            )
            write(_build_filters(write(common_keys, "common")), "filters")

    def _counted(self, references: DataFrame) -> DataFrame:
        """Return each key in ``references`` with its ``keeper`` and whether it is common ``now``."""
        is_common = (count("*") >= self.rule.min_documents).alias("now")
        key_stats = references.groupBy("key").agg(
            F.max("doc_id").alias("keeper"), is_common
        )
        return key_stats.withColumn("shard", self._shard())

    def _moved_keys(self, changes: DataFrame) -> DataFrame:
        """Return the keys whose common status or ``keeper`` differs after applying ``changes``."""
        affected = store(
            changes.select("shard", "key").distinct(), shards=collect_set("shard")
        )
        in_affected_shard = col("shard").isin(affected.stats["shards"])
        keys = affected.select("key")
        existing_refs = lookup_join(
            self._stored("references").filter(in_affected_shard), keys, ["key"], "semi"
        )
        after = self._counted(
            _net_reference_counts(changes.unionByName(existing_refs))
        ).filter("now")
        before = _get_current_common_keys(
            self._stored("common")
            .filter(in_affected_shard)
            .join(keys.hinted, "key", "semi")
        )
        before = before.selectExpr("shard", "key", "keeper AS former", "true AS was")
        joined = after.join(before, ["shard", "key"], "full").fillna(
            False, ["was", "now"]
        )
        return joined.filter("was != now OR NOT keeper <=> former").drop("former")

    def _changed_filters(self, changed_keys: DataFrame) -> DataFrame:
        """Return updated filters, building new or overflowing ones from their shard's exact keys."""
        status_changes = changed_keys.filter("was != now").select(
            "shard", _key_hash(), "was", "now"
        )
        shards = broadcast(status_changes.select("shard").distinct())
        stored = self._filters().join(shards, "shard", "semi")
        groups = status_changes.groupBy("shard").cogroup(stored.groupBy("shard"))
        updated = store(groups.applyInArrow(_update_filter, _FILTER_SCHEMA)).frame
        shards_to_rebuild = broadcast(updated.filter("slots IS NULL").select("shard"))
        common_keys = _get_current_common_keys(
            self._stored("common")
            .unionByName(changed_keys)
            .join(shards_to_rebuild, "shard", "semi")
        )
        return updated.filter("slots IS NOT NULL").union(_build_filters(common_keys))

    def _suspects(self, lines: StoredTable) -> StoredTable:
        """Return the candidate lines that pass their shard's cuckoo filter.

        The filters are broadcast if their measured size allows it, which avoids shuffling the lines.
        """
        filters = store(self._filters())
        if filters.bytes > broadcast_limit(self.spark):
            return store(self._probed_by_shard(lines, filters.frame))
        broadcast_filters = self.spark.sparkContext.broadcast(
            dict(filters.frame.collect())
        )
        sharded = self._sharded(lines.frame)
        matched = sharded.mapInArrow(
            partial(_probe_filters, broadcast_filters), sharded.schema
        )
        candidates = store(matched.select(*lines.frame.columns))
        broadcast_filters.unpersist()
        return candidates

    def _probed_by_shard(self, lines: StoredTable, filters: DataFrame) -> DataFrame:
        """Probe the filters by cogrouping them with the lines by shard, salting skewed shards."""
        sharded = self._sharded(lines.frame)
        skew_threshold = min(group_limit(self.spark), 2 * lines.rows // self.shards + 1)
        hot_shards = find_hot_keys(sharded, ["shard"], skew_threshold)
        salted_lines = with_salt_bucket_count(
            sharded, hot_shards, ["shard"]
        ).withColumn("part", salt_bucket("row", "line"))
        filters = with_salt_bucket_count(filters, hot_shards, ["shard"])
        filters = filters.withColumn("part", explode_salt_buckets()).groupBy(
            "shard", "part"
        )
        groups = salted_lines.groupBy("shard", "part").cogroup(filters)
        return groups.applyInArrow(_probe_filter, salted_lines.schema).select(
            *lines.frame.columns
        )

    def _drop(self, corpus: Corpus, lines: StoredTable) -> DataFrame:
        """Drop common lines, looking up only the cuckoo filter matches in the exact key table."""
        candidates = self._suspects(lines)
        lines.discard()
        common_keys = store(
            _get_current_common_keys(self._stored("common")).drop("shard")
        )
        common_lines = lookup_join(
            candidates.frame, common_keys, ["key"], most=candidates.rows
        )
        dropped = common_lines.filter("NOT doc_id <=> keeper").groupBy("row")
        drop_lines_udf = arrow_udf(
            _drop_lines, "text string, n_lines long, n_dropped long"
        )

        def build_columns(result: Column) -> dict[str, Column]:
            cleaned = drop_lines_udf("text", result["lines"])
            return {name: cleaned[name] for name in ("text", "n_lines", "n_dropped")}

        lines_to_drop = store(dropped.agg(collect_list("line").alias("lines")))
        return corpus.extend(lines_to_drop, build_columns, sparse=True)

    def _shard(self) -> Column:
        return pmod(F.hash("key"), lit(self.shards))

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.select("*", self._shard().alias("shard"), _key_hash())

    def _versions(self) -> list[str]:
        marker_paths = glob_paths(
            self.spark, f"{self.folder}/[0-9]*-*/filters/{SUCCESS_MARKER}"
        )
        return sorted(path.rsplit("/", 2)[0] for path in marker_paths)

    def _stored(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{version}/{table}" for version in self._versions())
        )

    def _filters(self) -> DataFrame:
        """Return the latest filter for each shard that has one."""
        latest_versions = (
            self._stored("filters")
            .groupBy("shard")
            .agg(F.max("version").alias("version"))
        )
        current = self._stored("filters").join(
            broadcast(latest_versions), ["shard", "version"], "semi"
        )
        return current.select("shard", "slots")


def _key_hash() -> Column:
    return xxhash64("key").alias("hash")


def _get_current_common_keys(common: DataFrame) -> DataFrame:
    """Return ``(shard, key, keeper)`` for the keys whose latest row marks them as common."""
    latest = common.groupBy("shard", "key").agg(
        max_by("now", "version").alias("now"),
        max_by("keeper", "version").alias("keeper"),
    )
    return latest.filter("now").drop("now")


def _build_filters(common_keys: DataFrame) -> DataFrame:
    return (
        common_keys.select("shard", _key_hash())
        .groupBy("shard")
        .applyInArrow(_build_shard_filter, _FILTER_SCHEMA)
    )


def _net_reference_counts(references: DataFrame) -> DataFrame:
    totals = references.groupBy("key", "doc_id").agg(F.sum("count").alias("count"))
    return totals.filter(col("count") > 0)


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lines of ``texts`` as a flat array, and each text's offset into it."""
    split = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
    return split.flatten(), split.offsets.to_numpy().astype(np.int64)


def _extract_line_keys(min_length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        lines, offsets = _split_lines(block["text"])
        keys = pc.ascii_lower(pc.ascii_trim(lines, WHITESPACE))
        long_line_indices = np.flatnonzero(
            pc.utf8_length(keys).to_numpy() >= min_length
        )
        doc_indices = np.searchsorted(offsets, long_line_indices, side="right") - 1
        key_bytes = (
            keys.take(long_line_indices)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        yield pa.record_batch(
            {
                "row": block["row"].take(doc_indices),
                "doc_id": block["doc_id"].take(doc_indices),
                "line": (long_line_indices - offsets[doc_indices]).astype(np.int32),
                "key": pa.array(map(xxhash.xxh3_128_digest, key_bytes), pa.binary()),
            }
        )


def _build_shard_filter(shard: tuple[pa.Scalar], keys: pa.Table) -> pa.Table:
    cuckoo_filter = CuckooFilter.holding(keys["hash"].to_numpy())
    return pa.table({"shard": pa.array(shard), "slots": [bytes(cuckoo_filter)]})


def _update_filter(
    shard: tuple[pa.Scalar], moves: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply ``moves`` to the shard's filter; ``slots`` is null if it is missing or overflows."""
    hashes = moves["hash"].to_numpy()
    is_common = moves["now"].to_numpy()
    slots = None
    if len(stored):
        cuckoo_filter = CuckooFilter(stored["slots"][0].as_py())
        cuckoo_filter.delete(hashes[~is_common])
        if cuckoo_filter.insert(hashes[is_common]):
            slots = bytes(cuckoo_filter)
    return pa.table({"shard": pa.array(shard), "slots": pa.array([slots], pa.binary())})


def _probe_filters(shared: Broadcast, batches: Batches) -> Batches:
    filters = {shard: CuckooFilter(slots) for shard, slots in shared.value.items()}
    for lines in batches:
        shards = lines["shard"].to_numpy()
        hashes = lines["hash"].to_numpy()
        order = np.argsort(shards)
        is_match = np.zeros(len(lines), bool)
        for start, stop in pairwise(run_offsets(shards[order])):
            indices = order[start:stop]
            if cuckoo_filter := filters.get(shards[indices[0]]):
                is_match[indices] = cuckoo_filter.contains(hashes[indices])
        yield lines.filter(is_match)


def _probe_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(stored):
        return lines.slice(0, 0)
    cuckoo_filter = CuckooFilter(stored["slots"][0].as_py())
    return lines.filter(cuckoo_filter.contains(lines["hash"].to_numpy()))


def _drop_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    parts = [
        _drop_lines_in_block(texts[rows], dropped[rows]) for rows in block_slices(texts)
    ]
    return pa.concat_arrays(parts)


def _drop_lines_in_block(texts: pa.Array, dropped: pa.ListArray) -> pa.StructArray:
    lines, offsets = _split_lines(texts)
    drop_counts = pc.list_value_length(dropped).fill_null(0).to_numpy().astype(np.int64)
    keep_mask = np.ones(len(lines), bool)
    keep_mask[np.repeat(offsets[:-1], drop_counts) + dropped.flatten().to_numpy()] = (
        False
    )
    cleaned = pc.binary_join(
        to_list_array(counts_to_offsets(keep_mask)[offsets], lines.filter(keep_mask)),
        "\n",
    )
    fields = [cleaned, np.diff(offsets), drop_counts]
    return pa.StructArray.from_arrays(fields, ["text", "n_lines", "n_dropped"])

"""Best-fit packing of tokenized documents into training sequences.

``chunk_documents`` tokenizes and chunks documents, ``pack_chunks`` assigns each chunk a sequence
and offset, and ``assemble_sequences`` builds the sequences. Packing is global rather than per
shard: the plan is computed from the histogram of chunk lengths, and each chunk is placed by its
index among the chunks of the same length.

A null or empty text yields one chunk containing only the end token. Every row is packed, including
those with a null or duplicate id. Chunks of equal length are placed in pseudo-random order. An
empty table yields no chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from skylattice.llm.arrays import to_byte_string_array, counts_to_offsets, concat_ranges
from skylattice.llm.bins import BinPlan, Placement
from skylattice.llm.corpus import spread
from skylattice.llm.parcels import Batches
from skylattice.llm.storage import StoredTable, store_table
from skylattice.llm.tokens import ID_TYPE, BlockEncoder
from skylattice.llm.words import blocks
from skylattice.plans.sizing import group_limit

_PIECE = "piece int, start long, length long, ids binary"
# Keep blocks small because each worker also holds the tokenizer and its word cache.
_BLOCK_BYTES = 2**20


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into ``(doc_id, piece, start, length, ids)`` chunks.

    ``ids`` holds little-endian 32-bit token ids, and ``end_id`` is appended to each document. Only
    documents longer than ``capacity`` are split; every chunk is full except possibly the first.
    Executors do not need access to ``tokenizer_path``.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values across tasks, so the cache of encoded words persists too.
    encoder_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def chunk_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = BlockEncoder(*encoder_state.value)
        for block in blocks(batches, _BLOCK_BYTES):
            ids, offsets = encoder.encode(block["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            stops = (
                doc_lengths[doc_idx]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
            )
            lengths = np.minimum(stops, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": stops - lengths,
                    "length": lengths,
                    "ids": to_byte_string_array(
                        counts_to_offsets(lengths) * ID_TYPE.itemsize, ids, pa.binary()
                    ),
                }
            )

    texts = spread(docs.select("doc_id", "text"))
    return texts.mapInArrow(
        chunk_batches, StructType([texts.schema[0], *StructType.fromDDL(_PIECE)])
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is from 1 to ``capacity``.

    Chunks longer than a third of the capacity are paired by greedy matching, and the rest are
    placed using best-fit decreasing. Sequences are numbered from 0 and have no gaps.
    """
    rows = chunks.select(col("length").cast("long"), struct("*").alias("piece"))
    stored = store_table(
        rows.withColumn("lot", xxhash64(monotonically_increasing_id()))
    )
    histogram = (
        stored.frame.groupBy(coalesce("length", lit(0))).count().limit(capacity + 1)
    )
    plan = BinPlan(dict(histogram.collect()), capacity)
    columns = np.array(plan.placements, np.int64).reshape(-1, len(Placement._fields)).T
    placements = stored.spark.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )
    placed = (
        _with_index_per_length(stored)
        .join(broadcast(placements), "length")
        .withColumn("nth", col("item") - col("first_item"))
        .filter("nth >= 0 AND nth < items")
    )
    chunk = col("piece").withField("sequence_id", expr("first_bin + nth DIV per_bin"))
    chunk = chunk.withField("offset", expr("first_offset + nth % per_bin * length"))
    return placed.select(chunk.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one ``(sequence_id, length, ids, doc_ids, offsets)`` row per packed sequence."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _with_index_per_length(chunks: StoredTable) -> DataFrame:
    """Add ``item``, a zero-based index per length. Salting avoids skew on frequent lengths."""
    num_partitions = int(chunks.spark.conf.get("spark.sql.shuffle.partitions"))
    num_salts = max(num_partitions, ceil(chunks.rows / group_limit(chunks.spark)))
    salted = chunks.frame.withColumn("part", pmod("lot", lit(num_salts)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    group_sizes = salted.groupBy("length", "part").count()
    offsets = group_sizes.select(
        "length", "part", (running_total - col("count")).alias("earlier")
    )
    row_num = row_number().over(Window.partitionBy("length", "part").orderBy("lot"))
    return salted.join(offsets, ["length", "part"]).withColumn(
        "item", col("earlier") + row_num - 1
    )

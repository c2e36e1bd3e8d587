"""Per-document shingle profiles for a set similarity join.

Shingles are sorted by ascending document frequency. Those unique to one document cannot be in any
intersection, so they count toward the set size and are then dropped. The most frequent shingles
are identified up front and bypass the counting step to avoid bucket skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from skylattice.llm.arrays import (
    KeyGroups,
    to_list_array,
    counts_to_offsets,
    pair_hashes,
    concat_ranges,
)
from skylattice.llm.corpus import Corpus
from skylattice.llm.frequent import find_frequent_keys
from skylattice.llm.parcels import PARCEL_SCHEMA, Batches, Columns, RecordType, Shuffle
from skylattice.llm.words import LOWER_CASE, Words, blocks

_POSTING_RECORD = RecordType(0, shingle=np.uint64, row=np.int64)
_SHARED_SHINGLE_RECORD = RecordType(1, row=np.int64, shingle=np.int64, holders=np.int64)
_SET_SIZE_RECORD = RecordType(2, row=np.int64, size=np.int64)

# To bypass counting, a shingle must occur at least this many times and once per this many bytes.
_FREQUENT_COUNT, _FREQUENT_SPACING = 100, 2**18

BITMAP_WORDS = 8

_PROFILE_SCHEMA = (
    "row long, size long, shared array<long>, prefix array<long>, bitmap array<long>, "
    "set_key binary, prefix_key binary"
)


def build_shingle_profiles(
    corpus: Corpus, shingle_length: int, similarity: Fraction
) -> DataFrame:
    """Return one row per document with the ``size`` of its set of ``shingle_length``-word shingles.

    Documents with enough shared shingles to possibly reach ``similarity`` also get ``shared``,
    those shingles in sorted order, and ``prefix``, the leading shingles used for prefix filtering:
    any match must contain at least one of them. Each shared shingle flips one bit of ``bitmap``.
    ``set_key`` is equal for identical sets, and ``prefix_key`` for identical prefixes and sizes.
    Both keys are null for all other documents.
    """
    frequent_shingles, counts = find_frequent_keys(
        corpus,
        lambda texts, _: _extract_shingles(shingle_length, texts)[1],
        _FREQUENT_SPACING,
        _FREQUENT_COUNT,
    )
    frequent_broadcast = corpus.spark.sparkContext.broadcast(
        (frequent_shingles, counts)
    )
    shuffle = Shuffle.for_text(corpus.spark, corpus.bytes)
    postings = corpus.select("text").mapInArrow(
        partial(_emit_shingles, frequent_broadcast, shuffle, shingle_length),
        PARCEL_SCHEMA,
    )
    counted = shuffle.deliver(postings, partial(_count_document_frequencies, shuffle))
    return shuffle.deliver(counted, partial(_profiles, similarity), _PROFILE_SCHEMA)


def _extract_shingles(length: int, texts: pa.Array) -> Columns:
    """Return the distinct shingles of each text as columns of text index and shingle hash."""
    words = Words(texts, LOWER_CASE)
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    doc_idx = np.repeat(np.arange(len(texts)), counts)
    lengths = np.minimum(words.counts, length)[doc_idx]
    hashes = words.span_hashes(concat_ranges(words.offsets[:-1], counts), lengths)
    is_first = (
        ~pd.Series(pair_hashes(doc_idx, hashes), copy=False).duplicated().to_numpy()
    )
    return doc_idx[is_first], hashes[is_first]


def _emit_shingles(
    shared: Broadcast, shuffle: Shuffle, length: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    frequent_shingles = pd.Index(shared.value[0])
    counts = shared.value[1]
    for block in blocks(batches):
        doc_idx, shingles = _extract_shingles(length, block["text"])
        keys = block["row"].to_numpy()
        frequent_idx = frequent_shingles.get_indexer(shingles)
        rows = keys[doc_idx]
        is_frequent = frequent_idx >= 0
        yield shuffle.pack(
            _POSTING_RECORD,
            shingles[~is_frequent],
            shingles[~is_frequent],
            rows[~is_frequent],
        )
        yield shuffle.pack(
            _SHARED_SHINGLE_RECORD,
            rows[is_frequent],
            rows[is_frequent],
            shingles[is_frequent],
            counts[frequent_idx[is_frequent]],
        )
        yield shuffle.pack(
            _SET_SIZE_RECORD, keys, keys, np.bincount(doc_idx, minlength=len(keys))
        )


def _count_document_frequencies(
    shuffle: Shuffle, batches: Batches
) -> Iterator[pa.RecordBatch]:
    shingles, rows = _POSTING_RECORD.none()
    for batch in batches:
        shingles, rows = _POSTING_RECORD.read(batch, after=(shingles, rows))
        for record_type in (_SHARED_SHINGLE_RECORD, _SET_SIZE_RECORD):
            passthrough = record_type.read(batch)
            yield shuffle.pack(record_type, passthrough[0], *passthrough)
    groups = KeyGroups(shingles)
    doc_freqs = groups.sizes()[groups.of]
    shared_idx = np.flatnonzero(doc_freqs > 1)
    yield shuffle.pack(
        _SHARED_SHINGLE_RECORD,
        rows[shared_idx],
        rows[shared_idx],
        shingles[shared_idx],
        doc_freqs[shared_idx],
    )


def _profiles(similarity: Fraction, batches: Batches) -> Iterator[pa.RecordBatch]:
    shared_records, (rows, sizes) = (
        _SHARED_SHINGLE_RECORD.none(),
        _SET_SIZE_RECORD.none(),
    )
    for batch in batches:
        shared_records = _SHARED_SHINGLE_RECORD.read(batch, after=shared_records)
        rows, sizes = _SET_SIZE_RECORD.read(batch, after=(rows, sizes))
    doc_idx, shingles, doc_freqs = (
        pd.Index(rows).get_indexer(shared_records[0]),
        *shared_records[1:],
    )
    min_overlap = np.maximum(
        -(-sizes * similarity.numerator // similarity.denominator), 1
    )
    counts = np.bincount(doc_idx, minlength=len(rows))
    counts[counts < min_overlap] = 0
    eligible_idx = np.flatnonzero(counts[doc_idx])
    shared = shingles[
        eligible_idx[
            np.lexsort(
                (shingles[eligible_idx], doc_freqs[eligible_idx], doc_idx[eligible_idx])
            )
        ]
    ]
    offsets = counts_to_offsets(counts)
    prefix_lengths = np.maximum(counts - min_overlap + 1, 0)
    prefixes = shared[concat_ranges(offsets[:-1], prefix_lengths)]
    bitmap_offsets = counts_to_offsets((counts > 0) * BITMAP_WORDS)
    bitmaps = np.zeros(bitmap_offsets[-1], np.int64)
    bit_idx = shared % (64 * BITMAP_WORDS)
    np.bitwise_xor.at(
        bitmaps,
        np.repeat(bitmap_offsets[:-1], counts) + bit_idx // 64,
        1 << bit_idx % 64,
    )
    # A set with unshared shingles cannot equal any other, so include its row id in the key.
    set_headers = np.column_stack([sizes, np.where(counts < sizes, rows, 0)])
    yield pa.record_batch(
        {
            "row": rows,
            "size": sizes,
            "shared": to_list_array(offsets, shared),
            "prefix": to_list_array(counts_to_offsets(prefix_lengths), prefixes),
            "bitmap": to_list_array(bitmap_offsets, bitmaps),
            "set_key": _digests(set_headers, offsets, shared),
            "prefix_key": _digests(sizes, counts_to_offsets(prefix_lengths), prefixes),
        }
    )


def _digests(headers: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    digests = [
        (
            xxhash.xxh3_128_digest(header.tobytes() + values[a:b].tobytes())
            if a < b
            else None
        )
        for header, (a, b) in zip(headers, pairwise(offsets))
    ]
    return pa.array(digests, pa.binary())

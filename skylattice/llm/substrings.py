"""Substring deduplication: remove every passage that occurs more than once.

A Rabin-Karp hash is computed for each fixed-size sliding window of words. The hashes are counted
across the corpus, and duplicate windows are merged into maximal spans and removed from the texts.

Each block of texts is deduplicated map-side and emits each hash once. This avoids skew: even a
passage that makes up a third of the corpus adds only one record per block to its bucket. Matches on
the 64-bit hash are verified with 32 bits of a second hash. With ``n`` distinct windows, the false
positive probability per window is ``n / 2**96``, so a collision is unlikely even in 100 TB of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from skylattice.llm.arrays import (
    KeyGroups,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
)
from skylattice.llm.corpus import Corpus
from skylattice.llm.parcels import PARCEL_SCHEMA, Batches, Columns, RecordType, Shuffle
from skylattice.llm.storage import store
from skylattice.llm.words import Words, block_slices, blocks

_WINDOW_RECORD = RecordType(
    0, hash=np.uint64, check=np.uint32, row=np.int64, start=np.int32
)
_SPAN_RECORD = RecordType(1, row=np.int64, start=np.int32, length=np.int32)
# Sentinel start for a window that represents duplicates whose spans were already emitted.
_ALREADY_EMITTED = -1

_SPANS_TYPE = "array<struct<start: int, length: int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, single_spaces: bool = False
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Duplicates are detected on the original input, and all occurrences are removed, including those
    within a single document. The remaining ``text`` keeps its whitespace unless ``single_spaces``
    is set, which joins the remaining words with one space. Adds the columns ``n_words``,
    ``n_removed`` and ``removed`` (maximal spans as zero-based ``(start, length)``, in words).

    Null texts are treated as empty, and no words are removed from texts shorter than the window.
    Each row is a separate document regardless of its id, so duplicate rows match each other. Empty
    input gives empty output. Each text is processed in full by a single worker, so memory usage
    grows with text length.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    corpus = Corpus.of(docs)
    shuffle = Shuffle.for_text(corpus.spark, corpus.bytes)
    # Sort for determinism: a retried task must build the same blocks and emit the same records.
    texts = corpus.select("text").sortWithinPartitions("row")
    windows = texts.mapInArrow(partial(_hash_windows, shuffle, window), PARCEL_SCHEMA)
    duplicates = shuffle.deliver(windows, partial(_count_windows, shuffle, window))
    spans = store(
        shuffle.deliver(duplicates, _spans_per_row, f"row long, spans {_SPANS_TYPE}")
    )

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = [
            _cut(texts[rows], spans[rows], single_spaces)
            for rows in block_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    def build_columns(match: Column) -> dict[str, Column]:
        removed = coalesce(match["spans"], array().cast(_SPANS_TYPE))
        cleaned = remove_spans("text", removed)
        fields = {name: cleaned[name] for name in ("text", "n_words", "n_removed")}
        return fields | {"removed": removed}

    return corpus.extend(spans, build_columns)


def _hash_windows(
    shuffle: Shuffle, window: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = Words(block["text"])
        counts = np.maximum(words.counts - window + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], counts)
        hashes = words.span_hashes(window_starts, window)
        checksums = (
            words.span_hashes(window_starts, window, second=True) >> 32
        ).astype(np.uint32)
        rows = np.repeat(block["row"].to_numpy(), counts)
        distinct, spans = _deduplicate_windows(
            window, hashes, checksums, rows, concat_ranges(0, counts)
        )
        yield shuffle.pack(_WINDOW_RECORD, distinct[0], *distinct)
        yield shuffle.pack(_SPAN_RECORD, spans[0], *spans)


def _count_windows(
    shuffle: Shuffle, window: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    distinct = _WINDOW_RECORD.none()
    for batch in batches:
        distinct, spans = _deduplicate_windows(
            window, *_WINDOW_RECORD.read(batch, after=distinct)
        )
        spans = _SPAN_RECORD.read(batch, after=spans)
        yield shuffle.pack(_SPAN_RECORD, spans[0], *spans)


def _deduplicate_windows(
    window: int,
    hashes: np.ndarray,
    checksums: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
) -> tuple[Columns, Columns]:
    """Return one window per distinct hash, and the spans covered by duplicate windows."""
    groups = KeyGroups(KeyGroups(hashes).of << 32 | checksums)
    is_duplicate = groups.sizes() > 1
    to_emit = np.flatnonzero(is_duplicate[groups.of] & (starts != _ALREADY_EMITTED))
    spans = _merge(rows[to_emit], starts[to_emit], np.full(len(to_emit), window))
    starts = np.where(is_duplicate, _ALREADY_EMITTED, groups.any(starts))
    return (*map(groups.any, (hashes, checksums, rows)), starts), spans


def _merge(rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Columns:
    """Merge overlapping or adjacent spans, returning them grouped by row and sorted by start."""
    groups = KeyGroups(rows)
    begins = (groups.of << 32) + starts
    begins, ends = np.sort(begins), np.sort(begins + lengths)
    is_gap = np.ones(len(rows) + 1, bool)
    is_gap[1:-1] = begins[1:] > ends[:-1]
    begins = begins[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return (
        groups.keys[begins >> 32],
        begins.astype(np.int32),
        (ends - begins).astype(np.int32),
    )


def _spans_per_row(batches: Batches) -> Iterator[pa.RecordBatch]:
    rows, starts, lengths = _SPAN_RECORD.none()
    for batch in batches:
        rows, starts, lengths = _merge(
            *_SPAN_RECORD.read(batch, after=(rows, starts, lengths))
        )
    offsets = run_offsets(rows)
    spans = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
    yield pa.record_batch(
        {"row": rows[offsets[:-1]], "spans": to_list_array(offsets, spans)}
    )


def _cut(texts: pa.Array, spans: pa.ListArray, single_spaces: bool) -> pa.StructArray:
    words = Words(texts)
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    text_offsets = np.repeat(words.offsets[:-1], pc.list_value_length(spans).to_numpy())
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(text_offsets + starts, lengths)] = True
    cleaned = words.joined(~is_removed) if single_spaces else words.spaced(~is_removed)
    fields = [
        cleaned,
        words.counts,
        np.diff(counts_to_offsets(is_removed)[words.offsets]),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])

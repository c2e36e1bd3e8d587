"""Heavy-hitter detection: find the few keys in a corpus that are too frequent for a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from skylattice.llm.arrays import KeyGroups
from skylattice.llm.corpus import Corpus
from skylattice.llm.parcels import PARCEL_SCHEMA, Batches, RecordType, Shuffle
from skylattice.llm.words import blocks, text_sizes

_KEY_COUNT_RECORD = RecordType(0, key=np.int64, count=np.int64)


def find_frequent_keys(
    corpus: Corpus,
    extract_keys: Callable[[pa.Array, float], np.ndarray],
    spacing: int,
    min_count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find all keys that occur at least ``min_count`` times and once per ``spacing`` bytes.

    Returns the keys, which may include a few false positives, and a lower bound on each count.
    ``extract_keys(texts, floor)`` returns the 64-bit keys in a block of texts, and may omit those
    that occur fewer than ``floor`` times in that block.

    Each block emits only the keys that reach half the target frequency locally, so totals are
    underestimated by less than half the target count. Every returned key therefore occurs at least
    once per ``2 * spacing`` bytes. With one key per word, at most ``spacing`` keys are returned,
    regardless of corpus size.
    """
    shuffle = Shuffle.for_text(corpus.spark, corpus.bytes // 4)
    max_undercount = corpus.bytes / (2 * spacing)
    global_threshold = max(min_count - max_undercount, max_undercount)

    def count_local_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            local_threshold = text_sizes(block["text"]).sum() / (2 * spacing)
            keys, counts = np.unique(
                extract_keys(block["text"], local_threshold), return_counts=True
            )
            keys = keys[counts >= local_threshold]
            counts = counts[counts >= local_threshold]
            yield shuffle.pack(_KEY_COUNT_RECORD, keys, keys, counts)

    def merge_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        keys, counts = _KEY_COUNT_RECORD.none()
        for batch in batches:
            keys, counts = _KEY_COUNT_RECORD.read(batch, after=(keys, counts))
            groups = KeyGroups(keys)
            keys, counts = groups.keys, groups.sum(counts)
        yield pa.record_batch({"key": keys, "count": counts}).filter(
            counts >= global_threshold
        )

    partial_counts_df = corpus.select("text").mapInArrow(
        count_local_keys, PARCEL_SCHEMA
    )
    key_counts = shuffle.deliver(
        partial_counts_df, merge_counts, "key long, count long"
    ).toArrow()
    return (
        key_counts["key"].to_numpy().astype(np.uint64),
        key_counts["count"].to_numpy(),
    )

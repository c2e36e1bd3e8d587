"""The frequent n-grams of a corpus, stored as a tree in which each node's parent is its suffix."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from skylattice.llm.arrays import (
    KeyGroups,
    counts_to_offsets,
    pair_hashes,
    concat_ranges,
)
from skylattice.llm.corpus import Corpus
from skylattice.llm.frequent import find_frequent_keys
from skylattice.llm.parcels import PARCEL_SCHEMA, Batches, Columns, RecordType, Shuffle
from skylattice.llm.words import LOWER_CASE, Words, blocks

# Reserved hashes for the empty n-gram and the start-of-text and end-of-text tokens.
_EMPTY, _START, _END = 0, 1, 2
_RARE_FLAG = np.uint64(1 << 63)

_NGRAM_RECORD = RecordType(
    0, hash=np.uint64, count=np.int64, order=np.int8, suffix=np.uint64, prefix=np.uint64
)


class _NgramOccurrences(NamedTuple):
    """The end position, hash, suffix hash and prefix hash of each n-gram occurrence."""

    ends: np.ndarray
    hashes: np.ndarray
    suffixes: np.ndarray
    prefixes: np.ndarray


class NgramTree:
    """A tree of frequent n-grams. Node 0 is the empty n-gram and holds the total token count.

    A token is encoded as its *context*, the longest node of at most ``depth`` tokens preceding it,
    and its *symbol*, the longest node that ends with it or, for a rare word, the word's hash.
    """

    def __init__(self, depth: int, ngrams: Columns):
        hashes, self.counts, self.orders, suffixes, prefixes = ngrams
        self.depth = depth
        self._nodes = pd.Index(hashes)
        self.parents = self._nodes.get_indexer(suffixes)
        self._prefixes = self._nodes.get_indexer(prefixes)
        # cut[k, node] is the node for that n-gram truncated to its last k tokens.
        self.cut = np.tile(np.arange(len(hashes), dtype=np.int32), (depth + 2, 1))
        for order in range(depth, -1, -1):
            suffix_nodes = self.cut[order + 1]
            self.cut[order] = np.where(
                self.orders[suffix_nodes] > order,
                self.parents[suffix_nodes],
                suffix_nodes,
            )

    def read(self, texts: pa.Array) -> Columns:
        """Return the text index, context and symbol of every token in ``texts``."""
        tokens, token_counts = _tokenize(texts)
        longest_matches = self._longest(tokens)
        positions = np.flatnonzero(tokens != _START)
        symbols = np.where(longest_matches > 0, longest_matches, tokens | _RARE_FLAG)[
            positions
        ]
        return (
            np.repeat(np.arange(len(token_counts)), token_counts - 1),
            self.cut[-2][longest_matches[positions - 1]],
            symbols,
        )

    def read_beyond(self, texts: pa.Array) -> Columns:
        """Like ``read``, but only for tokens whose context extends beyond its match in the tree.

        ``depth`` extra columns hold the words preceding the matched context, nearest first, as
        unigram symbols. They are zero-padded beyond ``depth`` tokens or the start of the text.
        """
        tokens, token_counts = _tokenize(texts)
        longest_matches = self._longest(tokens)
        symbols = np.where(longest_matches > 0, longest_matches, tokens | _RARE_FLAG)
        unigrams = np.where(
            longest_matches > 0, self.cut[1][longest_matches].astype(np.uint64), symbols
        )
        contexts = np.roll(self.cut[-2][longest_matches], 1)
        matched_lengths = self.orders[contexts]
        unmatched_lengths = (
            np.minimum(concat_ranges(0, token_counts), self.depth) - matched_lengths
        )
        positions = np.flatnonzero(unmatched_lengths > 0)
        last_unmatched_idx, unmatched_lengths = (
            positions - matched_lengths[positions] - 1,
            unmatched_lengths[positions],
        )
        preceding_words = [
            unigrams.take(last_unmatched_idx - lag, mode="clip")
            * (lag < unmatched_lengths)
            for lag in range(self.depth)
        ]
        return (
            np.repeat(np.arange(len(token_counts)), token_counts)[positions],
            contexts[positions],
            symbols[positions],
            *preceding_words,
        )

    def nodes_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the node id of each symbol, or 0 for rare words."""
        return np.where(symbols < _RARE_FLAG, symbols, 0).astype(np.int32)

    def is_rare(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return whether each (context, token) pair is too rare to have a node."""
        return self.orders[self.nodes_of(symbols)] <= self.orders[contexts]

    def homes(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return a partition key for each rare pair by hashing its shortest rare suffix.

        These suffixes are rare, so they cannot produce hot keys.
        """
        return pair_hashes(
            self.cut[self.orders[self.nodes_of(symbols)], contexts], symbols
        )

    def frequent_pairs(self) -> Columns:
        """Return the frequent n-grams as context, symbol and count columns."""
        nodes = np.flatnonzero(self._nodes > _START)
        return self._prefixes[nodes], nodes.astype(np.uint64), self.counts[nodes]

    def _longest(self, tokens: np.ndarray) -> np.ndarray:
        longest_matches, nodes = np.zeros(len(tokens), np.uint64), None

        def is_node(hashes: np.ndarray) -> np.ndarray:
            nonlocal nodes
            nodes = self._nodes.get_indexer(hashes)
            return nodes >= 0

        for ngrams in _generate_ngrams(tokens, self.depth + 1, is_node):
            longest_matches[ngrams.ends] = nodes[nodes >= 0]
        return longest_matches


def is_hash(symbols: np.ndarray) -> np.ndarray:
    """Return whether each symbol is the hash of a rare word rather than a node id."""
    return symbols >= _RARE_FLAG


def find_frequent_ngrams(
    corpus: Corpus, depth: int, spacing: int, min_count: int
) -> Columns:
    """Find the frequent n-grams of up to ``depth + 1`` tokens, for building an ``NgramTree``.

    An n-gram must occur at least ``min_count`` times and once per ``spacing`` bytes, which bounds
    the result size. The first pass finds candidates and the second counts them exactly.
    """
    candidate_keys, _ = find_frequent_keys(
        corpus, partial(_find_locally_frequent, depth + 1), spacing, min_count
    )
    broadcast_keys = corpus.spark.sparkContext.broadcast(candidate_keys)
    shuffle = Shuffle.for_text(corpus.spark, corpus.bytes // 8)

    def count_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        is_candidate = partial(_is_in_index, pd.Index(broadcast_keys.value))
        totals = _NGRAM_RECORD.none()
        for block in blocks(batches):
            tokens, token_counts = _tokenize(block["text"])
            partial_counts = [totals, _root_record(len(tokens) - len(token_counts))]
            for order, ngrams in enumerate(
                _generate_ngrams(tokens, depth + 1, is_candidate), start=1
            ):
                ones = np.ones(len(ngrams.ends), np.int8)
                partial_counts.append(
                    _sum_counts_by_hash(ngrams.hashes, ones, order * ones, *ngrams[2:])
                )
            totals = _sum_counts_by_hash(*map(np.concatenate, zip(*partial_counts)))
        yield shuffle.pack(_NGRAM_RECORD, totals[0], *totals)

    def merge_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = _NGRAM_RECORD.none()
        for batch in batches:
            totals = _sum_counts_by_hash(*_NGRAM_RECORD.read(batch, after=totals))
        yield _NGRAM_RECORD.write(*totals)

    ngrams = _root_record(0)
    counts_df = shuffle.deliver(
        corpus.select("text").mapInArrow(count_candidates, PARCEL_SCHEMA), merge_counts
    )
    for batch in counts_df.toArrow().combine_chunks().to_batches():
        ngrams = _sum_counts_by_hash(*_NGRAM_RECORD.read(batch, after=ngrams))
    keep_mask = (ngrams[1] >= max(min_count, corpus.bytes / spacing)) | (
        ngrams[0] == _EMPTY
    )
    return [column[keep_mask] for column in ngrams]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased word hashes with start and end tokens added, and token counts per text."""
    words = Words(texts, LOWER_CASE)
    offsets = counts_to_offsets(words.counts + 2)
    tokens = np.full(offsets[-1], _END, np.uint64)
    tokens[offsets[:-1]] = _START
    tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    return tokens, np.diff(offsets)


def _generate_ngrams(
    tokens: np.ndarray, orders: int, predicate: Callable[[np.ndarray], np.ndarray]
) -> Iterator[_NgramOccurrences]:
    """Yield the n-grams that satisfy ``predicate``, one order at a time.

    An n-gram is only generated if both its prefix and suffix were accepted (Apriori pruning).
    """
    empty_hashes = np.zeros_like(tokens)
    ngrams = _NgramOccurrences(
        np.arange(len(tokens)), tokens, empty_hashes, empty_hashes
    )
    for _ in range(orders):
        accepted_idx = np.flatnonzero(predicate(ngrams.hashes))
        ends, hashes, *_ = ngrams = _NgramOccurrences(
            *(column[accepted_idx] for column in ngrams)
        )
        yield ngrams
        prefix_idx = np.flatnonzero((np.diff(ends) == 1) & (tokens[ends[1:]] != _START))
        prefixes = hashes[prefix_idx]
        suffixes = hashes[prefix_idx + 1]
        ngrams = _NgramOccurrences(
            ends[prefix_idx + 1], pair_hashes(prefixes, suffixes), suffixes, prefixes
        )


def _find_locally_frequent(orders: int, texts: pa.Array, floor: float) -> np.ndarray:
    def is_frequent(hashes: np.ndarray) -> np.ndarray:
        groups = KeyGroups(hashes)
        return (groups.sizes() >= floor)[groups.of]

    ngrams_by_order = _generate_ngrams(_tokenize(texts)[0], orders, is_frequent)
    return np.concatenate([ngrams.hashes for ngrams in ngrams_by_order])


def _is_in_index(index: pd.Index, hashes: np.ndarray) -> np.ndarray:
    return index.get_indexer(hashes) >= 0


def _root_record(token_count: int) -> Columns:
    values = _EMPTY, token_count, 0, _EMPTY, _EMPTY
    return [
        np.array([value], dtype) for value, dtype in zip(values, _NGRAM_RECORD.types)
    ]


def _sum_counts_by_hash(
    hashes: np.ndarray, counts: np.ndarray, *extra_cols: np.ndarray
) -> Columns:
    groups = KeyGroups(hashes)
    return [groups.keys, groups.sum(counts), *map(groups.any, extra_cols)]

"""Text scoring with a probabilistic suffix tree, a variable-order Markov language model.

A text is tokenized into words, with A-Z lowercased, followed by an end-of-text token. Every n-gram
that reaches a minimum count is a candidate context. It is retained if its next-token distribution
diverges enough from that of its suffix, and each token is scored in the longest retained context
that precedes it (Ron, Singer and Tishby, "The power of amnesia", 1996).

Only the tree of the most frequent n-grams, whose size is bounded, is broadcast. The remaining
contexts (see ``branches``), the vocabulary and the next-token counts are not truncated, so they
grow with the corpus and stay partitioned. Each token is shuffled to the buckets that hold its
counts and its context, and only per-document sums are shuffled back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from skylattice.llm.arrays import KeyGroups, pair_hashes
from skylattice.llm.branches import (
    COST_UNIT,
    RULE_RECORD,
    UNSEEN,
    RuleIndex,
    branch_keys,
    candidates,
    filter_bits,
    filter_words,
    occurrence_record,
    prefilter_occurrences,
    retained_rules,
    smoothed_probability,
)
from skylattice.llm.corpus import Corpus
from skylattice.llm.grams import NgramTree, find_frequent_ngrams, is_hash
from skylattice.llm.parcels import PARCEL_SCHEMA, Batches, Columns, RecordType, Shuffle
from skylattice.llm.storage import StoredTable, store, store_table
from skylattice.llm.words import blocks
from skylattice.plans.sizing import broadcast_limit

_PAIR = RecordType(0, context=np.int32, symbol=np.uint64, count=np.int64)
_TOKEN = RecordType(1, row=np.int64, context=np.int32, symbol=np.uint64)
_TOTAL = RecordType(
    2, row=np.int64, tokens=np.int32, known=np.int32, base=np.int64, model=np.int64
)
_TOTALS = ("row", "tokens", "known", "base", "model")

# Limit how much is unpacked at once: occurrences expand to several times their packed size.
_UNPACKED_TOGETHER_BYTES = 2**19


class SuffixTreeModel:
    """A probabilistic suffix tree trained on all texts in ``docs``.

    A context has up to ``depth`` tokens and occurs at least ``min_count`` times. Its distribution
    is smoothed towards that of its suffix, with a pseudocount of ``smoothing`` per distinct next
    token; the empty context uses additive smoothing of 0.5. A context and its suffixes are retained
    if the divergence from its suffix, summed over its occurrences, is at least ``min_divergence``
    nats. The test uses leave-one-out counts, because every sparse context would otherwise pass.

    Contexts that occur at least once per ``spacing`` bytes of text are broadcast, and the rest are
    partitioned. ``spacing`` does not affect the resulting model.

    Null texts are treated as empty and have one token. Every row is counted regardless of its id. A
    model trained on an empty table has an empty vocabulary and scores every text as 0. Each text is
    processed in full by a single worker, so memory usage grows with text length.
    """

    def __init__(
        self,
        docs: DataFrame,
        depth: int = 3,
        min_count: int = 8,
        spacing: int = 2**20,
        smoothing: float = 6.0,
        min_divergence: float = 2.0,
    ):
        if depth < 0 or min_count < 2 or smoothing <= 0:
            raise ValueError("Needed are depth >= 0, min_count >= 2 and smoothing > 0")
        corpus = Corpus.of(docs)
        self._spark = corpus.spark
        self._parts = [
            depth,
            find_frequent_ngrams(corpus, depth, spacing, min_count),
            smoothing,
        ]
        shuffle = Shuffle.for_text(corpus.spark, corpus.bytes)
        shared = self._share()
        texts = corpus.select("text")
        occurrences = texts.mapInArrow(
            partial(_emit_occurrences, shared, shuffle), PARCEL_SCHEMA
        )
        branches = store_table(
            shuffle.deliver(occurrences, partial(_count_branches, depth, min_count))
        )
        pairs = texts.mapInArrow(partial(_emit_pairs, shared, shuffle), PARCEL_SCHEMA)
        self._rare_pairs = store_table(
            shuffle.deliver(pairs, partial(_count_pairs, shared))
        ).frame
        shared.unpersist()

        distinct_counts = self._sum_per_context(lambda _, pairs: np.ones(len(pairs[0])))
        self._parts.append(distinct_counts)
        is_significant = (
            self._sum_per_context(_BroadcastModel.divergence) >= min_divergence
        )
        self._rules = self._learn_rules(branches, shuffle, min_divergence)
        branches.discard()
        (nodes, lengths, counts), bloom_filter = _sum_up_rules(self._rules)
        # Retaining a branch context also retains its suffixes in the tree.
        is_significant[nodes] = True
        tree = _BroadcastModel(*self._parts).tree
        states = _longest_retained_suffixes(tree, is_significant)
        self._parts += [states, bloom_filter]
        self.tokens = int(tree.counts[0])
        self.vocabulary = int(distinct_counts[0])
        context_counts = np.bincount(
            tree.orders[np.unique(states)], minlength=depth + 1
        )
        np.add.at(context_counts, tree.orders[nodes] + lengths, counts)
        self.contexts = context_counts.tolist()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` and two log10 probabilities for each full text.

        ``score`` uses the full model, and ``base_score`` uses only the empty context (unigrams).
        All out-of-vocabulary tokens are treated as a single vocabulary entry.
        """
        corpus = Corpus.of(docs)
        shuffle = Shuffle.for_text(corpus.spark, max(corpus.bytes, 4 * self.tokens))
        shared = self._share()
        schema = ", ".join(f"{name} long" for name in _TOTALS)

        def join_and_score(
            emit_tokens: Callable,
            table: DataFrame,
            emit_lookup: Callable,
            scorer: Callable,
        ) -> DataFrame:
            tokens = corpus.select("text").mapInArrow(
                partial(emit_tokens, shared, shuffle), PARCEL_SCHEMA
            )
            lookup = table.mapInArrow(
                partial(emit_lookup, shared, shuffle), PARCEL_SCHEMA
            )
            subtotals = shuffle.deliver(
                tokens.union(lookup), partial(scorer, shared, shuffle)
            )
            return store(shuffle.deliver(subtotals, _sum_totals, schema)).frame

        # Run the joins sequentially so their shuffle files are not on disk at the same time.
        tree_totals = join_and_score(
            _emit_tokens, self._rare_pairs, _emit_counts, _score_tokens
        )
        branch_totals = join_and_score(
            _emit_branch_tokens, self._rules, _emit_rules, _score_branch_tokens
        )
        shared.unpersist()
        sums = [F.sum(name).alias(name) for name in _TOTALS[1:]]
        totals = tree_totals.union(branch_totals).groupBy("row").agg(*sums)

        def build_columns(total: Column) -> dict[str, Column]:
            return {
                "n_tokens": total["tokens"],
                "n_known": total["known"],
                "base_score": total["base"] * COST_UNIT,
                "score": total["model"] * COST_UNIT,
            }

        return corpus.extend(store(totals), build_columns)

    def _share(self) -> Broadcast:
        return self._spark.sparkContext.broadcast(self._parts)

    def _learn_rules(
        self, branches: StoredTable, shuffle: Shuffle, min_divergence: float
    ) -> DataFrame:
        """Join branch tokens with their lower-order counts, then prune branches by divergence."""
        shared = self._share()
        queries = branches.frame.mapInArrow(
            partial(_emit_candidates, shared, shuffle), PARCEL_SCHEMA
        )
        counts = self._rare_pairs.mapInArrow(
            partial(_emit_counts, shared, shuffle), PARCEL_SCHEMA
        )
        joined = shuffle.deliver(
            queries.union(counts), partial(_attach_counts, shared, shuffle)
        )
        rules = shuffle.deliver(
            joined, partial(_prune_branches, shared, min_divergence)
        )
        stored = store_table(rules)
        shared.unpersist()
        return stored.frame

    def _sum_per_context(
        self, value: Callable[[_BroadcastModel, Columns], np.ndarray]
    ) -> np.ndarray:
        """Sum ``value`` over all (context, symbol) pairs, grouped by context node."""
        shared = self._share()
        model = _BroadcastModel(*self._parts)
        n_nodes = len(model.tree.counts)

        def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            model = _BroadcastModel(*shared.value)
            sums = np.zeros(n_nodes)
            for pairs in _read_stored_pairs(batches):
                sums += np.bincount(pairs[0], value(model, pairs), n_nodes)
            yield pa.record_batch(
                {"node": np.flatnonzero(sums), "part": sums[sums != 0]}
            )

        subtotals = self._rare_pairs.mapInArrow(sum_partition, "node long, part double")
        rare_sums = subtotals.groupBy("node").sum("part").toArrow()
        frequent_pairs = model.tree.frequent_pairs()
        shared.unpersist()
        sums = np.zeros(n_nodes)
        sums[rare_sums[0].to_numpy()] = rare_sums[1].to_numpy()
        return sums + np.bincount(
            frequent_pairs[0], value(model, frequent_pairs), n_nodes
        )


class _TokenProbabilities(NamedTuple):
    """Each token's count and its probability given the empty, backoff and full contexts."""

    count: np.ndarray
    base: np.ndarray
    shorter: np.ndarray
    whole: np.ndarray


class _PairCounts:
    """Count lookup for the rare pairs in one bucket. Missing pairs have a count of 0."""

    def __init__(self, pairs: Columns):
        self._index = pd.Index(pair_hashes(*pairs[:2]))
        self._counts = np.append(pairs[2], 0)

    def of(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._counts[self._index.get_indexer(pair_hashes(contexts, symbols))]


class _BroadcastModel:
    """The broadcast part of the model. Optional fields are supplied as training progresses."""

    def __init__(
        self,
        depth: int,
        ngrams: Columns,
        smoothing: float,
        distinct_counts: np.ndarray | None = None,
        states: np.ndarray | None = None,
        bloom_filter: np.ndarray | None = None,
    ):
        self.tree = NgramTree(depth, ngrams)
        self.smoothing = smoothing
        self.variety = distinct_counts
        self.states = states
        self.retained = bloom_filter

    def divergence(self, pairs: Columns) -> np.ndarray:
        probs = self.chances(
            pairs[0], self.counts(*pairs[:2], _PairCounts(pairs)), left_out=1
        )
        return pairs[2] * np.log(probs.whole / probs.shorter)

    def totals(self, tokens: Columns, rare_counts: _PairCounts) -> Columns:
        rows, contexts, symbols = tokens
        probs = self.chances(contexts, self.counts(contexts, symbols, rare_counts))
        costs = np.rint(np.log10([probs.base, probs.whole]) / COST_UNIT)
        return _sum_per_row(rows, np.ones(len(rows)), probs.count > 0, *costs)

    def counts(
        self, contexts: np.ndarray, symbols: np.ndarray, rare_counts: _PairCounts
    ) -> Columns:
        """Return, per suffix length, how often each token follows that suffix of its context."""
        tree = self.tree
        depths = self.tree.orders[contexts]
        counts = [self._counts(0, np.zeros_like(contexts), symbols, rare_counts)]
        for order in range(1, tree.depth + 1):
            idx = np.flatnonzero(depths >= order)
            counts.append(np.zeros(len(contexts), np.int64))
            counts[-1][idx] = self._counts(
                order, tree.cut[order][contexts[idx]], symbols[idx], rare_counts
            )
        return counts

    def chances(
        self, contexts: np.ndarray, counts: Columns, left_out: int = 0
    ) -> _TokenProbabilities:
        tree = self.tree
        count = counts[0] - left_out
        base_probs = (count + 0.5) / (
            tree.counts[0] - left_out + 0.5 * (self.variety[0] + 1)
        )
        backoff_probs = base_probs.copy()
        probs = base_probs.copy()
        depths = tree.orders[contexts]
        for order in range(1, len(counts)):
            idx = np.flatnonzero(depths >= order)
            state = tree.cut[order][contexts[idx]]
            stats = counts[order][idx], tree.counts[state], self.variety[state]
            backoff_probs[idx] = probs[idx]
            probs[idx] = smoothed_probability(
                *stats, probs[idx], self.smoothing, left_out
            )
        return _TokenProbabilities(count, base_probs, backoff_probs, probs)

    def _counts(
        self,
        order: int,
        contexts: np.ndarray,
        symbols: np.ndarray,
        rare_counts: _PairCounts,
    ) -> np.ndarray:
        nodes = self.tree.nodes_of(symbols)
        counts = self.tree.counts[self.tree.cut[order + 1][nodes]]
        idx = np.flatnonzero(self.tree.orders[nodes] <= order)
        counts[idx] = rare_counts.of(contexts[idx], symbols[idx])
        return counts


def _longest_retained_suffixes(
    tree: NgramTree, is_significant: np.ndarray
) -> np.ndarray:
    """Return each node's longest suffix that is a significant context or a suffix of one."""
    is_retained = np.zeros(len(is_significant), bool)
    is_retained[tree.cut[: tree.depth + 1, is_significant]] = True
    states = tree.cut[0]
    for suffixes in tree.cut[1:]:
        states = np.where(is_retained[suffixes], suffixes, states)
    return states


def _emit_pairs(
    shared: Broadcast, shuffle: Shuffle, batches: Batches
) -> Iterator[pa.RecordBatch]:
    tree = _BroadcastModel(*shared.value).tree
    for block in blocks(batches):
        _, contexts, symbols = tree.read(block["text"])
        is_rare = tree.is_rare(contexts, symbols)
        pairs = _per_pair(
            contexts[is_rare], symbols[is_rare], np.ones(is_rare.sum(), np.int64)
        )
        yield from _pack(shuffle, tree, _PAIR, *pairs[:2], pairs)


def _count_pairs(shared: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum pair counts and roll them up to shorter contexts, since only the longest is emitted."""
    tree, pairs = _BroadcastModel(*shared.value).tree, _PAIR.none()
    for batch in batches:
        pairs = _per_pair(*_PAIR.read(batch, after=pairs))
    levels = [pairs]
    for _ in range(tree.depth):
        contexts, symbols, counts = levels[-1]
        mask = (contexts > 0) & tree.is_rare(tree.parents[contexts], symbols)
        levels.append((tree.parents[contexts[mask]], symbols[mask], counts[mask]))
    pairs = _per_pair(*map(np.concatenate, zip(*levels)))
    # Sort by symbol so that pairs for the same word are adjacent and compress well.
    order = np.lexsort(pairs[:2])
    yield _PAIR.write(*(column[order] for column in pairs))


def _emit_counts(
    shared: Broadcast, shuffle: Shuffle, batches: Batches
) -> Iterator[pa.RecordBatch]:
    tree = _BroadcastModel(*shared.value).tree
    for pairs in _read_stored_pairs(batches):
        yield from _pack(shuffle, tree, _PAIR, *pairs[:2], pairs)


def _emit_tokens(
    shared: Broadcast, shuffle: Shuffle, batches: Batches
) -> Iterator[pa.RecordBatch]:
    model = _BroadcastModel(*shared.value)
    for block in blocks(batches):
        text_idx, contexts, symbols = model.tree.read(block["text"])
        tokens = block["row"].to_numpy()[text_idx], model.states[contexts], symbols
        is_rare = model.tree.is_rare(*tokens[1:])
        totals = model.totals(
            [column[~is_rare] for column in tokens], _PairCounts(_PAIR.none())
        )
        yield shuffle.pack(_TOTAL, totals[0], *totals)
        rare_tokens = [column[is_rare] for column in tokens]
        yield from _pack(shuffle, model.tree, _TOKEN, *rare_tokens[1:], rare_tokens)


def _score_tokens(shared: Broadcast, shuffle: Shuffle, batches: Batches) -> Batches:
    model = _BroadcastModel(*shared.value)
    pairs = _PAIR.none()
    for batch in batches:
        pairs = _PAIR.read(batch, after=pairs)
        totals = _TOTAL.read(
            batch, after=model.totals(_TOKEN.read(batch), _PairCounts(pairs))
        )
        yield shuffle.pack(_TOTAL, totals[0], *totals)


def _emit_occurrences(shared: Broadcast, shuffle: Shuffle, batches: Batches) -> Batches:
    tree = _BroadcastModel(*shared.value).tree
    record_type = occurrence_record(tree.depth, number=np.int32)
    for block in blocks(batches):
        _, nodes, symbols, *words = tree.read_beyond(block["text"])
        if len(nodes):
            groups = KeyGroups(reduce(pair_hashes, words, pair_hashes(nodes, symbols)))
            nodes, symbols, *words = map(groups.any, (nodes, symbols, *words))
            occurrences = _sort_by_symbol_kind([nodes, symbols, groups.sizes(), *words])
            yield shuffle.pack(record_type, branch_keys(occurrences), *occurrences)


def _count_branches(depth: int, min_count: int, batches: Batches) -> Batches:
    occurrences = _read_bucket(occurrence_record(depth, number=np.int32), batches)
    yield occurrence_record(depth).write(*candidates(occurrences, min_count))


def _emit_candidates(shared: Broadcast, shuffle: Shuffle, batches: Batches) -> Batches:
    """Route each candidate to a bucket that has its counts.

    Frequent pairs use the branch key to avoid hot keys, as every bucket has their counts.
    """
    tree = _BroadcastModel(*shared.value).tree
    record_type = occurrence_record(tree.depth)
    for occurrences in map(_sort_by_symbol_kind, _stored(record_type, batches)):
        shuffle_keys = np.where(
            tree.is_rare(*occurrences[:2]),
            tree.homes(*occurrences[:2]),
            branch_keys(occurrences),
        )
        yield shuffle.pack(record_type, shuffle_keys, *occurrences)


def _attach_counts(shared: Broadcast, shuffle: Shuffle, batches: Batches) -> Batches:
    model = _BroadcastModel(*shared.value)
    depth = model.tree.depth
    for rare_counts, occurrences in _iter_with_lookup(
        _PAIR, _PairCounts, occurrence_record(depth), batches
    ):
        counts = model.counts(*occurrences[:2], rare_counts)[:depth]
        yield shuffle.pack(
            occurrence_record(depth, depth),
            branch_keys(occurrences),
            *occurrences,
            *counts,
        )


def _prune_branches(
    shared: Broadcast, min_divergence: float, batches: Batches
) -> Batches:
    model = _BroadcastModel(*shared.value)
    depth = model.tree.depth
    columns = _read_bucket(occurrence_record(depth, depth), batches)
    occurrences = columns[:-depth]
    counts = columns[-depth:]
    probs = [
        model.chances(occurrences[0], counts, left_out).whole for left_out in (0, 1)
    ]
    yield RULE_RECORD.write(
        *retained_rules(occurrences, *probs, model.smoothing, min_divergence)
    )


def _sum_up_rules(rules: DataFrame) -> tuple[Columns, np.ndarray]:
    """Return retained context counts by (node, length), and a Bloom filter of those contexts.

    The filter size grows with the number of contexts, up to the broadcast limit.
    """

    def extract_contexts(n_filter_words: int, batches: Batches) -> Batches:
        for nodes, _, lengths, keys, symbols, _ in _stored(RULE_RECORD, batches):
            idx = np.flatnonzero(symbols == UNSEEN)
            columns = [
                nodes[idx],
                lengths[idx],
                *filter_bits(keys[idx], n_filter_words),
            ]
            yield pa.record_batch(columns, names=["node", "length", "place", "bits"])

    def read_contexts(n_filter_words: int = 1) -> DataFrame:
        schema = "node int, length byte, place int, bits long"
        return rules.mapInArrow(partial(extract_contexts, n_filter_words), schema)

    counts_table = read_contexts().groupBy("node", "length").count().toArrow()
    context_counts = [column.to_numpy() for column in counts_table.columns]
    n_filter_words = filter_words(
        int(context_counts[2].sum()), broadcast_limit(rules.sparkSession)
    )
    bitmasks = (
        read_contexts(n_filter_words).groupBy("place").agg(bit_or("bits")).toArrow()
    )
    bloom_filter = np.zeros(n_filter_words, np.int64)
    bloom_filter[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return context_counts, bloom_filter


def _emit_rules(_: Broadcast, shuffle: Shuffle, batches: Batches) -> Batches:
    for rules in _stored(RULE_RECORD, batches):
        yield shuffle.pack(RULE_RECORD, pair_hashes(*rules[:2]), *rules)


def _emit_branch_tokens(
    shared: Broadcast, shuffle: Shuffle, batches: Batches
) -> Batches:
    model = _BroadcastModel(*shared.value)
    for block in blocks(batches):
        text_idx, nodes, symbols, *words = model.tree.read_beyond(block["text"])
        if len(nodes):
            tokens = nodes, symbols, block["row"].to_numpy()[text_idx], *words
            queries = _sort_by_symbol_kind(
                prefilter_occurrences(tokens, model.retained)
            )
            yield shuffle.pack(
                occurrence_record(len(words)), branch_keys(queries), *queries
            )


def _score_branch_tokens(
    shared: Broadcast, shuffle: Shuffle, batches: Batches
) -> Batches:
    depth, *_ = shared.value
    for rules, tokens in _iter_with_lookup(
        RULE_RECORD, RuleIndex, occurrence_record(depth), batches
    ):
        rows, costs = _sum_per_row(tokens[2], rules.costs(tokens))
        zeros = np.zeros_like(rows)
        yield shuffle.pack(_TOTAL, rows, rows, zeros, zeros, zeros, costs)


def _sum_totals(batches: Batches) -> Iterator[pa.RecordBatch]:
    totals = _sum_per_row(*_TOTAL.none())
    for batch in batches:
        totals = _sum_per_row(*_TOTAL.read(batch, after=totals))
    yield pa.record_batch(totals, names=_TOTALS)


def _pack(
    shuffle: Shuffle,
    tree: NgramTree,
    record_type: RecordType,
    contexts: np.ndarray,
    symbols: np.ndarray,
    columns: Columns,
) -> Iterator[pa.RecordBatch]:
    """Pack node ids separately from word hashes, since mixing them hurts compression."""
    shuffle_keys = tree.homes(contexts, symbols)
    is_node_id = tree.nodes_of(symbols) > 0
    for idx in map(np.flatnonzero, (is_node_id, ~is_node_id)):
        yield shuffle.pack(
            record_type, shuffle_keys[idx], *(column[idx] for column in columns)
        )


def _sort_by_symbol_kind(occurrences: Columns) -> Columns:
    """Sort occurrences by which of their symbols are hashes, so that node ids compress well."""
    sort_key = np.zeros(len(occurrences[0]), np.uint8)
    for symbols in (occurrences[1], *occurrences[3:]):
        sort_key = 3 * sort_key + (symbols > 0) + is_hash(symbols)
    order = np.argsort(sort_key, kind="stable")
    return [column[order] for column in occurrences]


def _iter_with_lookup(
    known: RecordType, build_lookup: Callable, query_type: RecordType, batches: Batches
) -> Iterator[tuple]:
    """Build a lookup from a bucket's ``known`` records and yield it with each chunk of queries."""
    chunks, lookup = [], None
    for batch in _slice_batches(batches):
        if lookup is None:
            chunks.append(known.read(batch))
        columns = query_type.read(batch)
        if len(columns[0]):
            lookup = lookup or build_lookup(
                [np.concatenate(column) for column in zip(*chunks)]
            )
            yield lookup, columns


def _read_bucket(record_type: RecordType, batches: Batches) -> Columns:
    return [
        np.concatenate(column)
        for column in zip(*map(record_type.read, _slice_batches(batches)))
    ]


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        step = max(1, len(batch) * _UNPACKED_TOGETHER_BYTES // batch.nbytes)
        yield from (batch.slice(start, step) for start in range(0, len(batch), step))


def _stored(record_type: RecordType, batches: Batches) -> Iterator[Columns]:
    return (
        record_type.read(batch.slice(row, 1))
        for batch in batches
        for row in range(len(batch))
    )


def _read_stored_pairs(batches: Batches) -> Iterator[Columns]:
    """Read pairs one bucket at a time. Each pair is co-located with all of its rare suffixes."""
    return _stored(_PAIR, batches)


def _per_pair(contexts: np.ndarray, symbols: np.ndarray, counts: np.ndarray) -> Columns:
    groups = KeyGroups(pair_hashes(contexts, symbols))
    return groups.any(contexts), groups.any(symbols), groups.sum(counts)


def _sum_per_row(rows: np.ndarray, *values: np.ndarray) -> Columns:
    groups = KeyGroups(rows)
    return [groups.keys, *map(groups.sum, values)]

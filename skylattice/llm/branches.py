"""Per-bucket processing of suffix tree contexts that are too numerous to broadcast.

A *branch* is a rare context whose suffix is a node of the ``NgramTree``, plus all longer contexts
that end in it. Each branch is counted and pruned within a single bucket; because it is rare, it is
never a hot key.

An occurrence in a branch consists of the node, the token's symbol, a number (a count in training,
the row index in scoring) and the words preceding the node, nearest first, padded with 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from skylattice.llm.arrays import KeyGroups, pair_hashes
from skylattice.llm.parcels import Columns, RecordType

# Log probabilities are summed as integer multiples of this unit, so sums are order-independent.
COST_UNIT = -(2.0**-32)

# A token's cost in a retained context, minus its cost in that context's suffix. ``word`` is the
# nearest of the ``length`` context words that precede the node.
RULE_RECORD = RecordType(
    0,
    node=np.int32,
    word=np.uint64,
    length=np.int8,
    context=np.uint64,
    symbol=np.uint64,
    cost=np.int64,
)

# Sentinel symbol for a context's backoff rule, which covers all tokens never seen after it.
UNSEEN = 0

# At this many contexts per 64-bit word, the Bloom filter's false positive rate is under 2%.
_CONTEXTS_PER_WORD = 4


def occurrence_record(
    depth: int, num_counts: int = 0, number: type = np.int64
) -> RecordType:
    """Build the record type for an occurrence, with ``num_counts`` trailing count fields."""
    fields = {f"word{offset}": np.uint64 for offset in range(depth)}
    fields |= {f"count{order}": np.int64 for order in range(num_counts)}
    return RecordType(1, node=np.int32, symbol=np.uint64, number=number, **fields)


def branch_keys(occurrences: Columns) -> np.ndarray:
    """Return the hash of the branch that each occurrence belongs to."""
    return pair_hashes(occurrences[0], occurrences[3])


def smoothed_probability(
    token_count: np.ndarray,
    total: np.ndarray,
    num_distinct: np.ndarray,
    backoff_prob: np.ndarray,
    smoothing: float,
    left_out: int = 0,
) -> np.ndarray:
    """Return a token's probability in a context, interpolated with that in the context's suffix."""
    weight = smoothing * (num_distinct - left_out * (token_count == left_out))
    return (token_count - left_out + weight * backoff_prob) / (
        total - left_out + weight
    )


def candidates(occurrences: Columns, min_count: int) -> Columns:
    """Aggregate complete branches by token and longest context seen at least ``min_count`` times."""
    nodes, symbols, counts, *words = occurrences
    keys = nodes.astype(np.uint64)
    idx = np.arange(len(nodes))
    context_words = np.zeros((len(words), len(nodes)), np.uint64)
    for word, context_word in zip(words, context_words):
        idx = idx[word[idx] > 0]
        extended_keys = pair_hashes(keys[idx], word[idx])
        groups = KeyGroups(extended_keys)
        is_frequent = (groups.sum(counts[idx]) >= min_count)[groups.of]
        idx = idx[is_frequent]
        keys[idx], context_word[idx] = extended_keys[is_frequent], word[idx]
    idx = np.flatnonzero(context_words[0])
    groups = KeyGroups(pair_hashes(symbols[idx], keys[idx]))
    # Sort by context so that the records compress well.
    order = np.argsort(groups.any(keys[idx]))
    row_idx = groups.any(idx)[order]
    return [
        nodes[row_idx],
        symbols[row_idx],
        groups.sum(counts[idx])[order],
        *(word[row_idx] for word in context_words),
    ]


def retained_rules(
    occurrences: Columns,
    node_probs: np.ndarray,
    node_probs_loo: np.ndarray,
    smoothing: float,
    min_divergence: float,
) -> Columns:
    """Return the rules for contexts that reach ``min_divergence`` or are a suffix of one that does.

    ``occurrences`` holds the candidates of complete branches. ``node_probs`` holds their token
    probabilities given only the node, and ``node_probs_loo`` the leave-one-out (LOO) equivalents,
    which exclude the occurrence itself from the counts.
    """
    nodes, symbols, counts, *words = occurrences
    active, levels = (np.arange(len(nodes)), nodes, node_probs, node_probs_loo), []
    for word in words:
        extendable_idx = np.flatnonzero(word[active[0]])
        idx, keys, backoff_probs, backoff_probs_loo = (
            column[extendable_idx] for column in active
        )
        keys = pair_hashes(keys, word[idx])
        weights = counts[idx]
        contexts = KeyGroups(keys)
        pairs = KeyGroups(pair_hashes(symbols[idx], keys))
        total = contexts.sum(weights)
        num_distinct = np.bincount(pairs.any(contexts.of))
        count_stats = (
            pairs.sum(weights)[pairs.of],
            total[contexts.of],
            num_distinct[contexts.of],
        )
        probs = smoothed_probability(*count_stats, backoff_probs, smoothing)
        probs_loo = smoothed_probability(
            *count_stats, backoff_probs_loo, smoothing, left_out=1
        )
        divergence = np.bincount(
            contexts.of, weights * np.log(probs_loo / backoff_probs_loo)
        )
        seen_ratios = pairs.any(probs / backoff_probs)
        unseen_ratios = smoothed_probability(0, total, num_distinct, 1.0, smoothing)
        levels.append(
            (
                idx,
                contexts,
                pairs,
                seen_ratios,
                unseen_ratios,
                divergence >= min_divergence,
            )
        )
        active = idx, keys, probs, probs_loo

    rule_batches = []
    is_retained = np.zeros(len(nodes), bool)
    for length in range(len(levels), 0, -1):
        idx, contexts, pairs, seen_ratios, unseen_ratios, meets_threshold = levels.pop()
        is_retained[idx] = (meets_threshold | (contexts.sum(is_retained[idx]) > 0))[
            contexts.of
        ]
        keys = contexts.keys[contexts.of]
        for groups, ratios, rule_symbols in (
            (contexts, unseen_ratios, np.full_like(symbols, UNSEEN)),
            (pairs, seen_ratios, symbols),
        ):
            retained = np.flatnonzero(groups.any(is_retained[idx]))
            row_idx = groups.any(idx)[retained]
            context = groups.any(keys)[retained]
            lengths = np.full(len(row_idx), length)
            costs = np.rint(np.log10(ratios[retained]) / COST_UNIT)
            rule_batches.append(
                (
                    nodes[row_idx],
                    words[0][row_idx],
                    lengths,
                    context,
                    rule_symbols[row_idx],
                    costs,
                )
            )
    rules = [np.concatenate(column) for column in zip(*rule_batches)]
    order = np.argsort(rules[3])
    return [column[order] for column in rules]


def filter_words(num_contexts: int, max_bytes: int) -> int:
    """Return the Bloom filter size in 64-bit words for ``num_contexts``, up to ``max_bytes``."""
    return max(1, min(num_contexts // _CONTEXTS_PER_WORD, max_bytes // 8))


def filter_bits(
    context_hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and two-bit mask for each context hash."""
    one = np.uint64(1)
    masks = one << (context_hashes >> 58) | one << (context_hashes >> 52 & 63)
    return (context_hashes % num_words).astype(np.int32), masks.view(np.int64)


def prefilter_occurrences(occurrences: Columns, bloom_filter: np.ndarray) -> Columns:
    """Truncate each context to its longest match in ``bloom_filter``; drop unmatched occurrences.

    The filter of retained contexts only reduces shuffle volume. An undersized filter gives more
    false positives, but the rules still determine the result.
    """
    nodes, symbols, rows, *words = occurrences
    keys, idx = nodes, np.arange(len(nodes))
    lengths = np.zeros(len(nodes), np.int8)
    for word in words:
        keys = pair_hashes(keys, word[idx])
        filter_idx, masks = filter_bits(keys, len(bloom_filter))
        matches = np.flatnonzero(bloom_filter[filter_idx] & masks == masks)
        keys, idx = keys[matches], idx[matches]
        lengths[idx] += 1
    idx = np.flatnonzero(lengths)
    context_words = (
        word[idx] * (offset < lengths[idx]) for offset, word in enumerate(words)
    )
    return [nodes[idx], symbols[idx], rows[idx], *context_words]


class RuleIndex:
    """Lookup index over the rules for one bucket's retained contexts."""

    def __init__(self, rules: Columns):
        *_, contexts, symbols, costs = rules
        is_unseen = symbols == UNSEEN
        self._contexts = pd.Index(contexts[is_unseen])
        self._unseen_costs = costs[is_unseen]
        self._pairs = pd.Index(pair_hashes(symbols, contexts))
        self._costs = costs

    def costs(self, occurrences: Columns) -> np.ndarray:
        """Return the cost that each token's branch adds to its cost given only the node."""
        keys, symbols, _, *words = occurrences
        idx, costs = np.arange(len(keys)), np.zeros(len(keys), np.int64)
        for word in words:
            keys = pair_hashes(keys, word[idx])
            context_idx = self._contexts.get_indexer(keys)
            idx, keys, context_idx = (
                column[context_idx >= 0] for column in (idx, keys, context_idx)
            )
            pair_idx = self._pairs.get_indexer(pair_hashes(symbols[idx], keys))
            costs[idx] += np.where(
                pair_idx >= 0, self._costs[pair_idx], self._unseen_costs[context_idx]
            )
        return costs

"""Tests for the suffix-tree model against a dict-based reference and on held-out texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest

from skylattice.llm import queries, suffix_tree
from skylattice.llm.branches import RULE_RECORD, filter_bits
from skylattice.llm.suffix_tree import SuffixTreeModel
from skylattice.plans.sizing import BROADCAST_BYTES, settings
from tests.llm.samples import (
    check_passthrough_and_collect,
    lower,
    build_edge_case_tables,
    create_texts_df,
    words_of,
)
from tests.support import assert_same_rows, collect_rows

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts, depth=3, min_count=8, smoothing=6.0, min_divergence=2.0):
        self.depth, self.smoothing = depth, smoothing
        self.followers = defaultdict(Counter)
        for context, token in (event for text in texts for event in self.events(text)):
            for start in range(len(context) + 1):
                self.followers[context[start:]][token] += 1
        self.retained = {()}
        for context, counts in self.followers.items():
            is_candidate = context and counts.total() >= min_count
            if is_candidate and self.divergence(context) >= min_divergence:
                self.retained |= {context[start:] for start in range(len(context))}

    def events(self, text):
        tokens = (START, *words_of(lower(text)), END)
        return [
            (tokens[max(i - self.depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context, token, left_out=0):
        counts = self.followers[context]
        count = counts[token] - left_out
        total = counts.total() - left_out
        if not context:
            return (count + 0.5) / (total + 0.5 * (len(counts) + 1))
        weight = self.smoothing * (len(counts) - (left_out and not count))
        return (count + weight * self.chance(context[1:], token, left_out)) / (
            total + weight
        )

    def divergence(self, context):
        return sum(
            count
            * log(self.chance(context, token, 1) / self.chance(context[1:], token, 1))
            for token, count in self.followers[context].items()
        )

    def score(self, text):
        events = self.events(text)
        base_score = 0.0
        score = 0.0
        for context, token in events:
            while context not in self.retained:
                context = context[1:]
            base_score += log10(self.chance((), token))
            score += log10(self.chance(context, token))
        return (
            len(events),
            sum(token in self.followers[()] for _, token in events),
            base_score,
            score,
        )


def phrases(seed: int) -> str:
    """Generate text where the word before "b c" predicts the next and noise predicts nothing."""
    rng = random.Random(seed)
    parts = [
        "a b c d",
        "X B c y",
        "e c f",
        "noise",
        *(f"rare{rng.randrange(99)}" for _ in "12"),
    ]
    return " ".join(rng.choices(parts, k=rng.randrange(12)))


def test_scores_match_reference_model(spark, either_way):
    train_rows = [(n, phrases(n)) for n in range(150)] + [(None, None), (0, phrases(0))]
    eval_rows = [(n, phrases(n)) for n in range(140, 170)] + [
        (None, "never SEEN b c"),
        (1, None),
    ]
    reference = ReferenceModel([text for _, text in train_rows])
    model = SuffixTreeModel(create_texts_df(spark, train_rows))
    assert ("x", "b", "c") in reference.retained and (
        "noise",
        "a",
        "b",
    ) not in reference.retained
    assert model.contexts == [
        sum(len(c) == depth for c in reference.retained) for depth in range(4)
    ]
    columns = "doc_id", "n_tokens", "n_known", "base_score", "score"
    actual = check_passthrough_and_collect(
        model.score(create_texts_df(spark, eval_rows)), *columns
    )
    assert_same_rows(
        actual, [(doc_id, *reference.score(text)) for doc_id, text in eval_rows]
    )


def assert_same_model(spark, train_texts, eval_texts, spacing, **options):
    reference = ReferenceModel(train_texts, **options)
    train_df = create_texts_df(spark, list(enumerate(train_texts)))
    model = SuffixTreeModel(train_df, spacing=spacing, **options)
    length_counts = Counter(map(len, reference.retained))
    assert model.contexts == [
        length_counts[length] for length in range(reference.depth + 1)
    ]
    columns = "doc_id", "n_tokens", "n_known", "base_score", "score"
    actual = check_passthrough_and_collect(
        model.score(create_texts_df(spark, list(enumerate(eval_texts)))), *columns
    )
    assert_same_rows(
        actual, [(n, *reference.score(text)) for n, text in enumerate(eval_texts)]
    )


def test_contexts_too_rare_to_broadcast_are_evaluated_and_used(spark, either_way):
    train_texts = [*map(phrases, range(150)), None]
    assert sum(map(len, train_texts[:-1])) / 30 > 8
    eval_texts = [*map(phrases, range(140, 170)), "never SEEN b c", "a b c never", None]
    assert_same_model(spark, train_texts, eval_texts, spacing=30)


@pytest.mark.parametrize("spacing, depth", [(1, 3), (1, 0), (200, 5)])
def test_spacing_does_not_change_the_model(spark, spacing, depth):
    texts = list(map(phrases, range(170)))
    assert_same_model(
        spark, texts[:150], texts[140:], spacing, depth=depth, min_count=3
    )


def test_rare_context_retains_broadcast_suffix_below_min_divergence(spark):
    train_texts = ["x a y"] * 10 + ["a a a z", "z z a", "a", "z", ""] * 40
    reference = ReferenceModel(train_texts, depth=2, min_divergence=15)
    assert reference.divergence(("a",)) < 15 <= reference.divergence(("x", "a"))
    eval_texts = ["x a y", "x a z", "q a z"]
    assert_same_model(
        spark, train_texts, eval_texts, spacing=5, depth=2, min_divergence=15
    )


def test_saturated_bloom_filter_does_not_change_scores(spark, monkeypatch):
    original_sum_up_rules = suffix_tree._sum_up_rules

    def summarize_with_saturated_filter(rules_df):
        sizes, bloom_filter = original_sum_up_rules(rules_df)
        return sizes, bloom_filter | -1

    monkeypatch.setattr(suffix_tree, "_sum_up_rules", summarize_with_saturated_filter)
    texts = list(map(phrases, range(170)))
    assert_same_model(spark, texts[:150], texts[140:], spacing=30)


@pytest.mark.parametrize("count", [2_000, 200_000])
def test_bloom_filter_scales_with_context_count_up_to_broadcast_limit(spark, count):
    contexts, absent_keys = np.random.default_rng(0).integers(
        0, 2**64, (2, count), np.uint64
    )
    zeros = np.zeros(count, np.int64)
    batch = RULE_RECORD.write(zeros, zeros, zeros + 1, contexts, zeros, zeros)
    rules_df = spark.createDataFrame(pa.Table.from_batches([batch]))

    def get_hit_rate(bloom_filter, keys):
        indices, masks = filter_bits(keys, len(bloom_filter))
        return np.mean(bloom_filter[indices] & masks == masks)

    _, default_filter = suffix_tree._sum_up_rules(rules_df)
    assert (
        get_hit_rate(default_filter, contexts) == 1
        and get_hit_rate(default_filter, absent_keys) < 0.03
    )
    with settings(spark, {BROADCAST_BYTES: "800"}):
        _, capped_filter = suffix_tree._sum_up_rules(rules_df)
    assert default_filter.nbytes == 2 * count and capped_filter.nbytes == 800
    assert get_hit_rate(capped_filter, contexts) == 1


def test_probabilities_sum_to_one_for_each_context():
    reference = ReferenceModel(map(phrases, range(50)))
    tokens = [*reference.followers[()], "any unknown token"]
    for context in reference.retained:
        assert sum(
            reference.chance(context, token) for token in tokens
        ) == pytest.approx(1)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    scores_df = SuffixTreeModel(create_texts_df(spark, [])).score(
        create_texts_df(spark, [(1, "a b")])
    )
    assert check_passthrough_and_collect(scores_df, "n_tokens", "n_known", "score") == [
        (3, 0, 0.0)
    ]


def test_query_counts_tokens_from_training_folds_only(spark, odd_corpus_dir):
    docs = [
        (
            n,
            n is not None and zlib.crc32(str(n).encode()) % 5 == 1,
            [*words_of(lower(text)), END],
        )
        for n, text, *_ in build_edge_case_tables()["documents"]
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in docs:
        base_score = sum(
            log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected.append((doc_id, held_out, len(tokens), n_known, total, base_score))
    actual = collect_rows(queries.language_model_scores(spark, odd_corpus_dir))
    assert_same_rows([row[:6] for row in actual], expected)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir).filter("held_out")
    base_score, score = scores_df.selectExpr("sum(base_score)", "sum(score)").first()
    assert 0.98 * base_score < score < 0

"""Tests for source mixing: target sizes against a reference, and sampled copy counts."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest

from skylattice.llm import queries
from skylattice.llm.mixing import (
    MixingConfig,
    mix_sources,
    build_mixing_plan,
    compute_sampling_rates,
)
from tests.llm.samples import (
    check_passthrough_and_collect,
    build_edge_case_tables,
    with_clashes,
    words_of,
)
from tests.support import as_dict, assert_same_rows, frame, collect_rows

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_mix_targets(
    sizes: dict, weights: dict, budget: float = 1, max_repeats: float = 3
) -> dict:
    targets = {}
    remaining_budget = budget * sum(sizes.values())
    while pending := sizes.keys() - targets.keys():
        unit_share = remaining_budget / sum(weights[name] for name in pending)
        capped = [
            name
            for name in pending
            if unit_share * weights[name] > max_repeats * sizes[name]
        ]
        for name in capped or pending:
            targets[name] = min(unit_share * weights[name], max_repeats * sizes[name])
            remaining_budget -= targets[name]
    return targets


def test_query_assigns_weights_in_code_point_order_with_nulls_last(
    spark, odd_corpus_dir
):
    docs = build_edge_case_tables()["documents"]
    sizes = Counter()
    for _, text, _, source, _ in docs:
        sizes[source] += len(words_of(text))
    targets = reference_mix_targets(
        sizes, dict(zip(["", "Books", "código", "web", None], [5, 2, 1, 5, 2]))
    )
    actual = collect_rows(queries.source_mix(spark, odd_corpus_dir))
    expected = [
        (doc_id, len(words_of(text)), sizes[src], float(targets[src]))
        for doc_id, text, _, src, _ in docs
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(
        sampled_size in (0, size, 2 * size, 3 * size)
        for _, size, _, _, sampled_size, *_ in actual
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark, as_if_large):
    sizes = {f"s{n:02}": n**3 for n in range(40)}
    rates = compute_sampling_rates(
        frame(spark, sizes.items(), "source string, size long"), MixingConfig((5, 2, 1))
    )
    expected = reference_mix_targets(sizes, dict(zip(sizes, cycle([5, 2, 1]))))
    assert as_dict(rates.frame, "source", "target") == pytest.approx(expected)


def test_budget_exceeding_all_caps_is_left_unused(spark):
    sizes_df = frame(
        spark, [("a", 10), (None, 4), ("unlisted", 9)], "source string, size long"
    )
    rates = compute_sampling_rates(
        sizes_df, MixingConfig({"a": 1, None: 9}, budget=50, max_repeats=2)
    )
    assert as_dict(rates.frame, "source", "target") == {"a": 20, None: 8, "unlisted": 0}


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark, either_way, capsys):
    rows = [(n, "two words", "hot" if n < 1500 else None) for n in range(2000)]
    docs_df = frame(spark, rows, DOCS_SCHEMA)
    config = MixingConfig({"hot": 3, None: 5})
    mixed_df = mix_sources(
        with_clashes(docs_df).selectExpr("*", "map(1, 2) AS unhashable"), config
    )
    copies = check_passthrough_and_collect(mixed_df, "doc_id", "copy")
    counts = Counter(doc_id for doc_id, _ in copies)
    assert sorted(copies) == [
        (n, copy) for n in sorted(counts) for copy in range(counts[n])
    ]
    for ids, expected_counts, total in (
        (range(1500), {0, 1}, 750),
        (range(1500, 2000), {2, 3}, 1250),
    ):
        assert {counts[n] for n in ids} == expected_counts
        assert sum(counts[n] for n in ids) == pytest.approx(total, abs=60)
    assert (
        Counter(
            as_dict(
                build_mixing_plan(docs_df.repartition(5), config), "doc_id", "copies"
            )
        )
        == counts
    )
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixingConfig((1, -1))

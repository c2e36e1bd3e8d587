"""Tests for substring deduplication against hand-computed results."""

from __future__ import annotations

import numpy as np

from skylattice.llm.substrings import _deduplicate_windows, remove_repeated_passages
from tests.llm.samples import (
    check_passthrough_and_collect,
    generate_text,
    create_texts_df,
)
from tests.support import assert_same_rows


def test_repeated_windows_merge_into_maximal_spans(spark, either_way):
    cases = [
        (1, "p a b c d q e f g", "p q", [(1, 4), (6, 3)]),
        (2, "a\tb  c\nd e f g", "", [(0, 7)]),
        (3, "A b c r", "A b c r", []),
        (4, "x y z s x y z", "s", [(0, 3), (4, 3)]),
        (5, "o o o", "o o o", []),
        (6, "u u u u", "", [(0, 4)]),
        (7, "h e f g i j", "h i j", [(1, 3)]),
        (8, "h i j", "h i j", []),
        (9, " a  b ", "a b", []),
        (10, "c", "c", []),
        (11, None, "", []),
        (None, "k l m", "", [(0, 3)]),
        (None, "k l m", "", [(0, 3)]),
    ]
    docs_df = create_texts_df(spark, [case[:2] for case in cases])
    deduped_df = remove_repeated_passages(docs_df, window=3, single_spaces=True)
    actual = check_passthrough_and_collect(
        deduped_df, "doc_id", "text", "removed", "n_removed"
    )
    assert_same_rows(
        [
            (n, text, [(*span.values(),) for span in spans], n_removed)
            for n, text, spans, n_removed in actual
        ],
        [
            (n, text, spans, sum(length for _, length in spans))
            for n, _, text, spans in cases
        ],
    )


def test_removes_frequent_passage_including_at_end_of_large_document(spark):
    passage = generate_text(0, 55)
    large_text = generate_text(1, 900_000)
    rows = [(n, f"start{n}\n{passage} end{n}") for n in range(300)] + [
        (300, f"{large_text} {passage}")
    ]
    actual = dict(
        check_passthrough_and_collect(
            remove_repeated_passages(create_texts_df(spark, rows)), "doc_id", "text"
        )
    )
    assert actual == {n: f"start{n}\nend{n}" for n in range(300)} | {
        300: f"{large_text} "
    }


def test_duplicate_windows_require_matching_secondary_hash():
    hashes = np.array([7, 7, 7], np.uint64)
    secondary_hashes = np.array([1, 2, 1], np.uint32)
    _, (rows, _, _) = _deduplicate_windows(
        3, hashes, secondary_hashes, np.arange(3), np.zeros(3, np.int32)
    )
    assert sorted(rows) == [0, 2]

"""Tests for cuckoo filters and for document inserts and deletes in the line index."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from skylattice.llm import lines
from skylattice.llm.cuckoo import CuckooFilter
from skylattice.llm.lines import LineIndex, CommonLineThresholds, remove_common_lines
from tests.llm.samples import check_passthrough_and_collect, create_texts_df
from tests.support import assert_same_rows, frame

RULE = CommonLineThresholds(min_length=4, min_documents=3)


def test_filter_has_no_false_negatives_and_few_false_positives():
    cuckoo_filter = CuckooFilter.holding(np.arange(8000))
    assert cuckoo_filter.insert(np.arange(8000, 15_000))
    cuckoo_filter.delete(np.arange(0, 15_000, 2))
    assert CuckooFilter(bytes(cuckoo_filter)).contains(np.arange(1, 15_000, 2)).all()
    assert cuckoo_filter.contains(np.arange(0, 200_000, 2)).mean() < 0.001
    cuckoo_filter.delete(np.arange(1, 15_000, 2))
    assert not any(bytes(cuckoo_filter))


def test_filter_insert_reports_overflow():
    assert not CuckooFilter.holding(np.arange(3)).insert(np.arange(3, 100))


def test_keeps_common_line_only_in_document_with_max_id(spark, as_if_large):
    cases = [(n, f"Hot line\nown {n}", f"own {n}", 2, 1) for n in range(40)] + [
        (40, " hot LINE\r\nÉÉÉÉ\nHot line", " hot LINE\r\nÉÉÉÉ\nHot line", 3, 0),
        (None, "hot line", "", 1, 1),
        (-1, "éééé\nééé\nhot  line\n", "éééé\nééé\nhot  line\n", 4, 0),
        (-2, "éééé\nééé", "éééé\nééé", 2, 0),
        (-2, "éééé\nééé", "éééé\nééé", 2, 0),
        (-3, "ééé", "ééé", 1, 0),
        (-4, None, "", 1, 0),
    ]
    cleaned_df = remove_common_lines(
        create_texts_df(spark, [case[:2] for case in cases]), RULE
    )
    actual = check_passthrough_and_collect(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped"
    )
    assert_same_rows(actual, [(case[0], *case[2:]) for case in cases])


def test_delete_reverts_insert(spark, tmp_path, monkeypatch):
    shared_lines = "\n".join(f"line {n}" for n in range(60))
    texts = {
        1: "menu\nfoot",
        2: f"menu\nfoot\n{shared_lines}",
        3: f"menu\n{shared_lines}",
    }
    texts[4] = texts[2]

    def create_docs_df(*ids):
        return create_texts_df(spark, [(doc_id, texts[doc_id]) for doc_id in ids])

    def reopen_and_clean(*ids):
        reopened = LineIndex(spark, str(tmp_path), RULE)
        return dict(
            check_passthrough_and_collect(
                reopened.clean(create_docs_df(*ids)), "doc_id", "text"
            )
        )

    index = LineIndex(spark, str(tmp_path), RULE, shards=2)
    index.insert(create_docs_df(1, 2, 3))
    before = reopen_and_clean(1, 2, 3)
    assert before == {1: "foot", 2: f"foot\n{shared_lines}", 3: texts[3]}
    index.insert(create_docs_df(3, 4))
    assert reopen_and_clean(1, 2, 3, 4) == {1: "", 2: "", 3: "", 4: texts[4]}

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lines.LineIndex, "_changed_filters", lambda *_: 1 / 0)
        index.delete(create_docs_df(1))
    index.delete(frame(spark, [(4,), (4,), (99,), (None,)], "doc_id long"))
    assert reopen_and_clean(1, 2, 3) == before
    index.delete(create_docs_df(3))
    assert reopen_and_clean(1, 2) == {1: texts[1], 2: texts[2]}
    with pytest.raises(ValueError):
        LineIndex(spark, str(tmp_path), CommonLineThresholds())


def test_incremental_update_writes_only_changed_rows(spark, tmp_path):
    shared_lines = "\n".join(f"line {n}" for n in range(200))
    rows = [
        (1, f"menu\n{shared_lines}"),
        (2, f"menu\n{shared_lines}"),
        (3, shared_lines),
        (4, "menu\nline 7\nits own"),
    ]
    index = LineIndex(spark, str(tmp_path), RULE, shards=8)
    index.insert(create_texts_df(spark, rows[:3]))
    index.insert(create_texts_df(spark, rows[3:]))
    row_counts = [
        [
            pq.read_table(version_dir / table).num_rows
            for table in ("references", "common", "filters")
        ]
        for version_dir in sorted(tmp_path.glob("0*"))
    ]
    assert row_counts == [[602, 200, 8], [3, 2, 1]]
    dropped_counts = check_passthrough_and_collect(
        index.clean(create_texts_df(spark, rows)), "doc_id", "n_dropped"
    )
    assert dict(dropped_counts) == {1: 201, 2: 201, 3: 1, 4: 0}

"""Per-stage and end-to-end tests for the corpus pipeline on synthetic documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from skylattice.llm.queries import read
from skylattice.llm.storage import store
from tests.llm.samples import check_passthrough_and_collect, with_clashes
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark, odd_corpus_dir):
    docs_df = with_clashes(read(spark, odd_corpus_dir, "documents"))
    docs_df = docs_df.selectExpr("*", "'mine' AS copy", "'mine' AS n_lines")
    input_dtypes = docs_df.dtypes
    columns = ("doc_id", "text", "n_chars")
    snapshots = [Counter(check_passthrough_and_collect(docs_df, *columns))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, odd_corpus_dir)).frame
        assert docs_df.dtypes == input_dtypes
        snapshots.append(Counter(check_passthrough_and_collect(docs_df, *columns)))
    raw, non_toxic, line_deduped, deduped, mixed = snapshots

    def count_ids(rows: Counter) -> Counter:
        return Counter(doc_id for doc_id, *_ in rows.elements())

    assert (
        count_ids(raw - non_toxic) == Counter(range(100, 400, 4)) and non_toxic <= raw
    )
    assert (
        count_ids(non_toxic - line_deduped)
        == count_ids(line_deduped - non_toxic)
        == Counter([None, 12, 13])
    )
    assert all(
        n_chars == len(text) and "rights" not in text
        for _, text, n_chars in line_deduped - non_toxic
    )
    assert (
        count_ids(line_deduped - deduped) == Counter([5, 7, 7, 9, 10])
        and deduped <= line_deduped
    )
    assert mixed.keys() < deduped.keys() and max(mixed.values()) == 3
    first_chunks_df = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, odd_corpus_dir
    ).filter("piece = 0")
    assert Counter(row[0] for row in collect_rows(first_chunks_df)) == count_ids(mixed)
    packed_df = corpus_pipeline.run(spark, odd_corpus_dir).filter("piece = 0")
    assert Counter(row[0] for row in collect_rows(packed_df)) == count_ids(mixed)


def test_pipeline_handles_empty_corpus(spark, empty_corpus_dir):
    packed_df = corpus_pipeline.run(spark, empty_corpus_dir)
    assert collect_rows(packed_df) == [] and "sequence_id" in packed_df.columns

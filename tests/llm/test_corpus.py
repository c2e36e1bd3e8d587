"""Tests for joining per-document results back to their source documents."""

from __future__ import annotations

from skylattice.llm.corpus import Corpus
from skylattice.llm.storage import store
from tests.support import collect_rows, count_shuffled_rows


def test_unmatched_documents_bypass_shuffle(spark, as_if_large):
    ids = spark.range(-1000, 1000)
    corpus = Corpus.of(
        ids.selectExpr("id AS doc_id", "'text' AS text", "'mine' AS _bitmap")
    )
    results = store(ids.filter("id % 100 = 0").selectExpr("id AS row", "-id AS value"))
    extended_df = corpus.extend(
        results, lambda result: {"text": result["value"]}, sparse=True
    )
    shuffled_before = count_shuffled_rows(spark)
    rows = sorted(collect_rows(extended_df))
    assert count_shuffled_rows(spark) - shuffled_before == 2 * results.rows
    assert rows == [(n, None if n % 100 else -n, "mine") for n in range(-1000, 1000)]

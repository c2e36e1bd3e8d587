"""Tests that queries match their DuckDB reference SQL and handle empty tables."""

from __future__ import annotations

from itertools import product

import duckdb
import pytest

from skylattice.llm import queries, queries_sql
from tests.llm.samples import SCHEMAS
from tests.support import assert_same_rows, collect_rows

QUERIES_WITH_SQL = [
    "substring_dedup",
    "line_dedup",
    "jaccard_components",
    "exact_dedup",
    "nearest_vectors",
    "infilled_texts",
    "embedding_dedup",
]
OTHER_QUERIES = [
    "source_mix",
    "sequence_packing",
    "language_model_scores",
    "toxicity_scores",
    "warc_round_trip",
    "centroid_clusters",
]
# The vectors in the edge-case corpus are too short to be clustered.
COMPARISON_CASES = [("centroid_clusters", "sample_dir")]
COMPARISON_CASES += product(QUERIES_WITH_SQL, ["odd_corpus_dir", "sample_dir"])


@pytest.mark.parametrize(("name", "folder"), COMPARISON_CASES)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert len(expected) > 0
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + OTHER_QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, name):
    assert collect_rows(getattr(queries, name)(spark, empty_corpus_dir)) == []

"""Exact deduplication with a Bloom prefilter, using only DataFrame functions.

Texts are duplicates if they are identical after removing whitespace. The first pass builds a Bloom
filter of the digests that may be duplicated. The second pass shuffles and compares only the rows
that match the filter; all other rows bypass the shuffle.

Each duplicate group keeps the row with the most code points, breaking ties by smallest id, nulls
last. Null texts are treated as empty. Exactly one copy of identical rows is kept. Empty input gives
an empty result. Texts are compared in full regardless of length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from skylattice.llm.bloom import DuplicateBloomFilter
from skylattice.llm.storage import store, store_table
from skylattice.llm.words import SPACE_PATTERN
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import top_n_per_group


class ExactDuplicates:
    """Finds duplicate texts in ``docs``, broadcasting the filter in chunks of ``filter_words``."""

    def __init__(self, docs: DataFrame, filter_words: int = 2**21):
        self._docs = docs
        row_id = monotonically_increasing_id().alias("row")
        self._digests = store_table(
            docs.select(_text_digest(), _dedup_priority(), row_id)
        )
        self._filter = DuplicateBloomFilter.of(self._digests, "digest", filter_words)

    def report(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest)`` per row; the digest is SHA-256."""
        unique_df, candidates_df = self._filter.split(self._digests.frame)
        best_row = expr("min(struct(merit, row)) AS best")
        group_size = count("*").alias("group_size")
        joined_df = lookup_join(
            candidates_df,
            store(candidates_df.groupBy("digest").agg(best_row, group_size)),
            ["digest"],
        )
        singletons_df = unique_df.selectExpr(
            "*", "struct(merit, row) AS best", "1L AS group_size"
        )
        return singletons_df.unionByName(joined_df).selectExpr(
            "merit.doc_id AS doc_id",
            "best.merit.doc_id AS keep_id",
            "group_size",
            "row = best.row AS kept",
            "digest",
        )

    def kept(self) -> DataFrame:
        """Return deduplicated rows with all columns. Each task shuffles one row per candidate text."""
        hashed_df = self._docs.select(
            _text_digest(), _dedup_priority(), struct("*").alias("doc")
        )
        unique_df, candidates_df = self._filter.split(hashed_df)
        deduped_df = top_n_per_group(
            candidates_df, ["digest"], ["merit", "doc.text"], 1
        )
        return unique_df.select("doc").union(deduped_df.select("doc")).select("doc.*")


def _text_digest() -> Column:
    normalized_text = regexp_replace(coalesce("text", lit("")), SPACE_PATTERN, "")
    return unhex(sha2(normalized_text, 256)).alias("digest")


def _dedup_priority() -> Column:
    """Return a sort key that is smallest for the row to keep."""
    neg_length_expr = "-coalesce(length(text), 0) AS brevity"
    return expr(
        f"struct({neg_length_expr}, isnull(doc_id) AS nameless, doc_id) AS merit"
    )

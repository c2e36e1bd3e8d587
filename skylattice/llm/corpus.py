"""A document table with a unique row key and a known total size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import IntegralType

from skylattice.llm.storage import StoredTable, store, store_table

_MIN_TASK_BYTES = 2**20
_BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class Corpus:
    """Keyed documents: ``docs`` has the input columns plus a unique bigint column named by ``key``.

    ``bytes`` is the total text size, including one terminator byte per document.
    """

    docs: DataFrame
    key: str
    bytes: int

    @classmethod
    def of(
        cls, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> Corpus:
        """Build a corpus from ``docs``, which must return the same rows on every evaluation.

        Unique integer ids are used as the key. If ids are null, duplicated or not integers, the
        rows get a surrogate key and are materialized once. Input with too few partitions is
        repartitioned across the available cores.
        """
        row_count, id_count, total_bytes, target_partitions = _compute_corpus_stats(
            docs, col(id_column), text_column
        )
        key = unique_column_name(docs, "_row")
        if id_count == row_count and isinstance(
            docs.select(id_column).schema[0].dataType, IntegralType
        ):
            keyed_df = docs.withColumn(key, col(id_column).cast("long"))
        else:
            keyed_df = store_table(
                docs.withColumn(key, monotonically_increasing_id())
            ).frame
        return cls(
            (
                keyed_df.repartition(target_partitions, key)
                if target_partitions
                else keyed_df
            ),
            key,
            total_bytes,
        )

    @property
    def spark(self) -> SparkSession:
        """The session that the documents belong to."""
        return self.docs.sparkSession

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the key, aliased as ``row``, followed by ``columns``."""
        return self.docs.select(col(self.key).alias("row"), *columns)

    def extend(
        self,
        results: StoredTable,
        derive_columns: Callable[[Column], dict[str, Column]],
        sparse: bool = False,
    ) -> DataFrame:
        """Left join ``results`` to the input rows and add the columns built by ``derive_columns``.

        ``results`` has at most one row per ``row`` key. It is passed to ``derive_columns`` as a
        struct, which is null for unmatched documents. If the results are ``sparse`` but too large
        to broadcast, a bitmap of their keys lets unmatched documents bypass the shuffle, unless
        the bitmap would be more than half full.
        """
        result_col = unique_column_name(self.docs, "_finding")
        results_df = results.frame.select(struct("*").alias(result_col))
        # Choose the join by measured size. Spark would use compressed file sizes or sort all texts.
        results_df = results_df.hint("broadcast" if results.small else "shuffle_hash")
        candidates_df, unmatched_df = self.docs, None
        if sparse and not results.small and results.rows <= 32 * _BITMAP_WORDS:
            candidates_df, unmatched_df = self._split_by(results)
        joined_df = candidates_df.join(
            results_df, col(self.key) == col(result_col)["row"], "left"
        )
        if unmatched_df is not None:
            joined_df = joined_df.union(unmatched_df.withColumn(result_col, lit(None)))
        return joined_df.withColumns(derive_columns(col(result_col))).drop(
            result_col, self.key
        )

    def _split_by(self, results: StoredTable) -> tuple[DataFrame, DataFrame]:
        """Split documents into those that may match ``results`` and those that cannot."""

        def word_index_expr(key_col: str) -> str:
            return f"pmod(xxhash64(shiftright({key_col}, 6)), {_BITMAP_WORDS})"

        word_groups = results.frame.groupBy(expr(f"{word_index_expr('row')} AS word"))
        bitmap_df = store(
            word_groups.agg(expr("bit_or(shiftleft(1L, int(row & 63))) AS bits"))
        ).frame
        bitmap_col = unique_column_name(self.docs, "_bitmap")
        bitmap_df = broadcast(bitmap_df.select(struct("*").alias(bitmap_col)))
        probed_df = self.docs.join(
            bitmap_df, expr(f"{word_index_expr(self.key)} = {bitmap_col}.word"), "left"
        )
        is_candidate = expr(f"bit_get({bitmap_col}.bits, int({self.key} & 63)) <=> 1")
        return probed_df.filter(is_candidate).drop(bitmap_col), probed_df.filter(
            ~is_candidate
        ).drop(bitmap_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def spread(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` if it has too few partitions to use the available cores."""
    *_, target_partitions = _compute_corpus_stats(docs, lit(0), "text")
    return docs.repartition(target_partitions) if target_partitions else docs


def _compute_corpus_stats(
    docs: DataFrame, id_expr: Column, text_column: str
) -> tuple[int, int, int, int]:
    """Return counts of rows, distinct ids, bytes and target partitions (0 means no repartition)."""
    sizes_df = docs.select(
        id_expr.alias("id"),
        (coalesce(octet_length(text_column), lit(0)) + 1).alias("bytes"),
        spark_partition_id().alias("part"),
    )
    row_count, id_count, total_bytes, num_partitions = sizes_df.selectExpr(
        "count(*)",
        "count(DISTINCT id)",
        "coalesce(sum(bytes), 0)",
        "approx_count_distinct(part)",
    ).first()
    target_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _MIN_TASK_BYTES,
    )
    return (
        row_count,
        id_count,
        total_bytes,
        target_partitions if target_partitions > 2 * num_partitions else 0,
    )

"""Near-duplicate detection for embeddings, by cosine similarity within each label.

Identical vectors are counted and deduplicated before comparison. Each label's distinct vectors are
hash-partitioned into blocks of bounded size, and each block pair is processed as a separate group,
so a skewed label is distributed across many tasks. A group multiplies its blocks (see ``tiles``)
and returns one row per linked vector, with its link count and a representative of its connected
component. Pairs are never materialized as rows, however large a near-duplicate group is.

The search is exhaustive, so its cost is quadratic in the number of distinct vectors per label.
For a very large table, use the clusters of ``clustering.cluster_vectors`` as labels.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from skylattice.llm.arrays import to_matrix
from skylattice.llm.corpus import unique_column_name
from skylattice.llm.storage import store, store_and_cleanup, store_table
from skylattice.llm.tiles import QuantizedVectors, union_pairs
from skylattice.operators.components import weak_components
from skylattice.plans.joins import lookup_join
from skylattice.plans.sizing import tasks_for

_COMPARABLE = ["label", "width"]
_BLOCK_PAIR = [*_COMPARABLE, "low", "high"]
# Shrink blocks to give each task about this many block pairs, down to a minimum efficient size.
_BLOCK_PAIRS_PER_TASK = 4
_SMALLEST_BLOCK = 128


class EmbeddingDuplicates:
    """Finds groups of rows linked by a cosine similarity of at least ``similarity``.

    Rows have an integer ``vec_id`` and a numeric array ``embedding``. Only rows with the same value
    in the ``within`` column are compared, or all rows if ``within`` is None. A block holds at most
    about ``block_components`` vector components.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or contains
    a null or non-finite component. Vectors of different lengths are never linked. The
    ``similarity`` threshold is inclusive. Duplicate rows count as separate vectors that are linked
    to each other. Empty input gives an empty result.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        similarity: float = 0.98,
        within: str | None = "label",
        block_components: int = 2**20,
    ):
        if not -1 <= similarity <= 1:
            raise ValueError(f"A cosine lies between -1 and 1, not at {similarity}")
        self._embeddings = embeddings
        self._similarity = similarity
        self._block_components = block_components
        label = (col(within) if within else lit(0)).alias("label")
        df = embeddings.select(col("vec_id").cast("long"), "embedding", label)
        is_valid = expr(
            "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
            " AND forall(embedding, x -> abs(double(x)) < double('inf'))"
        )
        digest_parts = (xxhash64(lit(seed), "label", "embedding") for seed in range(2))
        self._rows = df.withColumn("digest", when(is_valid, struct(*digest_parts)))
        self._linked = store_and_cleanup(self._linked_vectors)

    def report(self) -> DataFrame:
        """Return ``(vec_id, n_links, component_id, kept)`` for every row.

        ``n_links`` is the number of other rows directly linked to the row. ``component_id`` is the
        smallest id in its connected component, and ``kept`` is true if that is the row's own id.
        """
        joined_df = lookup_join(
            self._rows.select("vec_id", "digest"), self._linked, ["digest"], "left"
        )
        return joined_df.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(first_id, vec_id) AS component_id",
            "coalesce(first_id = vec_id, true) AS kept",
        )

    def kept(self) -> DataFrame:
        """Return deduplicated rows with all columns. Rows sharing an id are all kept if any is."""
        kept_id_col = unique_column_name(self._embeddings, "_kept")
        kept_ids_df = (
            self.report()
            .filter("kept")
            .select(col("vec_id").alias(kept_id_col))
            .distinct()
        )
        return self._embeddings.join(
            kept_ids_df, col("vec_id").eqNullSafe(col(kept_id_col)), "left_semi"
        )

    def _linked_vectors(self) -> DataFrame:
        """Return ``(digest, n_links, first_id)`` for distinct vectors with a duplicate or a link."""
        vectors_df = store_table(
            self._rows.filter("digest IS NOT NULL")
            .groupBy("digest", "label", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumns(
                {"width": size("embedding"), "node": monotonically_increasing_id()}
            )
        ).frame
        matches = store_table(self._compare(vectors_df))
        vectors_df = vectors_df.selectExpr(
            "node", "digest", "copies - 1 AS n_links", "first_id"
        )
        if not matches.rows:
            return vectors_df.filter("n_links > 0").drop("node")

        edges_df = matches.frame.filter("node != root").selectExpr(
            "node AS src", "root AS dst"
        )
        link_counts_df = matches.frame.groupBy("node").agg(
            F.sum("links").alias("links")
        )
        linked_df = vectors_df.join(
            link_counts_df.join(weak_components(edges_df).labels, "node"),
            "node",
            "left",
        )
        linked_df = linked_df.withColumn(
            "n_links", expr("n_links + coalesce(links, 0)")
        )
        linked_df = store(linked_df.filter("n_links > 0")).frame
        min_ids_df = (
            linked_df.dropna(subset="label")
            .groupBy("label")
            .agg(F.min("first_id").alias("least"))
        )
        return lookup_join(linked_df, store(min_ids_df), ["label"], "left").selectExpr(
            "digest", "n_links", "coalesce(least, first_id) AS first_id"
        )

    def _compare(self, vectors_df: DataFrame) -> DataFrame:
        """Return ``(node, links, root)`` for each block pair in which a vector has links."""
        spark = vectors_df.sparkSession
        similarity = self._similarity
        max_block_size = greatest(floor(self._block_components / col("width")), lit(1))
        label_counts = store(
            vectors_df.groupBy(*_COMPARABLE).count().filter("count > 1"),
            pairs=expr("coalesce(sum(double(count) * count / 2), 0)"),
            dealt=F.sum(col("count") * F.ceil(col("count") / max_block_size)),
        )
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            num_partitions, tasks_for(spark, label_counts.stats["dealt"] or 0)
        )
        target_block_size = ceil(
            sqrt(label_counts.stats["pairs"] / (num_partitions * _BLOCK_PAIRS_PER_TASK))
        )
        num_blocks = F.ceil(
            col("count")
            / least(max_block_size, lit(max(target_block_size, _SMALLEST_BLOCK)))
        )

        input_df = vectors_df.select(*_COMPARABLE, "node", "copies", "embedding")
        replicated_df = lookup_join(
            input_df, label_counts, _COMPARABLE, salt=["node"]
        ).select(
            *input_df.columns,
            pmod(xxhash64("node"), num_blocks).alias("own"),
            explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
        )
        paired_df = replicated_df.selectExpr(
            *input_df.columns,
            "least(own, partner) AS low",
            "greatest(own, partner) AS high",
            "own > partner AS second",
        )
        groups = paired_df.repartition(num_partitions, *_BLOCK_PAIR).groupBy(
            *_BLOCK_PAIR
        )
        schema = "node long, links long, root long"
        return groups.applyInArrow(
            lambda rows: _compare_blocks(rows, similarity), schema
        )


def _compare_blocks(rows: pa.Table, similarity: float) -> pa.Table:
    rows = rows.sort_by([("second", "ascending"), ("node", "ascending")])
    nodes = rows["node"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    left_block = range(len(rows) - np.count_nonzero(rows["second"].to_numpy()))
    is_same_block = rows["low"][0] == rows["high"][0]
    right_block = left_block if is_same_block else range(left_block.stop, len(rows))

    vectors = QuantizedVectors(to_matrix(rows["embedding"].combine_chunks()))
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for left_idx, right_idx in vectors.links(left_block, right_block, similarity):
        np.add.at(link_counts, left_idx, copy_counts[right_idx])
        np.add.at(link_counts, right_idx, copy_counts[left_idx])
        roots = union_pairs(roots, left_idx, right_idx)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": nodes[roots[has_links]],
        }
    )

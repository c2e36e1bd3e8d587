"""Exact top-k inner product search using histogram-based selection instead of sorting.

Queries and vectors are hash-partitioned into blocks of bounded size, and every query block is
cogrouped with every vector block. The per-group score histograms are summed, and the bin containing
the k-th score is subdivided repeatedly until its width is 1. All queries are refined in the same
passes, with their current bins stored in a table. A final pass keeps the scores at or above that
threshold. Full score lists are never shuffled, and each group emits at most k ties per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    transform,
)

from skylattice.llm.arrays import concat_ranges
from skylattice.llm.storage import StoredTable, store, store_and_cleanup, store_table
from skylattice.plans.ordering import top_n_per_group
from skylattice.plans.sizing import tasks_for

_BIN_BITS = 9
_BINS = 2**_BIN_BITS
_SCORES_PER_TILE = 2**21
_MIN_BLOCK_SIZE = 512

# Scores are clipped to this magnitude, and reaching it is treated as overflow.
_OVERFLOW = 2**63 - 1
_NO_SCORE = -(2**63)
_MAX_EXACT_FLOAT_INT = 2**53
# Vector norms have rounding error, so bounds derived from them are widened by this factor.
_MARGIN = 1.001

_BLOCK_PAIR_KEYS = ["query_block", "vector_block"]
_HISTOGRAM_COLUMNS = ["query", "floor", "n"]
_MATCH_COLUMNS = ["query", "query_id", "vec_id", "score"]

_Columns = list[np.ndarray]


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``(vec_id, vector)`` with ``floor(scale * x)`` for each component of ``embedding``.

    Vectors that are null or contain a null or non-finite component are dropped. Components are
    clamped to the bigint range.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def find_top_matches(
    queries: DataFrame, vectors: DataFrame, k: int, block: int = 16384
) -> DataFrame:
    """Return the top ``k`` ``vectors`` for each query as ``(query_id, rank, vec_id, score)``.

    Both tables have an integer ``vec_id`` and an integer array ``vector``. Ranks start at 1, ties
    are broken by ascending id, and a query gets fewer rows if there are fewer than ``k``
    candidates. A query never matches its own id. Duplicate rows count as separate queries and
    candidates. Rows with a null id, vector or component are ignored, and short vectors are
    zero-padded. An empty table yields an empty result. Components may have any magnitude; overflow
    raises ``ValueError`` only if a score in the result does not fit in a bigint.

    Each task holds about ``block`` queries and ``block`` vectors at a time.
    """
    if min(k, block) < 1:
        raise ValueError("k and the block size must be positive")
    return store_and_cleanup(
        lambda: _search(
            _store_valid_vectors(queries), _store_valid_vectors(vectors), k, block
        )
    ).frame


def _store_valid_vectors(vectors: DataFrame) -> StoredTable:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    max_norm = expr(
        "max(sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)))"
    )
    valid_rows = rows.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return store_table(
        valid_rows.withColumn("row", monotonically_increasing_id()), norm=max_norm
    )


def _search(
    queries: StoredTable, vectors: StoredTable, k: int, block: int
) -> DataFrame:
    pairs = _BlockPairs(queries, vectors, block)
    score_bound = ceil(
        _MARGIN * (queries.stats["norm"] or 0) * (vectors.stats["norm"] or 0)
    )
    score_bound = min(score_bound, _OVERFLOW)
    bounded_queries = queries.frame.withColumn("floor", lit(-score_bound).cast("long"))
    for shift in reversed(range(0, (2 * score_bound).bit_length(), _BIN_BITS)):
        lower_bounds = _kth_score_lower_bounds(
            pairs.apply(
                bounded_queries,
                partial(_build_histograms, k, shift),
                _HISTOGRAM_COLUMNS,
            ),
            k,
        )
        bounded_queries = queries.frame.join(
            store(lower_bounds.withColumnRenamed("query", "row")).hinted, "row"
        )
    candidates = pairs.apply(bounded_queries, partial(_select_top_k, k), _MATCH_COLUMNS)
    ranked = top_n_per_group(candidates, ["query"], [desc("score"), "vec_id"], k)
    matches = store(ranked, largest=F.max(F.abs("score")))
    if matches.stats["largest"] == _OVERFLOW:
        raise ValueError(
            "A score does not fit into 64 bits; quantize with a smaller scale"
        )
    return matches.frame.selectExpr("query_id", "place AS rank", "vec_id", "score")


class _BlockPairs:
    """Cogroups every query block with every block of ``vectors``."""

    def __init__(self, queries: StoredTable, vectors: StoredTable, block: int):
        num_partitions = int(vectors.spark.conf.get("spark.sql.shuffle.partitions"))
        query_blocks = max(1, ceil(queries.rows / block))
        blocks_for_parallelism = min(
            ceil(4 * num_partitions / query_blocks), vectors.rows // _MIN_BLOCK_SIZE
        )
        vector_blocks = max(1, ceil(vectors.rows / block), blocks_for_parallelism)
        self._blocks = dict(zip(_BLOCK_PAIR_KEYS, (query_blocks, vector_blocks)))
        shuffled_rows = queries.rows * vector_blocks + vectors.rows * query_blocks
        self._tasks = max(num_partitions, tasks_for(vectors.spark, shuffled_rows))
        self._vectors = self._dealt(vectors.frame, *reversed(_BLOCK_PAIR_KEYS))

    def apply(
        self, queries: DataFrame, reducer: Callable[..., _Columns], columns: list[str]
    ) -> DataFrame:
        """Apply ``reducer`` to every score tile and return its output as bigint ``columns``."""

        def reduce_block_pair(
            query_block: pa.Table, vector_block: pa.Table
        ) -> pa.Table:
            results = [np.empty((len(columns), 0), np.int64)]
            results += (
                reducer(*tile) for tile in _iter_score_tiles(query_block, vector_block)
            )
            return pa.table(list(np.concatenate(results, axis=1)), columns)

        groups = self._dealt(queries, *_BLOCK_PAIR_KEYS).groupBy(*_BLOCK_PAIR_KEYS)
        schema = ", ".join(f"{name} long" for name in columns)
        return groups.cogroup(self._vectors.groupBy(*_BLOCK_PAIR_KEYS)).applyInArrow(
            reduce_block_pair, schema
        )

    def _dealt(
        self, rows: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        return rows.selectExpr(
            "*",
            f"int(pmod(xxhash64(row), {self._blocks[block_col]})) AS {block_col}",
            f"explode(sequence(0, {self._blocks[other_block_col] - 1})) AS {other_block_col}",
        ).repartition(self._tasks, *_BLOCK_PAIR_KEYS)


def _kth_score_lower_bounds(histograms: DataFrame, k: int) -> DataFrame:
    """Return the lower bin edge of each query's k-th highest score (its lowest if fewer than k)."""
    totals = histograms.groupBy("query", "floor").agg(F.sum("n").alias("n"))
    count_above = F.sum("n").over(
        Window.partitionBy("query").orderBy(desc("floor"))
    ) - col("n")
    top_k_bins = totals.withColumn("above", count_above).filter(col("above") < k)
    return top_k_bins.groupBy("query").agg(F.min("floor").alias("floor"))


def _build_histograms(
    k: int, shift: int, queries: pa.Table, _: np.ndarray, scores: np.ndarray
) -> _Columns:
    """Count scores in ``2**shift``-wide bins from each query's floor, plus an overflow bin."""
    lower_bounds = queries["floor"].to_numpy()
    in_range = scores >= lower_bounds[:, None]
    query_idx = np.repeat(np.arange(len(lower_bounds)), in_range.sum(axis=1))
    # The difference between two scores can require all 64 bits.
    deltas = (scores[in_range] - lower_bounds[query_idx]).view(np.uint64)
    bins = np.minimum(deltas >> np.uint64(shift), _BINS).view(np.int64)
    counts = np.bincount(
        query_idx * (_BINS + 1) + bins, minlength=len(lower_bounds) * (_BINS + 1)
    )
    counts = counts.reshape(len(lower_bounds), -1)
    # The global k-th score is at least this block's k-th score, so lower bins can be pruned.
    count_above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
    query_idx, bins = np.nonzero((counts > 0) & (count_above < k))
    return [
        queries["row"].to_numpy()[query_idx],
        lower_bounds[query_idx] + (bins << shift),
        counts[query_idx, bins],
    ]


def _select_top_k(
    k: int, queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> _Columns:
    kth_scores = queries["floor"].to_numpy()[:, None]
    is_tied = scores == kth_scores
    is_tied &= np.cumsum(is_tied, axis=1, dtype=np.int32) <= k
    query_idx, vector_idx = np.nonzero((scores > kth_scores) | is_tied)
    query_columns = (queries[name].to_numpy()[query_idx] for name in ("row", "vec_id"))
    return [*query_columns, ids[vector_idx], scores[query_idx, vector_idx]]


def _iter_score_tiles(
    queries: pa.Table, block: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield a slice of queries, the sorted vector ids, and a score matrix with a row per query."""
    if not len(block):
        return
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    vectors = _column_to_matrix(block["vector"])
    float_vectors = vectors.astype(float)
    tile_size = max(1, _SCORES_PER_TILE // max(len(ids), _BINS))
    max_norm = np.linalg.norm(float_vectors, axis=1).max()
    for start in range(0, len(queries), tile_size):
        tile = queries.slice(start, tile_size)
        query_vectors = _column_to_matrix(tile["vector"])[:, : vectors.shape[1]]
        score_bound = _MARGIN * max_norm * np.linalg.norm(query_vectors, axis=1).max()
        num_dims = query_vectors.shape[1]
        if score_bound < _MAX_EXACT_FLOAT_INT:
            scores = query_vectors.astype(float) @ float_vectors[:, :num_dims].T
        elif score_bound < _OVERFLOW:
            scores = query_vectors @ vectors[:, :num_dims].T
        else:
            scores = (query_vectors.astype(object) @ vectors[:, :num_dims].T).clip(
                -_OVERFLOW, _OVERFLOW
            )
        scores = scores.astype(np.int64)
        scores[tile["vec_id"].to_numpy()[:, None] == ids] = _NO_SCORE
        yield tile, ids, scores


def _column_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.repeat(np.arange(len(sizes)), sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix

"""A Bloom filter of duplicate keys, implemented using only DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    xxhash64,
)

from skylattice.llm.storage import StoredTable, store, store_table
from skylattice.plans.joins import find_hot_keys, with_salt_bucket_count
from skylattice.plans.sizing import group_limit

_BITS_PER_KEY = 4
_ROWS_PER_WORD = 2
_REPEATS_PER_WORD = 4
# A hit is packed into one int: the word index within its block, then a 4-bit position per set bit.
_WORDS_PER_BLOCK = 2**15
_PATTERNS = 16**_BITS_PER_KEY


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A blocked Bloom filter: a key sets one bit in each quarter of one 64-bit word.

    ``words`` holds the non-zero ``(_word, _bits)`` entries of a filter of ``size`` words. A shard
    is a range of ``shard_words`` words, and at most one shard is broadcast at a time.
    """

    key: str
    words: DataFrame
    size: int
    shard_words: int

    @classmethod
    def of(
        cls, table: StoredTable, key: str, shard_words: int = 2**21
    ) -> DuplicateBloomFilter:
        """Build the filter from the bits set by at least two rows of ``table`` (first pass).

        A bit that is set in a word's OR but not in its XOR was hit at least twice. If two hits per
        such bit and one per other set bit do not account for all hits, the whole word is kept.

        The remaining words are counted and the filter is folded to a proportional size, so the
        false positive rate is independent of the row count. There are no false negatives.
        """
        hits = _hits_by_block(table, key).select("block", explode("hits").alias("hit"))
        word_idx = expr(f"block * {_WORDS_PER_BLOCK} + hit div {_PATTERNS} AS word")
        # Including the block in the grouping keys avoids another shuffle.
        word_stats = hits.groupBy("block", word_idx).agg(
            bit_or(_bit_mask("hit")).alias("seen"),
            bit_xor(_bit_mask("hit")).alias("odd"),
            (count("*") * _BITS_PER_KEY).alias("hits"),
        )
        bits_expr = "if(hits = bit_count(seen) + bit_count(seen ^ odd), seen ^ odd, seen) AS bits"
        duplicate_bits = word_stats.selectExpr("word", bits_expr)
        duplicate_bits = store(
            duplicate_bits.filter(bit_count("bits") >= _BITS_PER_KEY)
        )
        size = min(
            _filter_word_count(table),
            _next_power_of_two(duplicate_bits.rows / _REPEATS_PER_WORD),
        )
        folded = duplicate_bits.frame.groupBy((col("word") % size).alias("_word"))
        folded = folded.agg(bit_or("bits").alias("_bits"))
        words = store_table(folded.sortWithinPartitions("_word"))
        duplicate_bits.discard()
        return cls(key, words.frame, size, shard_words)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into unique rows and candidate duplicates (second pass, no shuffle)."""
        indexed = df.withColumn("_word", _word(self.key, self.size))
        single_shard = self.size <= self.shard_words
        probed = (
            self._probe(indexed, self.words)
            if single_shard
            else self._probe_in_turn(indexed)
        )
        unique = probed.filter("NOT _suspect")
        candidates = probed.filter("_suspect")
        return unique.drop("_suspect"), candidates.drop("_suspect")

    def _probe_in_turn(self, indexed: DataFrame) -> DataFrame:
        """Probe shards sequentially. Files are sorted, so each scan skips other shards' rows."""
        sorted_table = store_table(indexed.sortWithinPartitions("_word"))
        folders = []
        for shard_start in range(0, self.size, self.shard_words):
            in_shard = col("_word").between(
                shard_start, shard_start + self.shard_words - 1
            )
            probed = self._probe(
                sorted_table.frame.filter(in_shard), self.words.filter(in_shard)
            )
            folders += store_table(probed).folders
        sorted_table.discard()
        return sorted_table.spark.read.parquet(*folders)

    def _probe(self, indexed: DataFrame, words: DataFrame) -> DataFrame:
        joined = indexed.join(broadcast(words), "_word", "left")
        mask = _bit_mask(f"hash({self.key})")
        is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.withColumn("_suspect", is_candidate).drop("_word", "_bits")


def _hits_by_block(table: StoredTable, key: str) -> DataFrame:
    """Collect the ``hits`` in each ``block`` of words. A task shuffles one packed list per block.

    A hot key would add an entry to its block's list for each of its rows. It is already known to
    be a duplicate, so it is listed exactly twice.
    """
    keys = table.frame.select(key)
    word_idx = _word(key, _filter_word_count(table))
    hit = (
        word_idx % _WORDS_PER_BLOCK * _PATTERNS + pmod(F.hash(key), lit(_PATTERNS))
    ).cast("int")
    hits = with_salt_bucket_count(
        keys, find_hot_keys(keys, [key], group_limit(table.spark)), [key]
    ).select(
        floor(word_idx / _WORDS_PER_BLOCK).alias("block"), hit.alias("hit"), "_parts"
    )
    packed = hits.groupBy("block").agg(
        expr("collect_list(hit) FILTER (WHERE _parts = 1) AS plain"),
        expr("collect_set(hit) FILTER (WHERE _parts > 1) AS hot"),
    )
    return packed.selectExpr("block", "concat(plain, hot, hot) AS hits")


def _filter_word_count(table: StoredTable) -> int:
    return _next_power_of_two(table.rows / _ROWS_PER_WORD)


def _word(key: str, size: int) -> Column:
    return pmod(xxhash64(key), lit(size))


def _bit_mask(pattern: str) -> Column:
    bits = (
        f"shiftleft(1L, {16 * quarter} + (shiftright({pattern}, {4 * quarter}) & 15))"
        for quarter in range(_BITS_PER_KEY)
    )
    return expr(" | ".join(bits))


def _next_power_of_two(minimum: float) -> int:
    return 1 << max(ceil(minimum) - 1, 0).bit_length()

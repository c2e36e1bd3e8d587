"""Skew-aware joins using broadcasting and hot-key salting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.sizing import group_limit

# Salt only this many of the most frequent keys, which keeps the hot-key list under a megabyte.
# Every other key holds less than 0.01% of the rows and is joined unsalted.
_MAX_HOT_KEYS = 10_000
# More buckets per key would replicate lookup rows without improving parallelism.
_MAX_SALT_BUCKETS = 100_000
_SAMPLES_PER_BUCKET = 100


def lookup_join(
    df: DataFrame,
    lookup: SavedFrame,
    on: Sequence[str],
    how: str = "inner",
    salt: Sequence[str] = (),
    most: float = inf,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a saved lookup table with few rows per key.

    The lookup table is broadcast if it is within the broadcast threshold. Otherwise, the join keys
    of ``df`` are scanned once and hot keys are salted, unless ``most``, a known upper bound on the
    rows per key, rules out skew. ``how`` must be inner, left, left_semi or left_anti.
    """
    if lookup.small or most <= group_limit(lookup.spark):
        return df.join(lookup.hinted, list(on), how)
    hot_keys = find_hot_keys(df, on, group_limit(lookup.spark))
    if not hot_keys.rows:
        return df.join(lookup.frame, list(on), how)
    return salted_join(df, lookup.frame, hot_keys, on, how, salt)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: SavedFrame,
    on: Sequence[str],
    how: str = "inner",
    salt: Sequence[str] = (),
) -> DataFrame:
    """Join by salting the hot keys of ``df`` and replicating their lookup rows to every bucket.

    The salt is a hash of the ``salt`` columns, or of the whole row by default, so it is stable
    across task retries. Duplicate rows share a bucket, so they must be pre-aggregated or given
    a unique ID.
    """
    bucket = salt_bucket(*salt or df.columns)
    salted_df = (
        with_salt_bucket_count(df, hot_keys, on)
        .withColumn("_salt", bucket)
        .drop("_parts")
    )
    replicated_df = (
        with_salt_bucket_count(lookup_df, hot_keys, on)
        .withColumn("_salt", explode_salt_buckets())
        .drop("_parts")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, keys: Sequence[str], bucket_size: int) -> SavedFrame:
    """Return the hash and salt bucket count of each key with more than about ``bucket_size`` rows.

    Frequencies are estimated from a sample to avoid shuffling all keys. The estimates affect only
    which task joins a row, never the join result.
    """
    fraction = min(1.0, _SAMPLES_PER_BUCKET / bucket_size)
    num_buckets = least(
        ceil(count("*") / (fraction * bucket_size)), lit(_MAX_SALT_BUCKETS)
    )
    return save(
        df.select(xxhash64(*keys).alias("_key"))
        .sample(fraction, seed=0)
        .groupBy("_key")
        .agg(num_buckets.alias("_parts"))
        .filter(col("_parts") > 1)
        .orderBy(desc("_parts"), "_key")
        .limit(_MAX_HOT_KEYS)
    )


def with_salt_bucket_count(
    df: DataFrame, hot_keys: SavedFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_parts``, the salt bucket count for the row's key (1 if not in ``hot_keys``)."""
    joined_df = df.join(
        broadcast(hot_keys.frame), xxhash64(*keys) == col("_key"), "left"
    )
    return joined_df.select(*df.columns, coalesce("_parts", lit(1)).alias("_parts"))


def salt_bucket(*columns: str) -> Column:
    """Hash ``columns`` into one of ``_parts`` salt buckets."""
    return pmod(xxhash64(*columns), col("_parts"))


def explode_salt_buckets() -> Column:
    """Generate one row for each of the ``_parts`` salt buckets."""
    return explode(sequence(lit(0), col("_parts") - 1))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)

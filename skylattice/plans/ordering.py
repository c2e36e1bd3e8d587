"""Rankings and prefix sums that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from skylattice.plans.checkpoints import save
from skylattice.plans.joins import lookup_join
from skylattice.plans.sizing import group_limit, tasks_for

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies this limit within each partition before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Order,
    largest_group: int,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows of the same group.

    ``largest_group`` is a known upper bound on the rows per group. Above the group limit, rows are
    range-partitioned and each partition is summed independently. Groups that span partitions add
    their totals from earlier partitions as an offset.
    """
    spark = df.sparkSession
    if largest_group <= group_limit(spark):
        return df.withColumn(output_col, _exclusive_prefix_sum(value, keys, order_by))

    unsorted = save(df)
    if unsorted.rows <= group_limit(spark):
        return with_exclusive_prefix_sum(
            unsorted.frame, output_col, value, keys, order_by, unsorted.rows
        )
    partitioned_df = unsorted.frame.repartitionByRange(
        tasks_for(spark, unsorted.rows), *keys, *order_by
    )
    checkpointed_df = save(
        partitioned_df.withColumn("_block", spark_partition_id())
    ).frame
    unsorted.discard()
    partition_keys = [*keys, "_block"]
    offsets = save(
        checkpointed_df.groupBy(*partition_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *partition_keys,
            _exclusive_prefix_sum(col("_total"), keys, ["_block"]).alias("_carried"),
        )
        .filter(col("_carried") != 0)
    )
    total = _exclusive_prefix_sum(value, partition_keys, order_by) + coalesce(
        "_carried", lit(0)
    )
    return lookup_join(checkpointed_df, offsets, partition_keys, "left").select(
        *df.columns, total.alias(output_col)
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Order,
    largest_group: int,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group, as a bigint."""
    indexed_df = with_exclusive_prefix_sum(
        df, output_col, lit(1), keys, order_by, largest_group
    )
    return indexed_df.withColumn(output_col, col(output_col) + 1)


def _exclusive_prefix_sum(
    value: Column, keys: Sequence[str], order_by: Order
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))

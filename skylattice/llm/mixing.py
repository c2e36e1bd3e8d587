"""Mix data sources to target weights, using only DataFrame functions.

Words are counted per source, and each source gets a target word count that sets its sampling rate.
A document is emitted ``floor(rate)`` times, plus once more if its hash is below the fractional part
of the rate.

A null or empty text has size 0 and is sampled like any other, except that a source without words
contributes nothing. Null is treated as a separate source. Rows with the same id (including null)
and text get the same random value. Empty input gives empty output. Texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from skylattice.llm.storage import StoredTable, store, store_table
from skylattice.llm.words import WORD_PATTERN
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import with_row_number, with_exclusive_prefix_sum


@dataclass(frozen=True)
class MixingConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a
    sequence assigned round-robin to the sources in code-point order, nulls last. A total of
    ``budget`` times the corpus word count is allocated by weight. Each target is capped at
    ``max_repeats`` times its source's size; the excess is redistributed to the other sources by
    weight, and is left unused if all of them are capped.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its figures may be negative"
            )


def mix_sources(docs: DataFrame, config: MixingConfig) -> DataFrame:
    """Resample ``docs`` to the target weights, numbering each row's repeats in ``copy``."""
    rates = compute_sampling_rates(docs.select("source", _size().alias("size")), config)
    rows = docs.select(
        "source", _sampling_uniform(config).alias("draw"), struct("*").alias("doc")
    )
    sampled = _with_copy_counts(rows, rates).filter("copies > 0")
    copies = sampled.select(
        "doc", explode(expr("sequence(0L, copies - 1)")).alias("copy")
    )
    return copies.select(col("doc").withField("copy", col("copy")).alias("doc")).select(
        "doc.*"
    )


def build_mixing_plan(docs: DataFrame, config: MixingConfig) -> DataFrame:
    """Return the per-row sampling plan that ``mix_sources`` would apply, without the texts.

    Columns: ``doc_id, source, size, source_size, target, rate, copies``.
    """
    sizes = store_table(
        docs.select(
            "doc_id",
            "source",
            _size().alias("size"),
            _sampling_uniform(config).alias("draw"),
        )
    ).frame
    plan = _with_copy_counts(sizes, compute_sampling_rates(sizes, config))
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def compute_sampling_rates(sizes: DataFrame, config: MixingConfig) -> StoredTable:
    """Compute ``(source, source_size, target, rate)`` from rows of ``(source, size)``.

    Uses water-filling. With sources sorted by cap-to-weight ratio, capping each prefix leaves some
    number of words per unit of weight for the rest. Redistribution converges to the largest such
    number, so no iteration is needed and the work stays distributed for any number of sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = store(totals, words=F.sum("source_size"))
    weighted = store(_with_weight(sources, config), weight=F.sum("weight"))
    cap = col("source_size") * float(config.max_repeats)
    order = [cap / col("weight"), "source"]
    active = weighted.frame.filter("weight > 0")
    active = with_exclusive_prefix_sum(
        active, "words_before", cap, [], order, sources.rows
    )
    active = with_exclusive_prefix_sum(
        active, "weight_before", col("weight"), [], order, sources.rows
    )
    remaining_words = float(config.budget) * (sources.stats["words"] or 0) - col(
        "words_before"
    )
    remaining_weight = lit(weighted.stats["weight"]) - col("weight_before")
    words_per_weight = (
        active.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    target = least(cap, col("weight") * words_per_weight)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    rates = weighted.frame.withColumns({"target": target, "rate": rate})
    return weighted.view(rates.select("source", "source_size", "target", "rate"))


def _with_weight(sources: StoredTable, config: MixingConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        source_weights = {
            name: float(weight) for name, weight in config.weights.items()
        }
        null_weight = source_weights.pop(None, 0.0)
        weight_map = create_map(
            *(lit(part) for item in source_weights.items() for part in item)
        )
        mapped_weight = try_element_at(
            weight_map.cast("map<string, double>"), col("source")
        )
        weight = when(isnull("source"), null_weight).otherwise(
            coalesce(mapped_weight, lit(0.0))
        )
        return sources.frame.withColumn("weight", weight)
    weight_cycle = lit([float(weight) for weight in config.weights])
    ranked = with_row_number(
        sources.frame, "place", [], [asc_nulls_last("source")], sources.rows
    )
    return ranked.withColumn(
        "weight", weight_cycle[(col("place") - 1) % len(config.weights)]
    )


def _with_copy_counts(df: DataFrame, rates: StoredTable) -> DataFrame:
    # Use a null-safe join key so that rows with a null source still match.
    join_key = "coalesce(concat('=', source), '') AS source_key"
    rate_lookup = rates.select(join_key, "source_size", "target", "rate")
    joined = lookup_join(
        df.selectExpr("*", join_key), rate_lookup, ["source_key"], salt=["draw"]
    )
    return joined.withColumn(
        "copies", expr("floor(rate) + int(draw < rate - floor(rate))")
    )


def _size() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def _sampling_uniform(config: MixingConfig) -> Column:
    """Hash each row to a uniform value in [0, 1), so reruns and retries are deterministic."""
    return (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 11) / 2.0**53
    )

"""Histograms and kernel density estimates (KDE) as plot-ready DataFrames.

Both are computed from a frequency table ``(measure, value, airports)``. Per-measure statistics are
broadcast, since they have only one row for each column passed to ``frequencies``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    cbrt,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    percentile,
    sequence,
    try_divide,
    when,
)

from skylattice.functions.numbers import RELATIVE_TOLERANCE, is_constant
from skylattice.plans.checkpoints import save

# Chart defaults: the maximum degree shown, bins per histogram and points per curve.
DEGREE_LIMIT = 500
BINS = 20
CURVE_POINTS = 200

_NEGLIGIBLE_DENSITY = 1e-12
# At this many standard deviations, the normal density underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def frequencies(airports: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count airports per distinct value of each column in ``measures``, ignoring nulls."""
    unpivoted = airports.unpivot([], list(measures), "measure", "value").dropna(
        subset=["value"]
    )
    return save(
        unpivoted.groupBy("measure", "value").agg(count("*").alias("airports"))
    ).frame


def degree_frequencies(
    airport_degrees: DataFrame, limit: int = DEGREE_LIMIT
) -> DataFrame:
    """Return the frequencies of ``in``, ``out`` and ``total`` degrees up to ``limit``."""
    measures = ["in", "out", "total"]
    renamed = airport_degrees.select(
        *[col(f"{name}_degree").alias(name) for name in measures]
    )
    return frequencies(renamed, measures).filter(col("value") <= limit)


def histogram(value_counts: DataFrame, bins: int = BINS) -> DataFrame:
    """Bucket each measure into ``bins`` equal-width bins (one if constant), keeping empty bins."""
    min_value = col("least")
    max_value = col("greatest")
    stats = value_counts.groupBy("measure").agg(*_min_max_aggs())
    stats = stats.withColumn(
        "bins", when(is_constant(min_value, max_value), 1).otherwise(bins)
    )
    bin_offset = try_divide(
        col("value") - min_value, (max_value - min_value) / col("bins")
    )
    return _fill_bins(value_counts, stats, floor(bin_offset + RELATIVE_TOLERANCE))


def whole_number_histogram(value_counts: DataFrame) -> DataFrame:
    """Bucket each integer measure into automatically sized bins, keeping empty bins.

    Uses Sturges' rule or the Freedman-Diaconis rule, whichever gives more bins, with a minimum bin
    width of 1.
    """
    quartiles = percentile("value", [0.25, 0.75], col("airports"))
    stats = value_counts.groupBy("measure").agg(
        *_min_max_aggs(),
        F.sum("airports").alias("total"),
        (quartiles[1] - quartiles[0]).alias("iqr"),
    )
    total = col("total")
    span = col("greatest") - col("least")
    # The bit length of m - 1 gives ceil(log2(m)) without floating-point error.
    sturges = when(total > 1, length(F.bin(total - 1)) + 1).otherwise(1)
    freedman_diaconis = ceil(try_divide(span * cbrt(total), 2 * col("iqr")))
    bins = least(greatest(sturges, freedman_diaconis), greatest(span, lit(1)))
    stats = stats.withColumn("bins", bins.cast("int"))
    bin_expr = expr("bins * (value - `least`) div greatest(`greatest` - `least`, 1)")
    return _fill_bins(value_counts, stats, bin_expr)


def density_curve(value_counts: DataFrame, points: int = CURVE_POINTS) -> DataFrame:
    """Evaluate each measure's Gaussian KDE at ``points`` evenly spaced values across its range.

    The bandwidth follows Scott's rule. Constant measures have no curve.
    """
    value = col("value")
    weight = col("airports")
    total = col("total")
    min_value = col("least")
    step = col("step")
    bandwidth = col("bandwidth")
    kde_params = _compute_kde_params(value_counts, points)

    centre = (value - min_value) / step
    radius = _KERNEL_CUTOFF * bandwidth / step
    first_point = greatest(floor(centre - radius), lit(0)).cast("int")
    last_point = least(ceil(centre + radius), lit(points - 1)).cast("int")
    x = min_value + col("point_no") * step
    kernel = exp(-0.5 * F.pow((x - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi))
    densities = (
        value_counts.join(broadcast(kde_params), "measure")
        .withColumn("point_no", explode(sequence(first_point, last_point)))
        .groupBy("measure", "point_no")
        .agg(F.sum(kernel * weight / total).alias("density"))
    )
    grid = kde_params.withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
    thresholded = when(col("density") >= _NEGLIGIBLE_DENSITY, col("density")).otherwise(
        0.0
    )
    return grid.join(densities, ["measure", "point_no"], "left").select(
        "measure", "point_no", x.alias("x"), thresholded.alias("density")
    )


def _compute_kde_params(value_counts: DataFrame, points: int) -> DataFrame:
    value = col("value").cast("double")
    weight = col("airports")
    total = col("total")
    min_value = col("least")
    max_value = col("greatest")
    mean = F.sum(value * weight) / F.sum(weight)
    stats = value_counts.groupBy("measure").agg(
        *_min_max_aggs(), F.sum(weight).alias("total"), mean.alias("mean")
    )
    variance = F.sum(weight * F.pow(value - col("mean"), 2)) / (total - 1)
    return save(
        value_counts.join(
            broadcast(stats.filter(~is_constant(min_value, max_value))), "measure"
        )
        .groupBy(
            "measure",
            min_value,
            total,
            ((max_value - min_value) / (points - 1)).alias("step"),
        )
        .agg((F.sqrt(variance) * F.pow(total, -0.2)).alias("bandwidth"))
    ).frame


def _min_max_aggs() -> list[Column]:
    return [F.min("value").alias("least"), F.max("value").alias("greatest")]


def _fill_bins(
    value_counts: DataFrame, stats: DataFrame, bin_expr: Column
) -> DataFrame:
    bins, bin_index = col("bins"), col("bin")
    bin_counts = (
        value_counts.join(broadcast(stats), "measure")
        .groupBy("measure", least(bin_expr, bins - 1).cast("int").alias("bin"))
        .agg(F.sum("airports").alias("airports"))
    )
    min_value = col("least")
    span = col("greatest") - col("least")
    grid = stats.withColumn("bin", explode(sequence(lit(0), bins - 1)))
    return grid.join(bin_counts, ["measure", "bin"], "left").select(
        "measure",
        "bin",
        (min_value + bin_index * span / bins).alias("bin_start"),
        (min_value + (bin_index + 1) * span / bins).alias("bin_end"),
        coalesce("airports", lit(0)).alias("airports"),
    )

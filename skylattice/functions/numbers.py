"""Numeric column expressions shared across analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    greatest,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Relative differences within this tolerance are treated as floating-point summation error.
RELATIVE_TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is infinite or NaN."""
    return when(F.abs(value) < float("inf"), value)


def finite_positive_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite and positive, else null. Spark sorts NaN above infinity."""
    return when((value > 0) & (value < float("inf")), value)


def edge_length(distance: Column) -> Column:
    """Return a route's shortest-path weight: its distance if finite and positive, else 1."""
    return coalesce(finite_positive_or_null(distance), lit(1.0))


def density(airport_count: Column, edge_count: Column) -> Column:
    """Return the graph density ``2E / (n(n-1))``, or 0 for fewer than two airports.

    Edges are directed, so the result can exceed 1.
    """
    n = airport_count.cast("double")
    return when(n > 1, 2.0 * edge_count / (n * (n - 1))).otherwise(0.0)


def round_for_ranking(score: Column) -> Column:
    """Round ``score`` to nine significant digits so summation error does not affect ranking."""
    return format_string("%.8e", score).try_cast("double")


def is_constant(min_value: Column, max_value: Column) -> Column:
    """Check whether the minimum and maximum are equal within ``RELATIVE_TOLERANCE``."""
    return max_value - min_value <= RELATIVE_TOLERANCE * greatest(
        F.abs(min_value), F.abs(max_value)
    )


def deterministic_uniform(*columns: Column | str, seed: int) -> Column:
    """Hash ``columns`` and ``seed`` to a pseudorandom number strictly between 0 and 1."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *columns), 12)
    return (bits + 0.5) / float(2**52)

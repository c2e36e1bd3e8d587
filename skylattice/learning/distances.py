"""Regression model that predicts flight distance from airport coordinates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    greatest,
    lit,
    percentile_approx,
    radians,
    sin,
    when,
)

from skylattice.functions.geo import EARTH_RADIUS_MILES
from skylattice.functions.numbers import finite_positive_or_null
from skylattice.operators.edges import ROUTE
from skylattice.operators.flights import DateLike, as_date
from skylattice.operators.geocoding import with_great_circle
from skylattice.operators.quality import route_distances
from skylattice.plans.checkpoints import save

# A detour ratio that differs from the median by more than this factor indicates a bad distance.
_OUTLIER_FACTOR = 2.0
# Errors grow with distance above roughly this many miles; routes are weighted accordingly.
_ERROR_FLOOR_MILES = 100.0
# L2 penalty that shrinks the model towards the median detour ratio; one route far outweighs it.
_RIDGE_PENALTY = 1e-4
_MIN_FLIGHT_MILES = 1.0


def estimate_distances(
    flights: DataFrame, airports: DataFrame, cutoff: DateLike
) -> DataFrame:
    """Return observed and predicted distances for every route between airports with coordinates.

    The model is trained on routes flown before ``cutoff``; all others are marked ``held_out``.
    """
    is_training = coalesce(col("first_date") < as_date(cutoff), lit(False))
    geocoded = (
        with_great_circle(route_distances(flights), airports)
        .filter(col("great_circle_miles").isNotNull())
        .withColumnRenamed("median_distance", "observed_distance")
        .withColumn("held_out", ~is_training)
    )
    detour = when(is_training, col("observed_distance") / _direct_miles())
    routes = save(
        geocoded.withColumn("detour", detour), usual=percentile_approx("detour", 0.5)
    )
    prediction = _fit(routes.frame, routes.stats["usual"] or 1.0)
    clipped = greatest(finite_positive_or_null(prediction), lit(_MIN_FLIGHT_MILES))
    return routes.frame.select(
        *ROUTE, "held_out", "observed_distance", clipped.alias("predicted_distance")
    )


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the count and error in miles of held-out routes that have a distance.

    ``training_routes`` counts the other routes with a distance; if it is 0, no model was fitted.
    """
    held_out = col("held_out")
    observed = col("observed_distance")
    error = when(held_out, F.abs(col("predicted_distance") - observed))
    return estimates.agg(
        count(error).alias("routes"),
        percentile_approx(error, 0.5).alias("median_absolute_error"),
        avg(error).alias("mean_absolute_error"),
        count(when(~held_out, observed)).alias("training_routes"),
    )


def _direct_miles() -> Column:
    return finite_positive_or_null(col("great_circle_miles"))


def _build_features() -> list[Column]:
    """Return great-circle miles and their east and north components, since wind affects routes."""
    latitude = radians((col("src_latitude") + col("dst_latitude")) / 2)
    east = sin(radians(col("dst_longitude") - col("src_longitude"))) * cos(latitude)
    north = radians(col("dst_latitude") - col("src_latitude"))
    return [
        col("great_circle_miles"),
        EARTH_RADIUS_MILES * east,
        EARTH_RADIUS_MILES * north,
    ]


def _fit(routes: DataFrame, median_detour: float) -> Column:
    """Fit a weighted ridge regression to the residuals of the median-detour baseline.

    Returns the prediction, including the baseline, as a column expression.
    """
    bounds = (median_detour / _OUTLIER_FACTOR, median_detour * _OUTLIER_FACTOR)
    baseline = median_detour * col("great_circle_miles")
    terms = [lit(1.0), *_build_features()]
    weight = F.pow(1 + _direct_miles() / _ERROR_FLOOR_MILES, -2)
    columns = [*terms, col("observed_distance") - baseline]
    sums = [coalesce(F.sum(weight * a * b), lit(0.0)) for a in terms for b in columns]
    normal_eqs = np.array(
        routes.filter(col("detour").between(*bounds)).agg(*sums).first()
    )
    normal_eqs = normal_eqs.reshape(len(terms), len(columns))
    regularized_gram = normal_eqs[:, :-1] + _RIDGE_PENALTY * np.eye(len(terms))
    coefficients, *_ = np.linalg.lstsq(regularized_gram, normal_eqs[:, -1], rcond=None)
    return sum(
        (coef * term for coef, term in zip(coefficients.tolist(), terms)), baseline
    )

"""Jobs that train a model on flights before a cutoff date and evaluate it on later flights."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from skylattice.learning.distances import estimate_distances, held_out_error
from skylattice.learning.new_routes import (
    DEFAULT_TOP_K,
    TRAINING_CANDIDATES,
    count_hits,
    predict_new_routes,
)
from skylattice.plans.checkpoints import discarding
from skylattice.sources.airport_files import read_register
from skylattice.sources.flight_records import read_flights
from skylattice.sources.tables import one_row, publish


@discarding()
def learn_distances(
    spark: SparkSession, flights: str, register: str, cutoff: str, output_dir: str
) -> DataFrame:
    """Fit a distance model on coordinates, holding out routes first flown on or after ``cutoff``.

    Writes ``route_distances`` and ``held_out_error``. Returns ``route_distances``.
    """
    flights_df = read_flights(spark, flights)
    estimates = estimate_distances(flights_df, read_register(spark, register), cutoff)
    estimates = publish(estimates, output_dir, "route_distances")
    publish(held_out_error(estimates), output_dir, "held_out_error")
    return estimates


@discarding()
def forecast_routes(
    spark: SparkSession,
    flights: str,
    cutoff: str,
    output_dir: str,
    picks: int = DEFAULT_TOP_K,
    training_candidates: int = TRAINING_CANDIDATES,
) -> DataFrame:
    """Predict each airport's most likely new destinations from the flights before ``cutoff``.

    Writes ``picks``, the predictions; ``hits``, how many of them were flown later; and ``weights``,
    the model weights and fit status. Returns the predictions. Training uses each airport's return
    routes and at least its ``training_candidates`` most popular unserved destinations.
    """
    flights_df = read_flights(spark, flights)
    predictions, weights = predict_new_routes(
        flights_df, cutoff, picks, training_candidates
    )
    predictions = publish(predictions, output_dir, "picks")
    publish(one_row(spark, **asdict(weights)), output_dir, "weights")
    publish(count_hits(predictions, flights_df, cutoff), output_dir, "hits")
    return predictions

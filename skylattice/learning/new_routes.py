"""Link prediction: rank the unserved destinations that each airport is likely to add next.

The score of a pair is the sum of three learned terms: an origin activity score, a destination
score, and a non-negative bonus if the reverse route already exists. An origin's top destinations
are therefore among its unserved ones with the highest destination scores and those with a route
to it. Scoring only these candidates gives exactly the same top-k results as scoring all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, lit, log1p

from skylattice.operators.degrees import degrees
from skylattice.operators.edges import ROUTE, legs, route_edges
from skylattice.operators.flights import DateLike, as_date, filter_valid_endpoints
from skylattice.plans.checkpoints import SavedFrame, save
from skylattice.plans.joins import lookup_join
from skylattice.plans.ordering import top_n_per_group, with_row_number
from skylattice.plans.sizing import sized_for

DEFAULT_TOP_K = 10
TRAINING_CANDIDATES = 10

# Routes opened in this final fraction of the history provide the positive training labels.
_LABEL_WINDOW_FRACTION = 1 / 3


@dataclass(frozen=True)
class Weights:
    """Scoring coefficients. The defaults, used when not ``fitted``, rank by in-degree alone."""

    origin_routes: float = 0.0
    incoming_routes: float = 1.0
    outgoing_routes: float = 0.0
    flown_back: float = 0.0
    fitted: bool = False

    def appeal(self) -> Column:
        """Return the destination term of the score."""
        incoming = log1p("in_degree")
        outgoing = log1p("out_degree")
        return self.incoming_routes * incoming + self.outgoing_routes * outgoing

    def score(self) -> Column:
        """Return the log-odds that a candidate route opens, up to a constant."""
        origin_score = self.origin_routes * log1p("origin_degree")
        return self.appeal() + origin_score + self.flown_back * col("flown_back")


def predict_new_routes(
    flights: DataFrame,
    cutoff: DateLike,
    top_k: int = DEFAULT_TOP_K,
    num_candidates: int = TRAINING_CANDIDATES,
) -> tuple[DataFrame, Weights]:
    """Return each airport's top predictions as ``(src, place, dst, score)``, and the model weights.

    Both use only flights before ``cutoff``. ``num_candidates`` is passed to ``fit_weights``.
    """
    training_flights = filter_valid_endpoints(flights).filter(
        col("fly_date") < as_date(cutoff)
    )
    opening_dates = (
        legs(training_flights).groupBy(*ROUTE).agg(F.min("fly_date").alias("opened"))
    )
    history = save(opening_dates, first=F.min("opened"), last=F.max("opened"))
    with sized_for(history.spark, history.rows * max(top_k, num_candidates)):
        weights = fit_weights(history, num_candidates)
        return select_top_candidates(history, weights, top_k), weights


def fit_weights(
    history: SavedFrame, num_candidates: int = TRAINING_CANDIDATES
) -> Weights:
    """Fit a logistic regression that predicts recently opened routes from the earlier history.

    The training set is bounded: per origin, it holds the reverse routes and the most popular
    unserved destinations (``num_candidates``, plus up to one more per existing route). Without
    both positive and negative examples, returns the default weights with ``fitted=False``.
    """
    if not history.rows:
        return Weights()
    span_days = (history.stats["last"] - history.stats["first"]).days
    split_date = history.stats["last"] - timedelta(
        days=int(span_days * _LABEL_WINDOW_FRACTION)
    )
    prior_edges = history.view(history.frame.filter(col("opened") < split_date))
    features = [
        *map(log1p, ("origin_degree", "in_degree", "out_degree")),
        col("flown_back"),
    ]
    examples = _candidates(prior_edges, Weights(), num_candidates).join(
        history.frame, ROUTE, "left"
    )
    label = col("opened").isNotNull().cast("int")
    examples = save(
        examples.select(array(*features).alias("values"), label.alias("label")),
        flown=count_if(col("label") == 1),
    )
    if examples.stats["flown"] in (0, examples.rows):
        return Weights()
    lower_bounds = Matrices.dense(1, len(features), [0.0] * len(features))
    regression = LogisticRegression(
        regParam=1e-3, tol=1e-4, lowerBoundsOnCoefficients=lower_bounds
    )
    model = regression.fit(
        examples.frame.withColumn("features", array_to_vector("values"))
    )
    return Weights(*model.coefficients.toArray().round(6).tolist(), fitted=True)


def select_top_candidates(
    edges: SavedFrame, weights: Weights, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``top_k`` highest-scoring unserved destinations for each airport."""
    scored = _candidates(edges, weights, top_k).withColumn("score", weights.score())
    order = [desc("score"), desc("in_degree"), "dst"]
    return top_n_per_group(scored, ["src"], order, top_k).select(
        "src", "place", "dst", "score"
    )


def count_hits(
    predictions: DataFrame, flights: DataFrame, cutoff: DateLike
) -> DataFrame:
    """Count, in one row, predictions (``picks``) and those flown from ``cutoff`` on (``hits``)."""
    actual_routes = route_edges(flights.filter(col("fly_date") >= as_date(cutoff)))
    joined = predictions.join(
        actual_routes.withColumn("flown", lit(True)), ROUTE, "left"
    )
    return joined.agg(count("*").alias("picks"), count("flown").alias("hits"))


def _candidates(edges: SavedFrame, weights: Weights, top_k: int) -> DataFrame:
    routes = edges.frame.select(*ROUTE)
    airports = save(degrees(routes))
    order = [weights.appeal().desc(), desc("in_degree"), "airport"]
    ranking = save(with_row_number(airports.frame, "rank", [], order, airports.rows))

    # Each origin needs ``top_k`` ranks, plus one for itself and one per existing route, since
    # those pairs are filtered out below.
    ranks = airports.frame.selectExpr(
        "airport AS src", f"explode(sequence(1L, {top_k + 1})) rank"
    )
    extra_ranks = with_row_number(routes, "rank", ["src"], ["dst"], edges.rows)
    ranks = ranks.unionByName(
        extra_ranks.selectExpr("src", f"rank + {top_k + 1} AS rank")
    )
    top_ranked = lookup_join(ranks, ranking, ["rank"]).selectExpr(
        "src", "airport AS dst", "0 flown_back"
    )
    reverse_routes = routes.selectExpr("dst AS src", "src AS dst", "1 AS flown_back")
    pairs = (
        top_ranked.filter("src != dst")
        .unionByName(reverse_routes)
        .groupBy(*ROUTE)
        .agg(F.max("flown_back").alias("flown_back"))
        .join(routes, ROUTE, "left_anti")
    )
    origins = airports.select("airport AS src", "out_degree AS origin_degree")
    destinations = airports.select("airport AS dst", "in_degree", "out_degree")
    return lookup_join(lookup_join(pairs, origins, ["src"]), destinations, ["dst"])

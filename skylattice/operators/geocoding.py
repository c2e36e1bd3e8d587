"""Airport coordinates from the airport register or a gazetteer of cached geocoding results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
)

from skylattice.functions.geo import great_circle_miles, is_usable_position
from skylattice.operators.flights import airport_cities
from skylattice.plans.checkpoints import save
from skylattice.plans.joins import lookup_join

# Queries are scoped to this country, which is also the fallback when there is no match.
_DEFAULT_COUNTRY = "USA"


def lookup_text(city: Column) -> Column:
    """Build the gazetteer query string for a city."""
    return concat(city, lit(f", {_DEFAULT_COUNTRY}"))


def geocode(entries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Geocode distinct ``entries``, replacing ``city`` with the location of its top-ranked hit.

    ``outcome`` is found, not_found (no hit: empty names, the default country and coordinates 0, 0)
    or failed (the top hit is incomplete; there is no fallback to lower-ranked hits).
    """
    queries = entries.withColumn("lookup_text", lookup_text(col("city"))).drop("city")
    hits = save(gazetteer.groupBy("lookup_text").agg(_best_hit()))
    address = col("hit.components")
    no_hit = col("hit").isNull()
    return lookup_join(queries, hits, ["lookup_text"], "left").select(
        *queries.columns,
        coalesce(address.city, lit("")).alias("city"),
        coalesce(address.state, lit("")).alias("region"),
        when(no_hit, _DEFAULT_COUNTRY)
        .otherwise(coalesce(address.country, lit("")))
        .alias("country"),
        when(no_hit, 0.0).otherwise(col("hit.geometry.lat")).alias("latitude"),
        when(no_hit, 0.0).otherwise(col("hit.geometry.lng")).alias("longitude"),
        _outcome(),
    )


def lookup_outcomes(entries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the airport count, hit count and outcome of each distinct query for ``entries``."""
    queries = entries.groupBy(lookup_text(col("city")).alias("lookup_text")).agg(
        count_distinct("airport_code").alias("airports")
    )
    hits = gazetteer.groupBy("lookup_text").agg(
        _best_hit(), count_distinct("hit_rank").alias("hits")
    )
    results = queries.join(hits, "lookup_text", "left").fillna({"hits": 0})
    return results.select("lookup_text", "airports", "hits", _outcome())


def airports_without_coordinates(flights: DataFrame, register: DataFrame) -> DataFrame:
    """Return airports in ``flights`` with no register entry (``unlisted``) or bad coordinates (``unusable``)."""
    validity = register.select("airport_code", _has_valid_coordinates().alias("usable"))
    airports = airport_cities(flights).join(validity, "airport_code", "left")
    reason = when(col("usable").isNull(), "unlisted").when(~col("usable"), "unusable")
    return (
        airports.withColumn("reason", reason).dropna(subset=["reason"]).drop("usable")
    )


def with_positions(
    df: DataFrame, register: DataFrame, code_cols: dict[str, str]
) -> DataFrame:
    """Add ``<prefix>_region``, ``_latitude`` and ``_longitude`` for each prefix and code column.

    An invalid position gives null for both coordinates. A code missing from the register gives
    null for all three columns.
    """
    positions = save(
        register.select(
            "airport_code",
            "region",
            when(_has_valid_coordinates(), col("latitude")).alias("latitude"),
            when(_has_valid_coordinates(), col("longitude")).alias("longitude"),
        )
    )
    for prefix, code_col in code_cols.items():
        output_cols = [
            f"{prefix}_{name}" for name in ("region", "latitude", "longitude")
        ]
        df = lookup_join(
            df,
            positions.view(positions.frame.toDF(code_col, *output_cols)),
            [code_col],
            "left",
        )
    return df


def with_great_circle(routes: DataFrame, register: DataFrame) -> DataFrame:
    """Add the positions of ``src`` and ``dst`` and the ``great_circle_miles`` between them."""
    enriched = with_positions(routes, register, {"src": "src", "dst": "dst"})
    coordinates = [
        col(f"{endpoint}_{axis}")
        for endpoint in ("src", "dst")
        for axis in ("latitude", "longitude")
    ]
    return enriched.withColumn("great_circle_miles", great_circle_miles(*coordinates))


def flights_with_coordinates(flights: DataFrame, register: DataFrame) -> DataFrame:
    """Return each flight with the region and coordinates of both airports and a ``mappable`` flag."""
    code_cols = {
        endpoint: f"{endpoint}_airport" for endpoint in ("origin", "destination")
    }
    fields = ("airport", "region", "latitude", "longitude")
    is_mappable = (
        col("origin_latitude").isNotNull() & col("destination_latitude").isNotNull()
    )
    return with_positions(
        flights.select("flight_id", *code_cols.values()), register, code_cols
    ).select(
        "flight_id",
        *[f"{endpoint}_{field}" for endpoint in code_cols for field in fields],
        is_mappable.alias("mappable"),
    )


def _has_valid_coordinates() -> Column:
    return is_usable_position(col("latitude"), col("longitude"))


def _best_hit() -> Column:
    return min_by(struct("components", "geometry"), "hit_rank").alias("hit")


def _outcome() -> Column:
    required = [
        col(f"hit.{name}") for name in ("components", "geometry.lat", "geometry.lng")
    ]
    is_complete = (
        required[0].isNotNull() & required[1].isNotNull() & required[2].isNotNull()
    )
    outcome = when(col("hit").isNull(), "not_found").when(is_complete, "found")
    return outcome.otherwise("failed").alias("outcome")

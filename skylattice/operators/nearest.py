"""Exact nearest-neighbour search on the globe, with no distance limit.

Positions are mapped to the unit sphere to avoid special cases at the date line and poles. Places
are aggregated into cubic grid cells that shrink fourfold per level. Each query point prunes cells
whose bounding box is farther away than a sampled place, until the remaining cells hold few places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, sqrt, struct

from skylattice.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from skylattice.operators.fragmentation import largest_component
from skylattice.plans.checkpoints import save
from skylattice.plans.joins import lookup_join
from skylattice.plans.sizing import sized_for

TIE_TOLERANCE_MILES = 1e-6

_POSITION = ["latitude", "longitude"]
_MAX_LEAF_PLACES = 64
# Cells at this level are smaller than the coordinate precision.
_MAX_GRID_LEVEL = 28
_ROUNDING_TOLERANCE = 1e-12

_UNIT_VECTOR = [
    "cos(radians(latitude)) * cos(radians(longitude)) AS x",
    "cos(radians(latitude)) * sin(radians(longitude)) AS y",
    "sin(radians(latitude)) AS z",
]
_SQUARED_DISTANCE_TO_BOX = " + ".join(
    f"pow(greatest(min_{c} - {c}, {c} - max_{c}, 0), 2)" for c in "xyz"
)
_SQUARED_DISTANCE_TO_SAMPLE = " + ".join(f"pow(sample.{c} - {c}, 2)" for c in "xyz")


def nearest_airports(points: DataFrame, places: DataFrame) -> DataFrame:
    """Join each row of ``points`` to its nearest ``places``, adding ``nearest`` and ``miles``.

    Both inputs need a unique ``airport`` with ``latitude`` and ``longitude``. All places within
    ``TIE_TOLERANCE_MILES`` of the minimum distance are returned. Places with identical coordinates
    are deduplicated, keeping the lowest code.
    """
    unique_places = places.groupBy(*_POSITION).agg(F.min("airport").alias("nearest"))
    place_vectors = save(
        unique_places.selectExpr(
            "nearest", "struct(latitude, longitude) there", *_UNIT_VECTOR
        )
    )
    candidates = save(
        points.selectExpr("*", *_UNIT_VECTOR).withColumn("cell", _grid_cell(0))
    )
    columns = candidates.frame.columns
    level = 0
    max_cell_places = place_vectors.rows
    airport_window = Window.partitionBy("airport")
    tolerance = TIE_TOLERANCE_MILES / EARTH_RADIUS_MILES + _ROUNDING_TOLERANCE
    while max_cell_places > _MAX_LEAF_PLACES and level < _MAX_GRID_LEVEL:
        level += 1
        with sized_for(
            place_vectors.spark, place_vectors.rows + candidates.rows * _MAX_LEAF_PLACES
        ):
            cells = lookup_join(
                candidates.frame,
                save(_aggregate_grid_cells(place_vectors.frame, level)),
                ["cell"],
                salt=["airport"],
            )
            with_bound = cells.withColumn(
                "bound",
                sqrt(F.min(expr(_SQUARED_DISTANCE_TO_SAMPLE)).over(airport_window))
                + tolerance,
            )
            within_bound = with_bound.filter(
                f"sqrt({_SQUARED_DISTANCE_TO_BOX}) <= bound"
            ).withColumn("cell", col("finer"))
            candidates = save(
                within_bound.select(*columns, "places"), crowd=F.max("places")
            )
        candidates, max_cell_places = (
            candidates.select(*columns),
            candidates.stats["crowd"] or 0,
        )
    indexed_places = place_vectors.view(
        place_vectors.frame.select("nearest", "there", _grid_cell(level).alias("cell"))
    )
    miles = great_circle_miles(
        *map(col, [*_POSITION, "there.latitude", "there.longitude"])
    )
    distances = lookup_join(
        candidates.frame, indexed_places, ["cell"], salt=["airport"]
    ).withColumn("miles", miles)
    with_min_distance = distances.withColumn(
        "least", F.min("miles").over(airport_window)
    )
    nearest = with_min_distance.filter(
        col("miles") <= col("least") + TIE_TOLERANCE_MILES
    )
    return nearest.select(*points.columns, "nearest", "miles")


def missing_links(membership: DataFrame, positions: DataFrame) -> DataFrame:
    """Find the shortest new route to the largest component from every other component.

    Returns ``(component, airports, from_airport, to_airport, miles)``; the last three are null
    unless both components have an airport in ``positions``. Near ties are broken by lowest codes.
    """
    members = save(membership).frame
    main_airports = save(largest_component(members).select("airport")).frame
    other_airports = members.join(main_airports, "airport", "left_anti")
    candidates = nearest_airports(
        other_airports.join(positions, "airport"),
        main_airports.join(positions, "airport"),
    )
    candidates = save(
        candidates.withColumnsRenamed(
            {"airport": "from_airport", "nearest": "to_airport"}
        )
    )
    min_distances = candidates.view(
        candidates.frame.groupBy("component").agg(F.min("miles").alias("least"))
    )
    shortest_routes = lookup_join(
        candidates.frame, min_distances, ["component"]
    ).filter(f"miles <= least + {TIE_TOLERANCE_MILES}")
    best_route = F.min(struct("from_airport", "to_airport", "miles")).alias("route")
    components = other_airports.filter("airport = component").selectExpr(
        "component", "component_size airports"
    )
    proposed_routes = components.join(
        shortest_routes.groupBy("component").agg(best_route), "component", "left"
    )
    return proposed_routes.select("component", "airports", "route.*")


def _grid_cell(level: int) -> Column:
    """Return the cell key at ``level``. Power-of-two scaling is exact, so each cell has one parent."""
    scale = 4.0**level if level else 0.0
    return struct(*(floor(col(axis) * scale).alias(axis) for axis in "xyz"))


def _aggregate_grid_cells(place_vectors: DataFrame, level: int) -> DataFrame:
    bounding_box = (
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in "xyz"
        for agg in ("min", "max")
    )
    return place_vectors.groupBy(
        _grid_cell(level - 1).alias("cell"), _grid_cell(level).alias("finer")
    ).agg(
        count("*").alias("places"), F.min(struct(*"xyz")).alias("sample"), *bounding_box
    )

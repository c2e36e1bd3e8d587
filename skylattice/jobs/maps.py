"""Geospatial jobs that export route maps and propose links between components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from skylattice.functions.geo import is_on_globe
from skylattice.operators.components import weak_components
from skylattice.operators.edges import legs, drop_self_loops
from skylattice.operators.maps import RouteMap
from skylattice.operators.nearest import missing_links
from skylattice.plans.checkpoints import discarding, keep_result_only, save
from skylattice.sources.airport_files import parse_coordinate_lines, read_register
from skylattice.sources.flight_records import read_flights, read_network
from skylattice.sources.folders import glob_paths
from skylattice.sources.geojson import FEATURES_PER_FILE, write_layer
from skylattice.sources.lines import read_lines
from skylattice.sources.tables import SUCCESS_MARKER, read_table

_MAP_VERSION_GLOB = "map/" + "[0-9]" * 10


@discarding()
def publish_map(
    spark: SparkSession,
    flights: str,
    register: str,
    gazetteer: str,
    output_dir: str,
    features_per_file: int = FEATURES_PER_FILE,
) -> DataFrame:
    """Export airports and routes as GeoJSON, geocoding airports with no usable register position.

    Writes a versioned directory under ``map`` with the ``airports`` and ``routes`` layers and the
    ``unplaced`` table. Once complete, it becomes the version returned by ``get_latest_map_dir``.
    Returns the features as written.
    """
    gazetteer_df = read_table(spark, gazetteer, "gazetteer")
    route_map = RouteMap(
        read_flights(spark, flights), read_register(spark, register), gazetteer_df
    )
    versions = (
        int(path[-10:])
        for path in glob_paths(spark, f"{output_dir}/{_MAP_VERSION_GLOB}")
    )
    map_dir = f"{output_dir}/map/{max(versions, default=0) + 1:010d}"
    route_map.unplaced().write.parquet(f"{map_dir}/unplaced")
    points = write_layer(
        route_map.points(), "Point", f"{map_dir}/airports", features_per_file
    )
    lines = write_layer(
        route_map.lines(), "LineString", f"{map_dir}/routes", features_per_file
    )

    points_as_lines = points.selectExpr(
        "geometry_type",
        "airport",
        "airport",
        "records",
        "array(coordinates, coordinates)",
    )
    coordinate_cols = (
        col("coordinates")[endpoint_idx][axis_idx].alias(f"{axis}_{endpoint}")
        for endpoint_idx, endpoint in enumerate("ab")
        for axis_idx, axis in enumerate(("longitude", "latitude"))
    )
    return lines.union(points_as_lines).select(
        *lines.columns[:3], *coordinate_cols, "records"
    )


def get_latest_map_dir(spark: SparkSession, output_dir: str) -> str | None:
    """Return the directory of the latest map completed by ``publish_map``, or None."""
    markers = glob_paths(
        spark, f"{output_dir}/{_MAP_VERSION_GLOB}/routes/{SUCCESS_MARKER}"
    )
    return max((marker.rsplit("/", 2)[0] for marker in markers), default=None)


@keep_result_only
def propose_links(
    spark: SparkSession, flights: str, coordinate_files: str, register: str
) -> DataFrame:
    """Find the shortest new route that would connect each isolated component to the main network.

    Uses each airport's last usable line in the coordinate files, falling back to the register.
    """
    lines = parse_coordinate_lines(read_lines(spark, coordinate_files))
    register_df = read_register(spark, register)
    candidates = lines.filter("reason IS DISTINCT FROM 'bad_field_count'").unionByName(
        register_df, True
    )
    latest_position = F.max(struct("line_id", "latitude", "longitude")).alias("last")
    valid = candidates.filter(is_on_globe(col("latitude"), col("longitude")))
    positions = valid.groupBy(col("airport_code").alias("airport")).agg(latest_position)
    positions = save(
        positions.select("airport", "last.latitude", "last.longitude")
    ).frame
    components = weak_components(drop_self_loops(legs(read_network(spark, flights))))
    return missing_links(components.membership(), positions)

"""Write map layers as GeoJSON FeatureCollection files small enough for map viewers to open."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, lit, pmod, struct, xxhash64

from skylattice.plans.checkpoints import save
from skylattice.sources.tables import SUCCESS_MARKER_OPTIONS, one_row

FEATURES_PER_FILE = 50_000


def write_layer(
    df: DataFrame,
    geometry_type: str,
    path: str,
    features_per_file: int = FEATURES_PER_FILE,
) -> DataFrame:
    """Write rows with ``coordinates`` as GeoJSON to the new directory ``path``, and read them back.

    All other columns become feature properties. The result also has a ``geometry_type`` column.
    """
    feature = struct(
        lit("Feature").alias("type"),
        struct(lit(geometry_type).alias("type"), "coordinates").alias("geometry"),
        struct(*df.drop("coordinates").columns).alias("properties"),
    )
    saved_features = save(df.select(feature.alias("feature")))
    num_files = max(1, ceil(saved_features.rows / features_per_file))
    bucketed_df = saved_features.frame.withColumn(
        "file", pmod(xxhash64("feature"), lit(num_files))
    )
    # Add a placeholder row so that an empty layer still writes one file with an empty collection.
    bucketed_df = bucketed_df.unionByName(
        one_row(saved_features.spark, file=0), allowMissingColumns=True
    )
    collections = bucketed_df.groupBy("file").agg(
        collect_list("feature").alias("features")
    )
    documents = collections.select(lit("FeatureCollection").alias("type"), "features")
    documents.write.options(maxRecordsPerFile=1, **SUCCESS_MARKER_OPTIONS).json(path)

    written_df = saved_features.spark.read.json(path, documents.schema, mode="FAILFAST")
    return written_df.select(inline("features")).selectExpr(
        "geometry.type AS geometry_type", "properties.*", "geometry.coordinates"
    )

"""SparkSession setup for running the jobs directly. The library itself works with any session."""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single study generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of each column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "skylattice", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, using ``RECOMMENDED_SETTINGS`` for unset keys."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()

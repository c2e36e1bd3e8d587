"""Jobs that geocode airports, load their coordinates and enrich flights with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from skylattice.functions.geo import is_usable_position
from skylattice.functions.text import empty_as_null
from skylattice.operators import geocoding
from skylattice.plans.checkpoints import SavedFrame, discarding, save
from skylattice.sources import airport_files, schemas
from skylattice.sources.airport_files import REGISTER_COLUMNS, read_register
from skylattice.sources.flight_records import read_flights
from skylattice.sources.lines import read_lines
from skylattice.sources.tables import publish, read_table
from skylattice.sources.versioned import VersionedTable, publish_version


def register_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the copy of the airport register that the jobs maintain in ``output_dir``."""
    return VersionedTable(
        spark, f"{output_dir}/register", schemas.REGISTER_SCHEMA, ["airport_code"]
    )


def list_missing_airports(
    spark: SparkSession, flights: str, register: str, output_dir: str
) -> DataFrame:
    """List airports in the flight data that have no usable coordinates.

    Writes ``airport_list``, the semicolon-delimited input for ``geocode_lists``, and
    ``unlistable``, the airports whose code or city cannot be represented in that format.
    """
    missing = geocoding.airports_without_coordinates(
        read_flights(spark, flights), read_register(spark, register)
    )
    missing = save(missing).frame
    unlistable = airport_files.write_airport_list(missing, output_dir, "airport_list")
    publish(unlistable, output_dir, "unlistable")
    return missing


@discarding()
def geocode_lists(
    spark: SparkSession, list_files: str, gazetteer: str, output_dir: str
) -> DataFrame:
    """Geocode lists of airports and cities into a coordinate file.

    Writes ``unresolved``, the entries whose lookup failed or had no match, and ``coordinates``
    as CSV files. Returns the coordinates. A rerun overwrites both outputs.
    """
    entries = airport_files.parse_airport_list(read_lines(spark, list_files))
    results = save(
        geocoding.geocode(entries, read_table(spark, gazetteer, "gazetteer"))
    ).frame
    report = results.select("line_id", "airport_code", "lookup_text", "outcome")
    publish(report.filter("outcome != 'found'"), output_dir, "unresolved")
    completed_lookups = results.filter("outcome != 'failed'")
    return airport_files.write_geocoded(completed_lookups, output_dir, "coordinates")


def load_coordinates(
    spark: SparkSession, coordinate_files: str, register: str, output_dir: str
) -> DataFrame:
    """Validate hand-edited coordinate files and upsert them into the stored register.

    Keeps the last valid line per airport code; invalid lines go to ``quarantine`` with a reason.
    Returns the register with each row marked as inserted, replaced or kept relative to the input
    ``register``. Changes to that input since an earlier run are synced before the upsert.
    """
    parsed = airport_files.parse_coordinate_lines(read_lines(spark, coordinate_files))
    invalid = parsed.filter("reason IS NOT NULL").drop(*REGISTER_COLUMNS)
    publish(invalid, output_dir, "quarantine")
    return _upsert(
        save(airport_files.get_latest_coordinates(parsed)), register, output_dir
    )


def register_lists(
    spark: SparkSession, list_files: str, gazetteer: str, register: str, output_dir: str
) -> DataFrame:
    """Geocode lists of airports and upsert the coordinates into the stored register.

    Writes the outputs of ``geocode_lists`` and sends placeholder and invalid rows to ``refused``
    with a reason. Deduplicates by airport code, keeping the minimum by latitude, longitude, region
    and country, so input order does not matter. The result is as for ``load_coordinates``.
    """
    geocoded = geocode_lists(spark, list_files, gazetteer, output_dir)
    normalized_cols = {name: empty_as_null(col(name)) for name in ("region", "country")}
    validated = save(
        geocoded.withColumns(
            {**normalized_cols, "reason": airport_files.register_rejection_reason()}
        )
    ).frame
    publish_version(validated.filter("reason IS NOT NULL"), output_dir, "refused")
    min_row = F.min(struct("latitude", "longitude", "region", "country")).alias("row")
    deduplicated = (
        validated.filter("reason IS NULL").groupBy("airport_code").agg(min_row)
    )
    return _upsert(
        save(deduplicated.select("airport_code", "row.*")), register, output_dir
    )


def backfill_register(
    spark: SparkSession, flights: str, register: str, gazetteer: str, output_dir: str
) -> DataFrame:
    """Geocode airports in ``flights`` without coordinates and merge them into the stored register.

    Returns every airport in the register or flight data, marked as known, geocoded or unresolved.
    Usable coordinates added to the stored register by other means are never overwritten.
    """
    source_register = read_register(spark, register)
    missing = save(
        geocoding.airports_without_coordinates(
            read_flights(spark, flights), source_register
        )
    )
    gazetteer_df = read_table(spark, gazetteer, "gazetteer")
    results = save(geocoding.geocode(missing.frame, gazetteer_df)).frame
    resolved = results.filter("outcome = 'found'")

    has_coordinates = is_usable_position(col("latitude"), col("longitude"))
    target_table = _sync_register(source_register, output_dir)
    target_table.commit(
        resolved.join(
            target_table.read().filter(has_coordinates), "airport_code", "left_anti"
        )
    )
    outcome = (
        when(col("outcome") == "found", "geocoded")
        .when(has_coordinates, "known")
        .otherwise("unresolved")
    )
    airports = target_table.read().join(
        results.select("airport_code", "outcome"), "airport_code", "full"
    )
    return airports.withColumn("outcome", outcome)


@discarding()
def enrich_flights(
    spark: SparkSession, flights: str, register: str, output_dir: str
) -> DataFrame:
    """Add both airports' region and coordinates to every flight and write ``enriched_flights``."""
    enriched = geocoding.flights_with_coordinates(
        read_flights(spark, flights), read_register(spark, register)
    )
    return publish(enriched, output_dir, "enriched_flights")


def _upsert(updates: SavedFrame, register: str, output_dir: str) -> DataFrame:
    source_register = read_register(updates.spark, register)
    target_table = _sync_register(source_register, output_dir)
    target_table.commit(updates.frame)
    outcome = (
        when(col("loaded").isNull(), "kept")
        .when(col("listed"), "replaced")
        .otherwise("inserted")
    )
    flagged = _flag_airports(
        _flag_airports(target_table.read(), updates.frame, "loaded"),
        source_register,
        "listed",
    )
    return flagged.select(*REGISTER_COLUMNS, outcome.alias("outcome"))


def _sync_register(register: DataFrame, output_dir: str) -> VersionedTable:
    """Apply changes in ``register`` since its last snapshot (``given``) to the stored register.

    New and changed rows override earlier loads. A row deleted from the input is removed unless a
    load has modified it. Returns the stored register.
    """
    spark = register.sparkSession
    target_table = register_table(spark, output_dir)
    snapshot = VersionedTable(spark, f"{output_dir}/given", schemas.REGISTER_SCHEMA)
    if snapshot.next_version() == 0:
        target_table.replace(register)
    else:
        changed = save(register.exceptAll(snapshot.read()))
        deleted = save(snapshot.read().exceptAll(register))
        if not changed.rows and not deleted.rows:
            return target_table
        retained = (
            target_table.read()
            .exceptAll(deleted.frame)
            .join(changed.hinted, "airport_code", "anti")
        )
        target_table.replace(retained.unionByName(changed.frame))
    snapshot.replace(register)
    return target_table


def _flag_airports(df: DataFrame, airports: DataFrame, flag_col: str) -> DataFrame:
    flags = airports.select("airport_code", lit(True).alias(flag_col))
    return df.join(flags, "airport_code", "left")

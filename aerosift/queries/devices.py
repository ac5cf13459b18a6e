"""Queries for device listings, the registry, geocoding and device naming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.geo import is_valid_position
from aerosift.operators.nearest import SPHERICAL_METRIC, join_nearest_place
from aerosift.operators.registry import normalize_listings, with_device_names
from aerosift.operators.selection import flatten
from aerosift.plans import registry
from aerosift.queries.common import restore_folder
from aerosift.reports import fleet
from aerosift.schema import POSITION_COLUMNS
from aerosift.sinks.tables import write_table
from aerosift.sources.tables import read_table, read_tables
from aerosift.storage.scratch import new_folder


def listing_file_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each account's JSON listing into typed device rows, tagged with the source account."""
    listings = read_table(spark, data_dir, "listing_files")
    return registry.load_listings(listings, out_dir or new_folder(spark, "listings"))


def listing_flatten(
    spark: SparkSession, data_dir: str, separator: str = "_"
) -> DataFrame:
    """Flatten the stored listing entries, joining nested field paths with ``separator`` to form column names."""
    return flatten(read_table(spark, data_dir, "device_listings"), separator)


def registry_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register new devices from the latest listings, with geocoding and short names, and return the registry."""
    listings, places, registered = read_tables(
        spark, data_dir, "listing_files", "places", "device_registry"
    )
    return registry.update_registry(
        listings, places, out_dir or new_folder(spark, "registry"), registered
    )


def registry_update_basic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register new devices from the stored listings as six-column rows and return the registry."""
    listings, places, registered = read_tables(
        spark, data_dir, "device_listings", "places", "device_registry"
    )
    return registry.update_registry_basic(
        listings, places, out_dir or new_folder(spark, "registry"), registered
    )


def registry_consolidate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consolidate old registry CSV files with varying column counts into one nine-column registry."""
    out_dir = out_dir or new_folder(spark, "registry")
    files = read_table(spark, data_dir, "csv_files").filter("kind = 'registry'")
    return registry.consolidate_registry_files(
        restore_folder(files, f"{out_dir}/registry_csv"), out_dir
    )


def resolve_country(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each legacy sensor's country from the manually maintained lookup, geocoding and adding missing ones."""
    readings, lookup, places = read_tables(
        spark, data_dir, "legacy_readings", "serial_countries", "places"
    )
    return registry.update_countries(
        readings, lookup, places, out_dir or new_folder(spark, "countries")
    )


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest place to each reported sensor position by distance in degrees."""
    readings, places = read_tables(spark, data_dir, "readings", "places")
    positions = (
        readings.filter(is_valid_position())
        .groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").alias("n_readings"))
    )
    return join_nearest_place(positions, places).drop("distance")


def reverse_geocode_sphere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest place to each listed position by great-circle distance."""
    listings, places = read_tables(spark, data_dir, "device_listings", "places")
    positions = (
        normalize_listings(listings)
        .select(*POSITION_COLUMNS)
        .filter(is_valid_position())
        .distinct()
    )
    return join_nearest_place(positions, places, SPHERICAL_METRIC).withColumnRenamed(
        "distance", "distance_km"
    )


def short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the registry short name for each listing entry."""
    listings, places = read_tables(spark, data_dir, "device_listings", "places")
    return with_device_names(normalize_listings(listings), places).select(
        "entry_id", "country_code", "short_name"
    )


def station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a normalized, country-prefixed station id for each listing entry."""
    listings, places = read_tables(spark, data_dir, "device_listings", "places")
    return with_device_names(normalize_listings(listings), places).select(
        "entry_id", "country_code", "station_id"
    )


def short_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed devices that share a short name. Files named after them would overwrite each other."""
    return fleet.find_short_name_collisions(
        *read_tables(spark, data_dir, "device_listings", "places")
    )


def device_metadata_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the version history of each device's name, position and indoor flag, which the registry does not track."""
    versions = fleet.build_metadata_history(
        read_table(spark, data_dir, "device_listings")
    )
    return write_table(
        versions, f"{out_dir or new_folder(spark, 'devices')}/device_versions"
    )


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect differences between the append-only registry and each device's latest listing entry."""
    return fleet.registry_drift(
        *read_tables(spark, data_dir, "device_registry", "device_listings")
    )


def device_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the device ids that belong to the same physical unit across repairs and re-registrations."""
    return fleet.build_device_lineage(
        *read_tables(spark, data_dir, "device_listings", "device_registry")
    )

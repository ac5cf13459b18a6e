"""Jobs that maintain the device registry and the serial-to-country lookup.

They use ``registry/``, ``registry_csv/``, ``listings/``, ``quarantine/listings/`` and ``serial_countries/`` under
the output directory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.operators.registry import (
    append_devices,
    basic_registry_rows,
    deduplicate_registry,
    full_registry_rows,
    normalize_listings,
    resolve_countries,
    find_unregistered_devices,
)
from aerosift.session import small_file_settings, run_concurrently
from aerosift.sinks.files import with_file_writes
from aerosift.sinks.tables import write_table
from aerosift.sources.csv_files import parse_registry_csv
from aerosift.sources.files import with_file_bodies
from aerosift.sources.listings import (
    LISTING_SUFFIX,
    select_entries,
    parse_listings,
    select_rejects,
)
from aerosift.sources.tables import SCHEMAS
from aerosift.storage.scratch import materialize
from aerosift.storage.versioned import VersionedTable


def open_registry(
    spark: SparkSession, out_dir: str, initial_df: DataFrame | None = None
) -> VersionedTable:
    """Open the registry table. If it does not exist, create it from ``initial_df``, or empty by default."""
    registry = VersionedTable(spark, f"{out_dir}/registry")
    if not registry.exists():
        empty_df = spark.createDataFrame([], SCHEMAS["device_registry"]).limit(0)
        registry.replace(
            append_devices(empty_df, empty_df if initial_df is None else initial_df)
        )
    return registry


def register_devices(
    registry: VersionedTable,
    entries: DataFrame,
    places: DataFrame,
    order_by: Sequence[str],
    build_rows: Callable[[DataFrame, DataFrame], DataFrame] = full_registry_rows,
) -> DataFrame:
    """Add the unregistered devices in ``entries`` to the registry, then publish and return it.

    Registered devices are filtered out before geocoding and are never updated, so repeating a call writes nothing.
    """
    registered = registry.read()
    new_devices = find_unregistered_devices(entries, registered, order_by)
    if new_devices.isEmpty():
        return registered
    registry.replace(
        append_devices(registered, build_rows(new_devices, places)).hint("rebalance")
    )
    return registry.read()


def load_listings(listings: DataFrame, out_dir: str) -> DataFrame:
    """Archive each account's raw listing (``dev_email``, ``body``) and return the parsed entries.

    Listings archived by earlier runs are not read. Unreadable listings and entries without a device id are quarantined.
    """
    archive_dir = f"{out_dir}/listings"
    file_name = F.when(
        F.isnotnull("body"), F.concat("dev_email", F.lit(LISTING_SUFFIX))
    ).alias("source_file")
    archived = with_file_writes(
        listings.select("dev_email", file_name, "body"), archive_dir
    )
    parsed = materialize(
        parse_listings(with_file_bodies(archived, archive_dir, "source_file"))
    )
    write_table(select_rejects(parsed), f"{out_dir}/quarantine/listings")
    return select_entries(parsed)


def update_registry(
    listings: DataFrame,
    places: DataFrame,
    out_dir: str,
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Register new devices from each account's JSON listing, geocoding them and assigning short names."""
    spark = listings.sparkSession
    entries, registry = run_concurrently(
        spark,
        lambda: load_listings(listings, out_dir),
        lambda: open_registry(spark, out_dir, initial_df),
    )
    return register_devices(registry, entries, places, ["dev_email", "position"])


def write_registry_csv(registry: DataFrame, out_dir: str) -> None:
    """Write a CSV copy of the registry for people and scripts to read."""
    write_table(
        registry.sortWithinPartitions("cloud_device_id"),
        f"{out_dir}/registry_csv",
        "csv",
    )


def update_registry_basic(
    listings: DataFrame,
    places: DataFrame,
    out_dir: str,
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Register new devices from stored listing entries as six-column rows, preserving the full registry schema."""
    registry = open_registry(listings.sparkSession, out_dir, initial_df)
    return register_devices(
        registry,
        normalize_listings(listings),
        places,
        ["entry_id"],
        basic_registry_rows,
    )


def consolidate_registry_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Merge and deduplicate old registry CSV files with varying column counts into ``consolidated_registry/``."""
    with small_file_settings(files.sparkSession):
        return write_table(
            deduplicate_registry(parse_registry_csv(files)),
            f"{out_dir}/consolidated_registry",
        )


def update_countries(
    readings: DataFrame, initial_df: DataFrame, places: DataFrame, out_dir: str
) -> DataFrame:
    """Resolve each sensor's country and append geocoded results to the stored lookup, seeded from ``initial_df``."""
    table = VersionedTable(readings.sparkSession, f"{out_dir}/serial_countries")
    lookup = table.read() if table.exists() else initial_df
    resolved = materialize(resolve_countries(readings, lookup, places))
    table.replace(
        lookup.unionByName(
            resolved.filter("origin = 'geocoded'").drop("origin"),
            allowMissingColumns=True,
        )
    )
    return resolved

"""Append-only device registry with one row per cloud device ID, inserted when the device is first listed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.functions.geo import is_valid_position
from aerosift.functions.names import short_name, station_id
from aerosift.functions.parsing import digits_to_serial
from aerosift.operators.hourly import get_first_attributes
from aerosift.operators.nearest import join_nearest_place, with_place
from aerosift.operators.selection import keep_first, keep_last, union_by_name
from aerosift.schema import POSITION_COLUMNS, REGISTRY_TYPES, ROW_ID_COLUMNS

_LISTING_COLUMNS = (
    "cloud_account_id",
    "cloud_device_id",
    "serial_number",
    "friendly_name",
    "dev_email",
    "is_indoor",
)


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Rename listing columns to match the registry schema and flatten the ``metadata`` struct."""
    return listings.select(
        "entry_id",
        "listed_at",
        "dev_email",
        F.col("account_id").alias("cloud_account_id"),
        F.col("device_id").alias("cloud_device_id"),
        "model",
        "serial",
        digits_to_serial(F.col("serial")).alias("serial_number"),
        F.col("metadata.friendlyName").alias("friendly_name"),
        "metadata.is_indoor",
        "metadata.latitude",
        "metadata.longitude",
    )


def get_latest_entries(listings: DataFrame) -> DataFrame:
    """Return the latest stored listing entry for each device, normalized by :func:`normalize_listings`."""
    return keep_last(
        normalize_listings(listings).filter("cloud_device_id IS NOT NULL"),
        ["cloud_device_id"],
        ["entry_id"],
    )


def with_device_names(entries: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``country_code``, ``short_name`` and ``station_id`` to listing entries."""
    friendly_name = F.col("friendly_name")
    country_code = F.col("country_code")
    return with_place(entries, places, ["country_code"]).withColumns(
        {
            "short_name": short_name(friendly_name, country_code, F.col("is_indoor")),
            "station_id": station_id(friendly_name, country_code),
        }
    )


def find_unregistered_devices(
    entries: DataFrame, registry: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first listing entry, ordered by ``order_by``, for each device missing from the registry."""
    valid_df = entries.filter("cloud_device_id IS NOT NULL").select(
        *dict.fromkeys([*_LISTING_COLUMNS, *POSITION_COLUMNS, *order_by])
    )
    return keep_first(valid_df, ["cloud_device_id"], order_by).join(
        registry, "cloud_device_id", "left_anti"
    )


def full_registry_rows(devices: DataFrame, places: DataFrame) -> DataFrame:
    """Build nine-column registry rows for new devices, including the geocoded location and short name."""
    short_name_expr = short_name(
        F.col("friendly_name"), F.col("country_code"), F.col("is_indoor")
    )
    return (
        join_nearest_place(devices, places)
        .withColumn("short_name", short_name_expr)
        .select(*REGISTRY_TYPES)
    )


def basic_registry_rows(devices: DataFrame, places: DataFrame) -> DataFrame:
    """Build six-column registry rows for new devices, with a country but no city, email, indoor flag or short name."""
    return join_nearest_place(devices, places).selectExpr(
        "cloud_account_id",
        "cloud_device_id",
        "serial_number",
        "country",
        "friendly_name",
        "'' AS short_name",
    )


def append_devices(registry: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append ``new_rows`` to the registry, filling columns missing from either side with nulls."""
    merged_df = union_by_name(registry, new_rows)
    standard_columns = [name for name in REGISTRY_TYPES if name in merged_df.columns]
    return merged_df.select(*dict.fromkeys(standard_columns + merged_df.columns))


def deduplicate_registry(registry_rows: DataFrame) -> DataFrame:
    """Deduplicate rows from multiple registry files, keeping each device's first row and row count (``n_copies``)."""
    valid_df = registry_rows.filter("cloud_device_id IS NOT NULL")
    deduplicated_df = keep_first(
        valid_df, ["cloud_device_id"], ROW_ID_COLUMNS, n_copies=F.count("*")
    )
    return deduplicated_df.select(*REGISTRY_TYPES, "source_file", "n_copies")


def resolve_countries(
    readings: DataFrame, lookup_df: DataFrame, places: DataFrame
) -> DataFrame:
    """Resolve each sensor's ``country`` and its ``origin``: manual ``lookup``, ``geocoded`` or ``unresolved``."""
    known_countries = (
        lookup_df.filter("country IS NOT NULL")
        .groupBy("serial")
        .agg(F.min("country").alias("listed_country"))
    )
    positions = get_first_attributes(
        readings.filter(is_valid_position()), POSITION_COLUMNS
    ).select("serial", *POSITION_COLUMNS)
    geocoded_df = join_nearest_place(
        positions.join(known_countries, "serial", "left_anti"), places
    )
    sensors = (
        readings.select("serial")
        .distinct()
        .join(known_countries, "serial", "left")
        .join(geocoded_df, "serial", "left")
    )
    origin = F.when(F.isnotnull("listed_country"), "lookup").when(
        F.isnotnull("country"), "geocoded"
    )
    return sensors.select(
        "serial",
        F.coalesce("listed_country", "country").alias("country"),
        origin.otherwise("unresolved").alias("origin"),
    )

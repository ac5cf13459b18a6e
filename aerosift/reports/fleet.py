"""Reports on device history from listings, and reconciliation against the registry."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.clock import HOUR, hour_start, shift_time, utc_date
from aerosift.operators.graph import connected_components
from aerosift.operators.joins import lookup_join
from aerosift.operators.ordering import with_group_row_number
from aerosift.operators.registry import normalize_listings, with_device_names
from aerosift.operators.selection import (
    keep_last,
    nan_to_null,
    drop_null_timestamps,
    union_by_name,
)
from aerosift.operators.series import runs
from aerosift.storage.scratch import materialize

_METADATA_COLUMNS = ("friendly_name", "is_indoor", "latitude", "longitude")


def _get_entries_with_metadata(listings: DataFrame) -> DataFrame:
    entries = normalize_listings(
        listings.filter("device_id IS NOT NULL AND metadata IS NOT NULL")
    )
    return nan_to_null(
        entries.select("cloud_device_id", "listed_at", "entry_id", *_METADATA_COLUMNS)
    )


def build_metadata_history(listings: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) history of each device's name, indoor flag and position."""
    entries = keep_last(
        _get_entries_with_metadata(listings),
        ["cloud_device_id", "listed_at"],
        ["entry_id"],
    )
    versions = runs(entries, ["cloud_device_id"], _METADATA_COLUMNS, time="listed_at")
    return with_group_row_number(
        versions, ["cloud_device_id"], ["first_seen"], "version"
    ).selectExpr(
        "cloud_device_id AS device_id",
        "version",
        *_METADATA_COLUMNS,
        "first_seen AS valid_from",
        "next_seen AS valid_to",
    )


def with_listed_site(hourly: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the ``entry_id`` and metadata of the device's latest listing as of the start of each hour.

    This is an as-of join. Both sides are first reduced to one row per device and hour, so a device listed
    by many accounts or shared by many serials does not skew the window partitions.
    """
    join_keys = ["cloud_device_id", "timestamp"]
    hours = materialize(hourly.drop(*_METADATA_COLUMNS))
    effective_hour = hour_start(shift_time("listed_at", HOUR - timedelta.resolution))
    entries_by_hour = _get_entries_with_metadata(listings).groupBy(
        "cloud_device_id", effective_hour.alias("timestamp")
    )
    latest_entries = entries_by_hour.agg(
        F.max(F.struct("listed_at", "entry_id", *_METADATA_COLUMNS)).alias("entry")
    )
    lookup_hours = (
        hours.select(*join_keys).distinct().withColumn("is_wanted", F.lit(True))
    )
    effective_entries = (
        union_by_name(latest_entries, lookup_hours)
        .withColumn(
            "entry",
            F.max("entry").over(
                Window.partitionBy("cloud_device_id").orderBy("timestamp")
            ),
        )
        .filter("is_wanted")
        .select(*join_keys, "entry.*")
    )
    return lookup_join(hours, effective_entries.drop("listed_at"), join_keys)


def registry_drift(registry: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each device's registry row with its latest listing entry."""
    compared_columns = ["friendly_name", "is_indoor", "cloud_account_id"]
    entries = normalize_listings(listings).filter("cloud_device_id IS NOT NULL")
    latest_entries = entries.groupBy("cloud_device_id").agg(
        F.max_by(F.struct(*compared_columns), "entry_id").alias("listed")
    )
    presence = (
        F.when(F.isnull("listed"), "registry_only")
        .when(F.isnull("stored"), "listing_only")
        .otherwise("both")
    )
    change_flags = [
        F.when(
            presence == "both", ~F.equal_null(f"stored.{column}", f"listed.{column}")
        ).alias(flag)
        for column, flag in zip(
            compared_columns, ["name_changed", "indoor_changed", "account_changed"]
        )
    ]
    return (
        registry.select("cloud_device_id", F.struct(*compared_columns).alias("stored"))
        .join(latest_entries, "cloud_device_id", "full")
        .select(
            "cloud_device_id",
            presence.alias("presence"),
            F.col("stored.friendly_name").alias("registry_name"),
            F.col("listed.friendly_name").alias("listed_name"),
            *change_flags,
        )
    )


def find_short_name_collisions(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Find devices that share their latest short name with another device, ranked within each name."""
    named_entries = with_device_names(normalize_listings(listings), places).selectExpr(
        "cloud_device_id AS device_id", "entry_id", "short_name"
    )
    latest_names = keep_last(named_entries.dropna(), ["device_id"], ["entry_id"])
    collisions = with_group_row_number(
        latest_names, ["short_name"], ["device_id"], "name_rank"
    ).filter("group_size > 1")
    return collisions.selectExpr(
        "device_id", "short_name", "group_size AS n_devices", "name_rank"
    )


def build_device_lineage(listings: DataFrame, registry: DataFrame) -> DataFrame:
    """Group device ids by physical unit, using connected components over shared serials."""
    columns = ["cloud_device_id AS device_id", "serial_number"]
    combined = (
        normalize_listings(listings)
        .selectExpr(*columns)
        .union(registry.selectExpr(*columns))
    )
    device_serials = materialize(combined.filter("device_id IS NOT NULL").distinct())

    # Linking each id only to its serial's lowest id gives the same components as linking every pair.
    lowest_ids = (
        device_serials.dropna()
        .groupBy("serial_number")
        .agg(F.min("device_id").alias("lowest_id"))
    )
    edges = lookup_join(device_serials, lowest_ids, ["serial_number"])
    components = connected_components(
        edges.select("device_id", "lowest_id").dropna()
    ).toDF("device_id", "component")

    # Count each serial only at its lowest id, so summing over a lineage gives its distinct serial count.
    devices = edges.groupBy("device_id").agg(
        F.expr("count_if(device_id = lowest_id) AS own_serials")
    )
    members = devices.join(components, "device_id", "left").withColumn(
        "lineage_id", F.coalesce("component", "device_id")
    )
    lineage_sizes = members.groupBy("lineage_id").agg(
        F.count("*").alias("n_device_ids"), F.sum("own_serials").alias("n_serials")
    )
    return lookup_join(
        members.select("device_id", "lineage_id"), lineage_sizes, ["lineage_id"]
    )


def estimate_active_devices(readings: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct sensors and readings per day, and distinct sensors over the trailing seven days.

    Uses HyperLogLog sketches, with a standard error of 0.8% at the default size. Seven-day counts are
    unions of the daily sketches, so the readings are scanned once and only sketches are shuffled.
    """
    daily_sketches = (
        drop_null_timestamps(readings)
        .groupBy(utc_date().alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("serial", log2_registers).alias("sensors"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64("serial", "timestamp"), log2_registers)
            ).alias("n_readings"),
        )
    )
    is_same_day = F.col("days_later") == 0
    daily_metrics = {
        "n_rows": F.col("n_rows"),
        "n_sensors": F.hll_sketch_estimate("sensors"),
        "n_readings": F.col("n_readings"),
    }
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("day", "days_later").alias("reading_date"))
        .agg(
            *(
                F.max(F.when(is_same_day, value)).alias(name)
                for name, value in daily_metrics.items()
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("n_sensors_7d"),
        )
        .filter("n_rows IS NOT NULL")
    )

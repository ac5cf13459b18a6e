"""Temporal and spatial air quality queries. Each builds the hourly table it needs from the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from aerosift.functions.clock import Period
from aerosift.operators.hourly import level0_hourly
from aerosift.queries.common import (
    DOWNLOAD_PERIOD,
    build_level1_hourly,
    build_legacy_level1_hourly,
)
from aerosift.reports import air, fleet, index, spatial
from aerosift.schema import READING_KEY
from aerosift.sources.tables import read_table, read_tables


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of quality-assured hourly data for days with at least 75% coverage."""
    return air.compute_daily_means(build_level1_hourly(spark, data_dir))


def rolling_24h_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's trailing 24-hour PM2.5 mean for windows with at least 75% coverage."""
    return air.compute_rolling_24h_means(build_level1_hourly(spark, data_dir))


def daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily US Air Quality Index (AQI) and category from its 24-hour PM2.5 and PM10 means."""
    return index.compute_daily_aqi(build_level1_hourly(spark, data_dir))


def nowcast_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PM2.5 NowCast and AQI per sensor and hour, weighting recent hours more when concentrations vary."""
    return index.compute_nowcast(build_level1_hourly(spark, data_dir))


def hourly_gap_fill(
    spark: SparkSession, data_dir: str, period: Period = DOWNLOAD_PERIOD
) -> DataFrame:
    """Build a regular hourly PM2.5 series per sensor within ``period``, interpolating short gaps."""
    return air.fill_gaps(level0_hourly(read_table(spark, data_dir, "readings")), period)


def hourly_with_listed_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each device's listed name and position to the Level 0 hourly rows using an as-of join."""
    readings, listings = read_tables(spark, data_dir, "readings", "device_listings")
    return fleet.with_listed_site(
        level0_hourly(readings).select(*READING_KEY, "cloud_device_id", "mcpm2x5"),
        listings,
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained periods of high PM2.5 in each legacy sensor's quality-assured data."""
    return air.find_pollution_episodes(build_legacy_level1_hourly(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each legacy site's PM2.5 profile by hour of day."""
    return air.compute_diurnal_profile(build_legacy_level1_hourly(spark, data_dir))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily outdoor PM2.5 to place, country and fleet level."""
    return air.compute_regional_rollup(
        build_level1_hourly(spark, data_dir), read_table(spark, data_dir, "places")
    )


def top_polluted_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three outdoor sensors with the highest hourly PM2.5 per country and day."""
    return air.find_top_polluted_sensors(
        build_level1_hourly(spark, data_dir), read_table(spark, data_dir, "places")
    )


def pm_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide daily and overall PM2.5 percentiles from all raw readings."""
    return air.estimate_pm_quantiles(read_table(spark, data_dir, "readings"))


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into monitoring sites, defined as connected components of nearby positions."""
    return spatial.cluster_sensors_into_sites(read_table(spark, data_dir, "readings"))


def collocated_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly PM2.5 agreement metrics for pairs of collocated sensors."""
    return spatial.compute_collocated_agreement(build_level1_hourly(spark, data_dir))


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly PM2.5 outliers relative to nearby outdoor sensors in the same hour."""
    return spatial.detect_neighbour_outliers(build_level1_hourly(spark, data_dir))


def indoor_outdoor_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PM2.5 ratio of each indoor sensor to the nearest outdoor sensor reporting in the same hour."""
    return spatial.compute_indoor_outdoor_ratio(build_level1_hourly(spark, data_dir))


def pm_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily outdoor PM2.5 from the sensors onto a spatial grid."""
    return spatial.interpolate_pm25_grid(build_level1_hourly(spark, data_dir))

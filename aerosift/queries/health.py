"""Download quality and sensor health queries."""

from pyspark.sql import DataFrame, SparkSession

from aerosift.functions.clock import Period
from aerosift.queries.common import DOWNLOAD_PERIOD
from aerosift.reports import downloads, fleet, health
from aerosift.sources.tables import read_table, read_tables


def file_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's logging interval and the regularity and ordering of its readings."""
    return downloads.compute_file_regularity(read_table(spark, data_dir, "readings"))


def download_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate, revised and late-arriving readings in each download."""
    return downloads.summarise_download_overlaps(
        read_table(spark, data_dir, "readings")
    )


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads with readings from a sensor clock that was reset or runs ahead."""
    return downloads.detect_clock_faults(read_table(spark, data_dir, "readings"))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the non-null count and value range of each measure by sensor model."""
    return downloads.profile_fields(read_table(spark, data_dir, "readings"))


def completeness_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both 75% completeness rules per sensor-hour, showing which hours pass only because of duplicates."""
    return downloads.compare_completeness_rules(read_table(spark, data_dir, "readings"))


def qa_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and hours flagged, capped or dropped by each QA step, per legacy sensor."""
    return downloads.summarise_qa_losses(read_table(spark, data_dir, "legacy_readings"))


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and particle sensor fault episodes and their recovery timestamps."""
    return health.find_fault_episodes(read_table(spark, data_dir, "legacy_readings"))


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sensor's outages and estimate the number of missed readings."""
    return health.detect_outages(read_table(spark, data_dir, "readings"))


def device_uptime(
    spark: SparkSession, data_dir: str, period: Period = DOWNLOAD_PERIOD
) -> DataFrame:
    """Compute each device's uptime over the download period, including non-reporting and unregistered devices."""
    return health.compute_uptime(
        *read_tables(spark, data_dir, "device_registry", "readings"), period
    )


def cadence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a sensor's logging interval changed, which affects caps and completeness checks."""
    return health.detect_cadence_changes(read_table(spark, data_dir, "readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a sensor reported a constant PM2.5 value."""
    return health.detect_stuck_runs(read_table(spark, data_dir, "readings"))


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect short PM2.5 spikes relative to adjacent readings, including spikes below the fixed caps."""
    return health.detect_spikes(read_table(spark, data_dir, "readings"))


def impossible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often each sensor reports physically impossible values, such as PM1.0 above PM2.5."""
    return health.summarise_rule_violations(read_table(spark, data_dir, "readings"))


def device_location_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sensor's history into contiguous periods at the same location."""
    return health.find_location_periods(read_table(spark, data_dir, "readings"))


def active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sensors and readings per day, and distinct sensors over a trailing 7-day window."""
    return fleet.estimate_active_devices(read_table(spark, data_dir, "readings"))

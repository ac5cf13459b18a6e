"""Calibration, correction, forecasting, classification, clustering and anomaly detection queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aerosift.models import (
    anomalies,
    calibration,
    forecast,
    humidity,
    indoor,
    network,
    robust,
    shapes,
    transfer,
)
from aerosift.queries.common import build_level1_hourly, build_legacy_level1_hourly
from aerosift.reports.health import detect_stuck_runs
from aerosift.sinks.tables import write_table
from aerosift.sources.tables import read_table, read_tables
from aerosift.storage.scratch import new_folder

FORECAST_TEST_START = datetime(2022, 12, 20, tzinfo=UTC)


def _load_monitor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.build_monitor_pairs(
        build_legacy_level1_hourly(spark, data_dir),
        read_table(spark, data_dir, "monitor_hours"),
    )


def calibration_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each site's PM2.5 to its reference monitor by least squares and write a calibration table for Level 2."""
    calibrations = calibration.fit_lines(_load_monitor_pairs(spark, data_dir))
    return write_table(
        calibrations,
        f"{out_dir or new_folder(spark, 'calibration')}/calibrations.parquet",
    )


def robust_calibration_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and write per-site calibrations using Huber loss to limit the effect of smoke spikes and monitor outliers."""
    calibrations = robust.fit_robust_lines(_load_monitor_pairs(spark, data_dir))
    return write_table(
        calibrations,
        f"{out_dir or new_folder(spark, 'calibration')}/calibrations.parquet",
    )


def calibration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-site issues in the manually maintained calibration table that drop or duplicate Level 2 rows."""
    calibrations = read_table(spark, data_dir, "calibrations")
    return calibration.check_calibration_coverage(
        build_legacy_level1_hourly(spark, data_dir), calibrations
    )


def calibration_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate calibration coefficients to uncalibrated sensors along the shortest path through nearby sensors."""
    return transfer.transfer_calibrations(
        *read_tables(spark, data_dir, "legacy_readings", "calibrations")
    )


def network_self_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each legacy sensor's gain and offset from co-location with neighbours, moved sensors and monitors."""
    return network.self_calibrate(
        *read_tables(spark, data_dir, "legacy_readings", "monitor_hours")
    )


def humidity_correction_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a fleet-wide humidity and temperature correction model, and apply it to legacy hourly means."""
    level1_hourly = build_legacy_level1_hourly(spark, data_dir)
    monitor_hours = read_table(spark, data_dir, "monitor_hours")
    return humidity.fit_and_apply_correction(
        level1_hourly,
        monitor_hours,
        f"{out_dir or new_folder(spark, 'models')}/humidity_correction",
    )


def next_hour_forecast(
    spark: SparkSession, data_dir: str, test_start: datetime = FORECAST_TEST_START
) -> DataFrame:
    """Forecast each sensor's quality-assured PM2.5 one hour ahead."""
    return forecast.forecast_next_hour(build_level1_hourly(spark, data_dir), test_start)


def indoor_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sensor-day as indoor or outdoor from measurements only, keeping the manual flag for comparison."""
    return indoor.classify_days(build_level1_hourly(spark, data_dir))


def diurnal_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by the shape of their diurnal PM2.5 profile."""
    return shapes.cluster_profiles(
        shapes.compute_diurnal_profiles(build_level1_hourly(spark, data_dir))
    )


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per sensor-hour from size fractions, ambient conditions, history and nearby sensors."""
    stuck_runs = detect_stuck_runs(read_table(spark, data_dir, "readings"))
    return anomalies.score_anomalies(build_level1_hourly(spark, data_dir), stuck_runs)

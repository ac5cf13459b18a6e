"""Fit per-site linear PM2.5 calibrations to reference monitors and validate a manually maintained calibration table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.operators.selection import nan_to_null

MIN_PAIRS = 24


def build_monitor_labels(monitor_hours: DataFrame) -> DataFrame:
    """Average ``ref_pm25`` by ``site_name`` and ``timestamp``. Monitors use negative sentinels for missing values."""
    valid = monitor_hours.filter("ref_pm25 >= 0 AND NOT isnan(ref_pm25)")
    return valid.groupBy("site_name", F.col("hour_start").alias("timestamp")).agg(
        F.avg("ref_pm25").alias("ref_pm25")
    )


def build_monitor_pairs(
    legacy_hourly: DataFrame, monitor_hours: DataFrame
) -> DataFrame:
    """Return ``site_name``, ``mcpm2x5`` and ``ref_pm25`` for each sensor-hour with a matching monitor reading."""
    pairs = legacy_hourly.filter("mcpm2x5 IS NOT NULL").join(
        build_monitor_labels(monitor_hours), ["site_name", "timestamp"]
    )
    return pairs.select("site_name", "mcpm2x5", "ref_pm25")


def compute_least_squares(pairs: DataFrame, min_pairs: int) -> DataFrame:
    """Compute each eligible site's moments, ``slope`` and ``level`` (the fitted value at the mean sensor reading)."""
    moments = pairs.groupBy("site_name").agg(
        F.count("*").alias("n_pairs"),
        F.min("mcpm2x5").alias("x_min"),
        F.max("mcpm2x5").alias("x_max"),
        F.avg("mcpm2x5").alias("x_mean"),
        F.avg("ref_pm25").alias("level"),
        F.regr_slope("ref_pm25", "mcpm2x5").alias("slope"),
        F.covar_pop("ref_pm25", "mcpm2x5").alias("covariance"),
        F.var_pop("ref_pm25").alias("y_variance"),
    )
    return moments.filter(
        (F.col("n_pairs") >= min_pairs) & (F.col("x_min") < F.col("x_max"))
    )


def fit_lines(pairs: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Fit a least-squares line for each site with at least ``min_pairs`` pairs and non-constant sensor values."""
    return compute_least_squares(pairs, min_pairs).selectExpr(
        "site_name",
        "n_pairs",
        "slope",
        "level - slope * x_mean AS intercept",
        "sqrt(greatest(y_variance - slope * covariance, 0)) AS rmse",
    )


def check_calibration_coverage(
    legacy_hourly: DataFrame, calibrations: DataFrame
) -> DataFrame:
    """Report calibration coverage per site, to catch hours that Level 2 would silently drop or duplicate.

    The ``verdict`` is ``ok``, ``repeated`` (duplicate calibrations), ``conflicting`` (differing calibrations),
    ``incomplete`` (a coefficient is missing), ``misspelt`` (listed only with different case or whitespace) or
    ``unlisted``.
    """
    normalized_name = F.lower(F.regexp_replace("site_name", r"\s", "")).alias(
        "loose_name"
    )
    sites = legacy_hourly.groupBy("site_name").agg(F.count("*").alias("n_hours"))
    calibration_counts = (
        nan_to_null(calibrations)
        .groupBy("site_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct(F.struct("slope", "intercept")).alias("n_different"),
            F.count(F.col("slope") + F.col("intercept")).alias("n_complete"),
        )
    )
    listed_names = calibrations.groupBy(normalized_name).agg(
        F.min("site_name").alias("listed_as")
    )
    status = (
        F.when(F.isnull("listed_as"), "unlisted")
        .when(F.isnull("n_lines"), "misspelt")
        .when(F.col("n_different") > 1, "conflicting")
        .when(F.col("n_complete") == 0, "incomplete")
        .when(F.col("n_lines") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        sites.select("*", normalized_name)
        .join(calibration_counts, "site_name", "left")
        .join(listed_names, "loose_name", "left")
        .select(
            "site_name",
            "n_hours",
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            status.alias("verdict"),
            F.when(F.isnull("n_lines"), F.col("listed_as")).alias("listed_as"),
        )
    )

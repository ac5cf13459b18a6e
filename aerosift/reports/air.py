"""PM2.5 time series and regional reports, mostly built from hourly tables.

Hourly tables have one row per sensor and hour, so per-sensor window partitions are bounded by the time range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.clock import (
    HOUR,
    Period,
    hours_since_epoch,
    hour_of_day,
    shift_time,
    utc_date,
)
from aerosift.functions.geo import is_valid_position
from aerosift.operators.nearest import with_place
from aerosift.operators.selection import filter_by_period, drop_null_timestamps
from aerosift.schema import POSITION_COLUMNS
from aerosift.storage.scratch import materialize

# Daily completeness threshold: 75% of 24 hours.
MIN_HOURS_PER_DAY = 18


def filter_pm25_hours(hourly: DataFrame) -> DataFrame:
    """Return the hourly rows with a non-null PM2.5 mean."""
    return hourly.filter("mcpm2x5 IS NOT NULL")


def filter_outdoor_hours(hourly: DataFrame) -> DataFrame:
    """Return the hourly rows from known outdoor sensors with a non-null PM2.5 mean and valid coordinates."""
    return filter_pm25_hours(hourly).filter(~F.col("is_indoor") & is_valid_position())


def _daily_peak_aggregates() -> list[Column]:
    earliest_peak_hour = F.min_by("timestamp", F.struct(-F.col("mcpm2x5"), "timestamp"))
    return [F.max("mcpm2x5").alias("max_pm25"), earliest_peak_hour.alias("peak_hour")]


def compute_daily_means(
    hourly: DataFrame,
    extra_keys: Sequence[str] = (),
    min_hours: int = MIN_HOURS_PER_DAY,
) -> DataFrame:
    """Compute unweighted means and peak PM2.5 per sensor and UTC day, for days with at least ``min_hours`` hours."""
    means = [
        F.avg(name).alias(name) for name in ("mcpm2x5", "mcpm10", "temperature", "rh")
    ]
    daily_groups = filter_pm25_hours(hourly).groupBy(
        "serial", utc_date().alias("reading_date"), *extra_keys
    )
    return daily_groups.agg(
        F.count("*").alias("n_hours"), *means, *_daily_peak_aggregates()
    ).filter(F.col("n_hours") >= min_hours)


def compute_rolling_24h_means(
    hourly: DataFrame, min_hours: int = MIN_HOURS_PER_DAY
) -> DataFrame:
    """Compute mean PM2.5 over each hour and the preceding 23 hours, or null if fewer than ``min_hours`` have a value."""
    window_24h = (
        Window.partitionBy("serial").orderBy(hours_since_epoch()).rangeBetween(-23, 0)
    )
    n_hours = F.count("mcpm2x5").over(window_24h)
    rolling_mean = F.when(n_hours >= min_hours, F.avg("mcpm2x5").over(window_24h))
    return hourly.select(
        "serial",
        "timestamp",
        "mcpm2x5",
        n_hours.alias("n_hours"),
        rolling_mean.alias("mean_24h"),
    )


def fill_gaps(
    hourly: DataFrame, period: Period, max_filled_hours: int = 3
) -> DataFrame:
    """Return one row per hour between each sensor's first and last observed hour in ``period``.

    Gaps of up to ``max_filled_hours`` are interpolated linearly; longer ones are marked ``missing``.
    """
    sensor_window = Window.partitionBy("serial").orderBy("timestamp")
    span = F.col("span")
    step = F.col("step")
    value = F.col("mcpm2x5")
    is_short_gap = span <= max_filled_hours + 1
    interpolated = value + (F.col("next_value") - value) * step / span
    return (
        filter_by_period(filter_pm25_hours(hourly), period)
        .withColumns(
            {
                "span": F.coalesce(
                    F.lead(hours_since_epoch()).over(sensor_window)
                    - hours_since_epoch(),
                    F.lit(1),
                ),
                "next_value": F.lead("mcpm2x5").over(sensor_window),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
        .select(
            "serial",
            shift_time("timestamp", HOUR, step).alias("timestamp"),
            F.when(step == 0, value).when(is_short_gap, interpolated).alias("mcpm2x5"),
            F.when(step == 0, "observed")
            .when(is_short_gap, "interpolated")
            .otherwise("missing")
            .alias("origin"),
        )
    )


def find_pollution_episodes(
    legacy_hourly: DataFrame, threshold: float = 55, min_hours: int = 3
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with PM2.5 above ``threshold``."""
    episode_id = hours_since_epoch() - F.row_number().over(
        Window.partitionBy("serial").orderBy("timestamp")
    )
    return (
        legacy_hourly.filter(F.col("mcpm2x5") > threshold)
        .withColumn("episode", episode_id)
        .groupBy("serial", "site_name", "episode")
        .agg(
            F.min("timestamp").alias("episode_start"),
            shift_time(F.max("timestamp"), HOUR).alias("episode_end"),
            F.count("*").alias("n_hours"),
            F.avg("mcpm2x5").alias("mean_pm25"),
            F.max("mcpm2x5").alias("max_pm25"),
        )
        .filter(F.col("n_hours") >= min_hours)
        .drop("episode")
    )


def compute_diurnal_profile(legacy_hourly: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of PM2.5 for each site and UTC hour of day.

    ``percentile`` keeps a count per distinct value, and hourly means are rounded, so its aggregation state
    stays bounded even when many sensors share a site name.
    """
    site_hours = filter_pm25_hours(legacy_hourly).filter("site_name IS NOT NULL")
    profile = site_hours.groupBy("site_name", hour_of_day().alias("hour_of_day")).agg(
        F.count("*").alias("n_hours"),
        F.avg("mcpm2x5").alias("mean_pm25"),
        F.percentile("mcpm2x5", [0.25, 0.5, 0.75]).alias("quartiles"),
    )
    return profile.selectExpr(
        "* EXCEPT (quartiles)",
        "quartiles[0] AS p25",
        "quartiles[1] AS p50",
        "quartiles[2] AS p75",
    )


def _summarise_outdoor_days(hourly: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate PM2.5 by outdoor sensor and date, and add each sensor's nearest place."""
    daily_groups = filter_outdoor_hours(hourly).groupBy(
        "serial", *POSITION_COLUMNS, utc_date().alias("reading_date")
    )
    summaries = daily_groups.agg(
        F.count("*").alias("n_hours"),
        F.sum("mcpm2x5").alias("sum_pm25"),
        *_daily_peak_aggregates()
    )
    return with_place(materialize(summaries), places)


def compute_regional_rollup(hourly: DataFrame, places: DataFrame) -> DataFrame:
    """Roll up daily outdoor PM2.5 to place, country and fleet level, weighting all sensor-hours equally."""
    group_cols = ["reading_date", "country_code", "place_id"]
    scope = F.when(F.grouping("country_code") == 1, "fleet").when(
        F.grouping("place_id") == 1, "country"
    )
    totals = (
        _summarise_outdoor_days(hourly, places)
        .groupingSets([group_cols[:1], group_cols[:2], group_cols], *group_cols)
        .agg(
            scope.otherwise("place").alias("scope"),
            F.count("*").alias("n_sensors"),
            F.sum("n_hours").alias("n_hours"),
            (F.sum("sum_pm25") / F.sum("n_hours")).alias("mean_pm25"),
            F.max("max_pm25").alias("max_pm25"),
        )
    )
    return totals.select(
        "reading_date",
        "scope",
        *group_cols[1:],
        "n_sensors",
        "n_hours",
        "mean_pm25",
        "max_pm25"
    )


def find_top_polluted_sensors(
    hourly: DataFrame, places: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` outdoor sensors with the highest hourly PM2.5 per country and day."""
    # Spark also applies the row_number limit before the shuffle, so large countries do not cause partition skew.
    rank_window = Window.partitionBy("country_code", "reading_date").orderBy(
        F.desc("max_pm25"), "serial"
    )
    return (
        _summarise_outdoor_days(hourly, places)
        .withColumn("pm_rank", F.row_number().over(rank_window))
        .filter(F.col("pm_rank") <= top_n)
        .select(
            "country_code",
            "reading_date",
            "pm_rank",
            "serial",
            "city",
            "max_pm25",
            "peak_hour",
        )
    )


def estimate_pm_quantiles(
    readings: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.98, 0.999),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Compute approximate PM2.5 quantiles of raw readings per UTC date and overall (null ``reading_date``)."""
    valid_readings = (
        drop_null_timestamps(readings)
        .filter("mcpm2x5 IS NOT NULL AND NOT isnan(mcpm2x5)")
        .withColumn("reading_date", utc_date())
    )
    estimates = F.percentile_approx("mcpm2x5", list(quantiles), round(1 / rank_error))
    return (
        valid_readings.rollup("reading_date")
        .agg(F.count("*").alias("n_values"), estimates.alias("pm25"))
        .select(
            "reading_date",
            "n_values",
            F.inline(F.arrays_zip(F.lit(list(quantiles)).alias("quantile"), "pm25")),
        )
        .select("reading_date", "quantile", "n_values", "pm25")
    )

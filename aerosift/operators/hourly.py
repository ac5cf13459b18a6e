"""Hourly means for sensor-hours with at least 75% data coverage.

There are two coverage rules. The *hour rule* multiplies an hour's row count by the cadence observed within
that hour. The *file rule* multiplies it by the cadence of each row's source file, so it is evaluated per row.

Readings are pre-aggregated by hour before the shuffle. The output tables have at most one row per sensor
and hour, so downstream steps can safely partition by sensor alone.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.clock import hour_start, shift_time
from aerosift.functions.gaps import (
    MIN_COVERAGE,
    covers,
    collect_distinct_times,
    modal_gap_minutes,
)
from aerosift.functions.status import (
    CAP_TIERS,
    CapTiers,
    highest_cap_exceeded,
    mass_cap,
)
from aerosift.operators.cadence import aggregate_by_file_hour
from aerosift.operators.quality import mask_faults
from aerosift.operators.selection import keep_first, nan_to_null, drop_null_timestamps
from aerosift.schema import (
    ATTRIBUTE_COLUMNS,
    FILE_KEY,
    HOURLY_DECIMALS,
    LEGACY_ATTRIBUTE_COLUMNS,
    LEGACY_HOURLY_DECIMALS,
    MASS_COLUMNS,
    READING_KEY,
    ROW_ID_COLUMNS,
)


def _round_half_even(mean_expr: str, name: str, decimals: int) -> Column:
    """Scale, round half to even, then scale back. ``round`` and ``bround`` use decimal text and differ on ties."""
    return F.expr(f"rint(({mean_expr}) * {10**decimals}) / {10**decimals} AS {name}")


def rounded_means(decimals: Mapping[str, int]) -> list[Column]:
    """Build a rounded mean aggregate for each column in ``decimals``, ignoring null and NaN."""
    return [
        _round_half_even(f"avg(nanvl({name}, null))", name, scale)
        for name, scale in decimals.items()
    ]


def _truncate_to_hour(readings: DataFrame) -> DataFrame:
    return drop_null_timestamps(readings).withColumns(
        {"taken_at": F.col("timestamp"), "timestamp": hour_start()}
    )


def compute_hourly_coverage(readings: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_times`` (distinct timestamps) and ``hour_cadence_min`` for each sensor-hour."""
    hourly_groups = _truncate_to_hour(readings).groupBy(*READING_KEY)
    return hourly_groups.agg(
        F.count("*").alias("n_rows"), collect_distinct_times("taken_at").alias("times")
    ).select(
        *READING_KEY,
        "n_rows",
        F.size("times").cast("long").alias("n_times"),
        modal_gap_minutes("times").alias("hour_cadence_min"),
    )


def get_complete_hours(
    readings: DataFrame, min_coverage: timedelta = MIN_COVERAGE
) -> DataFrame:
    """Return the ``serial`` and ``timestamp`` of the hours that pass the hour rule."""
    is_complete = covers(F.col("n_rows"), F.col("hour_cadence_min"), min_coverage)
    return compute_hourly_coverage(readings).filter(is_complete).select(*READING_KEY)


def means_by_hour_rule(
    readings: DataFrame,
    decimals: Mapping[str, int] = HOURLY_DECIMALS,
    min_coverage: timedelta = MIN_COVERAGE,
) -> DataFrame:
    """Compute rounded means for the hours that pass the hour rule."""
    # Computing the means separately from the timestamp arrays keeps the wide aggregate in whole-stage codegen.
    # Both sides end up partitioned by sensor and hour, so the join adds no shuffle.
    means = (
        _truncate_to_hour(readings).groupBy(*READING_KEY).agg(*rounded_means(decimals))
    )
    return means.join(
        get_complete_hours(readings, min_coverage).hint("merge"), list(READING_KEY)
    )


def means_by_file_rule(
    readings: DataFrame,
    decimals: Mapping[str, int],
    *,
    assured: bool = False,
    extra_keys: Sequence[str] = (),
    tiers: CapTiers = CAP_TIERS,
    min_coverage: timedelta = MIN_COVERAGE,
) -> DataFrame:
    """Compute rounded means of the rows that pass the file rule, grouped by sensor, hour and ``extra_keys``.

    If ``assured`` is set, only Level 1 rows with a non-null PM1.0 value are averaged. Cadence is measured
    before that filter, and coverage after it. ``entry_count`` is the number of rows in the sensor-hour,
    ``n_rows`` is the number of rows averaged and ``cadence_min`` is their mean cadence.
    """
    cleaned_df = (
        filter_valid_pm(mask_faults(readings)) if assured else nan_to_null(readings)
    )
    capped_columns = [name for name in MASS_COLUMNS if assured and name in decimals]
    partial_aggs = [
        F.expr(f"{agg_func}({name}) AS {agg_func}_{name}")
        for name in decimals
        for agg_func in ("sum", "count")
    ]
    cap_buckets = [
        highest_cap_exceeded(name, tiers).alias(f"above_{name}")
        for name in capped_columns
    ]
    partials_df = aggregate_by_file_hour(
        drop_null_timestamps(cleaned_df),
        [F.expr("count(*) AS n_rows"), *partial_aggs],
        readings,
        cap_buckets,
        extra_keys,
    )

    means = [
        _round_half_even(f"try_divide(sum(sum_{name}), sum(count_{name}))", name, scale)
        for name, scale in decimals.items()
    ]
    mean_cadence = _round_half_even(
        "sum(cadence_min * n_rows) / sum(n_rows)", "cadence_min", 1
    )
    return (
        partials_df.withColumn("cap", mass_cap(tiers=tiers))
        .withColumns(
            {
                f"sum_{m}": F.expr(f"if(above_{m} >= cap, cap * count_{m}, sum_{m})")
                for m in capped_columns
            }
        )
        .withColumn(
            "entry_count", F.sum("n_rows").over(Window.partitionBy(*READING_KEY))
        )
        .filter(covers(F.col("entry_count"), F.col("cadence_min"), min_coverage))
        .groupBy(*READING_KEY, *extra_keys, "entry_count")
        .agg(F.sum("n_rows").alias("n_rows"), *means, mean_cadence)
    )


def get_first_attributes(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row ID and ``columns`` of each sensor's first row, preserving nulls."""
    # String aggregation buffers force a sort-based aggregate. String values rarely vary within a file, so
    # grouping by them first leaves about one row per file to sort.
    string_columns = [
        name
        for name, data_type in readings.dtypes
        if name in columns and data_type == "string"
    ]
    first_value_aggs = [
        F.expr(f"min_by({name}, row_idx) AS {name}")
        for name in columns
        if name not in string_columns
    ]
    candidates = readings.groupBy(*FILE_KEY, *string_columns).agg(
        F.min("row_idx").alias("row_idx"), *first_value_aggs
    )
    return nan_to_null(
        keep_first(
            candidates.select("serial", *ROW_ID_COLUMNS, *columns),
            ["serial"],
            ROW_ID_COLUMNS,
        )
    )


def filter_valid_pm(level1_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null PM1.0 value. Only these count towards Level 1 hourly means."""
    return level1_df.filter("mcpm1x0 IS NOT NULL")


def hourly_layout(
    means: DataFrame, sensors: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Build the current-generation hourly table from hourly means and :func:`get_first_attributes`."""
    return means.join(sensors, "serial", "left").select(
        "serial", *HOURLY_DECIMALS, "timestamp", *ATTRIBUTE_COLUMNS, *extra
    )


def legacy_hourly_layout(means: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build the legacy hourly table from :func:`means_by_file_rule` and :func:`get_first_attributes`.

    The two calibration factor columns are always null, but downstream scripts expect them in the schema.
    """
    return means.join(sensors, "serial", "left").selectExpr(
        "serial",
        *LEGACY_HOURLY_DECIMALS,
        "cadence_min",
        "entry_count",
        "timestamp",
        "double(null) AS pm25_factor",
        "double(null) AS pm10_factor",
        "country" if "country" in sensors.columns else "string(null) AS country",
        *LEGACY_ATTRIBUTE_COLUMNS,
    )


def get_legacy_sensor_attributes(readings: DataFrame) -> DataFrame:
    """Apply :func:`get_first_attributes` to legacy readings, including ``country`` if present."""
    return get_first_attributes(
        readings,
        [
            name
            for name in ("country", *LEGACY_ATTRIBUTE_COLUMNS)
            if name in readings.columns
        ],
    )


def level0_hourly(readings: DataFrame) -> DataFrame:
    """Compute hourly means of raw current-generation readings, using the hour rule."""
    return hourly_layout(
        means_by_hour_rule(readings), get_first_attributes(readings, ATTRIBUTE_COLUMNS)
    )


def level1_hourly(readings: DataFrame) -> DataFrame:
    """Compute hourly means of capped current-generation readings, using the file rule."""
    means = means_by_file_rule(readings, HOURLY_DECIMALS, assured=True)
    return hourly_layout(
        means, get_first_attributes(readings, ATTRIBUTE_COLUMNS), ["entry_count"]
    )


def aggregate_legacy_level0_hourly(readings: DataFrame) -> DataFrame:
    """Compute hourly means of raw legacy readings, using the file rule."""
    return legacy_hourly_layout(
        means_by_file_rule(readings, LEGACY_HOURLY_DECIMALS),
        get_legacy_sensor_attributes(readings),
    )


def aggregate_legacy_level1_hourly(readings: DataFrame) -> DataFrame:
    """Compute hourly means of masked and capped legacy readings, using the file rule."""
    means = means_by_file_rule(readings, LEGACY_HOURLY_DECIMALS, assured=True)
    return legacy_hourly_layout(means, get_legacy_sensor_attributes(readings))


def aggregate_hourly_by_location(readings: DataFrame) -> DataFrame:
    """Compute legacy Level 0 hourly means grouped by each row's site and position, for relocated sensors."""
    means = means_by_file_rule(
        readings, LEGACY_HOURLY_DECIMALS, extra_keys=LEGACY_ATTRIBUTE_COLUMNS
    )
    return means.drop("entry_count", "cadence_min")


def shift_timestamps(readings: DataFrame, offset: timedelta) -> DataFrame:
    """Shift every timestamp by ``offset`` so that readings can be aggregated by local hour."""
    return (
        readings.withColumn("timestamp", shift_time("timestamp", offset))
        if offset
        else readings
    )


def calibrate(hourly_df: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Compute Level 2 by applying each of a site's linear calibrations to its rounded hourly PM2.5.

    Hours from sites without coefficients are dropped. The result is neither rounded nor clamped.
    """
    coefficients = nan_to_null(calibrations.select("site_name", "slope", "intercept"))
    calibrated_pm25 = (F.col("mcpm2x5") * F.col("slope") + F.col("intercept")).alias(
        "pm25_calibrated"
    )
    return hourly_df.join(coefficients, "site_name").select(
        *hourly_df.columns, calibrated_pm25, "slope", "intercept"
    )

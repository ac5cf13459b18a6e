"""The US Air Quality Index (AQI), computed from quality-assured hourly data.

Sensors report an AQI with every reading, but the AQI is a nonlinear function of 24-hour concentrations. The mean of
the reported values is therefore not the daily AQI, and a single reading's value is not the current AQI.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.clock import hours_since_epoch
from aerosift.reports.air import compute_daily_means, filter_pm25_hours

# US EPA categories as of 2024, with their upper breakpoints for AQI, PM2.5 and PM10 (concentrations in ug/m3).
AQI_CATEGORIES = (
    ("good", 50, 9.0, 54),
    ("moderate", 100, 35.4, 154),
    ("unhealthy for sensitive groups", 150, 55.4, 254),
    ("unhealthy", 200, 125.4, 354),
    ("very unhealthy", 300, 225.4, 424),
    ("hazardous", 500, 325.4, 604),
)
_NAMES, _TOP_INDEXES, _TOP_PM25, _TOP_PM10 = zip(*AQI_CATEGORIES)


def _compute_aqi(
    concentration: Column, breakpoints: tuple[float, ...], steps_per_unit: int
) -> Column:
    """Truncate to whole steps and interpolate between breakpoints. The last category is extrapolated beyond 500."""
    # The epsilon stops floating-point error from pushing a mean that is exactly on a step into the step below.
    steps = F.when(concentration < 0, 0).otherwise(
        F.floor(concentration * steps_per_unit + 1e-6)
    )
    aqi, low_step, low_aqi = F.lit(None), 0, 0
    for high_concentration, high_aqi in zip(breakpoints, _TOP_INDEXES):
        high_step = round(high_concentration * steps_per_unit)
        interpolated = low_aqi + F.round(
            (steps - low_step) * (high_aqi - low_aqi) / (high_step - low_step)
        )
        aqi = F.when(steps >= low_step, interpolated).otherwise(aqi)
        low_step = high_step + 1
        low_aqi = high_aqi + 1
    return aqi.cast("bigint")


def compute_pm25_aqi(concentration: Column) -> Column:
    """Compute the AQI for a PM2.5 concentration. Negative values are treated as zero, and nulls are preserved."""
    return _compute_aqi(concentration, _TOP_PM25, steps_per_unit=10)


def compute_pm10_aqi(concentration: Column) -> Column:
    """Compute the AQI for a PM10 concentration."""
    return _compute_aqi(concentration, _TOP_PM10, steps_per_unit=1)


def _aqi_category(aqi_column: str) -> Column:
    category_index = sum(
        (F.col(aqi_column) > high_aqi).cast("int") for high_aqi in _TOP_INDEXES[:-1]
    )
    return F.lit(list(_NAMES))[category_index].alias("category")


def compute_daily_aqi(hourly: DataFrame) -> DataFrame:
    """Compute each sensor's ``aqi`` for days with at least 75% coverage.

    The daily AQI is the higher of the PM2.5 and PM10 sub-indexes. On a tie, PM2.5 is the main pollutant.
    """
    sub_indexes = compute_pm25_aqi(F.col("mcpm2x5")).alias(
        "pm25_aqi"
    ), compute_pm10_aqi(F.col("mcpm10")).alias("pm10_aqi")
    daily = compute_daily_means(hourly).select("serial", "reading_date", *sub_indexes)
    pollutant = F.expr("if(pm10_aqi > pm25_aqi, 'pm10', 'pm25') AS main_pollutant")
    return daily.withColumn("aqi", F.greatest("pm25_aqi", "pm10_aqi")).select(
        "*", pollutant, _aqi_category("aqi")
    )


def compute_nowcast(hourly: DataFrame) -> DataFrame:
    """Compute the PM2.5 NowCast and its AQI for each hour with a value, if either of the previous two also has one.

    The EPA NowCast is an exponentially weighted mean of the last twelve hours. The weight factor is their minimum
    divided by their maximum, with a floor of 0.5, so it smooths stable conditions but reacts quickly to smoke events.
    """
    sensor_window = Window.partitionBy("serial").orderBy("hour")
    hours = filter_pm25_hours(hourly).select(
        "*",
        hours_since_epoch().alias("hour"),
        F.greatest("mcpm2x5", F.lit(0.0)).alias("value"),
    )
    weighted_sum_sql = (
        "aggregate(recent, 0D, (sum, past) -> sum + pow(factor, hour - past.hour) * {})"
    )
    return (
        hours.withColumn(
            "recent",
            F.collect_list(F.struct("hour", "value")).over(
                sensor_window.rangeBetween(-11, 0)
            ),
        )
        .filter("exists(recent, past -> hour - past.hour IN (1, 2))")
        .withColumn(
            "factor",
            F.expr(
                "greatest(try_divide(array_min(recent.value), array_max(recent.value)), 0.5D)"
            ),
        )
        .withColumn(
            "nowcast_pm25",
            F.expr(
                f"{weighted_sum_sql.format('past.value')} / {weighted_sum_sql.format(1)}"
            ),
        )
        .withColumn("aqi", compute_pm25_aqi(F.col("nowcast_pm25")))
        .select(
            "serial",
            "timestamp",
            "mcpm2x5",
            "nowcast_pm25",
            "aqi",
            _aqi_category("aqi"),
        )
    )

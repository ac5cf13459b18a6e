"""Anomaly scores for sensor faults that the status bits and value caps miss.

Each sensor-hour goes through four independent checks. Every signal is converted to a robust z-score using the
fleet-wide median and interquartile range, so no labelled faults are needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.clock import hours_since_epoch
from aerosift.models.linear import log_pm
from aerosift.operators.sizing import compute_num_partitions
from aerosift.reports.air import filter_outdoor_hours, filter_pm25_hours
from aerosift.reports.spatial import with_neighbour_median
from aerosift.schema import CLIMATE_COLUMNS, POSITION_COLUMNS, READING_KEY
from aerosift.storage.scratch import materialize

# Cause -> signal -> minimum scale. The floor keeps rounding noise from being flagged in a very uniform fleet.
SIGNALS = {
    "size": {"fine_ratio": 0.02, "coarse_ratio": 0.02, "count_ratio": 0.05},
    "climate": {"temperature_jump": 0.5, "rh_jump": 2.0},
    "history": {"pm_jump": 0.05},
    "neighbours": {"neighbour_ratio": 0.05},
}

# Score assigned to physically impossible readings, such as a frozen value or humidity above 100%.
IMPOSSIBLE_SCORE = 10.0
_NORMAL_INTERQUARTILE_RANGE = 1.349


def _get_frozen_hours(frozen_runs: DataFrame) -> DataFrame:
    """Return the sensor-hours whose midpoint falls within a frozen run."""
    hours = F.sequence(hours_since_epoch("run_start"), hours_since_epoch("run_end"))
    midpoint = F.timestamp_seconds(F.col("hour") * 3600 + 1800)
    frozen_hours = frozen_runs.withColumn("hour", F.explode(hours)).filter(
        midpoint.between(F.col("run_start"), F.col("run_end"))
    )
    return frozen_hours.selectExpr("serial", "hour", "true AS impossible_history")


def _compute_signals(
    hours: DataFrame, frozen_runs: DataFrame, radius_km: float, min_neighbours: int
) -> DataFrame:
    neighbours = with_neighbour_median(
        filter_outdoor_hours(hours).select(*READING_KEY, *POSITION_COLUMNS, "mcpm2x5"),
        radius_km,
    )
    neighbour_medians = neighbours.filter(
        F.col("n_neighbours") >= min_neighbours
    ).select(*READING_KEY, "neighbour_median")
    centred_window = Window.partitionBy("serial").orderBy("hour").rangeBetween(-3, 3)
    log_pm25 = F.col("level")

    def subtract_rolling_median(name: str) -> Column:
        values = F.sort_array(F.collect_list(name).over(centred_window))
        return F.col(name) - F.get(values, F.shiftright(F.size(values) - 1, 1))

    return (
        hours.join(neighbour_medians, list(READING_KEY), "left")
        .withColumns({"hour": hours_since_epoch(), "level": log_pm("mcpm2x5")})
        .join(_get_frozen_hours(frozen_runs), ["serial", "hour"], "left")
        .repartition(compute_num_partitions(hours), "serial")
        .withColumns(
            {
                "fine_ratio": log_pm("mcpm1x0") - log_pm25,
                "coarse_ratio": log_pm("mcpm10") - log_pm25,
                "count_ratio": log_pm("ncpm2x5") - log_pm25,
                "temperature_jump": subtract_rolling_median("temperature"),
                "rh_jump": subtract_rolling_median("rh"),
                "pm_jump": subtract_rolling_median("level"),
                "neighbour_ratio": log_pm25 - log_pm("neighbour_median"),
                "impossible_size": F.least("mcpm1x0", "mcpm2x5", "mcpm10") < 0,
                "impossible_climate": ~F.col("rh").between(0, 100)
                | ~F.col("temperature").between(-60, 65),
                "impossible_neighbours": F.lit(False),
            }
        )
    )


def score_anomalies(
    hourly: DataFrame,
    frozen_runs: DataFrame,
    threshold: float = 6.0,
    radius_km: float = 5,
    min_neighbours: int = 2,
) -> DataFrame:
    """Score each sensor-hour with PM2.5, returning per-cause scores, their L2 norm and the main cause if anomalous.

    - ``size``: PM1.0, PM10 or the particle count is out of proportion to PM2.5;
    - ``climate``: temperature or humidity deviates from its rolling median or is physically impossible;
    - ``history``: PM2.5 deviates from its rolling median or is in one of the ``frozen_runs``, which hourly means hide;
    - ``neighbours``: PM2.5 deviates from the median of nearby outdoor sensors.

    A cause that cannot be evaluated has a null score and does not contribute to the total.
    """
    measures = ("mcpm1x0", "mcpm2x5", "mcpm10", "ncpm2x5", *CLIMATE_COLUMNS)
    hours = materialize(
        filter_pm25_hours(hourly).select(
            *READING_KEY, *POSITION_COLUMNS, "is_indoor", *measures
        )
    )
    signals = materialize(
        _compute_signals(hours, frozen_runs, radius_km, min_neighbours)
    )
    signal_names = [name for min_scales in SIGNALS.values() for name in min_scales]
    quartiles = signals.select(
        *(
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name)
            for name in signal_names
        )
    ).first()

    def robust_z_score(name: str, min_scale: float) -> Column:
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        return F.abs(F.col(name) - median) / max(
            (q3 - q1) / _NORMAL_INTERQUARTILE_RANGE, min_scale
        )

    scores = {
        f"{cause}_score": F.greatest(
            F.when(F.col(f"impossible_{cause}"), IMPOSSIBLE_SCORE),
            *(robust_z_score(*signal) for signal in min_scales.items()),
        )
        for cause, min_scales in SIGNALS.items()
    }
    total_score = F.sqrt(sum(F.coalesce(F.pow(name, 2), F.lit(0.0)) for name in scores))
    top_cause = F.greatest(
        *(
            F.expr(f"struct({cause}_score AS score, '{cause}' AS cause)")
            for cause in SIGNALS
        )
    )
    return signals.withColumns(scores).select(
        *READING_KEY,
        "mcpm2x5",
        *scores,
        total_score.alias("anomaly_score"),
        (total_score > threshold).alias("is_anomalous"),
        F.when(total_score > threshold, top_cause["cause"]).alias("main_cause"),
    )

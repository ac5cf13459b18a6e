"""One-hour-ahead PM2.5 forecasts from a single fleet-wide model.

The model predicts the change in log PM2.5, so it applies to both clean and polluted sites. With no signal, it
reduces to a persistence forecast (the previous hour's value).
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.clock import hours_since_epoch, hour_of_day
from aerosift.functions.geo import is_valid_position
from aerosift.models.linear import clip, fit_robust_regression, log_pm
from aerosift.schema import READING_KEY
from aerosift.storage.scratch import materialize


def _with_lag_features(hourly: DataFrame) -> DataFrame:
    """Add lagged values and a trailing 24-hour mean, keeping rows with readings for all three preceding hours."""
    sensor_window = Window.partitionBy("serial").orderBy("hour")
    lag_features = {
        **{f"level{lag}": F.lag("level", lag).over(sensor_window) for lag in (1, 2, 3)},
        "day_level": F.avg("level").over(sensor_window.rangeBetween(-24, -1)),
        "previous": F.lag("mcpm2x5").over(sensor_window),
        "is_unbroken": F.lag("hour", 3).over(sensor_window) == F.col("hour") - 3,
    }
    readings = hourly.filter("mcpm2x5 IS NOT NULL").withColumns(
        {"hour": hours_since_epoch(), "level": log_pm("mcpm2x5")}
    )
    return readings.withColumns(lag_features).filter("is_unbroken")


def _build_features() -> dict[str, Column]:
    lag1, lag2, lag3 = (F.col(f"level{lag}") for lag in (1, 2, 3))
    recent_median = F.sort_array(F.array(lag1, lag2, lag3))[1]
    solar_hour = hour_of_day() + F.when(
        is_valid_position(), F.col("longitude") / 15
    ).otherwise(0)
    angle = solar_hour * (2 * math.pi / 24)
    return {
        "last_step": clip(lag1 - lag2, -0.3, 0.3),
        "step_before": clip(lag2 - lag3, -0.3, 0.3),
        "above_day": clip(lag1 - F.col("day_level"), -1, 1),
        # Unlike an ordinary rise, a sudden spike usually reverts within an hour.
        "spike": F.greatest(lag1 - recent_median - 0.4, F.lit(0)),
        **{
            f"{trig_fn.__name__}{k}": trig_fn(angle * k)
            for k in (1, 2)
            for trig_fn in (F.sin, F.cos)
        },
    }


def forecast_next_hour(hourly: DataFrame, test_start: datetime) -> DataFrame:
    """Forecast each hour from the preceding hours, using a model trained only on data before ``test_start``."""
    features = _build_features()
    examples = materialize(
        _with_lag_features(hourly).select(
            *READING_KEY,
            F.when(F.col("timestamp") < F.lit(test_start), "train")
            .otherwise("test")
            .alias("split"),
            "previous",
            F.col("mcpm2x5").alias("actual"),
            (F.col("level") - F.col("level1")).alias("change"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    model = fit_robust_regression(
        examples.filter("split = 'train'"), list(features), "change", usual_error=0.03
    )
    forecast = (
        F.expm1(log_pm("previous") + clip(model.score(), -14, 1))
        if model
        else F.col("previous")
    )
    return examples.select(
        *READING_KEY, "split", "previous", "actual", forecast.alias("forecast")
    )

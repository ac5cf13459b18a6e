"""Indoor/outdoor classification of sensor-days from measurements alone, to validate and impute manual labels.

Indoors, temperature and humidity vary less over the day, and temperature stays close to room temperature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.functions.clock import utc_date
from aerosift.models.linear import clip, fit_balanced_classifier
from aerosift.reports.air import MIN_HOURS_PER_DAY
from aerosift.schema import CLIMATE_COLUMNS
from aerosift.storage.scratch import materialize

ROOM_CELSIUS = 22


def _build_daily_features() -> dict[str, Column]:
    temperature = clip(F.col("temperature"), -60, 70)
    humidity = clip(F.col("rh"), 0, 100)
    return {
        "temperature_swing": F.log1p(F.stddev_pop(temperature)),
        "humidity_swing": F.log1p(F.stddev_pop(humidity)),
        "off_room_temperature": F.log1p(F.avg(F.abs(temperature - ROOM_CELSIUS))),
        "humidity": F.avg(humidity) / 100,
    }


def classify_days(hourly: DataFrame, min_hours: int = MIN_HOURS_PER_DAY) -> DataFrame:
    """Predict the indoor probability of each sensor-day with at least ``min_hours`` of data.

    Every third day of the month is held out as the ``test`` split.
    """
    features = _build_daily_features()
    split = (
        F.when(F.isnull("is_indoor"), "unlabelled")
        .when(F.day("reading_date") % 3 == 0, "test")
        .otherwise("train")
    )
    daily_features = materialize(
        hourly.dropna(subset=CLIMATE_COLUMNS)
        .groupBy("serial", utc_date().alias("reading_date"), "is_indoor")
        .agg(
            F.count("*").alias("n_hours"),
            *(value.alias(name) for name, value in features.items())
        )
        .filter(F.col("n_hours") >= min_hours)
        .withColumn("split", split)
    )
    model = fit_balanced_classifier(
        daily_features.filter("split = 'train'"), list(features), "is_indoor"
    )
    probability = (
        1 / (1 + F.exp(-model.score())) if model else F.lit(None).cast("double")
    )
    scored = daily_features.select(
        "serial", "reading_date", "is_indoor", "split", probability.alias("p_indoor")
    )
    return scored.withColumn("predicted_indoor", F.col("p_indoor") >= 0.5)

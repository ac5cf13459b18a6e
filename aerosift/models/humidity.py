"""Fleet-wide humidity and temperature correction for PM2.5.

Particles swell in humid air, so optical sensors overestimate by a factor that grows with humidity. The model is
therefore linear in the logarithms of sensor and monitor values.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.clock import hour_of_day
from aerosift.models.calibration import build_monitor_labels
from aerosift.models.linear import LinearModel, clip, fit_robust_regression, log_pm
from aerosift.schema import READING_KEY
from aerosift.storage.scratch import materialize
from aerosift.storage.versioned import VersionedTable

INPUT_COLUMNS = ("mcpm2x5", "rh", "temperature")


def _build_features() -> dict[str, Column]:
    rh_fraction = clip(F.col("rh"), 0, 100) / 100
    return {
        "log_pm25": log_pm("mcpm2x5"),
        "dampness": rh_fraction,
        "dampness_squared": rh_fraction * rh_fraction,
        "celsius": clip(F.col("temperature"), -50, 60),
    }


def build_labelled_hours(
    legacy_hourly: DataFrame, monitor_hours: DataFrame
) -> DataFrame:
    """Left-join monitor labels to hours with complete inputs. Every fourth hour of the day is held out as ``test``."""
    split = (
        F.when(F.isnull("ref_pm25"), "unlabelled")
        .when(hour_of_day() % 4 == 0, "test")
        .otherwise("train")
    )
    hours = legacy_hourly.dropna(subset=INPUT_COLUMNS).join(
        build_monitor_labels(monitor_hours), ["site_name", "timestamp"], "left"
    )
    return hours.select(*READING_KEY, *INPUT_COLUMNS, "ref_pm25", split.alias("split"))


def fit_correction(train: DataFrame) -> LinearModel | None:
    """Fit the correction on rows with the input columns and ``ref_pm25``. Return None if there are no such rows."""
    features = _build_features()
    examples = train.withColumns({**features, "log_ref": log_pm("ref_pm25")})
    return fit_robust_regression(examples, list(features), "log_ref", usual_error=0.1)


def apply_correction(hours: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add a non-negative ``pm25_corrected`` column, which is null if ``model`` is None."""
    corrected = (
        F.expm1(clip(model.score(), 0, 14)) if model else F.lit(None).cast("double")
    )
    return hours.withColumns(_build_features()).select(
        *hours.columns, corrected.alias("pm25_corrected")
    )


def save_correction(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Save the model as the latest version at ``path``."""
    weights = F.create_map(
        *(F.lit(item) for entry in model.weights.items() for item in entry)
    )
    model_df = (
        spark.range(1, numPartitions=1)
        .select(F.lit(model.intercept), weights)
        .toDF(*asdict(model))
    )
    VersionedTable(spark, path).replace(model_df)


def load_correction(spark: SparkSession, path: str) -> LinearModel:
    """Load the latest model version from ``path``."""
    return LinearModel(**VersionedTable(spark, path).read().first().asDict())


def fit_and_apply_correction(
    legacy_hourly: DataFrame, monitor_hours: DataFrame, model_path: str
) -> DataFrame:
    """Fit the correction on the ``train`` split, save it, and apply it to both labelled and unlabelled hours."""
    hours = materialize(build_labelled_hours(legacy_hourly, monitor_hours))
    model = fit_correction(hours.filter("split = 'train'"))
    if model:
        save_correction(hours.sparkSession, model, model_path)
    return apply_correction(hours, model)

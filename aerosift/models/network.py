"""Joint estimation of per-sensor gain and offset from co-located sensors and reference monitors.

Two calibrated, co-located sensors must have the same standard deviation and mean. The first determines their
gain ratio, the second their offset difference. Unlike regressing one noisy sensor on another, this does not
attenuate gains along a chain. All such links are then solved in one network adjustment, with monitors as the
fixed points. A relocated sensor links the locations where it was deployed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.geo import cartesian_km, is_valid_position
from aerosift.models.calibration import build_monitor_labels
from aerosift.operators.adjustment import adjust_network
from aerosift.operators.grid import grid_cell
from aerosift.operators.hourly import means_by_file_rule
from aerosift.schema import LEGACY_ATTRIBUTE_COLUMNS, POSITION_COLUMNS, READING_KEY
from aerosift.storage.scratch import materialize

# Widths of the grid cells within which sensors are treated as co-located.
OUTDOOR_CELL_KM, INDOOR_CELL_KM = 1.0, 0.05

# Minimum overlapping hours and correlation for a pair to form a link.
MIN_SHARED_HOURS, MIN_CORRELATION = 6, 0.5

# Links are weighted by the inverse variance of their log gain ratio.
# The prior assumes gains lie within a factor of about 3.
PRIOR_WEIGHT = 1.0


def self_calibrate(legacy_readings: DataFrame, monitor_hours: DataFrame) -> DataFrame:
    """Estimate each sensor's ``gain`` and ``offset``, such that true PM2.5 is approximately gain * value + offset.

    ``n_links`` and ``n_shared_hours`` count the supporting data. ``anchoring`` ranges from 1, for a sensor strongly
    linked to a monitor, to 0, for one that is calibrated only against its neighbours or left unadjusted.
    """
    hourly = means_by_file_rule(
        legacy_readings,
        {"mcpm2x5": 2},
        assured=True,
        extra_keys=LEGACY_ATTRIBUTE_COLUMNS,
    )
    # Serial 0 pools all sensors with an unknown serial, so no single gain can be estimated for it.
    hourly = materialize(
        hourly.filter("serial != 0 AND mcpm2x5 >= 0").select(
            *READING_KEY, *LEGACY_ATTRIBUTE_COLUMNS, "mcpm2x5"
        )
    )
    zones = hourly.groupBy(F.col("serial").alias("node")).agg(
        F.min(F.hash(*map(F.floor, POSITION_COLUMNS))).alias("zone")
    )
    paired_hours = _pair_with_neighbours(hourly).unionByName(
        _pair_with_monitors(hourly, monitor_hours)
    )
    links = materialize(_aggregate_link_statistics(paired_hours).join(zones, "node"))

    gain_links = links.withColumns(
        {
            "log_gain": F.ln(F.expr("other_spread / spread")),
            "anchoring": F.expr("double(is_fixed)"),
        }
    )
    gains = adjust_network(
        gain_links, ["log_gain", "anchoring"], PRIOR_WEIGHT
    ).withColumn("gain", F.exp("log_gain"))
    offset_links = (
        links.join(gains.select("node", "gain"), "node")
        .join(gains.selectExpr("node AS other", "gain AS other_gain"), "other")
        .withColumn(
            "offset", F.expr("if(is_fixed, 1, other_gain) * other_mean - gain * mean")
        )
    )
    offsets = adjust_network(offset_links, ["offset"], PRIOR_WEIGHT, tolerance=1e-3)

    link_counts = links.groupBy("node").agg(
        F.count("*").alias("n_links"), F.sum("n_hours").alias("n_shared_hours")
    )
    fitted = (
        gains.join(offsets, "node")
        .join(link_counts, "node")
        .withColumnRenamed("node", "serial")
    )
    defaults = {
        "gain": 1.0,
        "offset": 0.0,
        "anchoring": 0.0,
        "n_links": 0,
        "n_shared_hours": 0,
    }
    sensors = legacy_readings.select("serial").distinct()
    return (
        sensors.join(fitted, "serial", "left")
        .select("serial", *defaults)
        .fillna(defaults)
    )


def _pair_with_neighbours(hourly: DataFrame) -> DataFrame:
    """Pair each sensor-hour with one or two others in its grid cell, avoiding an all-pairs join in dense cells.

    The sensors in a cell are sorted and each is paired with the next. Using two grids, offset by half a cell
    and sorted differently, bridges most cell boundaries and adds cycles to the link graph.
    """
    width = F.when(F.col("is_indoor"), INDOOR_CELL_KM).otherwise(OUTDOOR_CELL_KM)
    shifted_axes = [
        axis + width * F.col("grid") / 2
        for axis in cartesian_km(*map(F.col, POSITION_COLUMNS))
    ]
    cell_window = Window.partitionBy("grid", "cell", "timestamp").orderBy(
        F.xxhash64("serial", "grid"), "mcpm2x5"
    )
    reading = F.struct("serial", "mcpm2x5")
    return (
        hourly.filter(is_valid_position() & F.isnotnull("is_indoor"))
        .withColumn("grid", F.explode(F.lit([0, 1])))
        .withColumn("cell", grid_cell(shifted_axes, width))
        .withColumn("next", F.lead(reading).over(cell_window))
        .filter("serial != next.serial")
        .select(
            "timestamp",
            F.least(reading, "next").alias("a"),
            F.greatest(reading, "next").alias("b"),
        )
        .distinct()
        .selectExpr(
            "a.serial AS node",
            "b.serial AS other",
            "false AS is_fixed",
            "a.mcpm2x5 AS x",
            "b.mcpm2x5 AS y",
        )
    )


def _pair_with_monitors(hourly: DataFrame, monitor_hours: DataFrame) -> DataFrame:
    pairs = hourly.join(build_monitor_labels(monitor_hours), ["site_name", "timestamp"])
    return pairs.selectExpr(
        "serial AS node",
        "serial AS other",
        "true AS is_fixed",
        "mcpm2x5 AS x",
        "ref_pm25 AS y",
    )


def _aggregate_link_statistics(paired_hours: DataFrame) -> DataFrame:
    """Compute both sides' mean and standard deviation over each pair's shared hours, one row per sensor endpoint."""
    # Drop hours whose ratio differs from the pair's median by more than a factor of 3: local smoke or a fault.
    log_ratio = F.expr("ln((y + 5) / (x + 5))")
    pair_stats = (
        paired_hours.withColumn(
            "departure",
            log_ratio
            - F.median(log_ratio).over(Window.partitionBy("node", "other", "is_fixed")),
        )
        .filter("abs(departure) <= ln(3)")
        .groupBy("node", "other", "is_fixed")
        .agg(
            F.count("*").alias("n_hours"),
            F.covar_pop("x", "y").alias("covariance"),
            *(
                F.expr(f"{stat}({side}) AS {stat}_{side}")
                for side in "xy"
                for stat in ("avg", "stddev_pop")
            ),
        )
        .withColumn(
            "correlation", F.expr("try_divide(covariance, stddev_pop_x * stddev_pop_y)")
        )
        .filter(
            (F.col("n_hours") >= MIN_SHARED_HOURS)
            & (F.col("correlation") >= MIN_CORRELATION)
        )
    )
    both_directions = """stack(2,
        false, node, other, avg_x, stddev_pop_x, avg_y, stddev_pop_y,
        true, other, node, avg_y, stddev_pop_y, avg_x, stddev_pop_x
    ) AS (is_reversed, node, other, mean, spread, other_mean, other_spread)"""
    weight = "n_hours / greatest(1 - correlation * correlation, 0.01) AS weight"
    directed_links = pair_stats.selectExpr(
        "is_fixed", "n_hours", weight, both_directions
    )
    return directed_links.filter("NOT (is_fixed AND is_reversed)").drop("is_reversed")

"""Spatial reports: site clustering, comparisons between nearby sensors, and interpolation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.functions.clock import utc_date
from aerosift.functions.geo import EARTH_RADIUS_KM, great_circle_km, is_valid_position
from aerosift.operators.graph import connected_components
from aerosift.operators.hourly import get_first_attributes
from aerosift.operators.joins import lookup_join
from aerosift.operators.medians import find_middle_values
from aerosift.operators.nearest import (
    join_nearest,
    refine_metric_grids,
    bounded_spherical_metric,
)
from aerosift.operators.proximity import build_neighbourhoods, find_pairs_within_radius
from aerosift.operators.reachability import build_connectivity_edges
from aerosift.operators.selection import keep_first
from aerosift.reports.air import (
    compute_daily_means,
    filter_outdoor_hours,
    filter_pm25_hours,
)
from aerosift.schema import POSITION_COLUMNS, READING_KEY
from aerosift.storage.scratch import materialize


def cluster_sensors_into_sites(readings: DataFrame, link_km: float = 0.5) -> DataFrame:
    """Group sensors into sites by single-linkage clustering of their first positions, with links up to ``link_km``."""
    sensors = materialize(
        get_first_attributes(
            readings.filter(is_valid_position()), POSITION_COLUMNS
        ).select("serial", *POSITION_COLUMNS)
    )
    edges = build_connectivity_edges(sensors, link_km)
    sites = sensors.join(
        connected_components(edges).toDF("serial", "component"), "serial", "left"
    ).select(
        "serial", *POSITION_COLUMNS, F.coalesce("component", "serial").alias("site_id")
    )
    return lookup_join(
        sites,
        sites.groupBy("site_id").agg(F.count("*").alias("n_sensors")),
        ["site_id"],
    )


def compute_collocated_agreement(
    hourly: DataFrame, max_km: float = 0.05, min_hours: int = 12
) -> DataFrame:
    """Compute the bias, RMSE and correlation of hourly PM2.5 for each pair of collocated sensors.

    A sensor has the same position in every hourly row, so sensors are paired once and their series joined by day.
    """
    by_sensor_day = (
        filter_pm25_hours(hourly)
        .filter(is_valid_position())
        .groupBy("serial", *POSITION_COLUMNS, utc_date().alias("day"))
    )
    daily_series = materialize(
        by_sensor_day.agg(
            F.map_from_entries(F.collect_list(F.struct("timestamp", "mcpm2x5"))).alias(
                "hours"
            )
        )
    )
    sensors = (
        daily_series.groupBy("serial", *POSITION_COLUMNS)
        .agg(F.sum(F.size("hours")).alias("n"))
        .filter(F.col("n") >= min_hours)
    )
    series_a, series_b = (
        daily_series.selectExpr(
            f"serial AS serial_{side}", "day", f"hours AS hours_{side}"
        )
        for side in "ab"
    )
    a, b = F.col("a"), F.col("b")
    # For a constant series, corr raises and merging partial variances can give a result slightly above zero.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b)))
    return (
        find_pairs_within_radius(materialize(sensors), max_km)
        .join(series_a, "serial_a")
        .join(series_b, ["serial_b", "day"])
        .selectExpr(
            "*",
            "inline(map_values(map_zip_with(hours_a, hours_b, (hour, a, b) -> struct(a AS a, b AS b))))",
        )
        .dropna(subset=["a", "b"])
        .groupBy("serial_a", "serial_b")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(b - a).alias("mean_difference"),
            F.sqrt(F.avg((b - a) * (b - a))).alias("rmse"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )


def with_neighbour_median(hourly: DataFrame, radius_km: float) -> DataFrame:
    """Add ``n_neighbours`` and ``neighbour_median``: the count and median PM2.5 of other sensors in range that hour.

    ``hourly`` must be materialized, with non-null values and valid positions. Sensors with the same neighbourhood
    share a ``circle`` key. Values are aggregated once per key and hour, including the sensor's own; the three
    middle values are enough to derive any leave-one-out median.
    """
    neighbourhoods = build_neighbourhoods(
        hourly.select("serial", *POSITION_COLUMNS).distinct(), radius_km
    )
    # Patches lie along the boundary of a sensor's range, so their count grows as the square root of its neighbour count.
    circles = neighbourhoods.reach.groupBy("serial").agg(
        F.sort_array(F.collect_list("patch")).alias("patches")
    )
    circles = materialize(
        circles.withColumn("circle", F.unhex(F.sha2(F.array_join("patches", " "), 224)))
    )
    circle_patches = circles.dropDuplicates(["circle"]).select(
        "circle", F.explode("patches").alias("patch")
    )
    sensor_hours = hourly.join(circles.drop("patches"), "serial")

    join_keys = ["circle", "timestamp"]
    patch_values = hourly.join(neighbourhoods.members, "serial").selectExpr(
        "patch", "timestamp", "mcpm2x5 AS value"
    )
    middle_values = find_middle_values(
        sensor_hours.select(*join_keys).distinct(), circle_patches, patch_values
    )

    def middle_excluding_self(offset: int) -> Column:
        return F.expr(
            f"if(middle{offset} < mcpm2x5, middle{offset}, middle{offset + 1})"
        )

    median = F.when(F.col("n") % 2 == 0, middle_excluding_self(0)).otherwise(
        (middle_excluding_self(0) + middle_excluding_self(1)) / 2
    )
    return sensor_hours.join(middle_values, join_keys).select(
        *hourly.columns,
        (F.col("n") - 1).alias("n_neighbours"),
        median.alias("neighbour_median"),
    )


def detect_neighbour_outliers(
    hourly: DataFrame, radius_km: float = 5, min_neighbours: int = 3, factor: float = 2
) -> DataFrame:
    """Find outdoor sensor-hours whose PM2.5 is more than ``factor`` times above or below their neighbours' median."""
    outdoor_hours = materialize(
        filter_outdoor_hours(hourly).select(*READING_KEY, "mcpm2x5", *POSITION_COLUMNS)
    )
    value = F.col("mcpm2x5")
    median = F.col("neighbour_median")
    is_outlier = (F.col("n_neighbours") >= min_neighbours) & (
        (value > median * factor) | (value < median / factor)
    )
    return (
        with_neighbour_median(outdoor_hours, radius_km)
        .filter(is_outlier)
        .drop(*POSITION_COLUMNS)
    )


def compute_indoor_outdoor_ratio(hourly: DataFrame, max_km: float = 2) -> DataFrame:
    """Compare each indoor sensor's PM2.5 with that of the nearest outdoor sensor reporting in the same hour."""
    valid_hours = filter_pm25_hours(hourly).filter(is_valid_position())
    hours = materialize(
        valid_hours.select(*READING_KEY, *POSITION_COLUMNS, "mcpm2x5", "is_indoor")
    )
    # Deduplicate outdoor sensors by hour and position, since only the lowest serial can be the nearest match.
    outdoor_hours = materialize(
        keep_first(
            hours.filter("NOT is_indoor"), ["timestamp", *POSITION_COLUMNS], ["serial"]
        )
    )
    metric = refine_metric_grids(
        bounded_spherical_metric(max_km), outdoor_hours, by=["timestamp"]
    )
    pm25_lookup = hours.selectExpr(
        "serial AS nearest_id", "timestamp", "mcpm2x5 AS outside"
    )
    return (
        join_nearest(
            hours.filter("is_indoor"), outdoor_hours, "serial", metric, by=["timestamp"]
        )
        .join(pm25_lookup, ["nearest_id", "timestamp"])
        .groupBy("serial")
        .agg(
            F.count("*").alias("n_hours"),
            F.count_distinct("nearest_id").alias("n_partners"),
            F.avg("mcpm2x5").alias("indoor_pm25"),
            F.avg("outside").alias("outdoor_pm25"),
        )
        .withColumn(
            "ratio", F.expr("if(outdoor_pm25 > 0, indoor_pm25 / outdoor_pm25, null)")
        )
    )


def interpolate_pm25_grid(
    hourly: DataFrame,
    cells_per_degree: int = 20,
    radius_km: float = 10,
    min_km: float = 0.1,
) -> DataFrame:
    """Interpolate daily outdoor PM2.5 onto a global grid, weighting by inverse squared distance within ``radius_km``.

    Each position is exploded into the cells in its range, so the cost scales with sensor count rather than grid size.
    """
    sources = (
        compute_daily_means(filter_outdoor_hours(hourly), POSITION_COLUMNS)
        .groupBy("reading_date", *POSITION_COLUMNS)
        .agg(F.count("*").alias("n_sensors"), F.sum("mcpm2x5").alias("total"))
    )
    latitude, longitude = map(F.col, POSITION_COLUMNS)
    n_columns = 360 * cells_per_degree
    angular_radius = radius_km / EARTH_RADIUS_KM

    def to_cell(degrees: Column) -> Column:
        return F.floor(degrees * cells_per_degree).cast("int")

    def cell_centre(index_column: str) -> Column:
        return (F.col(index_column) + 0.5) / cells_per_degree

    lat_delta = math.degrees(angular_radius)
    excludes_pole = F.abs(latitude) + lat_delta < 90
    lon_delta = F.when(
        excludes_pole,
        F.degrees(F.asin(math.sin(angular_radius) / F.cos(F.radians(latitude)))),
    ).otherwise(180)
    min_cell_x = to_cell(longitude - lon_delta)
    weight = 1 / F.pow(F.greatest("km", F.lit(min_km)), 2)
    return (
        sources.withColumn(
            "cell_y",
            F.explode(
                F.sequence(to_cell(latitude - lat_delta), to_cell(latitude + lat_delta))
            ),
        )
        .withColumn(
            "cell_x",
            F.explode(
                F.sequence(
                    min_cell_x,
                    F.least(to_cell(longitude + lon_delta), min_cell_x + n_columns - 1),
                )
            ),
        )
        .withColumn(
            "cell_x",
            F.pmod(F.col("cell_x") + n_columns // 2, F.lit(n_columns)) - n_columns // 2,
        )
        .withColumn(
            "km",
            great_circle_km(
                latitude, longitude, cell_centre("cell_y"), cell_centre("cell_x")
            ),
        )
        .filter((F.abs(cell_centre("cell_y")) < 90) & (F.col("km") <= radius_km))
        .groupBy("reading_date", "cell_y", "cell_x")
        .agg(
            F.sum("n_sensors").alias("n_sensors"),
            (F.sum(weight * F.col("total")) / F.sum(weight * F.col("n_sensors"))).alias(
                "pm25"
            ),
        )
    )

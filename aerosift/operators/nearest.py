"""Exact nearest-neighbour joins and reverse geocoding.

Targets are indexed in grids at several resolutions. Each point first probes a few sample targets in neighbouring
cells at every resolution to get an upper bound on the distance to its nearest target. It then joins only the cells
within that bound, at the matching resolution. This keeps the candidate set small in both dense and sparse regions,
using two equi-joins and no iteration.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.functions.geo import (
    cartesian_km,
    great_circle_km,
    squared_degrees,
    is_valid_position,
)
from aerosift.operators.grid import EPSILON, grid_cell, explode_neighbour_cells
from aerosift.operators.joins import fits_broadcast, lookup_join
from aerosift.schema import POSITION_COLUMNS

PLACE_COLUMNS = ("place_id", "city", "country", "country_code")

_TARGETS_PER_FINEST_CELL = 16


@dataclass(frozen=True)
class DistanceMetric:
    """A distance function and the configuration of its search grids.

    The Euclidean distance between two points on the ``axes`` must increase with their ``distance``, and must not
    exceed ``max_distance`` if they are in range. Half of the last width must cover ``max_distance`` or, if unbounded,
    the distance from any position to the origin. Each cell is divided into ``samples_per_axis`` intervals per axis,
    with one target sampled from each sub-cell.
    """

    distance: Callable[[Column, Column, Column, Column], Column]
    axes: Callable[[Column, Column], list[Column]]
    widths: tuple[float, ...]
    samples_per_axis: int = 3
    max_distance: float = float("inf")


PLANAR_METRIC = DistanceMetric(
    squared_degrees,
    lambda latitude, longitude: [latitude, longitude],
    (0.5, 2.0, 8.0, 48.0, 384.0),
)
SPHERICAL_METRIC = DistanceMetric(
    great_circle_km, cartesian_km, (50.0, 200.0, 800.0, 3200.0, 12800.0)
)


def bounded_spherical_metric(max_km: float) -> DistanceMetric:
    """Return a great-circle metric that excludes targets beyond ``max_km``."""
    return replace(
        SPHERICAL_METRIC,
        widths=(max_km / 32, max_km / 4, max_km * 2.0),
        samples_per_axis=1,
        max_distance=max_km,
    )


def refine_metric_grids(
    metric: DistanceMetric, targets: DataFrame, by: Sequence[str] = ()
) -> DistanceMetric:
    """Add finer grids to ``metric`` until the finest has few targets per cell. ``targets`` should be materialized."""
    axes = metric.axes(*map(F.col, POSITION_COLUMNS))
    while (finest_width := metric.widths[0]) > 10 * EPSILON:
        cell_counts = targets.groupBy(*by, grid_cell(axes, F.lit(finest_width))).count()
        if cell_counts.filter(F.col("count") > _TARGETS_PER_FINEST_CELL).isEmpty():
            break
        metric = replace(metric, widths=(finest_width / 4, *metric.widths))
    return metric


def join_nearest(
    points: DataFrame,
    targets: DataFrame,
    target_id: str,
    metric: DistanceMetric,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``nearest_id`` and ``distance`` of each point's nearest target with matching ``by`` columns.

    Both inputs need ``latitude`` and ``longitude``. The rows of ``points`` must be distinct; ``targets`` is
    read three times and should be materialized. Ties are broken by lowest ID. Points with an invalid position
    or no target in range get nulls.
    """
    latitude, longitude = map(F.col, POSITION_COLUMNS)
    coordinates = metric.axes(latitude, longitude)
    point_axis_names, target_axis_names = (
        [f"_{side}{axis}" for axis in range(len(coordinates))]
        for side in ("own", "their")
    )
    point_axes = list(map(F.col, point_axis_names))
    target_axes = list(map(F.col, target_axis_names))
    width = F.col("_width")
    euclidean_distance = F.expr(
        f"sqrt({' + '.join(f'({a} - {b}) * ({a} - {b})' for a, b in zip(point_axis_names, target_axis_names))})"
    )
    exploded_widths = F.explode(F.lit(list(metric.widths)))
    join_keys = [*by, "_cell"]

    projected_targets = targets.withColumns(
        dict(zip(target_axis_names, coordinates))
    ).selectExpr(
        *by,
        *target_axis_names,
        f"{target_id} AS nearest_id",
        "latitude AS _latitude",
        "longitude AS _longitude",
    )
    join_hint = (
        "broadcast"
        if fits_broadcast(projected_targets, copies=len(metric.widths))
        else "merge"
    )
    grid_index = projected_targets.withColumn("_width", exploded_widths).withColumn(
        "_cell", grid_cell(target_axes, width)
    )
    samples = grid_index.groupBy(
        *join_keys, grid_cell(target_axes, width / metric.samples_per_axis)
    ).agg(
        *(F.expr(f"min_by({axis}, nearest_id) AS {axis}") for axis in target_axis_names)
    )

    # Repartition across all cores: the search is far more expensive than the input size suggests.
    repartitioned_points = points.repartition(
        points.sparkSession.sparkContext.defaultParallelism, *points.columns
    )
    is_valid = is_valid_position()
    min_distance = F.min(euclidean_distance)
    projected_points = repartitioned_points.withColumns(
        {
            name: F.when(is_valid, axis)
            for name, axis in zip(point_axis_names, coordinates)
        }
    )
    bounded_points = (
        explode_neighbour_cells(
            projected_points.withColumn("_width", exploded_widths),
            point_axes,
            width / 2,
            width,
        )
        .join(samples.hint(join_hint), join_keys, "left")
        .groupBy(*projected_points.columns)
        .agg(
            F.when(min_distance > metric.max_distance, metric.max_distance)
            .otherwise(min_distance)
            .alias("_bound")
        )
    )

    upper_bound = F.col("_bound")
    distance = metric.distance(
        latitude, longitude, F.col("_latitude"), F.col("_longitude")
    )
    search_width = F.coalesce(
        *(F.when(upper_bound <= size, size) for size in metric.widths[:-1]),
        F.lit(metric.widths[-1]),
    )
    candidates = grid_index.drop("_width").withColumnsRenamed(
        {name: f"_target_{name}" for name in join_keys}
    )
    join_conditions = [
        F.col(name) == F.col(f"_target_{name}") for name in join_keys
    ] + [euclidean_distance <= upper_bound + EPSILON]
    return (
        explode_neighbour_cells(
            bounded_points.withColumn("_width", search_width),
            point_axes,
            upper_bound,
            width,
        )
        .join(candidates.hint(join_hint), join_conditions, "left")
        .withColumn("distance", distance)
        .groupBy(*points.columns)
        .agg(
            F.min(
                F.when(
                    F.col("distance") <= metric.max_distance,
                    F.struct("distance", "nearest_id"),
                )
            ).alias("_best")
        )
        .select(*points.columns, "_best.nearest_id", "_best.distance")
    )


def join_nearest_place(
    points: DataFrame, places: DataFrame, metric: DistanceMetric = PLANAR_METRIC
) -> DataFrame:
    """Add the nearest gazetteer place and its ``distance``. The rows of ``points`` must be distinct."""
    nearest_df = join_nearest(points, places, "place_id", metric).withColumnRenamed(
        "nearest_id", "place_id"
    )
    geocoded_df = nearest_df.join(places.select(*PLACE_COLUMNS), "place_id", "left")
    return geocoded_df.select(*points.columns, *PLACE_COLUMNS, "distance")


def with_place(
    df: DataFrame, places: DataFrame, columns: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Add ``columns`` of the nearest place to each row, geocoding each distinct position once.

    ``df`` is read twice.
    """
    positions = df.select(*POSITION_COLUMNS).filter(is_valid_position()).distinct()
    return lookup_join(
        df,
        join_nearest_place(positions, places).select(*POSITION_COLUMNS, *columns),
        POSITION_COLUMNS,
    )

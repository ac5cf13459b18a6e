"""Connectivity and minimum-within-radius searches that avoid enumerating sensor neighbourhoods.

Both searches use a hierarchical grid in which each cell has a bounding box and a representative sensor (``witness``).
A cell is subdivided only if its box is in range, its representative is not, and no other cell has resolved the query.

Cell joins use sort-merge hints. Otherwise Spark would estimate their size from the data on disk, before it is exploded
to neighbouring cells, and broadcast far more than fits in memory.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.geo import cartesian_km, arc_to_chord_km
from aerosift.operators.selection import union_by_name
from aerosift.schema import POSITION_COLUMNS
from aerosift.storage.scratch import materialize

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4


def _with_cartesian_point(sensors: DataFrame) -> DataFrame:
    axes = cartesian_km(*map(F.col, POSITION_COLUMNS))
    return sensors.withColumn(
        "point", F.struct(*(axis.alias(name) for name, axis in zip(_AXES, axes)))
    )


def _grid_cell(width: float) -> Column:
    return F.struct(
        *(F.floor(F.col(f"point.{axis}") / width).alias(axis) for axis in _AXES)
    )


def _compute_bounding_boxes(
    points: DataFrame, width: float, value_column: str
) -> DataFrame:
    """Return each ``cell`` with its ``parent``, bounds (``low``, ``high``) and ``lowest``-valued point (``witness``)."""
    low, high = (
        F.struct(*(agg_func(f"point.{axis}").alias(axis) for axis in _AXES))
        for agg_func in (F.min, F.max)
    )
    cell_groups = points.groupBy(
        _grid_cell(width * _SPLIT_FACTOR).alias("parent"),
        _grid_cell(width).alias("cell"),
    )
    representative = F.min(F.struct(value_column, "point"))["point"].alias("witness")
    return cell_groups.agg(
        low.alias("low"),
        high.alias("high"),
        F.min(value_column).alias("lowest"),
        representative,
    )


def _boxes_within_radius(
    low: str, high: str, other_low: str, other_high: str, radius: float
) -> Column:
    """Check whether two bounding boxes are within ``radius`` of each other. For a point, pass it as both corners."""
    squared_gaps = (
        f"pow(greatest({low}.{a} - {other_high}.{a}, {other_low}.{a} - {high}.{a}, 0), 2)"
        for a in _AXES
    )
    return F.expr(" + ".join(squared_gaps)) <= radius**2


def _explode_nearby_cells(
    df: DataFrame, low: str, high: str, radius: float, width: float
) -> DataFrame:
    """Explode each row into one row per ``cell`` that may be within ``radius`` of its bounding box."""
    exploded_df = df
    for axis in _AXES:
        index_bounds = (
            F.floor((F.col(f"{corner}.{axis}") + margin) / width)
            for corner, margin in ((low, -radius), (high, radius))
        )
        exploded_df = exploded_df.withColumn(axis, F.explode(F.sequence(*index_bounds)))
    return exploded_df.select(*df.columns, F.struct(*_AXES).alias("cell"))


def get_max_sensors_per_cell(sensors: DataFrame, width_km: float) -> int:
    """Return the maximum number of sensors in any grid cell of width ``width_km``."""
    return (
        _with_cartesian_point(sensors)
        .groupBy(_grid_cell(width_km))
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )


def build_connectivity_edges(sensors: DataFrame, radius_km: float) -> DataFrame:
    """Build sparse edges (``serial``, ``other``) with the same connected components as all pairs within ``radius_km``.

    ``sensors`` is a materialized table with valid positions. A cell whose diagonal is within the radius is fully
    connected, so only one edge is needed per sensor, plus one per pair of cells with any sensors in range of each
    other. That edge connects the cells' lowest serials, which may themselves be further apart than the radius.
    """
    points = _with_cartesian_point(sensors)
    chord_km = arc_to_chord_km(radius_km)
    width = 0.999 * chord_km / math.sqrt(3)
    bounding_boxes = materialize(_compute_bounding_boxes(points, width, "serial"))
    members = points.withColumn("cell", _grid_cell(width)).join(
        bounding_boxes.hint("merge"), "cell"
    )
    edge_dfs = [members.selectExpr("serial", "lowest AS other")]

    # Join on parent cells to limit fan-out: a box is in range of about 90 cells but only about 8 parents.
    probes = _explode_nearby_cells(
        bounding_boxes.select(F.struct("*").alias("a")),
        "a.low",
        "a.high",
        chord_km,
        width * _SPLIT_FACTOR,
    )
    boxes_by_parent = bounding_boxes.select(
        F.col("parent").alias("cell"), F.struct("*").alias("b")
    )
    pairs = probes.join(boxes_by_parent.hint("merge"), "cell").filter(
        "a.lowest < b.lowest"
    )
    pairs = pairs.selectExpr("a.lowest AS serial", "b.lowest AS other", "a", "b")
    representatives_in_range = _boxes_within_radius(
        "a.witness", "a.witness", "b.witness", "b.witness", chord_km
    )
    is_connected = F.bool_or(representatives_in_range).over(
        Window.partitionBy("serial", "other")
    )
    while True:
        in_range_df = pairs.filter(
            _boxes_within_radius("a.low", "a.high", "b.low", "b.high", chord_km)
        )
        evaluated_df = materialize(in_range_df.withColumn("linked", is_connected))
        edge_dfs.append(
            evaluated_df.filter("linked").select("serial", "other").distinct()
        )
        if (pairs := evaluated_df.filter("NOT linked")).isEmpty():
            return union_by_name(*edge_dfs)
        width /= _SPLIT_FACTOR
        bounding_boxes = _compute_bounding_boxes(points, width, "serial")
        for side in "ab":
            parents = pairs.withColumn("parent", F.col(f"{side}.cell")).drop(side)
            pairs = parents.join(
                bounding_boxes.select("parent", F.struct("*").alias(side)).hint(
                    "merge"
                ),
                "parent",
            )


def find_min_within_radius(
    sensors: DataFrame, targets: DataFrame, value_column: str, radius_km: float
) -> DataFrame:
    """Return each sensor's ``serial`` with the minimum ``value_column`` among ``targets`` within ``radius_km``.

    Sensors with no target in range are omitted. Both inputs are materialized tables with valid positions.
    """
    target_points = _with_cartesian_point(targets)
    chord_km = arc_to_chord_km(radius_km)
    width, result_dfs = 2 * chord_km, []
    frontier = _with_cartesian_point(sensors).selectExpr(
        "serial", "point", "bigint(null) AS best"
    )
    probes = _explode_nearby_cells(frontier, "point", "point", chord_km, width)
    candidates = probes.join(
        _compute_bounding_boxes(target_points, width, value_column).hint("merge"),
        "cell",
    )
    confirmed_min = F.when(
        _boxes_within_radius("point", "point", "witness", "witness", chord_km),
        F.col("lowest"),
    )
    while True:
        in_range_df = candidates.filter(
            _boxes_within_radius("point", "point", "low", "high", chord_km)
        )
        running_min = F.least(
            "best", F.min(confirmed_min).over(Window.partitionBy("serial"))
        )
        pruned_df = materialize(
            in_range_df.withColumn("best", running_min).filter(
                "best IS NULL OR lowest <= best"
            )
        )
        result_dfs.append(pruned_df.filter("lowest = best").select("serial", "best"))
        if (frontier := pruned_df.filter("best IS NULL OR lowest < best")).isEmpty():
            return (
                union_by_name(*result_dfs)
                .groupBy("serial")
                .agg(F.min("best").alias(value_column))
            )
        width /= _SPLIT_FACTOR
        parents = frontier.selectExpr("serial", "point", "best", "cell AS parent")
        candidates = parents.join(
            _compute_bounding_boxes(target_points, width, value_column).hint("merge"),
            "parent",
        )

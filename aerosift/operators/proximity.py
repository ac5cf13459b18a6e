"""Radius searches for sensors within a given great-circle distance of each other."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.functions.geo import cartesian_km, arc_to_chord_km, great_circle_km
from aerosift.operators.grid import grid_cell, explode_neighbour_cells
from aerosift.operators.joins import materialize_lookup
from aerosift.operators.selection import union_by_name
from aerosift.schema import POSITION_COLUMNS
from aerosift.storage.scratch import materialize

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
_SENSORS_PER_FINEST_CELL = 4
_SENSORS_PER_BLOCK = 256


class Neighbourhoods(NamedTuple):
    """Each sensor's neighbourhood, including the sensor itself, as disjoint sets of sensors (*patches*).

    Both tables have ``serial`` and ``patch`` columns. Joining them on ``patch`` would produce every pair of
    neighbours; callers instead aggregate each patch once and merge the partial aggregates.
    """

    reach: DataFrame
    members: DataFrame


def build_neighbourhoods(
    sensors: DataFrame, radius_km: float, of: DataFrame | None = None
) -> Neighbourhoods:
    """Build neighbourhoods from ``sensors``, a materialized table with one row per serial and valid positions.

    If ``of`` is given, only the neighbourhoods of those sensors are built.

    Patches are cells of a hierarchical grid whose leaves are single positions. A cell entirely within the radius
    is included as one patch; its children are searched only if it crosses the radius boundary. A cluster of
    co-located sensors therefore costs one row per sensor, not one per pair.
    """
    chord_km = arc_to_chord_km(radius_km)
    axes = dict(zip(_AXES, cartesian_km(*map(F.col, POSITION_COLUMNS))))
    points = sensors.withColumns(axes)
    widths = _compute_cell_widths(points, 2 * chord_km)
    cell_ids = [
        _cell_id(level, [F.floor(F.col(axis) / width) for axis in _AXES])
        for level, width in enumerate(widths)
    ]
    grid_index = (
        points.withColumn(
            "path", F.array(*cell_ids, F.concat_ws(",", *POSITION_COLUMNS))
        )
        .select("serial", *_AXES, "path", F.posexplode("path").alias("level", "patch"))
        .withColumn("parent", F.expr("path[greatest(level - 1, 0)]"))
    )
    bounds = [
        F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for axis in _AXES
        for agg_func in ("min", "max")
    ]
    bounding_boxes = materialize_lookup(
        grid_index.groupBy("level", "parent", "patch").agg(*bounds)
    )

    intersects = (
        F.expr(
            " + ".join(
                f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in _AXES
            )
        )
        <= chord_km**2
    )
    is_contained = (
        F.expr(
            " + ".join(f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES)
        )
        <= chord_km**2
    )
    frontier = _explode_nearest_top_cells(
        points if of is None else of.withColumns(axes), widths[0]
    )
    contained_dfs = []
    for level in range(len(widths) + 1):
        candidates = frontier.join(
            bounding_boxes.filter(F.col("level") == level), "parent"
        )
        contained_dfs.append(candidates.filter(is_contained).select("serial", "patch"))
        frontier = candidates.filter(intersects & ~is_contained).selectExpr(
            "serial", *_AXES, "patch AS parent"
        )

    patches_in_range = materialize(union_by_name(*contained_dfs))
    members = grid_index.join(
        materialize_lookup(patches_in_range.select("patch").distinct()),
        "patch",
        "left_semi",
    )
    return Neighbourhoods(patches_in_range, members.select("serial", "patch"))


def _cell_id(level: int, indexes: Sequence[Column | str]) -> Column:
    return F.concat_ws(":", F.lit(level), *indexes)


def _compute_cell_widths(points: DataFrame, top_width: float) -> list[float]:
    """Return decreasing cell widths, stopping when the densest cell is expected to hold only a few sensors."""
    cell_counts = points.groupBy(
        *(F.floor(F.col(axis) / top_width) for axis in _AXES)
    ).count()
    max_per_cell = cell_counts.agg(F.max("count")).first()[0] or 0
    widths = [top_width]
    while max_per_cell > _SENSORS_PER_FINEST_CELL:
        max_per_cell /= _SPLIT_FACTOR**2
        widths.append(widths[-1] / _SPLIT_FACTOR)
    return widths


def _explode_nearest_top_cells(points: DataFrame, width: float) -> DataFrame:
    """Pair each sensor with its eight nearest top-level cells, which cover all points within half a cell width."""
    # Repartition across all cores even if the input is small, because the following steps fan out the rows.
    probes = points.repartition(
        points.sparkSession.sparkContext.defaultParallelism, "serial"
    )
    for axis in _AXES:
        lower_index = F.floor(F.col(axis) / width - 0.5)
        probes = probes.withColumn(
            f"cell_{axis}", F.explode(F.array(lower_index, lower_index + 1))
        )
    return probes.select(
        "serial",
        *_AXES,
        _cell_id(0, [f"cell_{axis}" for axis in _AXES]).alias("parent"),
    )


def find_pairs_within_radius(sensors: DataFrame, radius_km: float) -> DataFrame:
    """Return sensor pairs at most ``radius_km`` apart, with ``serial_a`` less than ``serial_b``.

    ``sensors`` should be materialized. Use this only when the pairs themselves are needed; otherwise use
    :func:`build_neighbourhoods`. Dense cells are salted into blocks to distribute their comparisons across tasks.
    """
    axes = cartesian_km(*map(F.col, POSITION_COLUMNS))
    width = F.lit(4.0 * radius_km)
    sensor_struct = F.struct("serial", *POSITION_COLUMNS)
    grid_index = sensors.select(
        grid_cell(axes, width).alias("_cell"), sensor_struct.alias("b")
    )
    block_counts = materialize_lookup(
        grid_index.groupBy("_cell").agg(
            F.ceil(F.count("*") / _SENSORS_PER_BLOCK).alias("n_blocks")
        )
    )
    grid_index = grid_index.join(block_counts, "_cell").selectExpr(
        "_cell", "pmod(xxhash64(b.serial), n_blocks) AS block", "b"
    )
    probes = explode_neighbour_cells(sensors, axes, F.lit(radius_km), width).join(
        block_counts, "_cell"
    )
    distance_km = great_circle_km(
        *(F.col(f"{side}.{name}") for side in "ab" for name in POSITION_COLUMNS)
    )
    return (
        probes.select(
            "_cell",
            F.expr("explode(sequence(0, n_blocks - 1)) AS block"),
            sensor_struct.alias("a"),
        )
        .join(grid_index.hint("merge"), ["_cell", "block"])
        .filter((F.col("a.serial") < F.col("b.serial")) & (distance_km <= radius_km))
        .selectExpr("a.serial AS serial_a", "b.serial AS serial_b")
    )

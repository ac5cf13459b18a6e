"""Square grids that turn distance searches into equi-joins.

Cells are identified by a hash. A hash collision only yields extra candidates, which the
exact distance filter after the join removes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Padding added to the search radius so that rounding errors cannot exclude a point on the boundary.
EPSILON = 1e-6


def grid_cell(axes: Sequence[Column], width: Column) -> Column:
    """Return the id of the cell containing the point with coordinates ``axes``, for a grid of cell size ``width``."""
    return F.xxhash64(width, *(F.floor(axis / width) for axis in axes))


def explode_neighbour_cells(
    df: DataFrame, axes: Sequence[Column], radius: Column, width: Column
) -> DataFrame:
    """Explode to one row per ``_cell`` within ``radius`` along each axis; rows without a position appear once."""
    axis_columns = [f"_axis{i}" for i in range(len(axes))]
    radius = radius + EPSILON
    cell_ranges = [
        F.sequence(F.floor((axis - radius) / width), F.floor((axis + radius) / width))
        for axis in axes
    ]
    df = df.withColumns(dict(zip(axis_columns, cell_ranges)))
    for name in axis_columns:
        df = df.withColumn(name, F.explode_outer(name))
    return df.withColumn("_cell", F.xxhash64(width, *axis_columns)).drop(*axis_columns)

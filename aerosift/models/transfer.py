"""Calibration transfer from calibrated sensors to nearby uncalibrated sensors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.functions.geo import is_valid_position
from aerosift.operators.graph import find_nearest_seeds
from aerosift.operators.hourly import get_first_attributes
from aerosift.operators.joins import lookup_join
from aerosift.operators.proximity import build_neighbourhoods
from aerosift.operators.reachability import (
    get_max_sensors_per_cell,
    find_min_within_radius,
)
from aerosift.operators.selection import keep_first, union_by_name
from aerosift.schema import POSITION_COLUMNS
from aerosift.storage.scratch import materialize

DENSE_CLUSTER_SIZE = 100


def transfer_calibrations(
    legacy_readings: DataFrame, calibrations: DataFrame, link_km: float = 0.5
) -> DataFrame:
    """Assign each sensor the coefficients of the calibrated sensor reachable in the fewest hops of up to ``link_km``.

    A sensor's position and site name come from its first row. Ties are broken by lowest serial, and a sensor
    with no reachable calibrated sensor gets nulls.
    """
    valid_calibrations = calibrations.select("site_name", "slope", "intercept").dropna()
    coefficients = keep_first(valid_calibrations, ["site_name"], ["slope", "intercept"])
    attributes = get_first_attributes(legacy_readings, ["site_name", *POSITION_COLUMNS])
    sensors = materialize(
        lookup_join(attributes, coefficients, ["site_name"]).select(
            "serial", *POSITION_COLUMNS, "slope", "intercept"
        )
    )
    anchors = sensors.filter("slope IS NOT NULL").withColumn("seed", F.col("serial"))
    nearest_anchors = _find_nearest_anchors(
        anchors, sensors.filter(F.isnull("slope") & is_valid_position()), link_km
    )
    transferred = nearest_anchors.join(
        anchors.select("seed", "slope", "intercept"), "seed"
    )
    columns = [
        "serial",
        "seed AS anchor_serial",
        "int(hops) AS hops",
        "slope",
        "intercept",
    ]
    return (
        sensors.select("serial")
        .join(transferred, "serial", "left")
        .selectExpr(*columns)
    )


def _find_nearest_anchors(
    anchors: DataFrame, unvisited: DataFrame, link_km: float
) -> DataFrame:
    """Return the ``seed`` and ``hops`` of each anchor and of every ``serial`` reachable from an anchor.

    While a dense cluster is unvisited, a breadth-first search expands the frontier one hop at a time. Once only
    sparse chains remain, their neighbourhoods are small and a single shortest-path search resolves them.
    """
    frontier = anchors.filter(is_valid_position())
    hops = 0
    results = [anchors.selectExpr("serial", "seed", "0L AS hops")]
    while get_max_sensors_per_cell(unvisited, 2 * link_km) > DENSE_CLUSTER_SIZE:
        seeds = materialize(
            find_min_within_radius(unvisited, frontier, "seed", link_km)
        )
        if seeds.isEmpty():
            return union_by_name(*results)
        hops += 1
        results.append(seeds.withColumn("hops", F.lit(hops)))
        labelled = materialize(unvisited.join(seeds, "serial", "left"))
        frontier = labelled.filter("seed IS NOT NULL")
        unvisited = labelled.filter("seed IS NULL").drop("seed")

    # An edge from a sensor to its patch costs 0; an edge from a patch to a sensor in range of it costs one hop.
    sensors = union_by_name(frontier, unvisited)
    neighbourhoods = build_neighbourhoods(sensors, link_km, of=unvisited)
    to_patch = neighbourhoods.members.selectExpr(
        "serial", "string(serial) AS source", "patch AS target", "0 AS weight"
    )
    from_patch = neighbourhoods.reach.selectExpr(
        "serial", "patch AS source", "string(serial) AS target", "1 AS weight"
    )
    zones = sensors.select(
        "serial", F.hash(*(F.floor(name) for name in POSITION_COLUMNS)).alias("zone")
    )
    edges = to_patch.union(from_patch).join(zones, "serial").drop("serial")
    labels = find_nearest_seeds(
        edges, frontier.selectExpr("string(serial) AS node", "seed")
    )
    reachable = unvisited.selectExpr("serial", "string(serial) AS node").join(
        labels, "node"
    )
    return union_by_name(
        *results, reachable.selectExpr("serial", "seed", f"cost + {hops} AS hops")
    )

"""Tests for distance-based searches, validated against brute-force pairwise comparison."""

from collections import defaultdict
from math import comb
from random import Random
from statistics import median

import pytest

from aerosift.models.transfer import transfer_calibrations
from aerosift.operators.nearest import (
    PLANAR_METRIC,
    SPHERICAL_METRIC,
    join_nearest,
    bounded_spherical_metric,
)
from aerosift.operators.proximity import build_neighbourhoods, find_pairs_within_radius
from aerosift.operators.reachability import (
    build_connectivity_edges,
    find_min_within_radius,
)
from aerosift.reports import spatial
from aerosift.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    at,
    counted_rows,
    make_download_rows,
    make_df,
    km_between,
    collect_rows,
    random_positions,
    table,
)
from tests.test_graph import multi_source_dijkstra

POINT_SCHEMA = "serial bigint, latitude double, longitude double"
HOURLY_SCHEMA = f"{POINT_SCHEMA}, timestamp timestamp, mcpm2x5 double"
EDGE_CASE_POSITIONS = [(10, 20), (0, 0), (-33, 179.999), (89.999, 0), (-90, 77)]


def assign_serials(positions):
    return [(serial, *position) for serial, position in enumerate(positions)]


def sample_edge_case_positions(rng, degrees, count):
    positions = [
        position
        for centre in EDGE_CASE_POSITIONS
        for position in random_positions(rng, centre, degrees, count)
    ]
    return positions + rng.sample(positions, count)


def squared_degrees(a, b):
    return (a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1])


@pytest.mark.parametrize(
    ("metric", "distance", "degrees"),
    [
        (PLANAR_METRIC, squared_degrees, 3),
        (SPHERICAL_METRIC, km_between, 3),
        (bounded_spherical_metric(2), km_between, 0.1),
    ],
    ids=["planar", "sphere", "in range"],
)
@pytest.mark.parametrize("broadcast", [True, False])
def test_join_nearest_matches_brute_force(
    spark, request, metric, distance, degrees, broadcast
):
    if not broadcast:
        request.getfixturevalue("many_partitions")
    rng = Random(1)
    targets = [
        position
        for position in sample_edge_case_positions(rng, degrees, 40)
        if abs(position[0]) < 90
    ] + [(50, 61), (50, 59)]
    points = (
        sample_edge_case_positions(rng, degrees, 20)
        + random_positions(rng, (0, 0), 180, 100)
        + [(50, 60), targets[3]]
    )
    invalid_points = [(None, 1.0), (91.0, 0.0), (0.0, 1e300)]

    expected = []
    for serial, point in enumerate(points):
        min_distance, nearest_id = min(
            (distance(point, position), target_id)
            for target_id, position in enumerate(targets)
        )
        expected.append(
            (serial, nearest_id, float(min_distance))
            if min_distance <= metric.max_distance
            else (serial, None, None)
        )
    expected += [(len(points) + i, None, None) for i in range(len(invalid_points))]

    input_dfs = [
        make_df(spark, POINT_SCHEMA, assign_serials(positions))
        for positions in (points + invalid_points, targets)
    ]
    assert_same_rows(
        collect_rows(
            join_nearest(*input_dfs, "serial", metric),
            "serial",
            "nearest_id",
            "distance",
        ),
        expected,
    )


@pytest.mark.parametrize(
    "metric", [PLANAR_METRIC, SPHERICAL_METRIC], ids=["planar", "sphere"]
)
def test_join_nearest_finds_single_target_at_any_distance(spark, metric):
    points_df = make_df(
        spark, POINT_SCHEMA, assign_serials([(-90.0, -180.0), (-89.0, 0.0), (0.0, 0.0)])
    )
    nearest_df = join_nearest(
        points_df, make_df(spark, POINT_SCHEMA, [(7, 89.0, 180.0)]), "serial", metric
    )
    assert collect_rows(nearest_df, "nearest_id") == [(7,)] * 3


def test_neighbourhoods_contain_each_neighbour_exactly_once(spark, many_partitions):
    positions = sample_edge_case_positions(Random(2), 0.008, 60)
    neighbourhoods = build_neighbourhoods(
        make_df(spark, POINT_SCHEMA, assign_serials(positions)), 0.5
    )
    pairs_df = neighbourhoods.reach.join(
        neighbourhoods.members.toDF("other", "patch"), "patch"
    )
    expected = [
        (a, b)
        for a, p in enumerate(positions)
        for b, q in enumerate(positions)
        if km_between(p, q) <= 0.5
    ]
    assert collect_rows(pairs_df, "serial", "other") == expected


def test_neighbourhood_row_count_is_linear_in_dense_cluster(spark):
    cluster_df = make_df(
        spark,
        POINT_SCHEMA,
        assign_serials(random_positions(Random(3), (10, 20), 0.001, 3000)),
    )
    assert build_neighbourhoods(cluster_df, 0.5).reach.count() <= 8 * 3000


def test_find_pairs_within_radius_handles_multi_block_cells(spark):
    rows = assign_serials(
        sample_edge_case_positions(Random(4), 0.001, 30)
        + random_positions(Random(4), (40, 40), 0.0003, 600)
    )
    expected = [
        (a[0], b[0])
        for a in rows
        for b in rows
        if a[0] < b[0] and km_between(a[1:], b[1:]) <= 0.05
    ]
    assert (
        collect_rows(find_pairs_within_radius(make_df(spark, POINT_SCHEMA, rows), 0.05))
        == expected
    )


def test_connectivity_edges_preserve_connected_components(spark, many_partitions):
    rng = Random(6)
    positions = [
        p
        for centre in sample_edge_case_positions(rng, 0.02, 12)
        for p in random_positions(rng, centre, 0.002, 8)
    ]
    brute_force_edges = [
        (a, b, 0)
        for a, p in enumerate(positions)
        for b, q in enumerate(positions)
        if km_between(p, q) <= 0.5
    ]
    edges = [
        (*edge, 0)
        for edge in collect_rows(
            build_connectivity_edges(
                make_df(spark, POINT_SCHEMA, assign_serials(positions)), 0.5
            )
        )
    ]
    assert len(edges) < len(brute_force_edges) / 10
    vertices = range(len(positions))
    assert multi_source_dijkstra(
        edges + [(b, a, 0) for a, b, _ in edges], vertices
    ) == multi_source_dijkstra(brute_force_edges, vertices)


def make_sensor_cluster(count, degrees):
    return assign_serials(random_positions(Random(count), (10, 20), degrees, count))


def count_join_rows_at_two_sizes(spark, run):
    """Return the total join output row counts for 500 and 2,000 sensors in the same area."""
    totals = []
    for count in (500, 2000):
        with counted_rows(spark, "Join") as join_rows:
            run(count)
        totals.append(join_rows.total)
    return totals


def test_neighbour_medians_are_exact_and_scale_subquadratically(spark):
    def run(count):
        rng = Random(7)
        # A third of the southern sensors share one value; in the north, values increase with latitude.
        rows = [
            (
                *sensor,
                at(0),
                rng.choice([0.5, rng.random(), rng.random()])
                + 20 * max(sensor[1] - 10, 0),
            )
            for sensor in make_sensor_cluster(count, 0.05)
        ]
        actual = collect_rows(
            spatial.with_neighbour_median(make_df(spark, HOURLY_SCHEMA, rows), 5),
            "serial",
            "neighbour_median",
        )
        for serial, *position, _, _ in rows[:: count // 500]:
            values = [
                row[4]
                for row in rows
                if row[0] != serial and km_between(position, row[1:3]) <= 5
            ]
            assert actual[serial] == (serial, median(values))

    small_total, large_total = count_join_rows_at_two_sizes(spark, run)
    assert small_total < large_total <= 10 * small_total


def test_indoor_outdoor_matching_scales_linearly_in_dense_cluster(spark):
    def run(count):
        hourly_df = make_df(
            spark,
            HOURLY_SCHEMA,
            [
                (*sensor, at(0), float(sensor[0]))
                for sensor in make_sensor_cluster(count, 0.0002)
            ],
        )
        ratios_df = spatial.compute_indoor_outdoor_ratio(
            hourly_df.selectExpr("*", "serial % 2 = 0 AS is_indoor")
        )
        actual = dict(collect_rows(ratios_df, "serial", "outdoor_pm25"))
        sensors = make_sensor_cluster(count, 0.0002)
        for serial, *position in sensors[:200:2]:
            assert (
                actual[serial]
                == min(
                    sensors[1::2],
                    key=lambda candidate: km_between(position, candidate[1:]),
                )[0]
            )

    small_total, large_total = count_join_rows_at_two_sizes(spark, run)
    assert small_total < large_total <= 7 * small_total


def test_site_clustering_and_calibration_transfer_scale_linearly_in_dense_cluster(
    spark,
):
    def run(count):
        sensors = make_sensor_cluster(count, 0.0045)
        anchors = [serial for serial, latitude, _ in sensors if latitude < 9.996]
        rows = [
            make_download_rows(
                [0],
                serial,
                latitude=latitude,
                longitude=longitude,
                site_name=str(serial in anchors),
            )[0]
            for serial, latitude, longitude in sensors
        ]
        readings_df = table(spark, "legacy_readings", rows)
        assert set(
            collect_rows(
                spatial.cluster_sensors_into_sites(readings_df), "site_id", "n_sensors"
            )
        ) == {(0, count)}
        transferred = collect_rows(
            transfer_calibrations(
                readings_df, table(spark, "calibrations", [("True", 1.0, 0.0)])
            )
        )
        if count == 500:
            edges = [
                (a[0], b[0], 1)
                for a in sensors
                for b in sensors
                if km_between(a[1:], b[1:]) <= 0.5
            ]
            assert {
                serial: (hops, seed) for serial, seed, hops, *_ in transferred
            } == multi_source_dijkstra(edges, anchors)

    small_total, large_total = count_join_rows_at_two_sizes(spark, run)
    assert small_total < large_total <= 7 * small_total


def test_agreement_joins_pairs_once_per_day_and_skips_sensors_with_too_few_hours(spark):
    def run(count):
        sensors = make_sensor_cluster(count, 0.0001)
        rows = [
            (*s, at(60 * hour), float(hour))
            for s in sensors
            for hour in range(48 if s[0] < count / 10 else 11)
        ]
        assert len(
            spatial.compute_collocated_agreement(
                make_df(spark, HOURLY_SCHEMA, rows)
            ).collect()
        ) == comb(count // 10, 2)

    small_total, large_total = count_join_rows_at_two_sizes(spark, run)
    assert small_total <= 6 * comb(50, 2) and large_total <= 6 * comb(200, 2)


def test_neighbour_medians_exclude_only_the_sensor_itself(spark, many_partitions):
    rng = Random(5)
    sensors = assign_serials(sample_edge_case_positions(rng, 0.06, 15) + [(45.0, 45.0)])
    rows = [
        (*s, at(60 * hour), float(rng.randint(-1, 6)))
        for s in sensors
        for hour in range(4)
        if rng.random() < 0.7
    ]
    expected = []
    for serial, *position, timestamp, _ in rows:
        values = [
            row[4]
            for row in rows
            if row[0] != serial
            and row[3] == timestamp
            and km_between(position, row[1:3]) <= 5
        ]
        expected.append(
            (serial, timestamp, len(values), median(values) if values else None)
        )

    medians_df = spatial.with_neighbour_median(make_df(spark, HOURLY_SCHEMA, rows), 5)
    assert_same_rows(
        collect_rows(
            medians_df, "serial", "timestamp", "n_neighbours", "neighbour_median"
        ),
        expected,
    )


def test_site_clustering_is_transitive_across_antimeridian(spark):
    chain = [(0.0, (179.95 + 0.004 * step + 180) % 360 - 180) for step in range(30)]
    rows = [
        row
        for serial, latitude, longitude in assign_serials(
            [*chain, (0.0, 179.9), (95.0, 0.0)]
        )
        for row in make_download_rows(
            [0, 1], 100 - serial, latitude=[None, latitude], longitude=longitude
        )
    ]
    sites_df = spatial.cluster_sensors_into_sites(table(spark, "readings", rows))
    assert collect_rows(sites_df, "serial", "site_id", "n_sensors") == [
        (70, 70, 1),
        *((s, 71, 30) for s in range(71, 101)),
    ]


def test_correlation_is_null_for_constant_series(spark):
    series = {
        1: lambda hour: 0.1,
        2: lambda hour: float(hour),
        3: lambda hour: 2.0 * hour,
    }
    rows = [
        (serial, 1.0, 1.0, at(60 * hour), value_fn(hour))
        for serial, value_fn in series.items()
        for hour in range(12)
    ]
    agreement_df = spatial.compute_collocated_agreement(
        make_df(spark, HOURLY_SCHEMA, rows)
    )
    assert_same_rows(
        collect_rows(agreement_df, "serial_a", "serial_b", "correlation"),
        [(1, 2, None), (1, 3, None), (2, 3, 1.0)],
    )


def test_grid_interpolation_wraps_around_antimeridian_and_pole(spark):
    sensors = {
        1: ((0.025, 179.975), 10.0),
        2: ((0.0, -179.99), 30.0),
        3: ((89.96, 5.0), 50.0),
    }
    samples_by_cell = defaultdict(list)
    for position, value in sensors.values():
        for y in range(int(position[0] * 20) - 3, min(int(position[0] * 20) + 4, 1800)):
            for x in range(-3600, 3600):
                if (
                    distance_km := km_between(
                        position, ((y + 0.5) / 20, (x + 0.5) / 20)
                    )
                ) <= 10:
                    samples_by_cell[y, x].append((max(distance_km, 0.1) ** -2, value))
    expected = [
        (
            *cell,
            len(samples),
            sum(w * v for w, v in samples) / sum(w for w, _ in samples),
        )
        for cell, samples in samples_by_cell.items()
    ]

    rows = [
        (serial, *position, at(60 * hour), value)
        for serial, (position, value) in sensors.items()
        for hour in range(18)
    ]
    hourly_df = make_df(spark, HOURLY_SCHEMA, rows).selectExpr(
        "*", "false AS is_indoor", "0D AS mcpm10", "0D AS temperature", "0D AS rh"
    )
    assert_same_rows(
        collect_rows(
            spatial.interpolate_pm25_grid(hourly_df),
            "cell_y",
            "cell_x",
            "n_sensors",
            "pm25",
        ),
        expected,
    )


def test_neighbouring_cells_are_never_broadcast(spark):
    paired_positions = [
        (float(latitude), longitude)
        for latitude in range(20)
        for longitude in (20.0, 20.004)
    ]
    sensors_df = materialize(
        make_df(spark, POINT_SCHEMA, assign_serials(paired_positions))
    )
    with counted_rows(spark, "BroadcastExchange") as broadcast_rows:
        edges = collect_rows(
            build_connectivity_edges(sensors_df, 0.5).filter("serial != other")
        )
        min_seeds = collect_rows(
            find_min_within_radius(
                sensors_df, sensors_df.withColumnRenamed("serial", "seed"), "seed", 0.5
            )
        )
    assert sorted(map(sorted, edges)) == [
        [serial, serial + 1] for serial in range(0, 40, 2)
    ]
    assert min_seeds == [(serial, serial - serial % 2) for serial in range(40)]
    assert broadcast_rows.total == 0

"""Tests for cadence inference, masking, capping and hourly aggregation on small, hand-built datasets."""

from datetime import timedelta
from random import Random

import pytest

from aerosift.operators import hourly, quality
from aerosift.operators.cadence import compute_cadences, with_file_cadence
from aerosift.schema import MASS_COLUMNS
from tests.support import (
    at,
    make_download_rows,
    make_df,
    collect_rows,
    table,
    collect_column,
)

NAN = float("nan")


def test_cadence_is_most_frequent_interval_between_distinct_timestamps(spark):
    minutes_by_file = {
        "regular": [0, 15, 30, 60],
        "descending": [30, 15, 0],
        "repeated": [0, 15, 0, 15, 0],
        "tied": [0, 10, 30],
        "fractions": [0, 0.5, 1, None],
        "every gap crosses a block": [0, 720, 1440, 2160, 2161],
        "one time": [5, 5],
        "untimed": [None],
    }
    readings = table(
        spark,
        "readings",
        [
            row
            for file, minutes in minutes_by_file.items()
            for row in make_download_rows(minutes, file=file)
        ],
    )
    assert collect_rows(
        compute_cadences(readings),
        "source_file",
        "cadence_min",
        "n_gaps",
        "max_gap_min",
    ) == [
        ("descending", 15.0, 2, 15.0),
        ("every gap crosses a block", 720.0, 4, 720.0),
        ("fractions", 0.5, 2, 0.5),
        ("regular", 15.0, 3, 30.0),
        ("repeated", 15.0, 1, 15.0),
        ("tied", 10.0, 2, 20.0),
    ]


def test_file_cadence_is_joined_to_every_row_without_broadcast(spark, many_partitions):
    rows = (
        make_download_rows([0, 5, None])
        + make_download_rows([0], file="b")
        + make_download_rows([0, 2], serial=2)
    )
    assert collect_rows(
        with_file_cadence(table(spark, "readings", rows)),
        "serial",
        "source_file",
        "cadence_min",
    ) == [
        *[(1, "a", 5.0)] * 3,
        (1, "b", None),
        *[(2, "a", 2.0)] * 2,
    ]


def test_status_bits_mask_corresponding_measurements(spark):
    statuses = [8, 0, 16, 24, 231, 272, None]
    rows = make_download_rows(
        range(7), device_status=statuses, rh=40.0, mcpm10=1.0, ncpm0x5=1.0, tpsize=1.0
    )
    masked = quality.level1(table(spark, "legacy_readings", rows))
    assert collect_column(masked, "rh") == [None, 40, 40, None, 40, 40, 40]
    for column in ("mcpm10", "ncpm0x5", "tpsize"):
        assert collect_column(masked, column) == [1, 1, None, None, 1, None, 1]


def test_capping_depends_on_cadence_and_is_idempotent(spark):
    cases = [
        (15, 999, 999),
        (10, 6000, 1000),
        (9, 1500, 1500),
        (5, 2500, 2000),
        (1, 2500, 2500),
        (1, 6000, 5000),
        (0.5, 6000, 6000),
        (None, 6000, 6000),
        (15, None, None),
        (15, NAN, None),
        (15, -3, -3),
    ]
    schema = "row_idx int, cadence_min double, mcpm1x0 double, mcpm2x5 double, mcpm4x0 double, mcpm10 double"
    capped = quality.level1(
        make_df(
            spark,
            schema,
            [(i, cadence, *[raw] * 4) for i, (cadence, raw, _) in enumerate(cases)],
        )
    )
    assert collect_column(capped, "mcpm4x0") == [expected for _, _, expected in cases]
    assert collect_rows(quality.level1(capped)) == collect_rows(capped)


def test_hour_and_file_coverage_rules(spark):
    # (minutes past the hour, file cadence, passes the hour rule, passes the file rule)
    cases = [
        ([0, 15, 30], 15, True, True),
        ([0, 15], 15, False, False),
        ([0, 45], 15, True, False),
        (range(45), 1, True, True),
        (range(44), 1, False, False),
        ([0], 60, False, True),
        ([0, 10, 30], 10, False, False),
        ([30, 15, 0], 15, True, True),
        ([0, 15, 0, 15], 15, True, True),
        ([0, 15, None, None], 15, False, False),
    ]
    rows = [
        row
        for serial, case in enumerate(cases)
        for row in make_download_rows(case[0], serial, cadence_min=case[1])
    ]
    readings = make_df(
        spark, "serial bigint, timestamp timestamp, cadence_min double, rh double", rows
    )
    for compute_means, expected_idx in (
        (hourly.means_by_hour_rule, 2),
        (hourly.means_by_file_rule, 3),
    ):
        expected = [
            (serial,) for serial, case in enumerate(cases) if case[expected_idx]
        ]
        assert collect_rows(compute_means(readings, {"rh": 1}), "serial") == expected


def test_file_rule_filters_per_row_but_counts_all_rows(spark):
    rows = make_download_rows([0, 15], file="slow", rh=10.0) + make_download_rows(
        [20, 21], file="fast", rh=90.0
    )
    hourly_df = hourly.aggregate_legacy_level0_hourly(
        table(spark, "legacy_readings", rows)
    )
    assert collect_rows(hourly_df, "rh", "cadence_min", "entry_count") == [
        (10.0, 15.0, 4)
    ]


def test_capping_hourly_totals_equals_averaging_capped_rows(spark, many_partitions):
    rng, rows = Random(1), []
    for file_idx, cadence in enumerate([0.5, 1, 5, 15]):
        minutes = [cadence * i for i in range(int(120 / cadence))]
        concentrations = [None, 5.0, 1000.0, 1000.5, 2000.0, 3000.0, 5000.0, 9000.0]
        mass_values = {
            column: rng.choices(concentrations, k=len(minutes))
            for column in MASS_COLUMNS
        }
        rows += make_download_rows(
            minutes, 0, str(file_idx), **mass_values
        ) + make_download_rows(minutes, file_idx + 1, str(file_idx), **mass_values)
    readings = table(spark, "readings", rows)
    decimals = dict.fromkeys(MASS_COLUMNS, 2)
    expected = hourly.means_by_file_rule(
        hourly.filter_valid_pm(quality.level1(readings)), decimals
    )
    assert collect_rows(
        hourly.means_by_file_rule(readings, decimals, assured=True)
    ) == collect_rows(expected)


def test_means_skip_missing_values_and_round_half_to_even_in_double_precision(spark):
    rows = make_download_rows(
        [0, 15, 30],
        mcpm1x0=0.125,
        mcpm2x5=[1.015, NAN, None],
        mcpm10=[0.545, None, None],
        rh=NAN,
    )
    hourly_df = hourly.level0_hourly(table(spark, "readings", rows))
    assert collect_rows(hourly_df, "mcpm1x0", "mcpm2x5", "mcpm10", "rh") == [
        (0.12, 1.01, 0.55, None)
    ]


def test_all_attributes_come_from_first_row_even_with_null_timestamp(spark):
    first_file_rows = make_download_rows([None], file="a", latitude=NAN, longitude=1.0)
    second_file_rows = make_download_rows(
        [0, 15, 30], file="b", latitude=5.0, longitude=6.0, is_indoor=True, mcpm1x0=1.0
    )
    for aggregate in (hourly.level0_hourly, hourly.level1_hourly):
        hourly_df = aggregate(
            table(spark, "readings", second_file_rows + first_file_rows)
        )
        assert collect_rows(hourly_df, "latitude", "longitude", "is_indoor") == [
            (None, 1.0, None)
        ]


def test_level1_counts_only_rows_with_valid_pm(spark):
    rows = make_download_rows(
        [0, 15, 30, 45, 60, 105],
        mcpm1x0=8.0,
        mcpm2x5=[10.0, 20.0, 30.0, 1500.0, 10.0, 10.0],
        temperature=[20.0, 90.0, 24.0, 22.0, 20.0, 20.0],
        device_status=[0, 8, 16, 0, 0, 0],
    )
    readings = table(spark, "legacy_readings", rows)
    columns = ("timestamp", "mcpm2x5", "temperature", "entry_count")
    assert collect_rows(hourly.aggregate_legacy_level0_hourly(readings), *columns) == [
        (at(0), 390.0, 39.0, 4)
    ]
    assert collect_rows(hourly.aggregate_legacy_level1_hourly(readings), *columns) == [
        (at(0), 343.33, 21.0, 3)
    ]


@pytest.mark.parametrize(
    ("offset", "hours"),
    [(345, [(360, 3)]), (-15, [(0, 3)]), (-120, [(-120, 3)]), (20, [])],
)
def test_hourly_aggregation_uses_shifted_timestamps(spark, offset, hours):
    readings = table(spark, "legacy_readings", make_download_rows([15, 30, 45]))
    shifted = hourly.aggregate_legacy_level0_hourly(
        hourly.shift_timestamps(readings, timedelta(minutes=offset))
    )
    assert collect_rows(shifted, "timestamp", "entry_count") == [
        (at(start), count) for start, count in hours
    ]


def test_hourly_by_location_checks_coverage_across_locations(spark):
    readings = table(
        spark,
        "legacy_readings",
        make_download_rows(
            [0, 15, 30], latitude=[1.0, NAN, None], rh=[10.0, 20.0, 30.0]
        ),
    )
    assert collect_rows(
        hourly.aggregate_hourly_by_location(readings), "n_rows", "latitude", "rh"
    ) == [(1, 1.0, 10.0), (2, None, 25.0)]


def test_calibration_join_returns_one_row_per_match_and_drops_unmatched_sites(spark):
    hourly_df = make_df(
        spark,
        "site_name string, mcpm2x5 double",
        [("a", 10.0), ("A", 10.0), (None, 10.0)],
    )
    calibrations = table(
        spark,
        "calibrations",
        [("a", 0.5, -6.0), ("a", 0.5, -6.0), ("a", NAN, 1.0), (None, 1.0, 0.0)],
    )
    assert collect_rows(
        hourly.calibrate(hourly_df, calibrations),
        "site_name",
        "pm25_calibrated",
        "slope",
    ) == [
        ("a", None, None),
        ("a", -1.0, 0.5),
        ("a", -1.0, 0.5),
    ]

"""Test thresholds, tie-breaking and null handling in the summary reports against hand-calculated values."""

from aerosift.functions.clock import Period
from aerosift.models.calibration import check_calibration_coverage
from aerosift.plans import exports, registry
from aerosift.reports import air, downloads, fleet, health, index, spatial
from tests.support import at, make_download_rows, make_df, collect_rows, table

NAN, DAY = float("nan"), 24 * 60
HOURLY_SCHEMA = (
    "serial bigint, timestamp timestamp, site_name string, is_indoor boolean, latitude double, longitude double, "
    "mcpm2x5 double, mcpm10 double, temperature double, rh double"
)
PLACES = [
    (1, 10.0, 0.0, "Twin", "A", "XA"),
    (2, 20.0, 0.0, "Twin", "A", "XA"),
    (3, 30.0, 0.0, "Lone", "B", "XB"),
]


def make_hourly_rows(values, serial=1, **columns):
    """Build hourly rows for a sensor (outdoor by default) from a list of PM2.5 values or a dict keyed by hour."""
    values_by_hour = values if isinstance(values, dict) else dict(enumerate(values))
    columns = {"is_indoor": False, "latitude": 10.0, "longitude": 0.0, **columns}
    return make_download_rows(
        [60 * hour for hour in values_by_hour],
        serial,
        mcpm2x5=list(values_by_hour.values()),
        **columns
    )


def hourly(spark, *sensors):
    return make_df(spark, HOURLY_SCHEMA, [row for rows in sensors for row in rows])


def make_entry(entry_id, device, account=None, serial=None, **metadata):
    return {
        "entry_id": entry_id,
        "device_id": device,
        "account_id": account,
        "serial": serial,
        "metadata": metadata,
    }


def test_daily_means_require_18_valid_hours_and_report_earliest_peak(spark):
    complete_rows = make_hourly_rows(
        [1.0, 10.0, 10.0] + [1.0] * 15, rh=[30.0, 50.0] + [None] * 16
    )
    incomplete_rows = make_hourly_rows([1.0] * 17 + [None] * 7 + [1.0], serial=2)
    assert collect_rows(
        air.compute_daily_means(hourly(spark, complete_rows, incomplete_rows))
    ) == [(1, at(0).date(), 18, 2.0, None, None, 40.0, 10.0, at(60))]


def test_rolling_mean_requires_18_values_in_24_hour_window(spark):
    values = {0: 19.0, **dict.fromkeys(range(7, 24), 1.0), 24: None, 99: None}
    means = collect_rows(
        air.compute_rolling_24h_means(hourly(spark, make_hourly_rows(values))),
        "timestamp",
        "n_hours",
        "mean_24h",
    )
    assert [row[1:] for row in means[-4:]] == [
        (17, None),
        (18, 2.0),
        (17, None),
        (0, None),
    ]


def test_daily_aqi_truncates_interpolates_and_uses_dominant_pollutant(spark):
    concentrations = [
        (-1.0, None),
        (9.09, 54.9),
        (9.1, 155.0),
        (35.5, 0.0),
        (45.0, 0.0),
        (425.3, 0.0),
    ]
    sensors = (
        make_hourly_rows([pm25] * 18, serial, mcpm10=pm10)
        for serial, (pm25, pm10) in enumerate(concentrations)
    )
    assert collect_rows(
        index.compute_daily_aqi(hourly(spark, *sensors)).drop("reading_date")
    ) == [
        (0, 0, None, 0, "pm25", "good"),
        (1, 50, 50, 50, "pm25", "good"),
        (2, 51, 101, 101, "pm10", "unhealthy for sensitive groups"),
        (3, 101, 0, 101, "pm25", "unhealthy for sensitive groups"),
        (4, 124, 0, 124, "pm25", "unhealthy for sensitive groups"),
        (5, 699, 0, 699, "pm25", "hazardous"),
    ]


def test_nowcast_floors_weight_factor_at_half_and_requires_two_of_last_three_hours(
    spark,
):
    sensors = [
        make_hourly_rows({0: 99.0, 10: 10.0, 12: 60.0, 15: 1.0}),
        make_hourly_rows([21.0, 28.0], 2),
        make_hourly_rows([0.0, -1.0], 3),
    ]
    expected = [(1, at(720), 50.0, 137), (2, at(60), 25.0, 81), (3, at(60), 0.0, 0)]
    assert (
        collect_rows(
            index.compute_nowcast(hourly(spark, *sensors)),
            "serial",
            "timestamp",
            "nowcast_pm25",
            "aqi",
        )
        == expected
    )


def test_rule_violations_exclude_equal_pm_fractions_and_missing_values(spark):
    values = {
        "mcpm1x0": [5.0, 5.0, NAN, -1.0],
        "mcpm10": [5.0, 4.0, 1.0, None],
        "rh": [100.0, 101.0, NAN, -1.0],
    }
    assert collect_rows(
        health.summarise_rule_violations(
            table(spark, "readings", make_download_rows([0, 1, 2, None], **values))
        )
    ) == [
        (1, "humidity_out_of_range", 2, 0.5, at(1), at(1)),
        (1, "mass_out_of_order", 1, 0.25, at(1), at(1)),
        (1, "negative_particles", 1, 0.25, None, None),
    ]


def test_diurnal_profile_groups_by_exact_site_name_and_interpolates_quartiles(spark):
    hourly_df = hourly(
        spark,
        make_hourly_rows({1: 0.0, 25: 4.0, 49: None}, site_name="a"),
        make_hourly_rows({1: 8.0, 25: 20.0}, 2, site_name="a"),
        make_hourly_rows({1: 5.0}, 3, site_name="A"),
        make_hourly_rows({1: 5.0}, 4),
    )
    assert collect_rows(air.compute_diurnal_profile(hourly_df)) == [
        ("A", 1, 1, 5.0, 5.0, 5.0, 5.0),
        ("a", 1, 4, 8.0, 3.0, 6.0, 11.0),
    ]


def test_regional_rollup_weights_outdoor_hours_equally(spark):
    sensors = [
        make_hourly_rows([1.0, 2.0, 3.0]),
        make_hourly_rows([10.0], 2, latitude=19.0),
        make_hourly_rows([4.0], 3, latitude=30.0),
    ]
    excluded_sensors = [
        make_hourly_rows([99.0], 4, is_indoor=True),
        make_hourly_rows([99.0], 5, is_indoor=None),
        make_hourly_rows([99.0], 6, latitude=91.0),
    ]
    rollup_df = air.compute_regional_rollup(
        hourly(spark, *sensors, *excluded_sensors), table(spark, "places", PLACES)
    )
    assert collect_rows(rollup_df.drop("reading_date")) == [
        ("country", "XA", None, 2, 4, 4.0, 10.0),
        ("country", "XB", None, 1, 1, 4.0, 4.0),
        ("fleet", None, None, 3, 5, 4.0, 10.0),
        ("place", "XA", 1, 1, 3, 2.0, 3.0),
        ("place", "XA", 2, 1, 1, 10.0, 10.0),
        ("place", "XB", 3, 1, 1, 4.0, 4.0),
    ]


def test_top_polluted_sensors_keeps_three_per_country_and_breaks_ties_by_serial(spark):
    sensors = [make_hourly_rows([5.0, 7.0, 7.0], serial) for serial in (4, 3, 2)]
    sensors += [make_hourly_rows([9.0], 5), make_hourly_rows([1.0], latitude=30.0)]
    top_sensors_df = air.find_top_polluted_sensors(
        hourly(spark, *sensors), table(spark, "places", PLACES)
    )
    expected = [
        ("XA", 1, 5, at(0)),
        ("XA", 2, 2, at(60)),
        ("XA", 3, 3, at(60)),
        ("XB", 1, 1, at(0)),
    ]
    assert (
        collect_rows(top_sensors_df, "country_code", "pm_rank", "serial", "peak_hour")
        == expected
    )


def test_outliers_require_three_neighbours_and_value_above_twice_or_below_half_median(
    spark,
):
    # 0.0449 degrees of latitude is 4.99 km; 0.0451 degrees is 5.01 km.
    neighbours = [
        make_hourly_rows([9.0] * 5, 2),
        make_hourly_rows([10.0] * 5, 3),
        make_hourly_rows([11.0] * 4, 4, latitude=10.0449),
    ]
    excluded_sensors = [
        make_hourly_rows([10.0] * 5, 5, latitude=9.9549),
        make_hourly_rows([10.0] * 5, 6, is_indoor=None),
    ]
    outliers_df = spatial.detect_neighbour_outliers(
        hourly(
            spark,
            make_hourly_rows([20.0, 20.01, 5.0, 4.99, 99.0]),
            *neighbours,
            *excluded_sensors
        )
    )
    assert collect_rows(outliers_df) == [
        (1, at(60), 20.01, 3, 10.0),
        (1, at(180), 4.99, 3, 10.0),
    ]


def test_indoor_outdoor_ratio_uses_nearest_outdoor_sensor_within_two_km_per_hour(spark):
    hourly_df = hourly(
        spark,
        make_hourly_rows([2.0, 4.0, 99.0], is_indoor=True),
        make_hourly_rows([8.0], 2, longitude=0.001),
        make_hourly_rows([99.0], 3, longitude=-0.001),
        make_hourly_rows([99.0, 16.0], 4, latitude=10.0179),
        make_hourly_rows([99.0] * 3, 5, latitude=9.9819),
        make_hourly_rows([1.0], 6, latitude=50.0, is_indoor=True),
        make_hourly_rows([0.0], 7, latitude=50.0),
    )
    assert collect_rows(spatial.compute_indoor_outdoor_ratio(hourly_df)) == [
        (1, 2, 2, 3.0, 12.0, 0.25),
        (6, 1, 1, 1.0, 0.0, None),
    ]


def test_field_profile_covers_all_measures_and_counts_zero_but_not_nan(spark):
    rows = (
        make_download_rows([0, 0, None], rh=[-2.0, 0.0, 8.0])
        + make_download_rows([0], 2, rh=NAN)
        + make_download_rows([0], 3, model="m", rh=1.0)
    )
    profile_df = downloads.profile_fields(table(spark, "readings", rows))
    assert profile_df.count() == 2 * 22
    assert collect_rows(
        profile_df.filter("model IS NULL AND measure IN ('rh', 'co_ppm')")
    ) == [
        (None, "co_ppm", 4, 0, 0, 0, None, None, None),
        (None, "rh", 4, 3, 1, 1, -2.0, 8.0, 2.0),
    ]


def test_completeness_rules_pass_at_exactly_45_minutes_and_can_disagree(spark):
    quarter_hour_rows = make_download_rows([0, 15, 30, 60, 105, 120, 135, 135, 180])
    rows = (
        quarter_hour_rows
        + make_download_rows([0, 14, 28], 2)
        + make_download_rows([0, 60], 3)
    )
    results = collect_rows(
        downloads.compare_completeness_rules(table(spark, "readings", rows))
    )
    assert [row[2:] for row in results] == [
        (3, 3, 15.0, True, True, True),
        (2, 2, 45.0, True, True, False),
        (3, 2, 15.0, True, False, True),
        (1, 1, None, False, False, False),
        (3, 3, 14.0, False, False, False),
        *[(1, 1, None, False, False, True)] * 2,
    ]


def test_qa_losses_count_capping_only_when_it_lowers_an_unmasked_value(spark):
    values = [1000.0, 1000.5, 1.0, 2000.0, 1.0, 1.0, 1.0, 1.0]
    statuses = [0, 8, None, 16, 0, 0, 24, 8]
    rows = make_download_rows(
        [0, 15, 30, 60, 75, 90, 120, None], mcpm1x0=values, device_status=statuses
    ) + make_download_rows([None], 2)
    losses_df = downloads.summarise_qa_losses(table(spark, "legacy_readings", rows))
    assert collect_rows(losses_df) == [
        (1, 8, 1, 3, 2, 1, 3, 2, 1),
        (2, 1, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_uptime_lists_silent_and_unregistered_devices(spark):
    rows = make_download_rows(
        [-1, 0, 15, 30, 60, 60, 240], cloud_device_id="a"
    ) + make_download_rows([5], 2, cloud_device_id="A")
    registry_df = table(
        spark,
        "device_registry",
        [{"cloud_device_id": device_id, "dev_email": "x"} for device_id in "ab"],
    )
    assert collect_rows(
        health.compute_uptime(
            registry_df,
            table(spark, "readings", rows + make_download_rows([5], 3)),
            Period(at(0), at(240)),
        )
    ) == [
        ("A", "unregistered", None, 1, 1, 0, 0.0),
        ("a", "reporting", "x", 5, 2, 1, 0.25),
        ("b", "silent", "x", 0, 0, 0, 0.0),
    ]


def test_cadence_changes_skip_days_without_cadence_and_break_ties_by_smaller_gap(spark):
    minutes = [0, 10, DAY, DAY + 10, 3 * DAY - 1, 3 * DAY, 3 * DAY + 10, 3 * DAY + 15]
    changes_df = health.detect_cadence_changes(
        table(spark, "readings", make_download_rows(minutes))
    )
    assert collect_rows(changes_df) == [
        (1, at(3 * DAY).date(), 5.0, at(DAY).date(), 10.0)
    ]


def test_spike_deviation_must_exceed_both_50_and_five_times_mad(spark):
    series = [
        [0, 50, 0],
        [0, 50.5, 0],
        [99, 0, 99],
        [0, 20, 140, 40, 60],
        [0, 20, 141, 40, 60],
    ]
    rows = [
        row
        for serial, values in enumerate(series)
        for row in make_download_rows(range(len(values)), serial, mcpm2x5=values)
    ]
    expected = [
        (1, at(1), 50.5, 0.0, 0.0),
        (2, at(1), 0.0, 99.0, 0.0),
        (4, at(2), 141.0, 40.0, 20.0),
    ]
    assert (
        collect_rows(health.detect_spikes(table(spark, "readings", rows))) == expected
    )


def test_location_periods_split_on_each_move_but_not_on_gaps_or_invalid_coordinates(
    spark,
):
    latitudes = [1.0, 95.0, 1.0, 2.0, 1.0]
    indoor_flags = [True, True, None, False, False]
    rows = make_download_rows(
        [0, 1, 9000, 9001, 9002],
        latitude=latitudes,
        longitude=0.0,
        is_indoor=indoor_flags,
    )
    rows += make_download_rows([0], file="later copy", latitude=7.0, longitude=0.0)
    assert collect_rows(
        health.find_location_periods(table(spark, "readings", rows))
    ) == [
        (1, 1, 1.0, 0.0, at(0), at(9000), 2, 1),
        (1, 2, 2.0, 0.0, at(9001), at(9001), 1, 0),
        (1, 3, 1.0, 0.0, at(9002), at(9002), 1, 0),
    ]


def test_registry_drift_uses_exact_null_safe_comparison(spark):
    registry_rows = [{"cloud_device_id": device_id} for device_id in "ac"]
    registry_rows.append(
        {"cloud_device_id": "b", "friendly_name": "Lab", "cloud_account_id": "x"}
    )
    entries = [make_entry(1, "a", friendlyName="Old"), make_entry(2, "a")]
    entries.append(make_entry(3, "b", "x", friendlyName="lab", is_indoor=False))
    listings_df = table(
        spark, "device_listings", [*entries, make_entry(4, "d"), make_entry(5, None)]
    )
    assert collect_rows(
        fleet.registry_drift(
            table(spark, "device_registry", registry_rows), listings_df
        )
    ) == [
        ("a", "both", None, None, False, False, False),
        ("b", "both", "Lab", "lab", True, True, False),
        ("c", "registry_only", None, None, None, None, None),
        ("d", "listing_only", None, None, None, None, None),
    ]


def test_short_name_collisions_use_only_latest_name_per_device(spark):
    device_names = [
        ("b", "Lab"),
        ("B", "LAB"),
        ("B", None),
        ("c", "Lab"),
        ("c", "Roof"),
        ("c", "Roof"),
        (None, "Roof"),
    ]
    location = {"is_indoor": True, "latitude": 10.0, "longitude": 0.0}
    entries = [
        make_entry(entry_id, device, friendlyName=name, **location)
        for entry_id, (device, name) in enumerate(device_names)
    ]
    collisions_df = fleet.find_short_name_collisions(
        table(spark, "device_listings", entries), table(spark, "places", PLACES)
    )
    assert collect_rows(collisions_df) == [
        ("B", "xa_lab_True", 2, 1),
        ("b", "xa_lab_True", 2, 2),
    ]


def test_basic_registry_update_uses_first_entry_including_nulls(spark, out_dir):
    midpoint_location = {"latitude": 25.0, "longitude": 0.0, "is_indoor": True}
    entries = [
        make_entry(1, "a", "x", "007", friendlyName=" A ", **midpoint_location),
        make_entry(2, "b", None, "7.0"),
        make_entry(3, "b", "y"),
    ]
    listings_df = table(
        spark,
        "device_listings",
        [*entries, make_entry(4, "old", "z"), make_entry(5, None)],
    )
    registry_df = table(
        spark, "device_registry", [{"cloud_device_id": "old", "city": "Kept"}]
    )
    assert collect_rows(
        registry.update_registry_basic(
            listings_df, table(spark, "places", PLACES), out_dir, registry_df
        )
    ) == [
        (None, "b", None, None, None, None, "", None, None),
        (None, "old", None, "Kept", None, None, None, None, None),
        ("x", "a", 7, None, "A", " A ", "", None, None),
    ]


def test_archive_keeps_all_current_and_legacy_rows_by_utc_date(spark, out_dir):
    current_df = table(
        spark, "readings", make_download_rows([-1, None], rh=NAN, model="m")
    )
    legacy_df = table(
        spark, "legacy_readings", make_download_rows([0, 0], rh=1.0, site_name="s")
    )
    archive_df = exports.archive_generations(current_df, legacy_df, out_dir)
    assert collect_rows(
        archive_df, "generation", "reading_date", "rh", "model", "site_name"
    ) == [
        ("current", None, None, "m", None),
        ("current", at(-1).date(), None, "m", None),
        *[("legacy", at(0).date(), 1.0, None, "s")] * 2,
    ]


def test_calibration_coverage_reports_why_site_hours_are_dropped_or_duplicated(spark):
    site_names = ["conflicting", "incomplete", "misspelt", "ok", "repeated", "unlisted"]
    slopes = [
        ("conflicting", 1.0),
        ("conflicting", 2.0),
        ("incomplete", NAN),
        (" Mis spelt", 1.0),
        ("ok", 1.0),
    ]
    calibrations_df = table(
        spark, "calibrations", [(*row, 0.0) for row in slopes + [("repeated", 1.0)] * 2]
    )
    coverage_df = check_calibration_coverage(
        hourly(
            spark,
            *(make_hourly_rows([1.0, 2.0], site_name=name) for name in site_names)
        ),
        calibrations_df,
    )
    expected = [
        (name, 2, n_calibrations, name)
        for name, n_calibrations in zip(site_names, [2, 1, 0, 1, 2, 0])
    ]
    assert collect_rows(coverage_df.drop("listed_as")) == expected

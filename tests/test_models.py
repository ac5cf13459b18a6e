"""Tests for approximate aggregates and ML models: row coverage, holdout accuracy and edge cases."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerosift.functions.clock import hour_start
from aerosift.models import (
    anomalies,
    calibration,
    forecast,
    humidity,
    indoor,
    network,
    robust,
    shapes,
    transfer,
)
from aerosift.operators import sizing
from aerosift.queries import air, health, health_sql, models, models_sql
from aerosift.queries.common_sql import READINGS
from aerosift.reports.air import estimate_pm_quantiles
from aerosift.reports.fleet import estimate_active_devices
from aerosift.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    at,
    make_download_rows,
    make_df,
    collect_rows,
    run_sql,
    table,
)

PAIR_SCHEMA = "site_name string, mcpm2x5 double, ref_pm25 double"
HOURLY_SCHEMA = (
    "serial bigint, timestamp timestamp, latitude double, longitude double, is_indoor boolean, site_name string, "
    "mcpm1x0 double, mcpm2x5 double, mcpm10 double, ncpm2x5 double, temperature double, rh double"
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def huber_loss(x, y, slope, intercept):
    error = np.abs(y - slope * x - intercept)
    return np.where(error <= 5, error**2 / 2, 5 * (error - 2.5)).mean()


def assert_minimizes_huber_loss(fits, pairs):
    for fit in fits.itertuples():
        x, y = (
            pairs.loc[pairs.site_name == fit.site_name, ["mcpm2x5", "ref_pm25"]]
            .to_numpy()
            .T
        )
        irls_coeffs = np.polyfit(x, y, 1)
        for _ in range(1000):
            irls_coeffs = np.polyfit(
                x, y, 1, w=np.maximum(np.abs(y - np.polyval(irls_coeffs, x)), 5) ** -0.5
            )
        assert fit.n_pairs == len(x)
        assert fit.mean_loss == pytest.approx(
            huber_loss(x, y, fit.slope, fit.intercept), abs=1e-12
        )
        assert fit.mean_loss <= 1.001 * huber_loss(x, y, *irls_coeffs) + 1e-12


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    query = f"""
        SELECT timestamp::DATE AS day, mcpm2x5 FROM ({READINGS}) WHERE day IS NOT NULL AND mcpm2x5 IS NOT NULL"""
    readings = run_sql(query, data_dir).to_pandas()
    estimates = collect_rows(air.pm_quantiles_approx(spark, data_dir))
    assert len(estimates) == 4 * (readings.day.nunique() + 1)
    for day, quantile, n_values, estimate in estimates:
        values = (
            readings.mcpm2x5 if day is None else readings.mcpm2x5[readings.day == day]
        )
        assert n_values == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (quantile + 0.0005) * n_values + 1
        assert (values <= estimate).sum() >= (quantile - 0.0005) * n_values - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(health_sql.EXACT_ACTIVE_DEVICES, data_dir).to_pylist()
    )
    for estimated, exact in zip(
        collect_rows(health.active_devices_approx(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_estimates_handle_missing_duplicate_and_extreme_values(spark):
    minutes_per_day = 24 * 60
    rows = make_download_rows(
        [0, 0, 1, 2, 3, None], mcpm2x5=[-1.0, -1.0, 9000.0, float("nan"), None, 5.0]
    )
    rows += make_download_rows(
        [6 * minutes_per_day, 7 * minutes_per_day], serial=2, mcpm2x5=[None, 3.0]
    )
    readings, (day1, day7, day8) = table(spark, "readings", rows), (
        at(n * minutes_per_day).date() for n in (0, 6, 7)
    )
    assert collect_rows(estimate_pm_quantiles(readings, [0.5, 0.999])) == [
        (None, 0.5, 4, -1.0),
        (None, 0.999, 4, 9000.0),
        (day1, 0.5, 3, -1.0),
        (day1, 0.999, 3, 9000.0),
        (day8, 0.5, 1, 3.0),
        (day8, 0.999, 1, 3.0),
    ]
    assert collect_rows(estimate_active_devices(readings)) == [
        (day1, 5, 1, 4, 1),
        (day7, 1, 1, 1, 2),
        (day8, 1, 1, 1, 1),
    ]


def test_robust_fit_minimizes_huber_loss_and_writes_calibrations(
    spark, data_dir, out_dir
):
    fits = to_pandas(models.robust_calibration_fit(spark, data_dir, out_dir))
    assert sorted(fits.site_name) == sorted(
        run_sql(models_sql.CALIBRATION_LINES, data_dir)["site_name"].to_pylist()
    )
    assert_minimizes_huber_loss(
        fits, run_sql(models_sql.MONITOR_PAIRS, data_dir).to_pandas()
    )
    assert read_table(spark, out_dir, "calibrations").dropna().count() == len(fits)


def test_regression_handles_outliers_and_degenerate_inputs(spark):
    rng = Random(1)
    sites = {
        "perfect": [(x, 2 * x + 1) for x in range(24)],
        "smoke": [(x, x + rng.gauss(0, 1)) for x in range(40)]
        + [(5000, 20), (3000, 10)],
        "all outliers": [
            (rng.uniform(0, 100), rng.uniform(0, 5000)) for _ in range(60)
        ],
        "two values": [(x % 2, rng.choice([0, 400])) for x in range(30)],
        "constant": [(0.1, y) for y in range(30)],
        "too few": [(x, x) for x in range(23)],
    }
    pairs = make_df(
        spark,
        PAIR_SCHEMA,
        [
            (site, float(x), float(y))
            for site, points in sites.items()
            for x, y in points
        ],
    )
    fits = to_pandas(robust.fit_robust_lines(pairs))
    assert sorted(fits.site_name) == ["all outliers", "perfect", "smoke", "two values"]
    assert_minimizes_huber_loss(fits, to_pandas(pairs))
    assert collect_rows(calibration.fit_lines(pairs))[1][2:] == pytest.approx(
        (2, 1, 0), abs=1e-6
    )


def test_calibrations_propagate_along_shortest_path(spark, many_partitions):
    # Sensors 10 to 14 form a chain, 0.44 km apart, with anchors at both ends; 20 is co-located with 14.
    longitudes = {10 + i: 0.004 * i for i in range(5)} | {20: 0.016, 30: 1.0, 40: None}
    sites = {10: "west", 14: "east", 30: "half known", 40: "west"}
    rows = [
        make_download_rows([0], s, latitude=0.0, longitude=lon, site_name=sites.get(s))[
            0
        ]
        for s, lon in longitudes.items()
    ]
    calibrations = [
        ("west", 2.0, 0.0),
        ("west", 1.0, 5.0),
        ("east", 3.0, 0.0),
        ("half known", float("nan"), 0.0),
        (None, 9.0, 9.0),
    ]
    transferred = transfer.transfer_calibrations(
        table(spark, "legacy_readings", rows),
        table(spark, "calibrations", calibrations),
    )
    assert collect_rows(transferred, "serial", "anchor_serial", "hops", "slope") == [
        (10, 10, 0, 1.0),
        (11, 10, 1, 1.0),
        (12, 10, 2, 1.0),
        (13, 14, 1, 3.0),
        (14, 14, 0, 3.0),
        (20, 14, 1, 3.0),
        (30, None, None, None),
        (40, 40, 0, 1.0),
    ]


def test_humidity_correction_reduces_error_and_can_be_reloaded(
    spark, data_dir, out_dir
):
    corrected = models.humidity_correction_model(spark, data_dir, out_dir)
    assert_matches_sql(
        corrected.drop("pm25_corrected"), models_sql.CORRECTABLE_HOURS, data_dir
    )
    hourly_pdf = to_pandas(corrected)
    test = hourly_pdf[hourly_pdf.split == "test"]
    assert hourly_pdf.pm25_corrected.between(0, 1e7).all()
    assert (test.pm25_corrected - test.ref_pm25).abs().mean() < 0.7 * (
        test.mcpm2x5 - test.ref_pm25
    ).abs().mean()

    loaded_model = humidity.load_correction(spark, f"{out_dir}/humidity_correction")
    assert collect_rows(
        humidity.apply_correction(corrected.drop("pm25_corrected"), loaded_model)
    ) == collect_rows(corrected)


def test_humidity_correction_does_not_leak_test_labels(spark, out_dir):
    def fit_and_predict(labels):
        monitors = table(
            spark,
            "monitor_hours",
            [("s", at(60 * hour), value) for hour, value in labels.items()],
        )
        return collect_rows(
            humidity.fit_and_apply_correction(hourly_df, monitors, out_dir),
            "timestamp",
            "pm25_corrected",
        )

    features = {
        "mcpm2x5": [10.0, 10.0, -4.0],
        "rh": [50.0, 50.0, 140.0],
        "temperature": 20.0,
    }
    hourly_df = make_df(
        spark,
        HOURLY_SCHEMA,
        make_download_rows([0, 60, 120], site_name="s", **features),
    )
    assert [value for _, value in fit_and_predict({0: 5.0})] == [None] * 3
    predictions = fit_and_predict({0: 5.0, 1: 8.0})
    assert predictions == fit_and_predict({0: 500.0, 1: 8.0})
    assert [value for _, value in predictions] == pytest.approx([8.0] * 3)


def test_forecast_outperforms_persistence_baseline(spark, data_dir):
    forecasts = models.next_hour_forecast(spark, data_dir)
    assert_matches_sql(
        forecasts.drop("forecast"), models_sql.FORECASTABLE_HOURS, data_dir
    )
    hourly_pdf = to_pandas(forecasts)
    test = hourly_pdf[hourly_pdf.split == "test"]
    assert np.isfinite(hourly_pdf.forecast).all()
    assert (test.forecast - test.actual).abs().mean() < 0.8 * (
        test.previous - test.actual
    ).abs().mean()


def test_forecast_has_no_target_leakage(spark):
    def run_forecast(last_value, test_start):
        values = [5.0, 9.0, -2.0, 7.0, 6.0, 30.0, 8.0, last_value]
        hourly_df = make_df(
            spark, HOURLY_SCHEMA, make_download_rows(range(0, 480, 60), mcpm2x5=values)
        )
        return collect_rows(
            forecast.forecast_next_hour(hourly_df, test_start),
            "timestamp",
            "previous",
            "forecast",
        )

    assert run_forecast(1.0, at(420)) == run_forecast(900.0, at(420))
    assert all(
        previous == predicted for _, previous, predicted in run_forecast(1.0, at(0))
    )


def test_indoor_classifier_meets_balanced_accuracy_threshold(spark, data_dir):
    classified = models.indoor_classifier(spark, data_dir)
    assert_matches_sql(
        classified.drop("p_indoor", "predicted_indoor"),
        models_sql.CLASSIFIABLE_DAYS,
        data_dir,
    )
    daily_pdf = to_pandas(classified)
    test = daily_pdf[daily_pdf.split == "test"]
    assert daily_pdf.p_indoor.between(0, 1).all() and daily_pdf.predicted_indoor.equals(
        daily_pdf.p_indoor >= 0.5
    )
    assert (test.predicted_indoor == test.is_indoor).groupby(
        test.is_indoor
    ).mean().mean() >= 0.9


def test_classifier_handles_missing_and_incorrect_labels(spark):
    def make_sensor_day(serial, day, amplitude, is_indoor, n_hours=24):
        wave = [amplitude * math.sin(hour / 4) for hour in range(n_hours)]
        climate = {
            "temperature": [21 + delta for delta in wave],
            "rh": [50 - 3 * delta for delta in wave],
        }
        return make_download_rows(
            [60 * (24 * day + hour) for hour in range(n_hours)],
            serial,
            is_indoor=is_indoor,
            **climate,
        )

    rows = (
        make_sensor_day(1, 0, 1, True)
        + make_sensor_day(2, 0, 7, False)
        + make_sensor_day(3, 0, 0, None)
    )
    rows += make_sensor_day(4, 2, 8, True) + make_sensor_day(5, 0, 1, True, n_hours=17)
    assert collect_rows(
        indoor.classify_days(make_df(spark, HOURLY_SCHEMA, rows)),
        "serial",
        "split",
        "predicted_indoor",
    ) == [
        (1, "train", True),
        (2, "train", False),
        (3, "unlabelled", True),
        (4, "test", False),
    ]


def test_single_class_training_set_yields_null_predictions(spark):
    hourly_df = make_df(
        spark,
        HOURLY_SCHEMA,
        make_download_rows(
            range(0, 18 * 60, 60), is_indoor=True, temperature=20.0, rh=50.0
        ),
    )
    assert collect_rows(
        indoor.classify_days(hourly_df), "split", "p_indoor", "predicted_indoor"
    ) == [("train", None, None)]


def test_sensors_are_assigned_to_nearest_centroid(spark, data_dir):
    clustered = models.diurnal_shape_clusters(spark, data_dir)
    assert_matches_sql(
        clustered.select("serial", "shape"), models_sql.DIURNAL_SHAPES, data_dir
    )
    sensors = to_pandas(clustered)
    points = np.stack(sensors["shape"])
    ids = sorted(set(sensors.cluster_id))
    distances = np.stack(
        [
            np.linalg.norm(
                points - points[sensors.cluster_id == i].mean(axis=0), axis=1
            )
            for i in ids
        ]
    )
    assert ids == sensors.groupby("cluster_id").serial.min().tolist() and len(ids) == 4
    assert np.isclose(sensors.distance, distances.min(axis=0)).mean() >= 0.98


@pytest.mark.parametrize(
    ("peaks", "ids"),
    [([], []), ([3, 3, 7], [0, 0, 2]), ([1] * 40 + [2, 3, 4], [0] * 40 + [40, 41, 42])],
)
def test_clustering_handles_few_distinct_profiles(spark, peaks, ids):
    rows = [
        (serial, [float(hour == peak) for hour in range(24)])
        for serial, peak in enumerate(peaks)
    ]
    clustered = shapes.cluster_profiles(
        make_df(spark, "serial bigint, shape array<double>", rows), restarts=1
    )
    assert collect_rows(clustered, "serial", "cluster_id", "distance") == [
        (serial, i, 0.0) for serial, i in enumerate(ids)
    ]


def test_injected_faults_are_detected_with_correct_cause(spark):
    rng, rows = Random(2), {}
    for serial in range(6):
        for hour in range(48):
            pm = (30 + 10 * math.sin(hour / 4)) * rng.uniform(0.97, 1.03)
            climate = [15 + 5 * math.sin(hour / 4), 60.0]
            rows[serial, hour] = [
                serial,
                at(60 * hour),
                10.0,
                20 + serial / 1000,
                False,
                None,
                0.8 * pm,
                pm,
                1.2 * pm,
                7 * pm,
                *climate,
            ]

    def scale_particles(key, factor):
        rows[key][6:10] = [value * factor for value in rows[key][6:10]]

    rows[0, 10][8] *= 3
    rows[1, 20][10] += 25
    rows[2, 30][11] = 120.0
    stuck_runs = make_df(
        spark,
        "serial bigint, run_start timestamp, run_end timestamp",
        [(3, at(1300), at(1400))],
    )
    for hour in range(48):
        scale_particles((4, hour), 3)

    scores = anomalies.score_anomalies(
        make_df(spark, HOURLY_SCHEMA, map(tuple, rows.values())), stuck_runs
    )
    injected_faults = [
        (0, 10, "size"),
        (1, 20, "climate"),
        (2, 30, "climate"),
        (3, 22, "history"),
    ]
    expected = [
        (serial, at(60 * hour), cause)
        for serial, hour, cause in injected_faults
        + [(4, h, "neighbours") for h in range(48)]
    ]
    assert (
        collect_rows(scores.where("is_anomalous"), "serial", "timestamp", "main_cause")
        == expected
    )


def test_stuck_runs_and_spikes_in_dataset_are_flagged_as_anomalies(spark, data_dir):
    scores = models.sensor_anomaly_scores(spark, data_dir)
    scores_with_runs = scores.join(health.stuck_sensor_runs(spark, data_dir), "serial")
    stuck_hours = scores_with_runs.where(
        "timestamp >= run_start AND timestamp + INTERVAL 1 HOUR <= run_end"
    )
    spikes = health.spike_readings(spark, data_dir).withColumn(
        "timestamp", hour_start()
    )
    anomaly_rate = F.avg(F.col("is_anomalous").cast("int"))
    for faulty_hours in (
        stuck_hours,
        scores.join(spikes, ["serial", "timestamp"], "left_semi"),
    ):
        assert faulty_hours.select(anomaly_rate).first()[0] > 0.7
    assert scores.select(anomaly_rate).first()[0] < 0.15


def test_self_calibration_propagates_through_relocated_sensor(spark):
    # Sensor 1 is co-located with the monitor, 2 moves from there to sensor 3's location after a day, and 4 is isolated.
    # Sensor 3 reads four times too high.
    true_coeffs = {1: (0.8, 2.0), 2: (1.25, -3.0), 3: (0.25, 1.0), 4: (2.0, 0.0)}
    deployments = [
        (1, 0, 10.0),
        (2, 0, 10.0),
        (2, 24, 11.0),
        (3, 24, 11.0),
        (4, 0, 12.0),
    ]
    true_pm25 = [40 + 20 * math.sin(hour / 3) for hour in range(48)]
    rows = []
    for serial, start_hour, latitude in deployments:
        hours, (gain, offset) = range(start_hour, start_hour + 24), true_coeffs[serial]
        values = [(true_pm25[hour] - offset) / gain for hour in hours]
        location = {
            "latitude": latitude,
            "longitude": 20.0,
            "is_indoor": False,
            "site_name": f"site {serial}",
        }
        rows += make_download_rows(
            [60 * hour for hour in hours],
            serial,
            str(start_hour),
            mcpm1x0=1.0,
            mcpm2x5=values,
            **location,
        )
    rows[5]["mcpm2x5"] = 900.0
    monitors = table(
        spark,
        "monitor_hours",
        [("site 1", at(60 * hour), true_pm25[hour]) for hour in range(24)],
    )

    fitted = collect_rows(
        network.self_calibrate(table(spark, "legacy_readings", rows), monitors)
    )
    for serial, gain, offset, anchoring, *_ in fitted[:3]:
        assert (gain, anchoring) == pytest.approx((true_coeffs[serial][0], 1), abs=0.01)
        assert offset == pytest.approx(true_coeffs[serial][1], abs=0.1)
    assert fitted[3] == (4, 1.0, 0.0, 0.0, 0, 0)


def test_self_calibration_is_independent_of_partitioning(spark, data_dir, request):
    def fit_gains():
        fitted = network.self_calibrate(
            *read_tables(spark, data_dir, "legacy_readings", "monitor_hours")
        )
        return [gain for _, gain in collect_rows(fitted, "serial", "gain")]

    coalesced_gains = fit_gains()
    request.getfixturevalue("many_partitions")
    assert fit_gains() == pytest.approx(coalesced_gains, rel=1e-4)


def test_self_calibration_reduces_error_at_holdout_sites(spark, data_dir):
    pairs = run_sql(models_sql.MONITOR_PAIRS, data_dir).to_pandas()
    holdout_sites = sorted(set(pairs.site_name))[::2]
    readings, monitors = read_tables(
        spark, data_dir, "legacy_readings", "monitor_hours"
    )
    fitted = to_pandas(
        network.self_calibrate(
            readings, monitors.where(~F.col("site_name").isin(holdout_sites))
        )
    )
    test = pairs[pairs.site_name.isin(holdout_sites)].merge(
        fitted[fitted.anchoring > 0.5], on="serial"
    )
    calibrated = test.gain * test.mcpm2x5 + test.offset
    assert (calibrated - test.ref_pm25).abs().median() < 0.7 * (
        test.mcpm2x5 - test.ref_pm25
    ).abs().median()


def test_anomaly_scoring_uses_more_tasks_than_cores_for_large_inputs(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 40)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    base_row = {"latitude": 1.0, "longitude": 1.0, "is_indoor": True, "mcpm2x5": 5.0}
    rows = [
        {**base_row, "serial": s, "timestamp": at(60 * hour)}
        for s in range(20 * n_tasks)
        for hour in range(2)
    ]
    empty_runs = make_df(
        spark, "serial bigint, run_start timestamp, run_end timestamp", []
    )
    scores = anomalies.score_anomalies(make_df(spark, HOURLY_SCHEMA, rows), empty_runs)
    assert len(scores.inputFiles()) == n_tasks
    assert collect_rows(scores, "anomaly_score") == [(0.0,)] * len(rows)

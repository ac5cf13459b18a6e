"""End-to-end tests for batch job reruns, interruptions and failures. Accounts, devices and responses are synthetic."""

import csv
import json
import os
import time
from datetime import timedelta
from pathlib import Path

import pytest

from aerosift.functions.clock import Period
from aerosift.operators.hourly import level0_hourly
from aerosift.operators.registry import get_latest_entries
from aerosift.plans import download, exports, legacy, registry, telemetry
from aerosift.plans.backfill import run_backfill
from aerosift.plans.history import DeviceHistory
from aerosift.plans.incremental import IncrementalHourlyTable
from aerosift.sources.service import make_fetch_service
from aerosift.storage import layout
from tests import support
from tests.support import at, make_df, make_legacy_file, collect_rows, table

PERIOD = Period(at(0), at(24 * 60))
BATCH_SUFFIX = "_20240101T000000Z_20240102T000000Z"
PLACES = [
    (1, 10.0, 20.0, "Northtown", "Northland", "XN"),
    (2, -10.0, -20.0, None, "Southland", "XS"),
]


def make_devices_df(spark, accounts):
    return make_df(spark, "cloud_device_id string, dev_email string", accounts.items())


def make_listing_json(*entries):
    location = {"is_indoor": True, "latitude": 9, "longitude": 19}
    return json.dumps(
        [
            {
                "device_id": device,
                "serial": "1",
                "metadata": {"friendlyName": name, **location},
            }
            for device, name in entries
        ]
    )


def test_registry_is_append_only(spark, out_dir):
    def update(listings):
        files = make_df(spark, "dev_email string, body string", listings.items())
        return registry.update_registry(
            files, table(spark, "places", PLACES), out_dir, initial_registry
        )

    initial_registry = make_df(
        spark,
        "cloud_device_id string, friendly_name string, note string",
        [("old", "Old name", "kept")],
    )
    listings = {
        "b@x": make_listing_json(("new", "Second")),
        "a@x": make_listing_json(("old", "Renamed"), ("new", "First")),
        "c@x": None,
    }
    expected = [
        ("new", "First", "xn_first_True", "a@x", None),
        ("old", "Old name", None, None, "kept"),
    ]
    columns = ["cloud_device_id", "friendly_name", "short_name", "dev_email", "note"]
    assert collect_rows(update(listings), *columns) == expected
    assert (
        Path(out_dir, "listings", "a@x_device_list.json").read_text() == listings["a@x"]
    )
    assert collect_rows(
        spark.read.parquet(f"{out_dir}/quarantine/listings"), "dev_email", "reason"
    ) == [("c@x", "no_body")]
    assert (
        collect_rows(update({"a@x": make_listing_json(("new", "Moved on"))}), *columns)
        == expected
    )


def test_country_update_rerun_uses_lookup_instead_of_geocoding(spark, out_dir):
    rows = [
        row
        for serial in (1, 2)
        for row in support.make_download_rows(
            [0, 1], serial, latitude=[99.0, -9.0], longitude=-19.0
        )
    ]
    readings = table(
        spark, "legacy_readings", rows + support.make_download_rows([0], 3)
    )
    lookup = table(
        spark, "serial_countries", [(1, "b"), (1, "B"), (2, None), (None, "x")]
    )
    for expected_source in ("geocoded", "lookup"):
        resolved = registry.update_countries(
            readings, lookup, table(spark, "places", PLACES), out_dir
        )
        assert collect_rows(resolved) == [
            (1, "B", "lookup"),
            (2, "Southland", expected_source),
            (3, None, "unresolved"),
        ]


def test_downloads_tolerate_failures_and_resume(spark, out_dir):
    def run_download(responses, **options):
        service = make_fetch_service(
            lambda request: responses[request["cloud_device_id"]], first_pause_seconds=0
        )
        outcomes = download.download_responses(
            requests, service, out_dir, max_concurrent=2, **options
        )
        return collect_rows(
            download.with_archived_bodies(outcomes, out_dir),
            "cloud_device_id",
            "outcome",
            "error",
            "body",
        )

    requests = download.plan_requests(
        make_devices_df(spark, {"a": "x", "b": "x", "c": "x", "d": None}), PERIOD
    )
    assert run_download(
        {"a": b"\xff first", "b": None, "d": b"never asked"}, wave_size=2
    ) == [
        ("a", "stored", None, b"\xff first"),
        ("b", "failed", "no response", None),
        ("c", "failed", "KeyError: 'c'", None),
        ("d", "no_account", None, None),
    ]
    resumed_rows = run_download({"a": b"second", "b": b"", "c": b"late"}, resume=True)
    assert [row[3] for row in resumed_rows] == [b"\xff first", b"", b"late", None]
    rerun_rows = run_download({"a": b"third", "b": b""})
    assert (rerun_rows[0], rerun_rows[2]) == (
        ("a", "stored", None, b"third"),
        ("c", "stored", "KeyError: 'c'", b"late"),
    )
    assert sorted(path.name for path in Path(out_dir, "responses").iterdir()) == [
        f"{d}{BATCH_SUFFIX}.json" for d in "abc"
    ]


def test_requests_are_retried_and_respect_concurrency_limit(spark, tmp_path, out_dir):
    def fetch(request):
        attempt_marker = tmp_path / request["cloud_device_id"]
        if not attempt_marker.exists():
            attempt_marker.touch()
            raise ConnectionError("try again")
        start_time = time.time()
        time.sleep(0.05)
        return json.dumps(
            [
                start_time,
                time.time(),
                request["fields"],
                request["end_date"].timestamp(),
            ]
        ).encode()

    requests = download.plan_requests(
        make_devices_df(spark, {f"d{n}": "x" for n in range(16)}).repartition(8),
        PERIOD,
        ["rh"],
    )
    download.download_responses(
        requests,
        make_fetch_service(fetch, first_pause_seconds=0),
        out_dir,
        max_concurrent=2,
    )
    calls = [
        json.loads(path.read_bytes()) for path in Path(out_dir, "responses").iterdir()
    ]
    assert [call[2:] for call in calls] == [[["rh"], PERIOD.end.timestamp()]] * 16
    assert (
        max(sum(other[0] <= call[0] < other[1] for other in calls) for call in calls)
        <= 2
    )


def test_worker_crash_does_not_lose_or_duplicate_responses(spark, tmp_path, out_dir):
    def fetch(request):
        if request["cloud_device_id"] == "c" and not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            os._exit(1)
        return request["cloud_device_id"].encode()

    requests = download.plan_requests(
        make_devices_df(spark, dict.fromkeys("abcd", "x")), PERIOD
    )
    outcomes = download.download_responses(
        requests, make_fetch_service(fetch), out_dir, max_concurrent=1
    )
    assert (tmp_path / "died").exists() and len(
        list(Path(out_dir, "responses").iterdir())
    ) == 4
    assert collect_rows(download.with_archived_bodies(outcomes, out_dir), "body") == [
        (b"a",),
        (b"b",),
        (b"c",),
        (b"d",),
    ]


def test_long_period_is_split_into_multiple_requests(spark):
    requests = download.plan_requests(
        make_devices_df(spark, {"a": "x"}), PERIOD, longest=timedelta(hours=10)
    )
    assert collect_rows(requests, "start_date", "end_date") == [
        (at(0), at(600)),
        (at(600), at(1200)),
        (at(1200), at(1440)),
    ]


def test_backfill_requests_cover_data_gaps(spark):
    rows = support.make_download_rows(
        [-1, 6 * 60, 12 * 60 - 1, None], cloud_device_id="gappy"
    )
    rows += support.make_download_rows(range(0, 24 * 60, 60), cloud_device_id="full")
    devices = make_devices_df(spark, {"gappy": "x", "full": "x", "silent": None})
    plan = download.plan_backfill(
        devices, table(spark, "readings", rows), PERIOD, slot=timedelta(hours=6)
    )
    assert collect_rows(
        plan, "cloud_device_id", "start_date", "end_date", "n_days"
    ) == [
        ("gappy", at(0), at(6 * 60), 1),
        ("gappy", at(12 * 60), at(24 * 60), 2),
        ("silent", at(0), at(24 * 60), 4),
    ]


def test_legacy_pipeline_ingests_downloaded_files(spark, tmp_path, out_dir):
    metadata = {
        "friendlyName": 'Kiln "B", east ',
        "is_indoor": False,
        "latitude": 1e-5,
        "longitude": 20.0,
    }
    entries = [
        {"entry_id": 1, "device_id": "a", "serial": "outdated"},
        {
            "entry_id": 2,
            "device_id": "a",
            "serial": "81430",
            "model": "8143",
            "metadata": metadata,
        },
        {"entry_id": 3, "device_id": "b", "serial": "81430"},
        {"entry_id": 4, "device_id": "c"},
    ]
    response = "Timestamp,PM1.0,CO2\r\nUTC,ug/m3,ppm\r\n1/1/2024 0:00,5,400\r\n1/1/2024 0:30,7,410\r\n"
    download_dir = tmp_path / "downloads"
    service = make_fetch_service(lambda _: response.encode())
    latest_entries = get_latest_entries(table(spark, "device_listings", entries))
    download.download_legacy_files(
        latest_entries, service, PERIOD, str(download_dir), 1
    )

    written_files = {
        str(path.relative_to(download_dir)): path.read_bytes().decode()
        for path in download_dir.glob("*/*")
    }
    preamble = "device_id,{}\nmodel,{}\nserial,81430\nfriendlyName,{}\nis_indoor,{}\nlatitude,{}\nlongitude,{}\n\n"
    values = {"a": (8143, 'Kiln "B", east ', False, "0.00001", 20.0), "b": (None,) * 5}
    assert written_files == {
        f"{device}/81430_2024-01-01_2024-01-02.csv": preamble.format(
            device, *values[device]
        )
        + response
        for device in "ab"
    }
    tables = legacy.run_legacy(
        spark,
        str(download_dir),
        out_dir,
        extra_columns={"CO2": "ppm"},
        table_format="csv",
    )
    assert collect_rows(tables.level1, "CO2 (ppm)") == [
        ("400",),
        ("400",),
        ("410",),
        ("410",),
    ]
    assert collect_rows(
        tables.level1_hourly, "site_name", "mcpm1x0", "entry_count"
    ) == [('Kiln "B", east ', 6.0, 4)]


def test_legacy_pipeline_is_idempotent_and_preserves_inputs(spark, tmp_path, out_dir):
    lines = [
        f"1/1/2024 0:{minute:02},1,2,3,{16 * (minute == 0)}" for minute in (0, 15, 30)
    ]
    bodies = {
        "81431.csv": make_legacy_file(lines),
        "81432.csv": "Access denied",
        "81433.csv": "",
        "9.csv": make_legacy_file(lines),
    }
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    for name, body in bodies.items():
        (download_dir / name).write_text(body)

    first_run, second_run = (
        [
            collect_rows(df)
            for df in legacy.run_legacy(spark, str(download_dir), out_dir)[:5]
        ]
        for _ in range(2)
    )
    assert first_run == second_run and list(map(len, first_run)) == [3, 3, 3, 1, 0]
    assert {path.name: path.read_text() for path in download_dir.iterdir()} == bodies


def test_extract_overwrites_and_returns_only_requested_batches(spark, out_dir):
    def extract(reporting_ids, requested_ids):
        rows = [
            row
            for device_id in reporting_ids
            for row in support.make_download_rows(
                [0, 1440], cloud_device_id=device_id, rh=float("nan")
            )
        ]
        devices = make_devices_df(spark, dict.fromkeys(requested_ids, "x"))
        return collect_rows(
            exports.extract_fields(
                table(spark, "readings", rows), devices, PERIOD, out_dir, ["rh"]
            )
        )

    special_char_id = "b 5%+/" + "観" * 30
    assert extract(["a", special_char_id, "c"], ["a", special_char_id, "c"]) == [
        (d + BATCH_SUFFIX, None, d, at(0), None) for d in ("a", special_char_id, "c")
    ]
    assert extract([special_char_id], ["a", special_char_id]) == [
        (special_char_id + BATCH_SUFFIX, None, special_char_id, at(0), None)
    ]
    line_counts = {
        path.name: len(path.read_text().splitlines())
        for path in Path(out_dir).glob("*.csv")
    }
    assert line_counts == {f"a{BATCH_SUFFIX}.csv": 1, f"c{BATCH_SUFFIX}.csv": 2}


def test_empty_response_clears_stale_csv_rows(spark, out_dir):
    for body, n_rows in [('[{"serial": 1}]', 1), ("[]", 0)]:
        merged = telemetry.merge_payloads(
            make_df(spark, "source_file string, body string", [("a.json", body)]),
            out_dir,
        )
        assert (
            merged.count()
            == len(Path(out_dir, "device_csv", "a.csv").read_text().splitlines()) - 1
            == n_rows
        )


def test_extra_fields_become_columns_without_name_collisions(spark, out_dir):
    first_json = '{"serial": 1, "Serial": 2, "row_idx": "x", "a": {"b": {"c": [1, {"d": null}]}, "e": {}}, "n": null}'
    second_json = '{"serial": 3, "z": {"gone": 1}, "z": true, "big": 123456789012345678901, "": " \\u00e9 ", "k,`": 0.5}'
    files = make_df(
        spark,
        "source_file string, body string",
        [("a.json", f"[{first_json}]"), ("b.json", f"[7, {second_json}]")],
    )
    merged = telemetry.merge_payloads(files, out_dir, keep_extra_fields=True)
    assert collect_rows(
        telemetry.explode_extra_fields(merged, out_dir),
        "serial",
        "row_idx",
        "field",
        "value",
    ) == [
        (1, 0, "Serial", "2"),
        (1, 0, "a.b.c", '[1,{"d":null}]'),
        (1, 0, "row_idx", "x"),
        (3, 1, "", " é "),
        (3, 1, "big", "123456789012345678901"),
        (3, 1, "k,`", "0.5"),
        (3, 1, "z", "true"),
    ]
    [record] = csv.DictReader(
        Path(out_dir, "device_csv", "a.csv").read_text().splitlines()
    )
    assert (record["serial"], record["Serial~2"], record["n"]) == ("1", "2", "")


def test_long_id_or_invalid_return_type_does_not_fail_other_downloads(spark, out_dir):
    responses = {"a": {"not": "bytes"}, "b": b"b", "x" * 2000: b"x", "観" * 26: b"long"}
    requests = download.plan_requests(
        make_devices_df(spark, dict.fromkeys(responses, "x")), PERIOD
    )
    outcomes = download.download_responses(
        requests, make_fetch_service(lambda r: responses[r["cloud_device_id"]]), out_dir
    )
    archived = collect_rows(
        download.with_archived_bodies(outcomes, out_dir), "batch_name", "error", "body"
    )
    assert [row[1:] for row in archived] == [
        ("fetch returned dict, not bytes", None),
        (None, b"b"),
        ("the name is too long to store", None),
        (None, b"long"),
    ]


def test_backfill_records_all_outcomes_and_merges_only_requested_period(spark, out_dir):
    timestamps = [
        "2023-12-31 23:59:59",
        "2024-01-01 00:00:00",
        "2024-01-02 00:00:00",
        None,
    ]
    responses = {
        "a": json.dumps([{"serial": 2, "timestamp": ts} for ts in timestamps]),
        "b": "[]",
        "c": "[{",
    }
    service = make_fetch_service(
        lambda request: responses[request["cloud_device_id"]].encode(), attempts=1
    )
    devices = make_devices_df(
        spark, {**dict.fromkeys(["a", "b", "c", "d", "full"], "x"), "e": None}
    )
    existing_readings = table(
        spark, "readings", support.make_download_rows([5], cloud_device_id="full")
    )
    for _ in range(2):
        history = run_backfill(
            devices, existing_readings, service, PERIOD, out_dir
        ).read()
        assert collect_rows(history, "serial", "timestamp", "batch_name") == [
            (1, at(5), None),
            (2, at(0), "a" + BATCH_SUFFIX),
        ]
    outcomes = support.collect_column(
        spark.read.parquet(f"{out_dir}/backfill_outcomes"), "outcome", "cloud_device_id"
    )
    assert outcomes == ["filled", "empty", "failed", "failed", "no_account"]
    reasons = collect_rows(
        spark.read.parquet(f"{out_dir}/quarantine/backfill"), "reason"
    )
    assert reasons == [("bad_timestamp",), ("invalid_json",)]


def test_listings_from_previous_runs_are_not_reloaded(spark, out_dir):
    def load(listings):
        files = make_df(spark, "dev_email string, body string", listings.items())
        return collect_rows(registry.load_listings(files, out_dir), "dev_email")

    assert (
        len(load({account: make_listing_json((account, "Name")) for account in "abcd"}))
        == 4
    )
    assert load({"a": None, "b": "", "c": make_listing_json(("c", "Name"))}) == [("c",)]


def test_single_row_load_prunes_scan_to_one_day_and_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_FOLDER", 500)
    rows = [
        row
        for serial in range(80)
        for row in support.make_download_rows(range(0, 5 * 24 * 60, 60), serial)
    ]
    history = DeviceHistory(spark, str(tmp_path / "history"))
    hourly = IncrementalHourlyTable(spark, str(tmp_path / "hours"))
    history.merge(table(spark, "readings", rows))
    hourly.apply(table(spark, "readings", rows), 1)

    single_row_batch = table(
        spark, "readings", support.make_download_rows([60], serial=7, file="b")
    )
    for load in (history.merge, lambda batch: hourly.apply(batch, 2)):
        with support.counted_rows(spark, "Scan parquet") as scanned:
            load(single_row_batch)
        assert 24 <= scanned.total < len(rows) / 5 / 2
    assert collect_rows(
        history.read(7).filter("change != 'kept'"), "timestamp", "change"
    ) == [(at(60), "replaced")]


def test_export_is_globally_sorted_across_part_files(spark, many_partitions, out_dir):
    rows = support.make_download_rows(
        [None, *range(40, 0, -1)], file="b"
    ) + support.make_download_rows([None, 1], file="a")
    exports.export_in_time_order(table(spark, "legacy_readings", rows), out_dir)
    part_files = sorted(Path(out_dir).glob("part-*"))
    records = [
        record
        for path in part_files
        for record in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(part_files) > 1 and [
        int(record["position"]) for record in records
    ] == list(range(1, 44))
    head_and_tail = [
        (record["source_file"], record["time_text"])
        for record in records[:2] + records[-2:]
    ]
    assert head_and_tail == [
        ("a", "01/01/2024 00:01"),
        ("b", "01/01/2024 00:01"),
        ("a", ""),
        ("b", ""),
    ]


def test_history_merge_upserts_readings(spark, out_dir, monkeypatch):
    history = DeviceHistory(spark, out_dir)
    existing_rows = support.make_download_rows(
        [0, 1], file="z", rh=1.0, fetched_at=at(99)
    ) + support.make_download_rows([0], 2, rh=1.0)
    history.merge(table(spark, "readings", existing_rows))
    snapshot = collect_rows(history.read())
    batch = table(
        spark,
        "readings",
        support.make_download_rows([1, 2, 2, None], rh=[None, 2.0, 3.0, 4.0]),
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(history.table, "upsert", lambda *_: 1 / 0)
        history.merge(batch)
    assert collect_rows(history.read()) == snapshot

    history.merge(batch)
    expected = [
        (at(0), 1.0, "kept"),
        (at(1), None, "replaced"),
        (at(2), 3.0, "inserted"),
    ]
    assert collect_rows(history.read(serial=1), "timestamp", "rh", "change") == expected
    assert collect_rows(history.quarantine.read(), "rh") == [(4.0,)]
    assert "PartitionFilters: []" not in support.get_final_plan(history.read(serial=1))

    history.merge(batch)
    assert collect_rows(history.read(), "serial", "rh") == [
        (1, None),
        (1, 1.0),
        (1, 3.0),
        (2, 1.0),
    ]


def test_incremental_hourly_table_matches_batch_result_after_each_load(
    spark, out_dir, monkeypatch
):
    loads = [
        support.make_download_rows(
            [0, 15, 30, 60, 90, 120, 1440, 1470], file="m", rh=10.0, latitude=1.0
        ),
        # Shortens the second hour's cadence, so it fails the coverage check and is dropped; completes the third hour.
        support.make_download_rows([61, 62, 150, None], file="n", rh=20.0),
        # This file sorts first, so it changes the device attributes for every hour.
        support.make_download_rows([45], file="a", rh=50.0, latitude=2.0),
    ]
    hourly = IncrementalHourlyTable(spark, out_dir)
    loaded_rows = []
    for load_id, rows in enumerate(loads, 1):
        if load_id == 3:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(hourly.hours, "upsert", lambda *_, **__: 1 / 0)
                hourly.apply(table(spark, "readings", rows), load_id)
            assert collect_rows(hourly.read(), "latitude") == [(1.0,)] * 3
        for _ in range(2):
            hourly.apply(table(spark, "readings", rows), load_id)
        loaded_rows += rows
        assert collect_rows(hourly.read().drop("last_load")) == collect_rows(
            level0_hourly(table(spark, "readings", loaded_rows))
        )

    assert collect_rows(hourly.read(), "timestamp", "last_load") == [
        (at(0), 3),
        (at(120), 2),
        (at(1440), 1),
    ]
    assert (hourly.hours.added_by(3).count(), hourly.readings.read().count()) == (
        1,
        len(loaded_rows),
    )


def test_incremental_load_shuffles_once_and_skips_unaffected_sensors(
    spark, many_partitions, out_dir
):
    hourly = IncrementalHourlyTable(spark, out_dir)
    readings = support.make_minutely_readings(spark, 20, 600)
    for load_id in (1, 2):
        with support.count_shuffled_rows(spark) as shuffled:
            hourly.apply(readings.filter(f"serial % 2 = {load_id - 1}"), load_id)
        assert 6000 <= shuffled.total < 1.5 * 6000
    assert collect_rows(hourly.read().drop("last_load")) == collect_rows(
        level0_hourly(readings)
    )

"""Streaming tests with hand-built batches, covering late data, updates, restarts and batch replay."""

import json
import os
import shutil
from pathlib import Path

import pytest

from aerosift.sinks.landing import land_responses
from aerosift.sources.files import read_files, stream_files
from aerosift.sources.legacy import model_glob
from aerosift.sources.tables import stream_table
from aerosift.streaming import ingest, monitoring
from aerosift.streaming.replay import split_into_ordered_batches
from aerosift.streaming.runner import StreamOptions
from tests.support import (
    at,
    make_download_rows,
    make_df,
    make_legacy_file,
    collect_rows,
    table,
)

OPTIONS = StreamOptions(state_partitions=2)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def feed(spark, landing):
    """Provide a helper that lands rows with a table's schema, runs a job on all available data and returns its query."""

    def land_and_run(job, table_name, rows):
        if rows:
            table(spark, table_name, rows).coalesce(1).write.parquet(
                str(landing), mode="append"
            )
        query = job.start(stream_table(spark, str(landing), table_name), OPTIONS)
        query.awaitTermination()
        return query

    return land_and_run


def simulate_crash_before_last_commit(job):
    """Point the job at a copy of its checkpoint without the last commit, so that batch is replayed on restart."""
    last_commit = max(
        Path(job.out_dir, "checkpoint", "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    excluded_files = {last_commit.name, f".{last_commit.name}.crc"}
    recovery_dir = f"{job.out_dir}-stopped"
    shutil.copytree(
        f"{job.out_dir}/checkpoint",
        f"{recovery_dir}/checkpoint",
        ignore=lambda directory, names: (
            excluded_files & set(names) if directory == str(last_commit.parent) else []
        ),
    )
    job.out_dir = recovery_dir


def test_ordered_batches_contain_each_row_exactly_once(spark):
    readings_df = table(spark, "readings", make_download_rows([None, *range(30), 5, 5]))
    batches = [
        collect_rows(batch, "timestamp")
        for batch in split_into_ordered_batches(readings_df, "timestamp", 3)
    ]
    assert all(batches) and [row for batch in batches for row in batch] == collect_rows(
        readings_df, "timestamp"
    )
    assert [
        batch.count()
        for batch in split_into_ordered_batches(readings_df.limit(0), "row_idx", 2)
    ] == [0, 0]


def test_each_payload_file_is_ingested_once(spark, landing, out_dir):
    def run():
        job.start(stream_files(spark, str(landing)), OPTIONS).awaitTermination()

    job = ingest.PayloadIngest(spark, out_dir)
    filenames = {
        device: f"{device}_20240101T000000Z_20240102T000000Z.json" for device in "abc"
    }
    (landing / filenames["a"]).write_text(json.dumps([{"serial": 1}, {"serial": 1}]))
    # Synthetic error response.
    (landing / filenames["b"]).write_text("Access denied")
    run()
    simulate_crash_before_last_commit(job)
    (landing / filenames["c"]).write_text(json.dumps([{"serial": 3}]))
    os.utime(landing / filenames["c"], (10**9, 10**9))
    run()

    assert collect_rows(job.read(), "requested_device", "row_idx", "serial") == [
        ("a", 0, 1),
        ("a", 1, 1),
        ("c", 0, 3),
    ]
    assert collect_rows(job.read("c"), "source_file") == [(filenames["c"],)]
    assert collect_rows(
        job.quarantine.read().filter("row_idx < 0"), "requested_device", "reason"
    ) == [("b", "invalid_json")]


def test_empty_responses_are_quarantined_and_refetched_response_is_ingested_once(
    spark, landing, out_dir
):
    def land_and_run(bodies):
        rows = [(f"{device}.json", device, body) for device, body in bodies.items()]
        land_responses(
            make_df(
                spark, "source_file string, cloud_device_id string, body string", rows
            ),
            str(landing),
        )
        job.start(stream_files(spark, str(landing)), OPTIONS).awaitTermination()

    job = ingest.PayloadIngest(spark, out_dir)
    valid_body = '[{"serial": 1}]'
    land_and_run({"a; b": valid_body[:-3], "null": None, "empty": ""})
    land_and_run({"a; b": valid_body})
    simulate_crash_before_last_commit(job)
    land_and_run({"a; b": valid_body, "null": None})
    assert collect_rows(job.read(), "requested_device", "source_file", "serial") == [
        ("a; b", "a; b.json", 1)
    ]
    quarantined_rows = collect_rows(
        job.quarantine.read().filter("row_idx < 0"), "requested_device", "reason"
    )
    assert quarantined_rows == [
        ("a; b", "invalid_json"),
        ("empty", "no_body"),
        ("null", "no_body"),
    ]


def test_later_legacy_file_completes_partial_hour_and_updates_site_name(
    spark, landing, out_dir
):
    def land_and_run(filename, times, site):
        (landing / filename).write_text(
            make_legacy_file([f"1/1/2024 {time},1,2,3,0" for time in times], site=site)
        )
        job.start(
            stream_files(spark, str(landing), model_glob()), OPTIONS
        ).awaitTermination()
        return collect_rows(job.read(), "timestamp", "entry_count", "site_name")

    job = ingest.LiveLegacyHourly(spark, out_dir)
    (landing / "9 other model.csv").write_text(
        make_legacy_file(["1/1/2024 0:45,1,2,3,0"])
    )
    assert land_and_run("8143 b.csv", ["0:00", "0:15", "0:30", "1:00"], "Old") == [
        (at(0), 3, "Old")
    ]
    assert land_and_run("8143 a.csv", ["1:15", "1:30"], "New") == [
        (at(0), 3, "New"),
        (at(60), 3, "New"),
    ]


def test_deduplicator_keeps_first_occurrence(spark, feed, out_dir):
    job = ingest.ReadingDeduplicator(spark, out_dir)
    feed(
        job,
        "readings",
        make_download_rows([0, 0, 9000, None], file="m", rh=[1.0, 2.0, 3.0, 4.0]),
    )
    simulate_crash_before_last_commit(job)
    feed(
        job,
        "readings",
        make_download_rows([0, -9000], file="a", rh=5.0, fetched_at=at(9999)),
    )
    assert collect_rows(job.read(), "timestamp", "rh") == [
        (at(-9000), 5.0),
        (at(0), 1.0),
        (at(9000), 3.0),
    ]


def test_listing_batch_replay_is_idempotent(spark, feed, out_dir):
    job = ingest.StreamingRegistry(
        spark, out_dir, table(spark, "places", [(1, 0.0, 0.0, "Town", "Land", "XL")])
    )
    feed(
        job,
        "device_listings",
        [{"entry_id": 1, "device_id": "a", "serial": "1"}, {"entry_id": 2}],
    )
    simulate_crash_before_last_commit(job)
    new_listings = [
        {"entry_id": entry_id, "device_id": device_id, "serial": "2"}
        for entry_id, device_id in [(3, "a"), (4, "b")]
    ]
    feed(job, "device_listings", new_listings)
    assert collect_rows(job.read(), "cloud_device_id", "serial_number") == [
        ("a", 1),
        ("b", 2),
    ]


def test_hourly_mean_is_emitted_after_two_hour_watermark_delay(spark, feed, out_dir):
    job = monitoring.FinalizedHourlyMeans(spark, out_dir)
    feed(job, "readings", make_download_rows([0, 15, 179], rh=10.0))
    assert collect_rows(job.read()) == []
    query = feed(
        job,
        "readings",
        make_download_rows([30], rh=40.0) + make_download_rows([180], serial=2),
    )
    assert collect_rows(job.read(), "serial", "timestamp", "n_rows", "rh") == [
        (1, at(0), 3, 20.0)
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_device_status_counts_rows_once_and_keeps_latest_reading(spark, feed, out_dir):
    job = monitoring.DeviceStatus(spark, out_dir)
    feed(
        job,
        "readings",
        make_download_rows([10, 20], rh=[1.0, float("nan")], mcpm2x5=7.0)
        + make_download_rows([None], serial=2, rh=3.0),
    )
    simulate_crash_before_last_commit(job)
    feed(
        job,
        "readings",
        make_download_rows([5], file="late", rh=9.0, mcpm2x5=9.0, fetched_at=at(60)),
    )
    assert collect_rows(
        job.read(),
        "serial",
        "n_rows",
        "last_fetched_at",
        "first_seen",
        "last_seen",
        "mcpm2x5",
        "rh",
    ) == [
        (1, 3, at(60), at(5), at(20), 7.0, None),
        (2, 1, at(0), None, None, None, None),
    ]


def test_late_reading_merges_two_sessions(spark, feed, out_dir):
    job = monitoring.OnlineSessions(spark, out_dir)
    feed(
        job,
        "readings",
        make_download_rows([0, 60, 180, 241], mcpm2x5=[1.0, None, 3.0, None]),
    )
    assert job.read().count() == 3
    simulate_crash_before_last_commit(job)
    feed(
        job, "readings", make_download_rows([-30, 120, 301], mcpm2x5=[None, 8.0, None])
    )
    assert collect_rows(job.read()) == [
        (1, at(-30), at(180), 5, 4.0),
        (1, at(241), at(301), 2, None),
    ]


def test_alert_is_retracted_when_mean_falls_below_threshold(spark, feed, out_dir):
    job = monitoring.PmAlerts(spark, out_dir)
    feed(
        job,
        "legacy_readings",
        make_download_rows(
            [0, 10, 20, 30], mcpm2x5=100.0, device_status=[0, 8, None, 16]
        ),
    )
    assert collect_rows(job.read(), "window_start", "n_rows") == [
        (at(-120), 3),
        (at(-60), 3),
        (at(0), 3),
    ]
    feed(job, "legacy_readings", make_download_rows([60], mcpm2x5=0.0))
    assert collect_rows(job.read(), "window_start", "mean_pm25") == [(at(-120), 100.0)]


def test_readings_arriving_days_late_still_trigger_alerts(spark, feed, out_dir):
    job = monitoring.PmAlerts(spark, out_dir)
    feed(job, "legacy_readings", make_download_rows([-60, 9000], mcpm2x5=90.0))
    feed(job, "legacy_readings", make_download_rows([0, 19_000], mcpm2x5=90.0))
    simulate_crash_before_last_commit(job)
    feed(job, "legacy_readings", make_download_rows([119], mcpm2x5=120.0))
    assert collect_rows(job.read()) == [(1, at(-60), 3, 100.0, 120.0)]


def test_readings_join_monitor_hours_regardless_of_arrival_order(
    spark, tmp_path, out_dir
):
    def land_and_run(table_name, rows):
        table(spark, table_name, rows).coalesce(1).write.parquet(
            str(tmp_path / table_name), mode="append"
        )
        job.start(
            *(
                stream_table(spark, str(tmp_path / source), source)
                for source in sources
            ),
            OPTIONS,
        ).awaitTermination()

    job = monitoring.MonitorResiduals(spark, out_dir)
    sources = ("legacy_readings", "monitor_hours")
    for source in sources:
        (tmp_path / source).mkdir()
    land_and_run(
        "legacy_readings",
        make_download_rows([29, 30, 89, 90, 5000], site_name="s", mcpm2x5=10.0),
    )
    land_and_run(
        "monitor_hours",
        [
            ("s", at(30), 4.0),
            ("s", at(30), -999.0),
            ("other", at(30), 1.0),
            ("s", at(9000), 7.0),
        ],
    )
    simulate_crash_before_last_commit(job)
    land_and_run(
        "legacy_readings", make_download_rows([31, 9001], site_name="s", mcpm2x5=10.0)
    )
    expected = [(at(30), 6.0), (at(31), 6.0), (at(89), 6.0), (at(9001), 3.0)]
    assert collect_rows(job.read(), "timestamp", "residual") == expected


def test_file_listing_omits_block_locations(spark, landing):
    for i in range(40):
        (landing / f"account{i}").mkdir()
        (landing / f"account{i}" / "a.json").write_text("[]")
    scan = (
        read_files(spark, str(landing))
        ._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
    )
    file_statuses = scan.relation().location().allFiles()
    assert (
        file_statuses.size() == 40
        and "LocatedFileStatus" not in file_statuses.mkString()
    )

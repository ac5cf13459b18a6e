"""Test report boundary conditions using hand-built rows."""

from aerosift.functions.clock import Period
from aerosift.reports import air, downloads, fleet, health
from tests.support import at, make_download_rows, make_df, collect_rows, table

NAN = float("nan")
HOURLY_SCHEMA = "serial bigint, timestamp timestamp, cloud_device_id string, site_name string, mcpm2x5 double"


def make_hourly_df(spark, values_by_hour, **columns):
    return make_df(
        spark,
        HOURLY_SCHEMA,
        make_download_rows(
            [60 * hour for hour in values_by_hour],
            mcpm2x5=list(values_by_hour.values()),
            **columns
        ),
    )


def make_entry(entry_id, minute, name, device="d", **columns):
    metadata = None if name is None else {"friendlyName": name, **columns}
    return {
        "entry_id": entry_id,
        "listed_at": at(minute),
        "device_id": device,
        "metadata": metadata,
    }


def test_out_of_order_timestamps_are_counted_across_blocks_and_nulls(spark):
    readings_df = table(
        spark,
        "readings",
        make_download_rows([5, 9, None, None, None, 7, 7, 1, 3])
        + make_download_rows([None], file="b"),
    )
    regularity_df = downloads.compute_file_regularity(readings_df, rows_per_block=2)
    assert collect_rows(regularity_df) == [
        (1, "a", 9, 5, 2.0, 1.0, 2.0, 2),
        (1, "b", 1, 0, None, None, None, 0),
    ]


def test_download_overlaps_compare_duplicates_with_first_fetched_record(
    spark, many_partitions
):
    rows = make_download_rows([0, 10, 20], file="z", rh=[1.0, NAN, 3.0])
    rows += make_download_rows([5], file="same fetch")
    rows += make_download_rows(
        [0, 10, 20, 15, 15, 30, None],
        file="a",
        rh=[1.0, None, 9.0, 1.0, 1.0, 1.0, 1.0],
        fetched_at=at(999),
    )
    assert collect_rows(
        downloads.summarise_download_overlaps(table(spark, "readings", rows))
    ) == [
        ("a", 7, 2, 3, 1, 1, 1),
        ("same fetch", 1, 1, 0, 0, 0, 0),
        ("z", 3, 3, 0, 0, 0, 0),
    ]


def test_clock_faults(spark):
    readings_df = table(
        spark, "readings", make_download_rows([-(10**7), -5, 60, 61, None])
    )
    assert collect_rows(
        downloads.detect_clock_faults(readings_df), "fault", "earliest"
    ) == [("ahead", at(61)), ("reset", at(-(10**7)))]


def test_fault_episodes_span_reporting_gaps(spark):
    rows = make_download_rows(
        [0, 0, 9000, 9001, 9002], device_status=[0, 8, 24, None, 272]
    )
    assert collect_rows(
        health.find_fault_episodes(table(spark, "legacy_readings", rows))
    ) == [
        (1, "case", at(0), at(9000), 2, at(9001)),
        (1, "pm", at(9000), at(9000), 1, at(9001)),
        (1, "pm", at(9002), at(9002), 1, None),
    ]


def test_outage_gap_must_exceed_one_hour_and_three_times_cadence(spark):
    rows = make_download_rows([0, 1, 2, 62, 123]) + make_download_rows(
        [0, 30, 60, 150, 241], serial=2
    )
    assert collect_rows(health.detect_outages(table(spark, "readings", rows))) == [
        (1, at(62), at(123), 61.0, 1.0, 60),
        (2, at(150), at(241), 91.0, 30.0, 2),
    ]


def test_stuck_run_ends_at_missing_value_or_long_gap(spark):
    minutes = [300, 360, 375, 390, 405, 420]
    rows = make_download_rows(minutes, mcpm2x5=[0.0, -0.0, 0.0, 0.0, 0.0, 0.0])
    rows += make_download_rows(
        [*minutes, 480], serial=2, mcpm2x5=[1.0, 1.0, NAN, 1.0, 1.0, 1.0, 1.0]
    )
    rows += make_download_rows(
        [299, *minutes[1:]], serial=3, mcpm2x5=1.0
    ) + make_download_rows(minutes, serial=4)
    assert collect_rows(health.detect_stuck_runs(table(spark, "readings", rows))) == [
        (1, at(300), at(420), 6, 0.0)
    ]


def test_gaps_of_up_to_three_hours_are_interpolated(spark):
    filled_df = air.fill_gaps(
        make_hourly_df(spark, {-1: 9.0, 0: 0.0, 1: None, 4: 8.0, 9: 1.0}),
        Period(at(0), at(6000)),
    )
    assert [
        row[1:] for row in collect_rows(filled_df, "timestamp", "mcpm2x5", "origin")
    ] == [
        (0.0, "observed"),
        *((value, "interpolated") for value in (2.0, 4.0, 6.0)),
        (8.0, "observed"),
        *[(None, "missing")] * 4,
        (1.0, "observed"),
    ]


def test_pollution_episode_ends_at_missing_hour(spark):
    hourly_df = make_hourly_df(
        spark,
        {
            21: 55.0,
            22: 60.0,
            23: 70.0,
            24: 80.0,
            26: 99.0,
            27: 99.0,
            28: None,
            29: 99.0,
        },
    )
    assert collect_rows(air.find_pollution_episodes(hourly_df)) == [
        (1, None, at(22 * 60), at(25 * 60), 3, 70.0, 80.0)
    ]


def test_reverting_metadata_creates_new_version(spark):
    entries = [
        make_entry(1, 0, "x"),
        make_entry(2, 0, "a"),
        make_entry(3, 9, None),
        make_entry(4, 999, "a", latitude=NAN),
    ]
    history_df = fleet.build_metadata_history(
        table(
            spark,
            "device_listings",
            [*entries, make_entry(5, 2000, "b"), make_entry(6, 2001, "a")],
        )
    )
    assert collect_rows(
        history_df, "version", "friendly_name", "valid_from", "valid_to"
    ) == [
        (1, "a", at(0), at(2000)),
        (2, "b", at(2000), at(2001)),
        (3, "a", at(2001), None),
    ]


def test_site_as_of_join_ignores_future_listings(spark, many_partitions):
    entries = [
        make_entry(1, 1, "a"),
        make_entry(3, 120, "c"),
        make_entry(2, 120, "b"),
        make_entry(4, 150, None),
        make_entry(5, 0, "x", None),
    ]
    hourly_df = make_hourly_df(
        spark,
        dict.fromkeys([0, 1, 2, 500, 501], 1.0),
        cloud_device_id=["d", "d", "d", "d", None],
    )
    joined_df = fleet.with_listed_site(
        hourly_df, table(spark, "device_listings", entries)
    )
    assert [
        name for _, name in collect_rows(joined_df, "timestamp", "friendly_name")
    ] == [None, "a", "c", "c", None]


def test_device_lineage_links_transitively_across_listings_and_registry(spark):
    device_serials = [
        ("c", "1"),
        ("b", "01"),
        ("b", "2"),
        ("x", "unknown"),
        ("y", "unknown"),
        (None, "2"),
    ]
    listings_df = table(
        spark,
        "device_listings",
        [{"device_id": device, "serial": serial} for device, serial in device_serials],
    )
    registry_df = table(
        spark, "device_registry", [{"cloud_device_id": "a", "serial_number": 2}]
    )
    assert collect_rows(fleet.build_device_lineage(listings_df, registry_df)) == [
        *((device, "a", 3, 2) for device in "abc"),
        ("x", "x", 1, 0),
        ("y", "y", 1, 0),
    ]

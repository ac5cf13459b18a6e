"""End-to-end CLI tests on local directories. Accounts, devices and responses are synthetic."""

import csv
import json
from pathlib import Path

import pytest
from pyspark import cloudpickle

from aerosift.cli import main, get_builtin_queries
from aerosift.plans.history import DeviceHistory
from aerosift.streaming.ingest import PayloadIngest
from tests import fake_service
from tests.support import make_legacy_file, collect_rows, table

cloudpickle.register_pickle_by_value(fake_service)

FETCH_RANGE_ARGS = [
    "--fetch",
    "tests.fake_service:fetch",
    "--start",
    "2024-01-01",
    "--end",
    "2024-01-02T00:00:00Z",
]


def read_csv_records(directory, *columns):
    parts = sorted(Path(directory).glob("part-*"))
    return [
        tuple(row[name] for name in columns)
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.fixture
def places(spark, tmp_path):
    table(
        spark, "places", [(1, 10.0, 20.0, "Northtown", "Northland", "XN")]
    ).write.parquet(str(tmp_path / "places"))
    return str(tmp_path / "places")


def test_full_run_downloads_new_devices_and_can_be_rerun(
    spark, tmp_path, places, out_dir
):
    (tmp_path / "listings").mkdir()
    entries = [{"device_id": device} for device in ("7", "offline", "garbled")]
    (tmp_path / "listings" / "team@air.example_device_list.json").write_text(
        json.dumps(entries)
    )
    (tmp_path / "registry.csv").write_text(
        "cloud_device_id,dev_email\n5,old@air.example\n"
    )
    inputs = [
        "--listings",
        str(tmp_path / "listings"),
        "--places",
        places,
        "--registry-csv",
        str(tmp_path / "registry.csv"),
    ]

    expected = [
        ("5", "2024-01-01 00:00:00", "1500.0"),
        ("7", "2024-01-01 00:00:00", "1500.0"),
    ]
    inputs += ["--landing", str(tmp_path / "landing")]
    for flag in ("--level1", "--resume"):
        main(
            [
                "telemetry",
                *inputs,
                *FETCH_RANGE_ARGS,
                "--out",
                out_dir,
                "--max-concurrent",
                "2",
                "--history",
                flag,
            ]
        )
        assert (
            read_csv_records(
                f"{out_dir}/level0_hourly", "serial", "timestamp", "mcpm1x0"
            )
            == expected
        )
    assert read_csv_records(f"{out_dir}/level1_hourly", "mcpm1x0") == [("1000.0",)] * 2
    assert (
        collect_rows(DeviceHistory(spark, f"{out_dir}/history").read(), "change")
        == [("replaced",)] * 6
    )

    main(
        [
            "ingest",
            "--input",
            str(tmp_path / "landing"),
            "--out",
            str(tmp_path / "ingested"),
        ]
    )
    assert PayloadIngest(spark, str(tmp_path / "ingested")).read("7").count() == 4

    main(
        [
            "merge",
            "--from-csv",
            "--input",
            f"{out_dir}/device_csv",
            "--out",
            str(tmp_path / "merged"),
        ]
    )
    assert (
        read_csv_records(
            tmp_path / "merged" / "level0_hourly", "serial", "timestamp", "mcpm1x0"
        )
        == expected
    )

    main(
        [
            "backfill",
            *FETCH_RANGE_ARGS[:2],
            "--start",
            "2024-01-02",
            "--end",
            "2024-01-03",
            "--out",
            out_dir,
        ]
    )
    assert DeviceHistory(spark, f"{out_dir}/history").read(7).count() == 6


def test_later_run_adds_new_date_range_to_existing_tables(tmp_path, places, out_dir):
    (tmp_path / "listings").mkdir()
    (tmp_path / "listings" / "team@air.example_device_list.json").write_text(
        '[{"device_id": "7"}]'
    )
    command = [
        "telemetry",
        "--listings",
        str(tmp_path / "listings"),
        "--places",
        places,
        "--out",
        out_dir,
        *FETCH_RANGE_ARGS[:2],
    ]
    main([*command, "--start", "2024-01-03", "--end", "2024-01-04"])
    main(
        [
            *command,
            "--start",
            "2024-01-01",
            "--end",
            "2024-01-03",
            "--max-days",
            "1",
            "--extra-fields",
        ]
    )
    assert read_csv_records(f"{out_dir}/level0_hourly", "timestamp") == [
        (f"2024-01-0{day} 00:00:00",) for day in (1, 2, 3)
    ]
    assert read_csv_records(f"{out_dir}/registry_csv", "cloud_device_id") == [("7",)]


def test_download_filters_to_single_device(spark, tmp_path, out_dir):
    (tmp_path / "registry.csv").write_text(
        "cloud_device_id,dev_email\n5,a@air.example\n6,a@air.example\n"
    )
    main(
        [
            "download",
            "--registry-csv",
            str(tmp_path / "registry.csv"),
            *FETCH_RANGE_ARGS,
            "--device",
            "6",
            "--out",
            out_dir,
        ]
    )
    assert [path.name for path in Path(out_dir, "responses").iterdir()] == [
        "6_20240101T000000Z_20240102T000000Z.json"
    ]


def test_registry_and_legacy_download_fetch_listings(spark, places, out_dir):
    account_args = ["--account", "team@air.example", "--account", "locked@air.example"]
    listing_args = [
        *account_args,
        "--fetch-listing",
        "tests.fake_service:fetch_listing",
        "--out",
        out_dir,
    ]
    main(["registry", *listing_args, "--places", places])
    assert read_csv_records(f"{out_dir}/registry_csv", "short_name", "dev_email") == [
        ("xn_pier_1_False", "team@air.example")
    ]

    main(
        [
            "legacy-download",
            *listing_args,
            *FETCH_RANGE_ARGS,
            "--fetch",
            "tests.fake_service:fetch_legacy",
        ]
    )
    lines = (
        Path(out_dir, "downloads", "d1", "81431_2024-01-01_2024-01-02.csv")
        .read_text()
        .splitlines()
    )
    assert (lines[3], lines[6], lines[10]) == (
        "friendlyName,Pier 1",
        "longitude,19.0",
        "01/01/2024 00:00,5",
    )


def test_legacy_run_applies_country_lookup_and_calibration(tmp_path, places, out_dir):
    (tmp_path / "in").mkdir()
    lines = [f"1/1/2024 0:{minute:02},8,10,20,0" for minute in (0, 15, 30)]
    for serial in ("771", "772"):
        (tmp_path / "in" / f"{serial}.csv").write_text(make_legacy_file(lines, serial))
    (tmp_path / "lines.csv").write_text(
        'Site Name,Slope,Intercept\n"Lab, Roof",0.5,-6\n'
    )
    (tmp_path / "countries.csv").write_text("Country,Serial Number\nElsewhere,771\n")

    lookups = [
        "--calibrations",
        str(tmp_path / "lines.csv"),
        "--countries",
        str(tmp_path / "countries.csv"),
        places,
    ]
    options = ["--model-prefix", "77", "--clock-offset-minutes", "60", "--all-columns"]
    main(
        [
            "legacy",
            "--input",
            str(tmp_path / "in"),
            "--out",
            out_dir,
            *lookups,
            *options,
        ]
    )
    assert read_csv_records(
        f"{out_dir}/level2_hourly",
        "Country",
        "Timestamp (UTC)",
        "PM2.5 Calibrated (ug/m3)",
    ) == [
        ("Elsewhere", "2024-01-01 01:00:00", "-1.0"),
        ("Northland", "2024-01-01 01:00:00", "-1.0"),
    ]


def test_every_query_is_documented():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in get_builtin_queries() if f"`{name}`" not in page] == []


def test_queries_can_be_listed_and_saved(spark, data_dir, out_dir, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_builtin_queries())
    main(
        [
            "query",
            "registry_drift",
            "--data",
            data_dir,
            "--save",
            out_dir,
            "--format",
            "csv",
        ]
    )
    assert ("both",) in read_csv_records(out_dir, "presence")
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "nonsense", "--data", data_dir])

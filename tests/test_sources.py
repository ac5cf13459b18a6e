"""Test the source parsers. All payloads, including the corrupted ones, are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from aerosift.sources import csv_files, legacy, listings, payloads
from aerosift.sources.files import has_huge_files
from aerosift.sources.payload_fields import build_field_inventory
from tests.support import at, make_df, make_legacy_file, collect_rows

READING_JSON = b'{"serial": "1", "timestamp": "2024-01-01 00:00:00"}'


def make_files_df(spark, bodies):
    rows = [
        (name, body.encode() if isinstance(body, str) else body)
        for name, body in bodies.items()
    ]
    return make_df(spark, "source_file string, body binary", rows)


def test_payload_must_be_single_json_array(spark):
    bodies_by_reason = {
        "no_body": [None, b"", b" \r\n\t", b"\xff"],
        "invalid_json": [
            b"Access denied",
            b"[" + READING_JSON,
            b"[" + READING_JSON + b",]",
            b"[" + READING_JSON + b"] tail",
            b"[" + READING_JSON + b"]]",
            b"[" + READING_JSON + b"],[]",
            b"[{'serial': '1'}]",
            b'[{"serial": NaN}]',
            b'{"a": 1} {"a": 2}',
        ],
        "not_array": [READING_JSON, b"null", b"7", b'"[]"', b'""'],
        None: [b"[]", b" [\n" + READING_JSON + b"\n]\n"],
    }
    bodies = {
        f"{reason} {idx}": body
        for reason, group in bodies_by_reason.items()
        for idx, body in enumerate(group)
    }
    parsed_df = payloads.parse_payloads(make_files_df(spark, bodies))
    expected = [
        (name, -1, name.split()[0], body)
        for name, body in sorted(bodies.items())
        if "None" not in name
    ]
    assert (
        collect_rows(
            payloads.rejects_of(parsed_df),
            "source_file",
            "row_idx",
            "reason",
            "content",
        )
        == expected
    )
    assert collect_rows(
        payloads.select_readings(parsed_df), "source_file", "serial", "timestamp"
    ) == [("None 1", 1, at(0))]


def test_array_elements_keep_index_and_get_first_matching_reject_reason(spark):
    body = r"""[null, 3, [1], "{\"serial\": 1}", {"notice": "gap"}, {"serial": null},
                {"serial": "unknown"}, {"serial": 2.0, "timestamp": "pending"}, {"timestamp": "2024-01-01T00:00:00Z"},
                {"Serial": 9, "timestamp": "2024-01-01T00:01:00Z", "serial": "3.0"}]"""
    parsed_df = payloads.parse_payloads(make_files_df(spark, {"a": body}))
    reasons = ["not_reading"] * 6 + ["bad_serial", "bad_timestamp", "bad_serial"]
    assert collect_rows(payloads.rejects_of(parsed_df), "row_idx", "reason") == list(
        enumerate(reasons)
    )
    assert collect_rows(
        payloads.select_readings(parsed_df), "row_idx", "serial", "timestamp"
    ) == [
        (6, None, None),
        (7, 2, None),
        (8, None, at(0)),
        (9, 3, at(1)),
    ]


def test_invalid_values_and_bytes_do_not_affect_rest_of_record(spark):
    body = b"""[{"serial": "8\xff1", "model": "\xef\xbf\xbd\xc3\xa9\xc3", "rh": "40.5",
                 "temperature": "NaN", "tpsize": true,
                 "mcpm10": {"x": 1}, "mcpm2x5": 1e400, "mcpm1x0": 7, "is_indoor": "true", "is_public": false}\xfe]"""
    readings_df = payloads.select_readings(
        payloads.parse_payloads(make_files_df(spark, {"a": body}))
    )
    assert collect_rows(
        readings_df, "serial", "model", "rh", "mcpm1x0", "is_public"
    ) == [(81, "�é", 40.5, 7.0, False)]
    assert collect_rows(
        readings_df, "temperature", "tpsize", "mcpm10", "mcpm2x5", "is_indoor"
    ) == [(None,) * 5]


def test_array_elements_are_parsed_independently(spark):
    body = r'[{"serial":1,"z":1,"z":2}, "{\"serial\":7}", "\u007b\"serial\":8}", {"serial":9,"model":"{lab}"}]'
    parsed_df = payloads.parse_payloads(make_files_df(spark, {"a": body}))
    assert collect_rows(
        payloads.select_readings(parsed_df), "row_idx", "serial", "model"
    ) == [(0, 1, None), (3, 9, "{lab}")]
    assert collect_rows(parsed_df.filter("reason = 'not_reading'"), "row_idx") == [
        (1,),
        (2,),
    ]

    bodies = [
        (name, '[{"serial":81430000001.0}, {"metadata":{"friendlyName":"%s"}}]' % name)
        for name in ("a", "{a}")
    ]
    entries_df = listings.parse_listings(
        make_df(spark, "dev_email string, body string", bodies)
    )
    assert collect_rows(entries_df, "serial_number", "friendly_name") == [
        (None, None)
    ] * 2 + [(None, "a"), (None, "{a}")]


def test_listing_ids_and_names_must_be_json_strings(spark):
    values = [{"a": 1}, False, 7, [" x"], None, " false", '{"a":"1"}', 'ends in ":']
    entries = [
        dict(device_id=v, account_id=v, model=v, metadata={"friendlyName": v}, serial=5)
        for v in values
    ]
    parsed_df = listings.parse_listings(
        make_df(spark, "dev_email string, body string", [("a", json.dumps(entries))])
    )
    columns = [
        "position",
        "cloud_device_id",
        "cloud_account_id",
        "model",
        "friendly_name",
        "serial_number",
    ]
    assert collect_rows(parsed_df, *columns) == [
        (idx, *[v if isinstance(v, str) else None] * 4, 5)
        for idx, v in enumerate(values)
    ]


def test_field_inventory_counts_last_value_per_flattened_key(spark):
    rows = [
        (
            "a",
            "d",
            at(5),
            '[{"serial": "1", "x": {"y": 1, "y": [2]}, "o": {}}, {"notice": 1}, {"serial": 1}]',
        ),
        (
            "b",
            "d",
            at(0),
            '[{"serial": null, "timestamp": "", "x.y": null, "x": {"\\u0079": false}}]',
        ),
    ]
    responses_df = make_df(
        spark,
        "source_file string, requested_device string, fetched_at timestamp, body string",
        rows,
    )
    assert collect_rows(
        build_field_inventory(payloads.parse_payloads(responses_df, keep_content=True))
    ) == [
        ("serial", True, 3, 1, 0, 1, 1, 0, 2, 1, at(0)),
        ("timestamp", True, 1, 0, 0, 0, 1, 0, 1, 1, at(0)),
        ("x.y", False, 2, 0, 1, 0, 0, 1, 2, 1, at(0)),
    ]


def test_has_huge_files_requires_large_file_and_size_skew(spark):
    def make_sizes_df(sizes_mb):
        return make_df(spark, "n_bytes bigint", [(size << 20,) for size in sizes_mb])

    assert has_huge_files(make_sizes_df([500, 1, 1]))
    assert not any(
        has_huge_files(make_sizes_df(sizes_mb)) for sizes_mb in ([500] * 5000, [1], [])
    )


def test_large_payloads_are_split_across_partitions_and_preserve_row_indices(spark):
    serials = range(10_001)
    body_by_parser = {
        payloads.parse_payloads: json.dumps([{"serial": serial} for serial in serials]),
        csv_files.parse_telemetry_csv: "\n".join(["serial", *map(str, serials)]),
    }
    for parse, body in body_by_parser.items():
        files_df = make_files_df(
            spark, {"huge": body, "broken": "[", "empty": "[]", "none": None}
        )
        repartitioned_df = parse(files_df, spread=True)
        assert collect_rows(repartitioned_df) == collect_rows(parse(files_df))
        partition_counts_df = (
            repartitioned_df.withColumn("task", F.spark_partition_id())
            .filter("row_idx = serial")
            .groupBy("task")
            .count()
        )
        counts = [count for _, count in collect_rows(partition_counts_df)]
        assert sum(counts) == len(serials) and len(counts) > 1


def test_listing_entries(spark):
    body = r"""[{
        "device_id": "d", "serial": 12, "metadata": {"friendlyName": " é ", "latitude": "1.5", "is_indoor": 1}
    },
                null, {"serial": "12.0", "metadata": "none", "account_id": "x"}, {}]"""
    parsed_df = listings.parse_listings(
        make_df(
            spark, "dev_email string, body string", [("a", body), ("b", '{"fault": 1}')]
        )
    )
    columns = [
        "position",
        "cloud_account_id",
        "cloud_device_id",
        "serial_number",
        "friendly_name",
        "latitude",
        "is_indoor",
    ]
    assert collect_rows(listings.select_entries(parsed_df), *columns) == [
        (0, None, "d", 12, " é ", 1.5, None),
        (2, "x", None, None, None, None, None),
        (3, None, None, None, None, None, None),
    ]
    assert collect_rows(
        listings.select_rejects(parsed_df), "dev_email", "position", "reason"
    ) == [
        ("a", 1, "not_object"),
        ("a", 2, "no_device_id"),
        ("a", 3, "no_device_id"),
        ("b", -1, "not_array"),
    ]


def test_csv_columns_are_resolved_by_header_per_file(spark):
    bodies = {
        "a": "serial,rh,temperature\n1,40,20\n\n2.0,n/a\n",
        "b": '"temperature",other,serial,is_indoor,RH\r\n21,"x,y",3,TRUE,5,surplus',
        "header only": "serial,rh\n",
        "empty": "",
    }
    readings_df = csv_files.parse_telemetry_csv(make_files_df(spark, bodies))
    assert collect_rows(
        readings_df,
        "source_file",
        "row_idx",
        "serial",
        "rh",
        "temperature",
        "is_indoor",
    ) == [
        ("a", 0, 1, 40.0, 20.0, None),
        ("a", 1, 2, None, None, None),
        ("b", 0, 3, None, 21.0, True),
    ]


def test_legacy_rows_include_file_metadata_and_cadence(spark):
    lines = [
        "1/1/2024 0:30, 8 ,ERR,20,08.0",
        "",
        "01/01/2024 00:15,8",
        "no clock,,,,?",
        "2024-01-01 00:00:00,1,2,3,4,5",
    ]
    reordered_body = make_legacy_file(
        ["7,01/01/2024 00:00"],
        serial="",
        header=["PM2.5,Timestamp", "ug/m3,UTC"],
        newline="\r\n",
    )
    raw_df = legacy.parse_legacy_files(
        make_files_df(
            spark,
            {
                "a": make_legacy_file(lines),
                "b": reordered_body,
                "short": "device_id,x\n",
            },
        )
    )
    assert collect_rows(
        raw_df,
        "source_file",
        "row_idx",
        "serial",
        "site_name",
        "mcpm1x0",
        "mcpm2x5",
        "cadence_min",
    ) == [
        ("a", 0, "81430000001", "Lab, Roof", " 8 ", "ERR", 15.0),
        ("a", 1, "81430000001", "Lab, Roof", "8", None, 15.0),
        ("a", 2, "81430000001", "Lab, Roof", None, None, 15.0),
        ("a", 3, "81430000001", "Lab, Roof", "1", "2", 15.0),
        ("b", 0, None, "Lab, Roof", None, "7", None),
    ]
    typed_df = legacy.cast_raw_table(raw_df, timedelta(minutes=-5))
    assert collect_rows(
        typed_df,
        "source_file",
        "row_idx",
        "serial",
        "timestamp",
        "mcpm1x0",
        "mcpm2x5",
        "device_status",
    ) == [
        ("a", 0, 81430000001, at(25), 8.0, None, 8),
        ("a", 1, 81430000001, at(10), 8.0, None, None),
        ("a", 2, 81430000001, None, None, None, None),
        ("a", 3, 81430000001, at(-5), 1.0, 2.0, 4),
        ("b", 0, 0, at(-5), None, 7.0, None),
    ]


def test_legacy_audit_verdicts(spark):
    bodies = {
        "x/8143 a.csv": make_legacy_file(["1,2,3,4,5", "1,2"]),
        "x/8143 b.csv": make_legacy_file(["1,2,3,4,5"], serial=""),
        "x/8143 c.csv": make_legacy_file([]),
        "x/8143 d.csv": "",
        "y8143/9 e.csv": make_legacy_file([]),
    }
    audit_df = legacy.audit_files(make_files_df(spark, bodies))
    assert [
        row[1:]
        for row in collect_rows(
            audit_df,
            "source_file",
            "n_rows",
            "n_ragged",
            "n_missing_columns",
            "verdict",
        )
    ] == [
        (2, 1, 9, "ok"),
        (1, 0, 9, "no_serial"),
        (0, 0, 9, "no_readings"),
        (0, 0, 14, "no_table"),
        (0, 0, 9, "not_selected"),
    ]


def test_extra_legacy_columns_are_detected_with_most_common_unit(spark):
    headers = [
        ["Timestamp,CO2,Note", "UTC,ppm,Unnamed: 2"],
        ["CO2,Timestamp", "ppm,UTC"],
        ["Timestamp,CO2", "UTC,ppb"],
    ]
    bodies = {
        str(idx): make_legacy_file(["1,2"], header=header)
        for idx, header in enumerate(headers)
    }
    files_df = make_files_df(
        spark, {**bodies, "error": make_legacy_file([], header=["Access denied"])}
    )
    assert legacy.find_extra_columns(files_df) == {"CO2": "ppm", "Note": ""}
    with pytest.raises(ValueError, match="more than 1 unknown"):
        legacy.find_extra_columns(files_df, at_most=1)


def test_third_party_raw_table_columns_are_resolved_by_name(spark, tmp_path):
    lines = [
        "PM2.5,Serial Number,CO2,Site Name,Time Delta",
        "ug/m3,,ppm,,Unnamed: 4",
        '5,1,400,"a, b",15.0',
        "6,2,,c,",
    ]
    (tmp_path / "raw.csv").write_bytes("\r\n".join(lines).encode())
    raw_df = legacy.read_raw_table(spark, str(tmp_path))
    assert collect_rows(
        raw_df,
        "row_idx",
        "serial",
        "site_name",
        "mcpm2x5",
        "rh",
        "cadence_min",
        "CO2 (ppm)",
    ) == [
        (0, "1", "a, b", "5", None, 15.0, "400"),
        (1, "2", "c", "6", None, None, None),
    ]

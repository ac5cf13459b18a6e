"""Example-based and property-based tests for column functions."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerosift.functions import clock, gaps, names, parsing, text
from tests.support import make_df, collect_column

FEW_EXAMPLES = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply(spark, func, inputs, types="string"):
    """Apply the column function ``func`` to each input and return the results in input order.

    ``types`` is a space-separated list of column types. With more than one type, each input is a tuple.
    """
    columns = {f"c{i}": data_type for i, data_type in enumerate(types.split())}
    rows = [
        (row_idx, *(value if len(columns) > 1 else [value]))
        for row_idx, value in enumerate(inputs)
    ]
    df = make_df(
        spark,
        ", ".join(
            ["row_idx int", *(f"{name} {dtype}" for name, dtype in columns.items())]
        ),
        rows,
    )
    return collect_column(df.withColumn("result", func(*map(F.col, columns))), "result")


def check(spark, func, expected, types="string"):
    assert dict(zip(expected, apply(spark, func, expected, types))) == expected


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {"12": 12.0, " -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1e3": 1000.0}
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,5",
        "--",
        "None",
        "1\n",
    ]
    check(spark, parsing.to_number, valid | dict.fromkeys(invalid))


def test_to_whole_number_accepts_zero_fractional_part(spark):
    valid = {
        "81430000001": 81430000001,
        "81430000001.0": 81430000001,
        "8.1430000001E10": 81430000001,
        " -3 ": -3,
    }
    invalid = [None, "", "1.5", "unknown", "9223372036854775808", "1e99"]
    check(
        spark,
        parsing.to_whole_number,
        valid | dict.fromkeys(invalid) | {str(2**63 - 1): 2**63 - 1},
    )
    check(
        spark,
        lambda column: parsing.to_whole_number(column, "int"),
        {"08.0": 8, "2147483648": None},
    )


def test_digits_to_serial_accepts_only_ascii_digits(spark):
    invalid = [" 7", "7.0", "-7", "7\n", "1" * 19, "٧", ""]
    check(
        spark,
        parsing.digits_to_serial,
        {"007": 7, "1" * 18: int("1" * 18)} | dict.fromkeys(invalid),
    )


def test_to_flag_parses_booleans_case_insensitively(spark):
    check(
        spark,
        parsing.to_flag,
        {
            "True": True,
            "fALSE": False,
            " True": None,
            "1": None,
            "None": None,
            None: None,
        },
    )


def test_timestamp_parsing_requires_valid_value_and_known_format(spark):
    timestamp = datetime(2022, 3, 13, 2, 5, tzinfo=UTC)
    iso = dict.fromkeys(["2022-03-13 02:05:00", "2022-03-13T02:05:00Z"], timestamp)
    month_first = ["03/13/2022 02:05", "3/13/2022 2:05"]
    invalid = [
        "2022",
        "2022-02-30 00:00:00",
        "2022-03-13T02:05:00",
        "2022-03-13 24:00:00",
        "13/03/2022 02:05",
        None,
    ]
    check(spark, parsing.to_time, iso | dict.fromkeys(invalid + month_first))
    check(
        spark,
        parsing.to_legacy_time,
        iso | dict.fromkeys(invalid) | dict.fromkeys(month_first, timestamp),
    )


def test_split_csv_handles_empty_and_quoted_fields(spark):
    expected = {
        "a,,b,": ("a", "", "b", ""),
        '"a,b","say ""hi""", c ': ("a,b", 'say "hi"', " c "),
        '"",5" pipe,"open': ("", '5" pipe', '"open'),
        '"' + "x" * 50_000 + '"': ("x" * 50_000,),
    }
    check(spark, parsing.split_csv, expected)


def test_short_names_and_station_ids(spark):
    cases = {
        ("Site 2", "US", False): ("us_site_2_False", "us_site_2"),
        ("University of Dhaka", "BD", True): ("bd_u__dhaka_True", "bd_u_dhaka"),
        ("Roof (North)", "NP", False): ("np_ro__north__False", "np_roof_north"),
        ("Airport: Gate-1", "LK", False): ("lk_apt_gate_1_False", "lk_apt:_gate_1"),
        ("Airport Road", "LK", False): ("lk_airport_road_False", "lk_apt_road"),
        ("Main Campus School", "IN", True): ("in_main__True", "in_main"),
        ("India Gate", "IN", False): ("in_india_gate_False", "india_gate"),
        ("ПОСТ-1", "XA", None): (None, "xa_пост_1"),
        ("School", "XA", True): ("xa__True", "xa_"),
        (None, "XA", True): (None, None),
        ("Site", None, True): (None, None),
    }

    def build_identifiers(name, country_code, is_indoor):
        return F.array(
            names.short_name(name, country_code, is_indoor),
            names.station_id(name, country_code),
        )

    check(spark, build_identifiers, cases, "string string boolean")


def test_device_id_round_trips_through_batch_file_name(spark):
    start = F.lit(datetime(2022, 12, 2, 15, tzinfo=UTC))
    end = F.lit(datetime(2022, 12, 22, 1, 2, 3, 4, tzinfo=UTC))
    check(
        spark,
        lambda device: names.batch_name(device, start, end),
        {"a_b": "a_b_20221202T150000Z_20221222T010203Z"},
    )
    check(
        spark,
        lambda serial: names.legacy_file_name(serial, start, end),
        {"7": "7_2022-12-02_2022-12-22.csv"},
    )
    paths = {
        "x/a_b.c_20221202T150000Z_20221222T010203Z.json": "a_b.c",
        "x/notes.json": None,
    }
    check(
        spark, lambda path: names.extract_batch_device_id(names.file_stem(path)), paths
    )


def test_clock_functions_use_utc(spark):
    # The first timestamp falls in the session time zone's DST gap; the second is before the Unix epoch.
    dst_gap = datetime(2022, 3, 13, 2, 30, 5, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC)
    hours = {
        dst_gap: datetime(2022, 3, 13, 2, tzinfo=UTC),
        pre_epoch: datetime(1969, 12, 31, 23, tzinfo=UTC),
        None: None,
    }
    check(spark, clock.hour_start, hours, "timestamp")
    check(spark, clock.hour_of_day, {dst_gap: 2, pre_epoch: 23}, "timestamp")
    check(
        spark,
        clock.utc_date,
        {dst_gap: date(2022, 3, 13), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        spark,
        clock.utc_text,
        {dst_gap: "2022-03-13 02:30:05", pre_epoch: "1969-12-31 23:59:59.5"},
        "timestamp",
    )
    check(
        spark,
        lambda ts: clock.shift_time(ts, clock.DAY),
        {dst_gap: dst_gap + timedelta(hours=24)},
        "timestamp",
    )
    calendar = {
        dst_gap: ("03/13/2022 02:30", "2022", "03", "13", "02"),
        None: (None,) * 5,
    }
    check(
        spark,
        lambda ts: F.array(*clock.calendar_columns(ts).values()),
        calendar,
        "timestamp",
    )


def test_period_requires_ordered_timezone_aware_bounds():
    with pytest.raises(ValueError, match="time-zone-aware"):
        clock.Period(datetime(2022, 1, 1), datetime(2022, 1, 2))
    with pytest.raises(ValueError, match="before its start"):
        clock.Period(datetime(2022, 1, 2, tzinfo=UTC), datetime(2022, 1, 1, tzinfo=UTC))


def test_period_measures_elapsed_time_across_dst():
    noon = datetime(2022, 3, 13, 12, tzinfo=ZoneInfo("America/St_Johns"))
    period = clock.Period.ending_at(noon, clock.DAY)
    assert (
        period.length == clock.DAY and period.start.astimezone(noon.tzinfo).hour == 11
    )


def test_exactly_45_minutes_meets_coverage_threshold_at_any_cadence(spark):
    expected = {
        (2700 // seconds, seconds / 60): True
        for seconds in range(1, 2701)
        if 2700 % seconds == 0
    }
    check(
        spark,
        gaps.covers,
        expected | {(134, 20 / 60): False, (100, None): False},
        "bigint double",
    )


@FEW_EXAMPLES
@given(st.lists(st.sets(st.integers(0, 25), max_size=12), min_size=30, max_size=40))
def test_modal_gap_returns_smallest_mode(spark, minute_sets):
    def compute_expected_gap(minutes):
        gap_counts = Counter(
            later - earlier for earlier, later in pairwise(sorted(minutes))
        )
        return min(gap_counts, key=lambda gap: (-gap_counts[gap], gap), default=None)

    arrays = [
        sorted(minute * 60_000_000 for minute in minutes) for minutes in minute_sets
    ]
    assert apply(spark, gaps.modal_gap_minutes, arrays, "array<bigint>") == list(
        map(compute_expected_gap, minute_sets)
    )


@FEW_EXAMPLES
@given(st.lists(st.decimals(-180, 180, places=9).map(float), min_size=30, max_size=40))
def test_plain_decimal_returns_shortest_round_trip_string(spark, coordinates):
    values = [*coordinates, 0.0, -0.0, 20.0, 1e-5, 2e-3, 0.1 + 0.2, 1 / 3, 12345678.9]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert apply(
        spark, text.plain_decimal, [*values, float("nan"), None], "double"
    ) == [*expected, None, None]

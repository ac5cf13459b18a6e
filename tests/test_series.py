"""Test the block-wise series and ordering operators against plain Python reference implementations."""

import re
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from aerosift.operators import selection, sizing
from aerosift.operators.ordering import with_global_row_number, with_group_row_number
from aerosift.operators.series import runs, with_earlier_max, with_surrounding_values
from tests.support import (
    assert_same_rows,
    at,
    make_download_rows,
    get_final_plan,
    make_df,
    collect_rows,
    table,
)

SCHEMA = "serial int, timestamp timestamp, value int"


def make_series(values):
    """Generate dense and sparse series with runs that end mid-block, end at block boundaries or span many blocks."""
    rng, series = Random(7), {}
    for serial, (step_minutes, repeat_prob) in enumerate(
        [([1, 7], 0.6), ([20, 60, 61], 0.9), ([360, 900], 0.7), ([5, 2000], 0.98)]
    ):
        minute, value, series[serial] = 0, values[0], []
        for _ in range(250):
            series[serial].append((serial, at(minute), value))
            minute += rng.choice(step_minutes)
            value = value if rng.random() < repeat_prob else rng.choice(values)
    return series | {9: [(9, at(0), values[0])]}


def make_series_df(spark, series):
    return make_df(
        spark, SCHEMA, [point for points in series.values() for point in points]
    )


@pytest.mark.parametrize(
    ("max_gap", "min_points"),
    [(None, 1), (timedelta(hours=1), 1), (timedelta(hours=1), 4)],
)
def test_runs(spark, many_partitions, max_gap, min_points):
    series, expected = make_series([1, 2, None]), []
    for serial, points in series.items():
        start = 0
        for end, (_, time, value) in enumerate(points):
            _, next_time, next_value = (
                points[end + 1] if end + 1 < len(points) else (None, None, None)
            )
            if (
                next_time is None
                or next_value != value
                or (max_gap and next_time - time > max_gap)
            ):
                length = end + 1 - start
                expected.append(
                    (
                        serial,
                        value,
                        points[start][1],
                        time,
                        next_time,
                        length,
                        2 * length,
                    )
                )
                start = end + 1

    points = make_series_df(spark, series).withColumn("two", F.lit(2))
    runs_df = runs(
        points,
        ["serial"],
        ["value"],
        max_gap=max_gap,
        totals=["two"],
        keep=F.col("n_points") >= min_points,
    )
    assert_same_rows(
        collect_rows(runs_df), [run for run in expected if run[5] >= min_points]
    )


def test_surrounding_values(spark, many_partitions):
    series = make_series(range(1000))
    expected = [
        (*point, tuple(value for _, _, value in points[max(0, idx - 3) : idx + 4]))
        for points in series.values()
        for idx, point in enumerate(points)
    ]
    assert_same_rows(
        collect_rows(
            with_surrounding_values(
                make_series_df(spark, series), ["serial"], "value", 3
            )
        ),
        expected,
    )


def test_earlier_max(spark, many_partitions):
    series = make_series(range(1000))
    expected = [
        (*point, max((value for _, _, value in points[:idx]), default=None))
        for points in series.values()
        for idx, point in enumerate(points)
    ]
    assert_same_rows(
        collect_rows(
            with_earlier_max(
                make_series_df(spark, series), ["serial"], "value", "timestamp"
            )
        ),
        expected,
    )


def test_global_and_group_row_numbers_are_consecutive_across_partitions(
    spark, many_partitions
):
    rng = Random(3)
    rows = [
        (rng.choice(["heavy"] * 20 + ["a", "z", "é"]), number)
        for number in rng.sample(range(500), 500)
    ]
    df = make_df(spark, "name string, number int", rows)
    assert collect_rows(with_global_row_number(df, ["name", "number"])) == [
        (*row, i) for i, row in enumerate(sorted(rows), 1)
    ]

    groups = [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]
    expected = [
        (*row, rank, len(group))
        for group in groups
        for rank, row in enumerate(group, 1)
    ]
    assert (
        collect_rows(with_group_row_number(df, ["name"], ["number"], "rank"))
        == expected
    )
    assert (
        collect_rows(with_global_row_number(df.filter("number < 0"), ["number"])) == []
    )


def test_deduplicate_keeps_entire_first_record(spark):
    rows = make_download_rows([0, None], file="b", rh=1.0) + make_download_rows(
        [0, 0], file="B", rh=[float("nan"), 2.0]
    )
    deduplicated_df = selection.deduplicate(table(spark, "readings", rows), ["rh"])
    assert collect_rows(deduplicated_df) == [(1, at(0), "B", 0, None, 3)]


def test_filter_recent_includes_start_and_excludes_end(spark):
    readings_df = table(spark, "readings", make_download_rows([-1, 0, 359, 360, None]))
    assert collect_rows(
        selection.filter_recent(readings_df, 0.25, at(360)), "timestamp"
    ) == [(at(0),), (at(359),)]


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    schema = "id int, a struct<B: struct<`c.d`: int>, list: array<int>>"
    flattened_df = selection.flatten(
        make_df(spark, schema, [(1, {"B": {"c.d": 5}, "list": [1, 2]}), (2, None)])
    )
    assert flattened_df.columns == ["id", "a.B.c.d", "a.list"]
    assert (
        collect_rows(flattened_df)
        == collect_rows(selection.flatten(flattened_df))
        == [(1, 5, (1, 2)), (2, None, None)]
    )
    with pytest.raises(ValueError, match="a_b"):
        selection.flatten(make_df(spark, "a_b int, a struct<b: int>", []), "_")


@pytest.mark.parametrize("per_core", [2, 4])
def test_runs_scales_shuffle_partitions_with_row_count_in_both_passes(
    spark, monkeypatch, per_core
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    n_tasks = per_core * spark.sparkContext.defaultParallelism
    points_df = spark.range(100 * n_tasks).selectExpr(
        f"id div {100 * n_tasks} AS serial",
        "timestamp_seconds(id * 600) AS timestamp",
        "id div 100 AS value",
    )
    runs_df = runs(points_df, ["serial"], ["value"])
    assert (
        re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\),", get_final_plan(runs_df))
        == [str(n_tasks)] * 2
    )
    assert collect_rows(runs_df, "value", "n_points") == [
        (value, 100) for value in range(n_tasks)
    ]

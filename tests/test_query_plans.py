"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from aerosift.operators import hourly, sizing
from aerosift.operators.joins import BROADCAST_SETTING, fits_broadcast, lookup_join
from aerosift.operators.selection import deduplicate
from aerosift.queries import telemetry
from aerosift.reports import air
from aerosift.session import scoped_settings
from aerosift.sources.legacy import parse_legacy_files, cast_raw_table
from aerosift.sources.payloads import parse_payloads, select_readings
from aerosift.sources.tables import read_table
from tests.support import get_final_plan, collect_rows


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with scoped_settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 2000,
            "spark.sql.debug.maxToStringFields": 200,
        },
    ):
        yield


def test_time_filters_are_pushed_down(spark, data_dir):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]",
        get_final_plan(telemetry.recent_readings(spark, data_dir)),
    ).group(1)
    assert (
        "GreaterThanOrEqual(timestamp" in pushed_filters
        and "LessThan(timestamp" in pushed_filters
    )


def test_hourly_reports_prune_columns_and_aggregate_before_shuffle(
    spark, data_dir, many_partitions
):
    plan = get_final_plan(
        air.compute_rolling_24h_means(
            hourly.level1_hourly(read_table(spark, data_dir, "readings"))
        )
    )
    assert "ncpm10" not in plan and "latitude" not in plan
    scan_stages = [
        part.rpartition("Exchange")[2] for part in plan.split("FileScan")[:-1]
    ]
    assert len(scan_stages) == 2 and all("partial_" in stage for stage in scan_stages)


def test_files_are_parsed_without_shuffles_or_python_udfs(spark, data_dir):
    legacy_df = cast_raw_table(
        parse_legacy_files(read_table(spark, data_dir, "legacy_files"))
    )
    telemetry_df = select_readings(
        parse_payloads(read_table(spark, data_dir, "telemetry_payloads").select("body"))
    )
    for parsed_df in (legacy_df, telemetry_df):
        assert not re.search(
            "Exchange|Python|Arrow", get_final_plan(parsed_df.filter("serial < 0"))
        )


def test_broadcast_size_check_accounts_for_string_length(spark):
    with scoped_settings(spark, {BROADCAST_SETTING: 10_000}):
        assert fits_broadcast(spark.range(100)) and not fits_broadcast(
            spark.range(100), copies=5
        )
        assert not fits_broadcast(
            spark.range(100).withColumn("name", F.struct(F.repeat(F.lit("x"), 100)))
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(0, "SortMergeJoin"), (10_000, "ShuffledHashJoin")]
)
def test_skew_join_is_used_when_lookup_exceeds_broadcast_threshold(spark, limit, join):
    skewed_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "sha1(string(id)) AS text"
    )
    lookup = skewed_df.groupBy("key").count()
    assert "BroadcastHashJoin" in get_final_plan(
        lookup_join(skewed_df, lookup, ["key"])
    )
    skew_settings = {
        BROADCAST_SETTING: limit,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with scoped_settings(spark, skew_settings):
        assert f"{join}(skew=true)" in get_final_plan(
            lookup_join(skewed_df, lookup, ["key"])
        )


@pytest.mark.parametrize(
    ("n_rows", "n_copies", "n_shuffles"), [(2000, 2, 1), (4000, 2, 1), (2000, 1000, 2)]
)
def test_deduplicate_repartitions_based_on_row_count_before_sorting(
    spark, monkeypatch, n_rows, n_copies, n_shuffles
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    readings = spark.range(n_rows).selectExpr(
        f"id div {n_rows} AS serial",
        f"timestamp_seconds(id div {n_copies}) AS timestamp",
        "'a' AS source_file",
        "id AS row_idx",
    )
    deduplicated = deduplicate(readings, [])
    plan = get_final_plan(deduplicated)
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert "Sort" not in pre_shuffle_plan and plan.count("Exchange") == n_shuffles
    assert (
        f", {max(n_rows // 100, spark.sparkContext.defaultParallelism)})"
        in pre_shuffle_plan
    )
    assert collect_rows(deduplicated, "row_idx", "n_copies") == [
        (row_idx, n_copies) for row_idx in range(0, n_rows, n_copies)
    ]

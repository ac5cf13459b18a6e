"""Tests for extracts of devices with many readings or CSV special characters. Devices and models are synthetic."""

import pytest
from pyspark.sql import functions as F

from aerosift.functions.clock import Period
from aerosift.plans import exports
from aerosift.session import scoped_settings
from tests.support import at, make_download_rows, collect_rows, table

SINGLE_LINE_STRINGS = [
    "",
    None,
    " padded ",
    'Kiln "B", east',
    "back\\slash",
    "#1",
    "観測点",
]


@pytest.mark.parametrize("models", [["plain"], ["two\nlines", "cr\r\nlf", "lone\rcr"]])
def test_large_batch_is_read_back_across_multiple_partitions(
    spark, out_dir, monkeypatch, models
):
    scans, original_read = [], exports.read_csv_files
    monkeypatch.setattr(
        exports,
        "read_csv_files",
        lambda *args: scans.append(original_read(*args)) or scans[0],
    )
    rows = make_download_rows(
        range(1400),
        cloud_device_id="busy",
        cloud_account_id=SINGLE_LINE_STRINGS * 200,
        model=SINGLE_LINE_STRINGS * 200,
    )
    readings = table(
        spark,
        "readings",
        rows
        + make_download_rows(range(len(models)), cloud_device_id="odd", model=models),
    )
    columns = ["cloud_device_id", "timestamp", "cloud_account_id", "model"]
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 8192}):
        exported = exports.extract_fields(
            readings, readings, Period(at(0), at(1440)), out_dir, ["model"]
        )
        assert collect_rows(exported, *columns) == collect_rows(readings, *columns)
        partition_counts = (
            scans[0]
            .select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert max(collect_rows(partition_counts, "count")) < (1400 / 4,)

"""Tests for the shuffle cost, file layout and deduplication of device history merges."""

from pathlib import Path

import pyarrow.parquet as pq

from aerosift.operators import sizing
from aerosift.plans.history import DeviceHistory
from tests.support import (
    at,
    make_download_rows,
    make_minutely_readings,
    collect_rows,
    count_shuffled_rows,
    table,
)


def test_merge_shuffles_readings_once_and_writes_sorted_files(
    spark, many_partitions, out_dir
):
    history = DeviceHistory(spark, out_dir)
    with count_shuffled_rows(spark) as shuffled:
        history.merge(make_minutely_readings(spark, 30, 200))
        history.merge(table(spark, "readings", make_download_rows([0, 200], serial=7)))
        change_counts = collect_rows(history.read().groupBy("change").count())
    assert change_counts == [("inserted", 1), ("kept", 5999), ("replaced", 1)]
    assert 6000 <= shuffled.total < 1.5 * 6000
    for path in Path(out_dir, "readings").rglob("part-*.parquet"):
        keys = pq.ParquetFile(path).read(["serial", "timestamp"])
        assert keys.equals(
            keys.sort_by([(name, "ascending") for name in keys.column_names])
        )


def test_merge_keeps_last_duplicate_when_device_clock_is_stuck(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    history = DeviceHistory(spark, out_dir)
    history.merge(table(spark, "readings", make_download_rows([5] * 300 + [6])))
    assert collect_rows(history.read(), "timestamp", "row_idx") == [
        (at(5), 299),
        (at(6), 300),
    ]

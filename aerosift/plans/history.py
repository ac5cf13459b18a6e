"""Per-sensor reading history, maintained by incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.clock import utc_date
from aerosift.operators.joins import split_by_key_bitmap
from aerosift.operators.selection import keep_last, nan_to_null
from aerosift.operators.sizing import has_hot_key, compute_num_partitions
from aerosift.schema import ARRIVAL_ORDER, READING_KEY
from aerosift.storage.layout import (
    DATE_COLUMN,
    DAY_AND_BUCKET,
    by_day_and_sensor,
    build_partition_filter,
    build_sensor_filter,
    with_partition_columns,
)
from aerosift.storage.versioned import KeyedTable, VersionedTable

_SENSOR_DAY_KEYS = ("serial", DATE_COLUMN)


class DeviceHistory:
    """A table with one reading per sensor and timestamp, where later downloads replace earlier ones.

    A merge reads only the day and bucket partitions of its batch and writes only the batch. An interrupted merge
    leaves the history unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark,
            f"{path}/readings",
            READING_KEY,
            DAY_AND_BUCKET,
            arrange=by_day_and_sensor,
            sift_by=_SENSOR_DAY_KEYS,
        )
        self.quarantine = VersionedTable(spark, f"{path}/quarantine")

    def merge(self, batch: DataFrame) -> None:
        """Upsert downloaded readings, deduplicating the batch by keeping the last row to arrive for each key.

        Rows without a serial or timestamp are quarantined. ``batch`` is read several times.
        """
        last_version = self.table.last_version()
        version = 0 if last_version is None else last_version + 1
        has_key = F.isnotnull("serial") & F.isnotnull("timestamp")
        self.quarantine.append(batch.filter(~has_key), version)

        valid_readings = nan_to_null(batch.filter(has_key))
        if last_version is None:
            deduplicated = _deduplicate_for_write(valid_readings).withColumn(
                "merge_run", F.lit(version)
            )
            self.table.replace(
                deduplicated.withColumn("change", F.lit("inserted")), version
            )
        else:
            deduplicated = keep_last(
                valid_readings, READING_KEY, ARRIVAL_ORDER
            ).withColumn("merge_run", F.lit(version))
            batch_with_date = batch.withColumn(DATE_COLUMN, utc_date())
            candidates, _ = split_by_key_bitmap(
                self.table.read(only=build_partition_filter(batch)),
                batch_with_date,
                _SENSOR_DAY_KEYS,
            )
            existing_keys = candidates.selectExpr(
                *READING_KEY, "'replaced' AS change"
            ).hint("merge")
            changes = deduplicated.join(
                existing_keys, list(READING_KEY), "left"
            ).fillna({"change": "inserted"})
            self.table.upsert(by_day_and_sensor(changes, batch), version)

    def read(self, serial: int | None = None) -> DataFrame:
        """Read the history, optionally for one sensor. ``change`` shows how the latest merge affected each row."""
        readings = self.table.read(
            only=None if serial is None else build_sensor_filter(serial)
        )
        change = F.when(
            F.col("merge_run") == self.table.last_version(), F.col("change")
        ).otherwise("kept")
        return readings.withColumn("change", change).drop(*DAY_AND_BUCKET, "merge_run")


def _deduplicate_for_write(readings: DataFrame) -> DataFrame:
    """Return the latest row per reading key, sorted for writing. Deduplication and partitioning share one shuffle."""
    sort_columns = [*DAY_AND_BUCKET, *READING_KEY]
    df = (
        keep_last(readings, READING_KEY, ARRIVAL_ORDER)
        if has_hot_key(readings, READING_KEY)
        else readings
    )
    partitioned = with_partition_columns(df, readings).repartitionByRange(
        compute_num_partitions(readings), *sort_columns
    )
    return keep_last(partitioned, sort_columns, ARRIVAL_ORDER).sortWithinPartitions(
        *sort_columns
    )

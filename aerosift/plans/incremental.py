"""Incrementally maintained hourly tables that recompute only the hours affected by each load."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.clock import hour_start, utc_date
from aerosift.operators.hourly import (
    get_first_attributes,
    hourly_layout,
    legacy_hourly_layout,
    means_by_file_rule,
    means_by_hour_rule,
)
from aerosift.operators.joins import split_by_key_bitmap
from aerosift.operators.selection import drop_null_timestamps, union_by_name
from aerosift.schema import (
    ATTRIBUTE_COLUMNS,
    LEGACY_ATTRIBUTE_COLUMNS,
    LEGACY_HOURLY_DECIMALS,
    READING_KEY,
)
from aerosift.storage.layout import (
    DATE_COLUMN,
    DAY_AND_BUCKET,
    by_day_and_sensor,
    build_partition_filter,
)
from aerosift.storage.scratch import cached
from aerosift.storage.versioned import KeyedTable, VersionedTable


class HourlyTableSpec(NamedTuple):
    """Definition of an hourly table. ``means`` must depend only on the rows in the hours it averages."""

    means: Callable[[DataFrame], DataFrame]
    attributes: tuple[str, ...]
    layout: Callable[[DataFrame, DataFrame], DataFrame]


LEVEL0_SPEC = HourlyTableSpec(
    means_by_hour_rule, ATTRIBUTE_COLUMNS, partial(hourly_layout, extra=["last_load"])
)

# Input rows must already include their source file's cadence.
LEGACY_LEVEL1_SPEC = HourlyTableSpec(
    partial(means_by_file_rule, decimals=LEGACY_HOURLY_DECIMALS, assured=True),
    LEGACY_ATTRIBUTE_COLUMNS,
    legacy_hourly_layout,
)


class IncrementalHourlyTable:
    """An hourly table that, after every load, equals the batch result for all readings loaded so far.

    Each sensor's first-row attributes are stored separately from the hourly aggregates and joined at read time, so a
    late-arriving file that changes a sensor's first row rewrites one row instead of all its hours.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: HourlyTableSpec = LEVEL0_SPEC
    ) -> None:
        self.recipe = spec
        self.readings = VersionedTable(
            spark, f"{path}/readings", DAY_AND_BUCKET, arrange=by_day_and_sensor
        )
        self.sensors = KeyedTable(spark, f"{path}/sensors", ["serial"])
        self.hours = KeyedTable(spark, f"{path}/hours", READING_KEY)

    def apply(self, batch: DataFrame, load_id: int) -> None:
        """Apply a load. ``load_id`` must increase; completed loads are skipped and interrupted ones are resumed."""
        if self.hours.has_version(load_id):
            return
        self.readings.append(by_day_and_sensor(batch), load_id)
        new_readings = self.readings.added_by(load_id)
        self._update_sensors(new_readings, load_id)
        self._update_hours(new_readings, load_id)

    def read(self) -> DataFrame:
        """Read the hourly table as of the last completed load."""
        last_version = self.hours.last_version()
        return self.recipe.layout(
            self.hours.read(last_version), self.sensors.read(last_version)
        )

    def _update_sensors(self, new_readings: DataFrame, load_id: int) -> None:
        first_attributes = get_first_attributes(new_readings, self.recipe.attributes)
        if self.sensors.exists():
            existing = self.sensors.read().join(
                new_readings.select("serial").distinct(), "serial", "left_semi"
            )
            first_attributes = get_first_attributes(
                first_attributes.unionByName(existing), self.recipe.attributes
            )
        self.sensors.upsert(first_attributes, load_id)

    def _update_hours(self, new_readings: DataFrame, load_id: int) -> None:
        with cached(
            drop_null_timestamps(new_readings)
            .select("serial", hour_start().alias("timestamp"))
            .distinct()
        ) as affected_hours:
            affected_readings = self._with_earlier_rows(
                drop_null_timestamps(new_readings), affected_hours, load_id
            )
            hourly_means = self.recipe.means(affected_readings).withColumn(
                "last_load", F.lit(load_id)
            )
            changes = affected_hours.join(hourly_means, list(READING_KEY), "left")
            self.hours.upsert(changes, load_id, delete_if=F.isnull("last_load"))

    def _with_earlier_rows(
        self, new_readings: DataFrame, affected_hours: DataFrame, load_id: int
    ) -> DataFrame:
        """Return all readings in ``affected_hours``. Earlier loads are filtered by sensor and day before the join."""
        try:
            previous_readings = self.readings.read(as_of=load_id - 1)
        except FileNotFoundError:
            return new_readings
        affected_days = affected_hours.withColumn(DATE_COLUMN, utc_date())
        candidates, _ = split_by_key_bitmap(
            previous_readings.filter(build_partition_filter(affected_hours)),
            affected_days,
            ["serial", DATE_COLUMN],
        )
        hour_keys = affected_hours.toDF("serial", "hour").hint("merge")
        matched = candidates.withColumn("hour", hour_start()).join(
            hour_keys, ["serial", "hour"], "left_semi"
        )
        return union_by_name(new_readings, matched.drop("hour"))

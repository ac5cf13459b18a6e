"""Streaming jobs that ingest new files and rows into tables exactly once.

State lives in the output tables rather than Spark's state store, so late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerosift.operators.hourly import aggregate_legacy_level1_hourly
from aerosift.operators.quality import level1
from aerosift.operators.registry import normalize_listings
from aerosift.operators.selection import keep_first, nan_to_null, drop_null_timestamps
from aerosift.plans.incremental import LEGACY_LEVEL1_SPEC, IncrementalHourlyTable
from aerosift.plans.registry import open_registry, register_devices
from aerosift.schema import ARRIVAL_ORDER, READING_KEY, ROW_ID_COLUMNS
from aerosift.sinks.landing import parse_landed_responses
from aerosift.sources.files import has_huge_files, empty_files_df
from aerosift.sources.legacy import parse_legacy_files, cast_raw_table
from aerosift.sources.payloads import parse_payloads, select_readings, rejects_of
from aerosift.storage.layout import (
    DAY_AND_BUCKET,
    HashBuckets,
    by_day_and_sensor,
    build_partition_filter,
)
from aerosift.storage.scratch import cached
from aerosift.storage.versioned import VersionedTable
from aerosift.streaming.runner import StreamOptions, for_each_batch


class PayloadIngest:
    """Parse landed JSON responses into typed readings, bucketed by requested device."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        buckets: HashBuckets = HashBuckets("requested_device"),
    ) -> None:
        self.out_dir = out_dir
        self.buckets = buckets
        self.readings = VersionedTable(
            spark, f"{out_dir}/readings", partition_by=[buckets.column]
        )
        self.quarantine = VersionedTable(spark, f"{out_dir}/quarantine")

    def start(
        self, files: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Ingest a stream of files written by :func:`aerosift.sinks.landing.land_responses`.

        Each distinct response is loaded once; ``content_id`` distinguishes responses fetched under the same name.
        """
        return for_each_batch(files, self._store, self.out_dir, options)

    def read(self, device: str | None = None) -> DataFrame:
        """Return the ingested readings, optionally filtered to one requested device."""
        if not self.readings.exists():
            return select_readings(
                parse_payloads(
                    parse_landed_responses(empty_files_df(self.readings.spark))
                )
            )
        readings = (
            self.readings.read()
            if device is None
            else self.buckets.only(self.readings.read(), device)
        )
        return readings.drop(self.buckets.column)

    def _store(self, files: DataFrame, batch_id: int) -> None:
        with cached(
            parse_payloads(parse_landed_responses(files), has_huge_files(files))
        ) as parsed:
            self.quarantine.append(rejects_of(parsed).hint("rebalance"), batch_id)
            self.readings.append(
                self.buckets.arrange(select_readings(parsed), ROW_ID_COLUMNS), batch_id
            )


class ReadingDeduplicator:
    """Deduplicate a stream of overlapping downloads, keeping the first reading per sensor and timestamp.

    Duplicates can arrive arbitrarily late, so no watermark can bound the state. Instead of holding every key in
    the state store, each micro-batch is anti-joined against the matching date and bucket partitions of the table.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out_dir = out_dir
        self.table = VersionedTable(
            spark, f"{out_dir}/readings", DAY_AND_BUCKET, arrange=by_day_and_sensor
        )

    def start(
        self, readings: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Deduplicate a stream of readings. Within a micro-batch, keep the earliest fetched row per key."""
        return for_each_batch(
            nan_to_null(drop_null_timestamps(readings)),
            self._pass_on,
            self.out_dir,
            options,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*DAY_AND_BUCKET)

    def _pass_on(self, batch: DataFrame, batch_id: int) -> None:
        deduped = keep_first(batch, READING_KEY, ARRIVAL_ORDER)
        if self.table.exists():
            deduped = deduped.join(
                self.table.read().filter(build_partition_filter(batch)),
                list(READING_KEY),
                "left_anti",
            )
        self.table.append(by_day_and_sensor(deduped, batch), batch_id)


class StreamingRegistry:
    """Maintain the insert-only registry, publishing a full snapshot after each micro-batch that adds a device."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        places: DataFrame,
        initial: DataFrame | None = None,
    ) -> None:
        self.out_dir = out_dir
        self.places = places
        self.registry = open_registry(spark, out_dir, initial)

    def start(
        self, listings: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Register devices from a stream of listing entries. Known devices are skipped, so replays are idempotent."""
        return for_each_batch(
            normalize_listings(listings), self._register, self.out_dir, options
        )

    def read(self) -> DataFrame:
        return self.registry.read()

    def _register(self, entries: DataFrame, _batch_id: int) -> None:
        register_devices(self.registry, entries, self.places, ["entry_id"])


class LiveLegacyHourly:
    """Incrementally update the quality-assured legacy hourly table as complete legacy files arrive in any order."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out_dir = out_dir
        self.hourly = IncrementalHourlyTable(spark, out_dir, LEGACY_LEVEL1_SPEC)

    def start(
        self, files: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Ingest a stream of legacy files, storing their Level 1 rows and recomputing the affected hours."""
        return for_each_batch(files, self._apply, self.out_dir, options)

    def read(self) -> DataFrame:
        if not self.hourly.hours.exists():
            return aggregate_legacy_level1_hourly(
                self._level1(empty_files_df(self.hourly.hours.spark))
            )
        return self.hourly.read()

    def _apply(self, files: DataFrame, batch_id: int) -> None:
        with cached(self._level1(files, has_huge_files(files))) as parsed:
            self.hourly.apply(parsed, batch_id)

    @staticmethod
    def _level1(files: DataFrame, repartition: bool = False) -> DataFrame:
        return level1(cast_raw_table(parse_legacy_files(files, spread=repartition)))

"""Streaming jobs that monitor live readings: finalized hourly means, sensor status, sessions, alerts and residuals.

Each job exposes ``start``, which returns the running query, and ``read``, which returns the output written so far.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerosift.functions.clock import (
    HOUR,
    floor_time,
    hours_since_epoch,
    hour_start,
    to_micros,
    micros_between,
    shift_time,
)
from aerosift.functions.gaps import covers, collect_distinct_times, modal_gap_minutes
from aerosift.operators.hourly import rounded_means
from aerosift.operators.quality import filter_fault_free_pm25
from aerosift.operators.selection import (
    nan_to_null,
    drop_null_timestamps,
    union_by_name,
)
from aerosift.schema import (
    ARRIVAL_ORDER,
    CLIMATE_COLUMNS,
    HOURLY_DECIMALS,
    POSITION_COLUMNS,
    ROW_ID_COLUMNS,
)
from aerosift.storage.layout import (
    DAY_AND_BUCKET,
    by_day_and_sensor,
    build_partition_filter,
)
from aerosift.storage.scratch import cached
from aerosift.storage.versioned import KeyedTable, VersionedTable
from aerosift.streaming.runner import (
    StreamOptions,
    append_to_files,
    for_each_batch,
    upsert_updates,
)

# How far a reading may lag the latest event time before it can be dropped as late data.
WATERMARK_DELAY = "2 hours"


class FinalizedHourlyMeans:
    """Emit each Level 0 hourly mean once, after the watermark (delayed by ``lateness``) passes the end of the hour."""

    def __init__(
        self, spark: SparkSession, out_dir: str, lateness: str = WATERMARK_DELAY
    ) -> None:
        self.spark = spark
        self.out_dir = out_dir
        self.lateness = lateness

    def start(
        self, readings: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Aggregate a stream of readings into hourly means. State is kept only for open windows."""
        complete_hours = (
            drop_null_timestamps(readings)
            .withWatermark("timestamp", self.lateness)
            .groupBy("serial", F.window("timestamp", "1 hour"))
            .agg(
                F.count("*").alias("n_rows"),
                collect_distinct_times().alias("times"),
                *rounded_means(HOURLY_DECIMALS),
            )
            .filter(covers(F.col("n_rows"), modal_gap_minutes("times")))
            .select(
                "serial",
                F.col("window.start").alias("timestamp"),
                "n_rows",
                *HOURLY_DECIMALS,
            )
        )
        return append_to_files(complete_hours, self.out_dir, "hours", options)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/hours")


class DeviceStatus:
    """Maintain one row per sensor with its running totals and latest reading, regardless of arrival order."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out_dir = out_dir
        self.table = KeyedTable(spark, f"{out_dir}/status", ["serial"])

    def start(
        self, readings: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Update sensor status from a stream of readings. The state store holds one row per sensor."""
        ordering_key = F.when(
            F.isnotnull("timestamp"), F.struct("timestamp", *ARRIVAL_ORDER)
        )
        status = (
            nan_to_null(readings)
            .groupBy("serial")
            .agg(
                F.count("*").alias("n_rows"),
                F.max("fetched_at").alias("last_fetched_at"),
                F.min("timestamp").alias("first_seen"),
                F.max("timestamp").alias("last_seen"),
                F.max_by(
                    F.struct("mcpm2x5", *CLIMATE_COLUMNS, *POSITION_COLUMNS),
                    ordering_key,
                ).alias("newest"),
            )
        )
        return upsert_updates(
            status.select("*", "newest.*").drop("newest"),
            self.table,
            self.out_dir,
            options,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class OnlineSessions:
    """Sessionize each sensor's readings, splitting on gaps longer than ``max_gap``. Open sessions are included.

    Spark's session windows would shuffle all of a sensor's readings to one task and emit only closed sessions.
    Instead, readings are pre-aggregated to one interval per sensor and time bucket, then merged with the
    stored sessions they could extend. A late reading can therefore also merge two stored sessions.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, max_gap: timedelta = HOUR
    ) -> None:
        self.out_dir = out_dir
        self.max_silence = max_gap
        self.table = KeyedTable(
            spark, f"{out_dir}/sessions", ["serial", "session_start"]
        )

    def start(
        self, readings: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Update sessions from a stream of readings, which may arrive out of order."""
        events = nan_to_null(
            drop_null_timestamps(readings).select("serial", "timestamp", "mcpm2x5")
        )
        return for_each_batch(events, self._extend, self.out_dir, options)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "serial",
            "session_start",
            "session_end",
            "n_rows",
            "try_divide(sum_pm25, n_pm25) AS mean_pm25",
        )

    def _extend(self, batch: DataFrame, batch_id: int) -> None:
        time_buckets = batch.groupBy(
            "serial", floor_time("timestamp", self.max_silence).alias("slot")
        ).agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count("*").alias("n_rows"),
            F.sum("mcpm2x5").alias("sum_pm25"),
            F.count("mcpm2x5").alias("n_pm25"),
        )
        with cached(
            time_buckets.drop("slot").withColumn("is_stored", F.lit(False))
        ) as incoming:
            intervals = (
                union_by_name(incoming, self._stored_in_reach(incoming))
                if self.table.exists()
                else incoming
            )
            self.table.upsert(
                self._merged(intervals), batch_id, delete_if=F.isnull("session_end")
            )

    def _stored_in_reach(self, intervals: DataFrame) -> DataFrame:
        earliest_starts = intervals.groupBy("serial").agg(
            F.min("session_start").alias("earliest")
        )
        may_merge = micros_between("session_end", "earliest") <= to_micros(
            self.max_silence
        )
        candidates = self.table.read().join(earliest_starts, "serial").filter(may_merge)
        return candidates.drop("earliest").withColumn("is_stored", F.lit(True))

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Merge ``intervals`` into sessions, adding a tombstone (null ``session_end``) for each superseded stored key."""
        sensor_window = Window.partitionBy("serial").orderBy("session_start")
        max_prior_end = F.max("session_end").over(
            sensor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = (
            intervals.withColumn(
                "follows_silence",
                micros_between(max_prior_end, "session_start")
                > to_micros(self.max_silence),
            )
            .withColumn("session", F.count_if("follows_silence").over(sensor_window))
            .groupBy("serial", "session")
            .agg(
                F.min("session_start").alias("start"),
                F.max("session_end").alias("end"),
                F.collect_set(F.when(F.col("is_stored"), F.col("session_start"))).alias(
                    "stored_starts"
                ),
                *(F.sum(name).alias(name) for name in ("n_rows", "sum_pm25", "n_pm25")),
            )
        )
        changes = sessions.withColumn(
            "session_start", F.explode(F.array_union(F.array("start"), "stored_starts"))
        )
        session_end_expr = "if(session_start = start, end, null) AS session_end"
        return changes.selectExpr(
            "serial", "session_start", session_end_expr, "n_rows", "sum_pm25", "n_pm25"
        )


class PmAlerts:
    """Alert when a legacy sensor's mean PM2.5 exceeds ``threshold`` over a three-hour window that slides hourly.

    An alert is raised as soon as its window qualifies and retracted if later readings lower the mean enough. Downloads
    arrive days late, so there is no watermark: hourly totals are stored and each batch recomputes the affected windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        threshold: float = 75,
        min_rows: int = 3,
    ) -> None:
        self.out_dir = out_dir
        self.threshold = threshold
        self.min_rows = min_rows
        self.totals = VersionedTable(
            spark, f"{out_dir}/totals", DAY_AND_BUCKET, arrange=by_day_and_sensor
        )
        self.table = KeyedTable(spark, f"{out_dir}/alerts", ["serial", "window_start"])

    def start(
        self, readings: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Update alerts from a stream of legacy readings, which may arrive out of order."""
        return for_each_batch(
            drop_null_timestamps(filter_fault_free_pm25(readings)),
            self._revise,
            self.out_dir,
            options,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _revise(self, batch: DataFrame, batch_id: int) -> None:
        def explode_hours(min_offset: int, max_offset: int) -> Column:
            return F.explode(
                F.array(
                    *(
                        shift_time("timestamp", offset * HOUR)
                        for offset in range(min_offset, max_offset + 1)
                    )
                )
            )

        hourly_totals = batch.groupBy("serial", hour_start().alias("timestamp")).agg(
            F.count("*").alias("n_rows"),
            F.sum("mcpm2x5").alias("sum_pm25"),
            F.max("mcpm2x5").alias("max_pm25"),
        )
        with cached(hourly_totals) as new_totals:
            self.totals.append(by_day_and_sensor(new_totals), batch_id)
            window_start = explode_hours(-2, 0).alias("window_start")
            partition_filter = build_partition_filter(
                new_totals.select("serial", explode_hours(-2, 2).alias("timestamp"))
            )
            affected_windows = (
                self.totals.read()
                .filter(partition_filter)
                .select("*", window_start)
                .join(
                    new_totals.select("serial", window_start),
                    self.table.keys,
                    "left_semi",
                )
                .groupBy(self.table.keys)
                .agg(
                    F.sum("n_rows").alias("n_rows"),
                    (F.sum("sum_pm25") / F.sum("n_rows")).alias("mean_pm25"),
                    F.max("max_pm25").alias("max_pm25"),
                )
            )
            # The count and maximum never decrease, so a window that fails this filter has no earlier alert to retract.
            candidates = affected_windows.filter(
                (F.col("n_rows") >= self.min_rows)
                & (F.col("max_pm25") > self.threshold)
            )
            self.table.upsert(
                candidates, batch_id, delete_if=F.col("mean_pm25") <= self.threshold
            )


class MonitorResiduals:
    """Compute residuals by joining fault-free legacy readings to reference monitor values on site and hour.

    Either side may arrive arbitrarily late. Both are stored partitioned by date and site bucket, and each micro-batch
    is joined to the matching partitions of the other side.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out_dir = out_dir
        partition_by_day_and_site = partial(by_day_and_sensor, key="site_name")
        self.waiting = VersionedTable(
            spark,
            f"{out_dir}/waiting",
            DAY_AND_BUCKET,
            arrange=partition_by_day_and_site,
        )
        self.table = VersionedTable(spark, f"{out_dir}/residuals")

    def start(
        self,
        readings: DataFrame,
        monitor_hours: DataFrame,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        """Join the sensor and monitor streams, either of which may arrive out of order."""
        sensor_rows = drop_null_timestamps(filter_fault_free_pm25(readings)).select(
            *ROW_ID_COLUMNS, "serial", "site_name", "timestamp", "mcpm2x5"
        )
        # The join key includes the clock hour. A monitor interval that does not start on the hour overlaps two of them.
        inclusive_end = shift_time("hour_start", HOUR - timedelta.resolution)
        overlapping_hours = F.explode(
            F.array_distinct(
                F.array(hour_start("hour_start"), hour_start(inclusive_end))
            )
        )
        valid_hours = monitor_hours.filter("ref_pm25 >= 0 AND NOT isnan(ref_pm25)")
        monitor_rows = valid_hours.select(
            "site_name", "hour_start", "ref_pm25", overlapping_hours.alias("timestamp")
        )
        combined = union_by_name(sensor_rows, monitor_rows).filter(
            "site_name IS NOT NULL"
        )
        return for_each_batch(combined, self._pair, self.out_dir, options)

    def read(self) -> DataFrame:
        return self.table.read()

    def _pair(self, batch: DataFrame, batch_id: int) -> None:
        self.waiting.append(
            self.waiting.arrange(batch.withColumn("batch", F.lit(batch_id))), batch_id
        )
        buffered = (
            self.waiting.read()
            .filter(build_partition_filter(batch, "site_name"))
            .withColumn("clock_hour", hours_since_epoch())
        )
        sensor_rows = buffered.filter("ref_pm25 IS NULL").drop("hour_start", "ref_pm25")
        monitor_rows = buffered.filter("ref_pm25 IS NOT NULL").selectExpr(
            "site_name",
            "clock_hour",
            "hour_start",
            "ref_pm25",
            "batch AS monitor_batch",
        )
        joined = (
            sensor_rows.join(monitor_rows, ["site_name", "clock_hour"])
            .filter(F.greatest("batch", "monitor_batch") == batch_id)
            .filter(
                micros_between("hour_start", "timestamp").between(
                    0, to_micros(HOUR) - 1
                )
            )
            .select(
                *ROW_ID_COLUMNS,
                "serial",
                "site_name",
                "timestamp",
                "hour_start",
                "mcpm2x5",
                "ref_pm25",
            )
        )
        self.table.append(
            joined.withColumn("residual", F.col("mcpm2x5") - F.col("ref_pm25")),
            batch_id,
        )

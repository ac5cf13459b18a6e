"""Streaming queries that replay historical data.

Each query writes its input table in several batches and restarts the stream between batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerosift.operators.selection import drop_null_timestamps
from aerosift.schema import (
    ARRIVAL_ORDER,
    CLIMATE_COLUMNS,
    CORE_MEASURES,
    HOURLY_DECIMALS,
    MASS_COLUMNS,
    POSITION_COLUMNS,
    READING_KEY,
    ROW_ID_COLUMNS,
)
from aerosift.sinks.files import write_files
from aerosift.sinks.landing import land_responses
from aerosift.sources.files import stream_files
from aerosift.sources.legacy import model_glob
from aerosift.sources.tables import read_table, read_tables
from aerosift.storage.filesystem import make_folder
from aerosift.storage.scratch import new_folder
from aerosift.streaming import ingest, monitoring
from aerosift.streaming.replay import replay, split_into_ordered_batches
from aerosift.streaming.runner import StreamOptions

N_BATCHES = 3

_StartQueryFn = Callable[[DataFrame, StreamOptions], StreamingQuery]
_WriteBatchFn = Callable[[DataFrame, str], None]


def _build_stream_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(state_partitions=spark.sparkContext.defaultParallelism)


def _read_row_stream(df: DataFrame, landing_dir: str) -> DataFrame:
    spark = df.sparkSession
    return spark.readStream.schema(df.schema).parquet(make_folder(spark, landing_dir))


def _replay_rows(
    df: DataFrame, order_col: str, start_query: _StartQueryFn, out_dir: str
) -> None:
    landing_dir = f"{out_dir}/landing"
    stream = _read_row_stream(df, landing_dir)
    replay(
        split_into_ordered_batches(df, order_col, N_BATCHES),
        land=lambda batch: batch.write.parquet(landing_dir, mode="append"),
        start=lambda: start_query(stream, _build_stream_options(df.sparkSession)),
    )


def _replay_files(
    files: DataFrame,
    write_batch: _WriteBatchFn,
    glob_pattern: str,
    start_query: _StartQueryFn,
    out_dir: str,
) -> None:
    spark = files.sparkSession
    landing_dir = make_folder(spark, f"{out_dir}/landing")
    stream = stream_files(spark, landing_dir, glob_pattern)
    replay(
        split_into_ordered_batches(files, "fetched_at", N_BATCHES),
        land=lambda batch: write_batch(batch, landing_dir),
        start=lambda: start_query(stream, _build_stream_options(spark)),
    )


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new JSON responses into the per-device readings table, exactly once across restarts."""
    job = ingest.PayloadIngest(spark, new_folder(spark, "ingest"))
    payloads = read_table(spark, data_dir, "telemetry_payloads")
    _replay_files(payloads, land_responses, "*", job.start, job.out_dir)
    return job.read().select(
        "requested_device", *ROW_ID_COLUMNS, *READING_KEY, *CORE_MEASURES
    )


def stream_legacy_level1_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the quality-assured legacy hourly table as complete files arrive."""
    job = ingest.LiveLegacyHourly(spark, new_folder(spark, "legacy-hours"))
    _replay_files(
        read_table(spark, data_dir, "legacy_files"),
        write_files,
        model_glob(),
        job.start,
        job.out_dir,
    )
    return job.read()


def stream_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the insert-only device registry from a stream of listing entries."""
    listings, places, initial_registry = read_tables(
        spark, data_dir, "device_listings", "places", "device_registry"
    )
    job = ingest.StreamingRegistry(
        spark, new_folder(spark, "registry"), places, initial_registry
    )
    _replay_rows(listings, "entry_id", job.start, job.out_dir)
    return job.read()


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of readings from overlapping downloads."""
    job = ingest.ReadingDeduplicator(spark, new_folder(spark, "first-copies"))
    readings = read_table(spark, data_dir, "readings").select(
        *READING_KEY, *ARRIVAL_ORDER, *MASS_COLUMNS
    )
    _replay_rows(readings, "fetched_at", job.start, job.out_dir)
    return job.read()


def stream_level0_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each complete sensor-hour once, allowing two hours for late-arriving readings."""
    job = monitoring.FinalizedHourlyMeans(spark, new_folder(spark, "closed-hours"))
    readings = drop_null_timestamps(read_table(spark, data_dir, "readings")).select(
        *READING_KEY, *HOURLY_DECIMALS
    )
    _replay_rows(readings, "timestamp", job.start, job.out_dir)
    return job.read()


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status table with each sensor's latest reading, even when downloads arrive out of order."""
    job = monitoring.DeviceStatus(spark, new_folder(spark, "status"))
    readings = read_table(spark, data_dir, "readings").select(
        *READING_KEY, *ARRIVAL_ORDER, "mcpm2x5", *CLIMATE_COLUMNS, *POSITION_COLUMNS
    )
    _replay_rows(readings, "fetched_at", job.start, job.out_dir)
    return job.read()


def stream_online_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings into periods of continuous reporting."""
    job = monitoring.OnlineSessions(spark, new_folder(spark, "sessions"))
    readings = drop_null_timestamps(read_table(spark, data_dir, "readings")).select(
        *READING_KEY, "mcpm2x5"
    )
    _replay_rows(readings, "timestamp", job.start, job.out_dir)
    return job.read()


def stream_pm_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts when a legacy sensor's fault-free PM2.5 is high over a sliding three-hour window."""
    job = monitoring.PmAlerts(spark, new_folder(spark, "alerts"))
    readings = read_table(spark, data_dir, "legacy_readings").select(
        *READING_KEY, "mcpm2x5", "device_status"
    )
    _replay_rows(readings, "timestamp", job.start, job.out_dir)
    return job.read()


def stream_monitor_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration residuals with a stream-stream join of legacy readings and hourly reference monitor data."""
    job = monitoring.MonitorResiduals(spark, new_folder(spark, "residuals"))
    readings, monitors = read_tables(
        spark, data_dir, "legacy_readings", "monitor_hours"
    )
    readings = readings.select(
        *ROW_ID_COLUMNS, *READING_KEY, "site_name", "mcpm2x5", "device_status"
    )
    reading_landing_dir = f"{job.out_dir}/landing/readings"
    monitor_landing_dir = f"{job.out_dir}/landing/monitors"
    streams = _read_row_stream(readings, reading_landing_dir), _read_row_stream(
        monitors, monitor_landing_dir
    )
    batches = split_into_ordered_batches(
        readings, "timestamp", N_BATCHES
    ), split_into_ordered_batches(monitors, "hour_start", N_BATCHES)
    for reading_batch, monitor_batch in zip(*batches):
        reading_batch.write.parquet(reading_landing_dir, mode="append")
        monitor_batch.write.parquet(monitor_landing_dir, mode="append")
        job.start(*streams, _build_stream_options(spark)).awaitTermination()
    return job.read()

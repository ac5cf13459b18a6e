"""Queries for current-generation telemetry: downloads, merges, processing levels and exports."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.clock import Period
from aerosift.operators.selection import deduplicate, filter_recent, nan_to_null
from aerosift.plans import download, exports, telemetry
from aerosift.plans.backfill import run_backfill
from aerosift.plans.history import DeviceHistory
from aerosift.plans.incremental import IncrementalHourlyTable
from aerosift.queries.common import DOWNLOAD_PERIOD, restore_folder
from aerosift.schema import (
    CORE_MEASURES,
    AQI_COLUMNS,
    READING_KEY,
    ROW_ID_COLUMNS,
    TELEMETRY_COLUMNS,
)
from aerosift.sinks.files import write_files
from aerosift.sources.files import has_huge_files
from aerosift.sources.payload_fields import build_field_inventory
from aerosift.sources.payloads import parse_payloads, select_readings
from aerosift.sources.service import make_replay_service, make_range_replay_service
from aerosift.sources.tables import read_table, read_tables
from aerosift.storage.scratch import materialize, new_folder

LOAD_CUTOFFS = (datetime(2022, 12, 15, tzinfo=UTC), datetime(2022, 12, 22, tzinfo=UTC))


def _load_parsed_payloads(
    spark: SparkSession, data_dir: str, keep_content: bool = False
) -> DataFrame:
    payloads = read_table(spark, data_dir, "telemetry_payloads")
    # Response bodies are small on disk but slow to parse, so size-based splits can yield too few partitions to use all cores.
    should_repartition = (
        payloads.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
        or has_huge_files(payloads)
    )
    return parse_payloads(
        payloads.withColumnRenamed("cloud_device_id", "requested_device"),
        should_repartition,
        keep_content,
    )


def telemetry_full_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DOWNLOAD_PERIOD,
) -> DataFrame:
    """Update the registry, download each device's recorded response, merge the readings and compute hourly means."""
    return telemetry.run_telemetry(
        read_table(spark, data_dir, "listing_files"),
        read_table(spark, data_dir, "places"),
        make_replay_service(read_table(spark, data_dir, "telemetry_payloads")),
        period,
        out_dir or new_folder(spark, "telemetry"),
        initial_registry=read_table(spark, data_dir, "device_registry"),
    )


def telemetry_cumulative_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline for two periods in a folder seeded with older CSV batches and return cumulative hourly means."""
    out_dir = out_dir or new_folder(spark, "telemetry")
    listings, places, payloads = read_tables(
        spark, data_dir, "listing_files", "places", "telemetry_payloads"
    )
    registry, csv_files = read_tables(spark, data_dir, "device_registry", "csv_files")
    write_files(
        csv_files.filter("kind = 'telemetry'"), f"{out_dir}/{telemetry.IMPORT_FOLDER}"
    )
    run_pipeline = partial(
        telemetry.run_telemetry,
        listings,
        places,
        initial_registry=registry,
        with_counts=True,
    )
    run_pipeline(make_replay_service(payloads), DOWNLOAD_PERIOD, out_dir)
    extended_period = Period(
        DOWNLOAD_PERIOD.start, DOWNLOAD_PERIOD.end + timedelta(days=1)
    )
    return run_pipeline(
        make_replay_service(payloads, ["cloud_device_id", "end_date"]),
        extended_period,
        out_dir,
    )


def download_plan(
    spark: SparkSession, data_dir: str, period: Period = DOWNLOAD_PERIOD
) -> DataFrame:
    """Return the planned download requests, one per registered device, as a dry run."""
    requests = download.plan_requests(
        read_table(spark, data_dir, "device_registry"), period
    )
    return requests.withColumn("fields", F.array_join("fields", ","))


def telemetry_download(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DOWNLOAD_PERIOD,
) -> DataFrame:
    """Archive every registered device's recorded response, and report outcome, size and checksum."""
    out_dir = out_dir or new_folder(spark, "download")
    registry, payloads = read_tables(
        spark, data_dir, "device_registry", "telemetry_payloads"
    )
    outcomes = download.download_responses(
        download.plan_requests(registry, period), make_replay_service(payloads), out_dir
    )
    columns = ["cloud_device_id", "dev_email", "batch_name", "outcome"]
    archived = download.with_archived_bodies(outcomes.select(*columns), out_dir)
    return archived.selectExpr(
        *columns, "bigint(length(body)) AS n_bytes", "sha2(body, 256) AS sha256"
    )


def backfill_plan(
    spark: SparkSession, data_dir: str, period: Period = DOWNLOAD_PERIOD
) -> DataFrame:
    """Return the requests needed to backfill missing days in each registered device's stored readings."""
    registry, readings = read_tables(spark, data_dir, "device_registry", "readings")
    return download.plan_backfill(registry, readings, period).drop("fields")


def backfill_download(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DOWNLOAD_PERIOD,
) -> DataFrame:
    """Backfill missing days from the recorded responses into the per-sensor history."""
    registry, readings, payloads = read_tables(
        spark, data_dir, "device_registry", "readings", "telemetry_payloads"
    )
    out_dir = out_dir or new_folder(spark, "backfill")
    history = run_backfill(
        registry, readings, make_range_replay_service(payloads), period, out_dir
    ).read()
    batch_name_expr = "if(change = 'kept', null, batch_name) AS batch_name"
    return history.selectExpr(
        *READING_KEY, *ROW_ID_COLUMNS, "change", *CORE_MEASURES, batch_name_expr
    )


def _restore_response_files(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    payloads = read_table(spark, data_dir, "telemetry_payloads")
    # Empty responses do not appear in the file listing, but must still be quarantined.
    empty_responses = payloads.filter("body IS NULL OR length(body) = 0").selectExpr(
        "source_file", "0L", "body"
    )
    return restore_folder(payloads, f"{out_dir}/responses").union(empty_responses)


def telemetry_raw_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten a folder of JSON responses into per-device CSV files and one table of typed readings."""
    out_dir = out_dir or new_folder(spark, "merge")
    return telemetry.merge_payloads(
        _restore_response_files(spark, data_dir, out_dir), out_dir
    )


def telemetry_extra_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the JSON responses, keeping unknown and nested fields as extra columns, and return one row per extra value."""
    out_dir = out_dir or new_folder(spark, "merge")
    merged = telemetry.merge_payloads(
        _restore_response_files(spark, data_dir, out_dir),
        out_dir,
        keep_extra_fields=True,
    )
    return telemetry.explode_extra_fields(merged, out_dir)


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the JSON responses, with its JSON types and whether it is in the schema."""
    return build_field_inventory(
        _load_parsed_payloads(spark, data_dir, keep_content=True)
    )


def payload_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid responses and array elements, and return them with the rejection reason."""
    parsed = _load_parsed_payloads(spark, data_dir)
    rejects = telemetry.quarantine_payloads(
        parsed, out_dir or new_folder(spark, "rejects")
    )
    return rejects.selectExpr(
        *ROW_ID_COLUMNS, "requested_device AS cloud_device_id", "reason"
    )


def csv_merge_by_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a folder of per-device CSV files with differing columns into one typed table."""
    out_dir = out_dir or new_folder(spark, "csv-merge")
    files = read_table(spark, data_dir, "csv_files").filter("kind = 'telemetry'")
    return telemetry.merge_csv_files(
        restore_folder(files, f"{out_dir}/device_csv"), out_dir
    )


def level0_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hourly means of raw readings for hours with at least 75% coverage, based on each hour's cadence."""
    readings = read_table(spark, data_dir, "readings")
    return telemetry.write_level0_hourly(
        readings, out_dir or new_folder(spark, "level0")
    )


def level1_capped(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all readings with mass concentrations capped according to each download's cadence."""
    readings = read_table(spark, data_dir, "readings").select(
        *ROW_ID_COLUMNS, *READING_KEY, *CORE_MEASURES, *AQI_COLUMNS
    )
    capped = telemetry.write_level1(readings, out_dir or new_folder(spark, "level1"))
    return capped.select(
        *ROW_ID_COLUMNS, *READING_KEY, "cadence_min", *CORE_MEASURES, *AQI_COLUMNS
    )


def level1_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute quality-assured hourly means of the capped readings."""
    readings = read_table(spark, data_dir, "readings")
    return telemetry.write_level1_hourly(
        readings, out_dir or new_folder(spark, "level1")
    )


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by sensor and timestamp, counting the copies from overlapping downloads."""
    return deduplicate(read_table(spark, data_dir, "readings"), CORE_MEASURES).select(
        *READING_KEY, *ROW_ID_COLUMNS, "n_copies", *CORE_MEASURES
    )


def recent_readings(
    spark: SparkSession,
    data_dir: str,
    age_days: float = 0.5,
    as_of: datetime = DOWNLOAD_PERIOD.end,
) -> DataFrame:
    """Return the readings from the ``age_days`` days before ``as_of``."""
    readings = filter_recent(read_table(spark, data_dir, "readings"), age_days, as_of)
    return nan_to_null(readings.select(*ROW_ID_COLUMNS, *READING_KEY, *CORE_MEASURES))


def small_field_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: Period = DOWNLOAD_PERIOD,
) -> DataFrame:
    """Export the small field preset as one CSV batch per registered device."""
    readings, devices = read_tables(spark, data_dir, "readings", "device_registry")
    return exports.extract_fields(
        readings,
        devices,
        period,
        f"{out_dir or new_folder(spark, 'extract')}/small_fields",
    )


def unified_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive current and legacy readings under a unified schema, partitioned by date."""
    current, legacy = read_tables(spark, data_dir, "readings", "legacy_readings")
    archive = exports.archive_generations(
        current, legacy, f"{out_dir or new_folder(spark, 'archive')}/all_readings"
    )
    return archive.select(
        "generation",
        *ROW_ID_COLUMNS,
        *TELEMETRY_COLUMNS,
        "fetched_at",
        "site_name",
        "device_status",
        "reading_date",
    )


def device_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert parsed responses into the per-sensor history, seeding it from the stored readings on the first run."""
    history = DeviceHistory(spark, f"{out_dir or new_folder(spark, 'history')}/history")
    readings = read_table(spark, data_dir, "readings")
    if not history.table.exists():
        history.merge(readings)
    history.merge(
        materialize(
            select_readings(_load_parsed_payloads(spark, data_dir)).select(
                *readings.columns
            )
        )
    )
    return history.read().select(
        *READING_KEY, *ROW_ID_COLUMNS, "change", *CORE_MEASURES
    )


def hourly_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the Level 0 hourly table over three incremental loads, recomputing only the affected hours."""
    hourly_table = IncrementalHourlyTable(
        spark, f"{out_dir or new_folder(spark, 'refresh')}/incremental_hourly"
    )
    readings = read_table(spark, data_dir, "readings")
    fetched_since_cutoff = [
        F.lit(True),
        *(F.col("fetched_at") >= F.lit(cutoff) for cutoff in LOAD_CUTOFFS),
        F.lit(False),
    ]
    for load_id in range(1, len(fetched_since_cutoff)):
        hourly_table.apply(
            readings.filter(
                fetched_since_cutoff[load_id - 1] & ~fetched_since_cutoff[load_id]
            ),
            load_id,
        )
    return hourly_table.read()

"""Pipeline jobs for current-generation devices, from the registry update to the hourly tables.

They write ``device_csv/``, ``telemetry_raw/``, ``level0_hourly/``, ``level1/``, ``level1_hourly/`` and
``quarantine/`` under the output directory. Every stage overwrites its own output, so an interrupted run can be
recovered by rerunning it.
"""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.clock import Period, hour_start
from aerosift.functions.text import quoted
from aerosift.operators.hourly import level0_hourly, level1_hourly
from aerosift.operators.joins import lookup_join
from aerosift.operators.quality import level1
from aerosift.operators.selection import union_by_name
from aerosift.plans.download import (
    MAX_CONCURRENT_REQUESTS,
    download_responses,
    plan_requests,
    read_stored_responses,
    with_archived_bodies,
)
from aerosift.plans.history import DeviceHistory
from aerosift.plans.registry import update_registry, write_registry_csv
from aerosift.schema import READING_KEY, ROW_ID_COLUMNS, TELEMETRY_COLUMNS
from aerosift.session import small_file_settings, run_concurrently
from aerosift.sinks.files import write_csv_files
from aerosift.sinks.tables import TableFormat, write_table
from aerosift.sources.csv_files import parse_telemetry_csv
from aerosift.sources.files import has_huge_files, read_files
from aerosift.sources.payload_fields import name_extra_columns, with_extra_fields
from aerosift.sources.payloads import parse_payloads, select_readings, rejects_of
from aerosift.sources.service import Service
from aerosift.storage.filesystem import has_content
from aerosift.storage.scratch import cached, materialize

IMPORT_FOLDER = "imported_csv"


def quarantine_payloads(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine rejected response bodies and elements, including their content, so they can be fetched again."""
    return write_table(rejects_of(parsed), f"{out_dir}/quarantine/payloads")


def merge_payloads(
    payloads: DataFrame,
    out_dir: str,
    table_format: TableFormat = "parquet",
    *,
    sizes: DataFrame | None = None,
    other_readings: DataFrame | None = None,
    keep_extra_fields: bool = False,
) -> DataFrame:
    """Flatten a table of JSON response files into one CSV file per response and a merged Level 0 table.

    Pass ``sizes`` if the files' ``source_file`` and ``n_bytes`` are cheaper to read from another table.
    ``other_readings`` are added to the merged table only. With ``keep_extra_fields``, unknown fields are kept as string
    columns, and ``extra_fields/`` maps each ``field`` to its ``column``. The two differ only on a name collision.
    """
    spark = payloads.sparkSession
    files = payloads if sizes is None else sizes
    parsed = parse_payloads(
        payloads.select("source_file", "body"), has_huge_files(files), keep_extra_fields
    )
    with small_file_settings(spark), cached(
        with_extra_fields(parsed) if keep_extra_fields else parsed
    ) as parsed:
        quarantine_payloads(parsed.drop("extra_fields"), out_dir)
        readings = (
            _with_extra_columns(select_readings(parsed), out_dir)
            if keep_extra_fields
            else select_readings(parsed)
        )
        csv_name = F.concat(
            F.regexp_replace("source_file", r"\.json\z", ""), F.lit(".csv")
        )
        csv_rows, csv_files = (
            df.withColumn("source_file", csv_name) for df in (readings, files)
        )
        csv_columns = [name for name in readings.columns if name not in ROW_ID_COLUMNS]
        merged = (
            readings
            if other_readings is None
            else union_by_name(readings, other_readings)
        )
        telemetry_raw, _ = run_concurrently(
            spark,
            lambda: write_table(merged, f"{out_dir}/telemetry_raw", table_format),
            lambda: write_csv_files(
                csv_rows, csv_files, f"{out_dir}/device_csv", csv_columns
            ),
        )
        return telemetry_raw


def _with_extra_columns(readings: DataFrame, out_dir: str) -> DataFrame:
    base_columns = [*ROW_ID_COLUMNS, *TELEMETRY_COLUMNS]
    aliases = name_extra_columns(readings, taken=base_columns)
    mapping = pa.table(
        {
            "field": pa.array(aliases, pa.string()),
            "column": pa.array(aliases.values(), pa.string()),
        }
    )
    write_table(
        readings.sparkSession.createDataFrame(mapping), f"{out_dir}/extra_fields"
    )
    return readings.select(
        *base_columns,
        *(F.col("extra_fields")[field].alias(name) for field, name in aliases.items()),
    )


def explode_extra_fields(merged: DataFrame, out_dir: str) -> DataFrame:
    """Unpivot a merged table's extra columns into (``field``, ``value``) rows, dropping null values."""
    mapping = merged.sparkSession.read.parquet(f"{out_dir}/extra_fields").collect()
    field_map = F.create_map(
        *(
            expr
            for field, column in mapping
            for expr in (F.lit(field), F.col(quoted(column)))
        )
    )
    exploded = F.explode(field_map.cast("map<string, string>")).alias("field", "value")
    return merged.select(*ROW_ID_COLUMNS, *READING_KEY, exploded).filter(
        "value IS NOT NULL"
    )


def merge_csv_files(
    files: DataFrame, out_dir: str, table_format: TableFormat = "parquet"
) -> DataFrame:
    """Merge a table of per-device CSV files by column name into the Level 0 table."""
    with small_file_settings(files.sparkSession):
        readings = parse_telemetry_csv(files, spread=has_huge_files(files))
        return write_table(readings, f"{out_dir}/telemetry_raw", table_format)


def write_level0_hourly(
    readings: DataFrame, out_dir: str, with_counts: bool = False
) -> DataFrame:
    """Write the Level 0 hourly table as CSV, ordered by sensor and hour.

    ``with_counts`` adds each hour's ``n_rows`` and ``n_files``, which show where downloads overlap.
    """
    hourly = level0_hourly(readings)
    if with_counts:
        count_exprs = F.count("*").alias("n_rows"), F.count_distinct(
            "source_file"
        ).alias("n_files")
        hourly_counts = readings.groupBy("serial", hour_start().alias("timestamp")).agg(
            *count_exprs
        )
        hourly = hourly.join(hourly_counts, list(READING_KEY)).select(
            *hourly.columns, "n_rows", "n_files"
        )
    return write_table(hourly, f"{out_dir}/level0_hourly", "csv", READING_KEY)


def write_level1(
    readings: DataFrame, out_dir: str, table_format: TableFormat = "parquet"
) -> DataFrame:
    """Write the Level 1 table: all readings, with mass concentrations capped."""
    return write_table(level1(readings), f"{out_dir}/level1", table_format)


def write_level1_hourly(
    readings: DataFrame, out_dir: str, table_format: TableFormat = "parquet"
) -> DataFrame:
    """Write the Level 1 hourly table from Level 0 or Level 1 readings, ordered by sensor and hour."""
    return write_table(
        level1_hourly(readings), f"{out_dir}/level1_hourly", table_format, READING_KEY
    )


def write_levels(
    merged: DataFrame,
    out_dir: str,
    with_level1: bool = False,
    table_format: TableFormat = "parquet",
    with_counts: bool = False,
) -> DataFrame:
    """Write and return the Level 0 hourly table for ``merged``, and optionally write the Level 1 tables.

    Readings with a null serial cannot be attributed to a sensor and are excluded.
    """
    readings = merged.select(*ROW_ID_COLUMNS, *TELEMETRY_COLUMNS).filter(
        "serial IS NOT NULL"
    )
    if with_level1:
        write_level1_hourly(
            write_level1(readings, out_dir, table_format), out_dir, "csv"
        )
    return write_level0_hourly(readings, out_dir, with_counts)


def run_telemetry(
    listings: DataFrame,
    places: DataFrame,
    service: Service,
    period: Period,
    out_dir: str,
    *,
    initial_registry: DataFrame | None = None,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
    longest_request: timedelta | None = None,
    resume: bool = False,
    landing: str | None = None,
    keep_extra_fields: bool = False,
    with_counts: bool = False,
    with_level1: bool = False,
    with_history: bool = False,
    table_format: TableFormat = "parquet",
) -> DataFrame:
    """Update the registry, download ``period`` for every device, merge the readings and average them by hour.

    The tables cover all responses stored in ``out_dir`` by any run, plus any external per-device CSV files in its
    ``imported_csv/``. New devices in ``listings`` are downloaded in the same run, and a failed or unreadable download
    affects only its own rows. Readings with a null serial are kept in the merged table and quarantined, but are
    excluded from the averages. Returns the Level 0 hourly table.

    ``with_level1`` also writes the Level 1 tables. ``with_history`` upserts this run's readings into ``history/``,
    which, unlike the other tables, is deduplicated by sensor and timestamp.
    """
    spark = listings.sparkSession
    registry = update_registry(listings, places, out_dir, initial_registry)
    requests = plan_requests(registry, period, longest=longest_request)
    outcomes, imported_readings, _ = run_concurrently(
        spark,
        lambda: download_responses(
            requests,
            service,
            out_dir,
            max_concurrent=max_concurrent,
            resume=resume,
            landing=landing,
        ),
        lambda: _read_imported_readings(spark, out_dir),
        lambda: write_registry_csv(registry, out_dir),
    )
    stored_responses = read_stored_responses(spark, out_dir)
    merged = merge_payloads(
        with_archived_bodies(stored_responses, out_dir),
        out_dir,
        table_format,
        sizes=stored_responses,
        other_readings=imported_readings,
        keep_extra_fields=keep_extra_fields,
    )
    if with_history:
        new_files = outcomes.filter("outcome = 'stored'").select(
            "source_file", "fetched_at"
        )
        batch = lookup_join(
            merged.select(*ROW_ID_COLUMNS, *TELEMETRY_COLUMNS),
            new_files,
            ["source_file"],
            "inner",
        )
        DeviceHistory(spark, f"{out_dir}/history").merge(batch)
    return write_levels(merged, out_dir, with_level1, table_format, with_counts)


def _read_imported_readings(spark: SparkSession, out_dir: str) -> DataFrame | None:
    if not has_content(spark, import_dir := f"{out_dir}/{IMPORT_FOLDER}"):
        return None
    files = read_files(spark, import_dir)
    with small_file_settings(spark):
        readings = materialize(parse_telemetry_csv(files, spread=has_huge_files(files)))
    write_table(
        readings.filter("serial IS NULL"), f"{out_dir}/quarantine/{IMPORT_FOLDER}"
    )
    return readings

"""Legacy pipeline queries: file ingestion, processing levels and exports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from aerosift.functions.clock import calendar_columns
from aerosift.operators import hourly
from aerosift.plans import exports, legacy
from aerosift.queries.common import restore_folder
from aerosift.schema import ROW_ID_COLUMNS
from aerosift.sinks.files import write_files
from aerosift.sources.legacy import (
    RAW_COLUMNS,
    audit_files,
    build_column_inventory,
    model_glob,
)
from aerosift.sources.tables import read_table, read_tables
from aerosift.storage.scratch import new_folder

LOCAL_CLOCK_OFFSET = timedelta(hours=5, minutes=45)


def legacy_full_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all tables from a folder of legacy files and return the union of the Level 0 and Level 1 hourly tables."""
    out_dir = out_dir or new_folder(spark, "legacy")
    write_files(read_table(spark, data_dir, "legacy_files"), f"{out_dir}/downloads")
    tables = legacy.run_legacy(spark, f"{out_dir}/downloads", out_dir)
    return tables.level0_hourly.selectExpr("0 AS level", "*").union(
        tables.level1_hourly.selectExpr("1 AS level", "*")
    )


def legacy_country_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process legacy files to Level 2, adding countries; return the row count and mean PM2.5 per sensor and table."""
    out_dir = out_dir or new_folder(spark, "legacy")
    country_lookup, places, calibrations = read_tables(
        spark, data_dir, "serial_countries", "places", "calibrations"
    )
    write_files(read_table(spark, data_dir, "legacy_files"), f"{out_dir}/downloads")
    countries = legacy.CountrySources(country_lookup, places)
    tables = legacy.run_legacy(
        spark,
        f"{out_dir}/downloads",
        out_dir,
        countries=countries,
        calibrations=calibrations,
    )
    return legacy.summarise_tables(tables, country_lookup)


def _merge_raw_files(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    files = restore_folder(
        read_table(spark, data_dir, "legacy_files"),
        f"{out_dir}/downloads",
        model_glob(),
    )
    return legacy.write_raw(files, out_dir)


def legacy_raw_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge legacy files into one raw text table, adding the source file's metadata and cadence to each reading."""
    return _merge_raw_files(
        spark, data_dir, out_dir or new_folder(spark, "legacy")
    ).drop("country")


def legacy_level0(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock_offset: timedelta = timedelta(0),
) -> DataFrame:
    """Build Level 0 from the merged raw table by flattening its two-row header and casting its values."""
    out_dir = out_dir or new_folder(spark, "legacy")
    return legacy.write_level0(
        _merge_raw_files(spark, data_dir, out_dir), out_dir, clock_offset
    )


def legacy_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each legacy file's metadata, header and readings for review before merging."""
    return audit_files(read_table(spark, data_dir, "legacy_files"))


def legacy_column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column names and units found in legacy files, and whether each column is included in the merge."""
    return build_column_inventory(read_table(spark, data_dir, "legacy_files"))


def legacy_level0_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write hourly means of uncleaned legacy readings for hours at least 75% complete, based on file cadence."""
    readings = read_table(spark, data_dir, "legacy_readings")
    return legacy.write_level0_hourly(readings, out_dir or new_folder(spark, "legacy"))


def legacy_level1(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all legacy readings with flagged values set to null and mass concentrations capped."""
    source_df = read_table(spark, data_dir, "legacy_readings")
    readings = source_df.select(
        *(name for name in RAW_COLUMNS if name in source_df.columns)
    )
    return legacy.write_level1(readings, out_dir or new_folder(spark, "legacy"))


def legacy_level1_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write quality-assured legacy hourly means for hours at least 75% complete after dropping faulty readings."""
    readings = read_table(spark, data_dir, "legacy_readings")
    return legacy.write_level1_hourly(readings, out_dir or new_folder(spark, "legacy"))


def legacy_level2_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write quality-assured legacy hourly means with PM2.5 calibrated using each site's slope and intercept."""
    level1_hourly = hourly.aggregate_legacy_level1_hourly(
        read_table(spark, data_dir, "legacy_readings")
    )
    calibrations = read_table(spark, data_dir, "calibrations")
    return legacy.write_level2_hourly(
        level1_hourly, calibrations, out_dir or new_folder(spark, "legacy")
    )


def shifted_hourly(
    spark: SparkSession, data_dir: str, offset: timedelta = LOCAL_CLOCK_OFFSET
) -> DataFrame:
    """Compute legacy Level 0 hourly means in local time, supporting fractional-hour UTC offsets."""
    return hourly.aggregate_legacy_level0_hourly(
        hourly.shift_timestamps(read_table(spark, data_dir, "legacy_readings"), offset)
    )


def hourly_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legacy Level 0 hourly means per sensor and location, to account for moved or renamed sensors."""
    return hourly.aggregate_hourly_by_location(
        read_table(spark, data_dir, "legacy_readings")
    )


def time_ordered_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all legacy readings in stable timestamp order, with formatted date and time columns."""
    path = f"{out_dir or new_folder(spark, 'export')}/time_ordered"
    exported_df = exports.export_in_time_order(
        read_table(spark, data_dir, "legacy_readings"), path
    )
    return exported_df.select(
        "position",
        *ROW_ID_COLUMNS,
        "serial",
        "site_name",
        *calendar_columns(),
        "mcpm2x5",
    )

"""Legacy pipeline jobs, from downloaded files to calibrated hourly data.

They write ``raw/``, ``level0/``, ``level1/``, ``level0_hourly/``, ``level1_hourly/`` and ``level2_hourly/`` under
the output directory, with columns labelled ``name (unit)``. Input files are never modified. Every stage overwrites
its own output, so an interrupted run can be completed by rerunning it.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.text import quoted
from aerosift.operators.hourly import (
    calibrate,
    aggregate_legacy_level0_hourly,
    aggregate_legacy_level1_hourly,
)
from aerosift.operators.joins import lookup_join
from aerosift.operators.quality import level1
from aerosift.operators.selection import union_by_name
from aerosift.plans.registry import update_countries
from aerosift.schema import (
    LEGACY_HEADERS,
    LEGACY_LABELS,
    LEGACY_MODEL_PREFIX,
    READING_KEY,
    ROW_ID_COLUMNS,
    format_header_label,
)
from aerosift.session import small_file_settings, run_concurrently
from aerosift.sinks.tables import TableFormat, write_table, write_two_header_csv
from aerosift.sources.files import has_huge_files, read_files
from aerosift.sources.legacy import (
    get_first_reading_metadata,
    model_glob,
    parse_legacy_files,
    read_raw_table,
    cast_raw_table,
)
from aerosift.storage.scratch import materialize


class CountrySources(NamedTuple):
    """A manually maintained serial-to-country lookup, and a gazetteer for geocoding sensors missing from it."""

    lookup: DataFrame
    places: DataFrame


class LegacyTables(NamedTuple):
    """Output tables of a legacy run, read back from storage. Level 2 is None unless calibrations were provided."""

    raw: DataFrame
    level0: DataFrame
    level1: DataFrame
    level0_hourly: DataFrame
    level1_hourly: DataFrame
    level2_hourly: DataFrame | None


def _reorder_output_columns(df: DataFrame) -> DataFrame:
    """Reorder columns for downstream scripts that read them by position.

    Row ids go last, and calibrated PM2.5 is the tenth column.
    """
    columns = sorted(df.columns, key=lambda name: name in ROW_ID_COLUMNS)
    if "pm25_calibrated" in columns:
        columns.insert(9, columns.pop(columns.index("pm25_calibrated")))
    return df.select(*map(quoted, columns))


def _write_with_headers(
    df: DataFrame, path: str, table_format: TableFormat, order_by: Sequence[str] = ()
) -> DataFrame:
    written = write_table(
        _reorder_output_columns(df), path, table_format, order_by, LEGACY_LABELS
    )
    return written.select(*map(quoted, df.columns))


def write_raw(
    files: DataFrame,
    out_dir: str,
    extra_columns: Mapping[str, str] | None = None,
    countries: CountrySources | None = None,
) -> DataFrame:
    """Merge a DataFrame of legacy files into one CSV table with two header rows: names and units.

    If ``countries`` is given, each row is enriched with its sensor's country and the updated lookup is saved.
    """
    spark, path = files.sparkSession, f"{out_dir}/raw"
    headers = LEGACY_HEADERS | {
        format_header_label(*header): header for header in (extra_columns or {}).items()
    }
    raw = parse_legacy_files(files, extra_columns, spread=has_huge_files(files))
    if countries is not None:
        with small_file_settings(spark):
            sensors = materialize(get_first_reading_metadata(files))
        sensor_countries = update_countries(
            sensors, countries.lookup, countries.places, out_dir
        )
        file_countries = sensors.join(sensor_countries, "serial").select(
            "source_file", "country"
        )
        raw = lookup_join(raw.drop("country"), file_countries, ["source_file"]).select(
            *map(quoted, raw.columns)
        )
    with small_file_settings(spark):
        write_two_header_csv(_reorder_output_columns(raw), path, headers)
    return read_raw_table(spark, path)


def write_level0(
    raw: DataFrame,
    out_dir: str,
    clock_offset: timedelta = timedelta(0),
    table_format: TableFormat = "parquet",
) -> DataFrame:
    """Write Level 0: the raw table cast to typed columns, with timestamps shifted by ``clock_offset``."""
    return _write_with_headers(
        cast_raw_table(raw, clock_offset), f"{out_dir}/level0", table_format
    )


def write_level1(
    readings: DataFrame, out_dir: str, table_format: TableFormat = "parquet"
) -> DataFrame:
    """Write Level 1: all readings, with faulty values set to null and mass concentrations capped."""
    return _write_with_headers(level1(readings), f"{out_dir}/level1", table_format)


def write_level0_hourly(readings: DataFrame, out_dir: str) -> DataFrame:
    """Write the Level 0 hourly table as CSV, ordered by sensor and hour."""
    return _write_with_headers(
        aggregate_legacy_level0_hourly(readings),
        f"{out_dir}/level0_hourly",
        "csv",
        READING_KEY,
    )


def write_level1_hourly(readings: DataFrame, out_dir: str) -> DataFrame:
    """Write the Level 1 hourly table as CSV from Level 0 or Level 1 readings, ordered by sensor and hour."""
    return _write_with_headers(
        aggregate_legacy_level1_hourly(readings),
        f"{out_dir}/level1_hourly",
        "csv",
        READING_KEY,
    )


def write_level2_hourly(
    level1_hourly: DataFrame, calibrations: DataFrame, out_dir: str
) -> DataFrame:
    """Write the calibrated hourly table as CSV, ordered by site, sensor and hour."""
    calibrated = calibrate(level1_hourly, calibrations)
    return _write_with_headers(
        calibrated, f"{out_dir}/level2_hourly", "csv", ("site_name", *READING_KEY)
    )


def run_legacy(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    *,
    model_prefix: str = LEGACY_MODEL_PREFIX,
    clock_offset: timedelta = timedelta(0),
    countries: CountrySources | None = None,
    calibrations: DataFrame | None = None,
    extra_columns: Mapping[str, str] | None = None,
    table_format: TableFormat = "parquet",
) -> LegacyTables:
    """Build the raw, Level 0, Level 1 and hourly tables from one sensor model's files in ``input_dir``.

    If ``countries`` is given, all tables include each sensor's country; otherwise that column is empty.
    ``table_format`` applies to the Level 0 and Level 1 readings; the other tables are always CSV.
    """
    raw = write_raw(
        read_files(spark, input_dir, model_glob(model_prefix)),
        out_dir,
        extra_columns,
        countries,
    )
    level0_df = write_level0(raw, out_dir, clock_offset, table_format)
    level1_df, level0_hourly, level1_hourly = run_concurrently(
        spark,
        lambda: write_level1(level0_df, out_dir, table_format),
        lambda: write_level0_hourly(level0_df, out_dir),
        lambda: write_level1_hourly(level0_df, out_dir),
    )
    level2_hourly = (
        None
        if calibrations is None
        else write_level2_hourly(level1_hourly, calibrations, out_dir)
    )
    return LegacyTables(
        raw, level0_df, level1_df, level0_hourly, level1_hourly, level2_hourly
    )


def summarise_tables(tables: LegacyTables, country_lookup: DataFrame) -> DataFrame:
    """Summarise each table by sensor: ``country``, how it was resolved, row count and mean PM2.5."""
    dfs = []
    for name, table in (
        tables._replace(raw=cast_raw_table(tables.raw))._asdict().items()
    ):
        if table is not None:
            pm25_column = (
                "pm25_calibrated" if "pm25_calibrated" in table.columns else "mcpm2x5"
            )
            dfs.append(
                table.selectExpr(
                    f"'{name}' AS table_name",
                    "serial",
                    "country",
                    f"{pm25_column} AS pm25",
                )
            )
    grouped = union_by_name(*dfs).groupBy("table_name", "serial", "country")
    summary = grouped.agg(
        F.count("*").alias("n_rows"), F.avg("pm25").alias("mean_pm25")
    )
    lookup_serials = (
        country_lookup.filter("country IS NOT NULL")
        .selectExpr("serial", "'lookup' AS origin")
        .distinct()
    )
    origin_expr = (
        "coalesce(origin, if(country IS NULL, 'unresolved', 'geocoded')) AS origin"
    )
    columns = ["table_name", "serial", "country", origin_expr, "n_rows", "mean_pm25"]
    return summary.join(lookup_serials, "serial", "left").selectExpr(*columns)

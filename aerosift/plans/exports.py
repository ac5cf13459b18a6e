"""Exports of stored readings for other tools and teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.functions.clock import Period, calendar_columns, utc_date
from aerosift.functions.names import batch_name
from aerosift.operators.ordering import with_global_row_number
from aerosift.operators.selection import (
    filter_by_period,
    nan_to_null,
    select_fields,
    union_by_name,
)
from aerosift.schema import ROW_ID_COLUMNS, SMALL_FIELDS
from aerosift.sinks.files import write_csv_files
from aerosift.sinks.tables import write_partitioned, write_table
from aerosift.sources.files import read_csv_files


def extract_fields(
    readings: DataFrame,
    devices: DataFrame,
    period: Period,
    path: str,
    fields: Sequence[str] = SMALL_FIELDS,
) -> DataFrame:
    """Write ``fields`` of the readings from ``devices`` in ``period`` as one ``<batch_name>.csv`` per device.

    Each batch is overwritten, even if it is now empty. Batches for other devices and periods in ``path``
    are left unchanged. Returns the exported batches, read back from ``path``.
    """
    batch = batch_name("cloud_device_id", F.lit(period.start), F.lit(period.end))
    source_file = F.concat(batch, F.lit(".csv")).alias("source_file")
    batches = devices.select(batch.alias("batch_name"), source_file).dropna().distinct()
    export_df = nan_to_null(
        select_fields(filter_by_period(readings, period, devices), fields)
    )
    write_csv_files(
        export_df.select(source_file, "*"), batches, path, export_df.columns
    )
    combined_text = F.concat_ws(
        "", *(name for name, data_type in export_df.dtypes if data_type == "string")
    )
    multiline_files = export_df.filter(
        combined_text.contains("\n") | combined_text.contains("\r")
    ).select(source_file)
    written = read_csv_files(
        readings.sparkSession, path, "*.csv", export_df.schema, multiline_files
    )
    return written.join(batches, "source_file").select("batch_name", *export_df.columns)


def export_in_time_order(readings: DataFrame, path: str) -> DataFrame:
    """Write all readings as CSV, globally sorted by timestamp in file name order, and return them.

    The sort is stable and puts null timestamps last. Adds ``position`` and the calendar string columns.
    """
    order_by = [F.asc_nulls_last("timestamp"), *ROW_ID_COLUMNS]
    numbered = with_global_row_number(nan_to_null(readings), order_by).select(
        "position", *readings.columns
    )
    export_df = numbered.withColumns(calendar_columns())
    write_table(export_df, path, "csv")
    return export_df


def archive_generations(
    readings: DataFrame, legacy_readings: DataFrame, path: str
) -> DataFrame:
    """Write current and legacy readings as one table partitioned by ``reading_date`` (null for null timestamps)."""
    combined = union_by_name(
        readings.selectExpr("'current' AS generation", "*"),
        legacy_readings.selectExpr("'legacy' AS generation", "*"),
    )
    return write_partitioned(
        nan_to_null(combined).withColumn("reading_date", utc_date()),
        path,
        "reading_date",
    )

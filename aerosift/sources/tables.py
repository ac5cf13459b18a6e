"""Readers for stored tables: Parquet inputs with their declared schemas, and CSV tables written by jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerosift.schema import CORE_MEASURES, MEASURES, REGISTRY_TYPES


def _double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


_BASE_READING_SCHEMA = (
    "serial bigint, timestamp timestamp, source_file string, row_idx bigint, fetched_at timestamp, "
    "latitude double, longitude double, is_indoor boolean"
)

SCHEMAS = {
    "readings": (
        f"{_BASE_READING_SCHEMA}, is_public boolean, cloud_account_id string, cloud_device_id string, model string, "
        f"{_double_columns_ddl(MEASURES)}"
    ),
    "legacy_readings": f"{_BASE_READING_SCHEMA}, site_name string, {_double_columns_ddl(CORE_MEASURES)}, device_status int",
    "telemetry_payloads": (
        "source_file string, cloud_device_id string, start_date timestamp, end_date timestamp, "
        "fetched_at timestamp, body binary"
    ),
    "legacy_files": "source_file string, fetched_at timestamp, body string",
    "csv_files": "source_file string, kind string, body string",
    "listing_files": "dev_email string, fetched_at timestamp, body string",
    "device_listings": (
        "entry_id bigint, dev_email string, listed_at timestamp, account_id string, device_id string, "
        "model string, serial string, metadata struct<friendlyName: string, is_public: boolean, "
        "is_indoor: boolean, longitude: double, latitude: double>, status string, created_at timestamp, "
        "created_by string, updated_at timestamp, updated_by string"
    ),
    "device_registry": ", ".join(
        f"{name} {data_type}" for name, data_type in REGISTRY_TYPES.items()
    ),
    "places": "place_id bigint, latitude double, longitude double, city string, country string, country_code string",
    "calibrations": "site_name string, slope double, intercept double",
    "serial_countries": "serial bigint, country string",
    "monitor_hours": "site_name string, hour_start timestamp, ref_pm25 double",
}

# An empty cell is null and a quoted empty cell is the empty string. Spark only distinguishes the two if
# nullValue is non-empty, so it is set to a sentinel that never occurs in the data.
CSV_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "nullValue": "\0null\0",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of table ``name``."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV table that has a header row and the columns of ``schema``, in that order."""
    return (
        spark.read.schema(schema)
        .option("timeZone", "UTC")
        .csv(path, **CSV_READ_OPTIONS)
    )

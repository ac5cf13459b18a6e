"""Date ranges and input helpers shared by the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aerosift.functions.clock import Period
from aerosift.operators.hourly import aggregate_legacy_level1_hourly, level1_hourly
from aerosift.sinks.files import write_files
from aerosift.sources.files import read_files
from aerosift.sources.tables import read_table

# Default download periods for current-generation and legacy devices.
DOWNLOAD_PERIOD = Period(
    datetime(2022, 12, 2, 15, tzinfo=UTC), datetime(2022, 12, 22, 15, tzinfo=UTC)
)
LEGACY_DOWNLOAD_PERIOD = Period(
    datetime(2022, 5, 1, tzinfo=UTC), datetime(2022, 9, 2, 5, tzinfo=UTC)
)


def restore_folder(files: DataFrame, folder: str, name_pattern: str = "*") -> DataFrame:
    """Write a table of stored files to ``folder`` and read back those matching ``name_pattern``."""
    write_files(files, folder)
    return read_files(files.sparkSession, folder, name_pattern)


def build_level1_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Level 1 hourly table from the stored readings."""
    return level1_hourly(read_table(spark, data_dir, "readings"))


def build_legacy_level1_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Level 1 hourly table from the stored legacy readings."""
    return aggregate_legacy_level1_hourly(
        read_table(spark, data_dir, "legacy_readings")
    )

"""Parsers for legacy downloads and the merged raw table built from them.

A legacy file has seven ``key,value`` metadata lines, an empty line, a row of column names, a row of units
and then one line per reading. Values are never quoted.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.clock import shift_time
from aerosift.functions.gaps import modal_gap_minutes
from aerosift.functions.names import file_name
from aerosift.functions.parsing import (
    blank_to_null,
    non_empty_lines_after,
    split_lines,
    to_flag,
    to_legacy_time,
    to_number,
    to_whole_number,
)
from aerosift.functions.text import quoted
from aerosift.operators.selection import parse_numbers
from aerosift.schema import (
    CORE_MEASURES,
    LEGACY_HEADERS,
    LEGACY_MODEL_PREFIX,
    LEGACY_PREAMBLE,
    LEGACY_TABLE_COLUMNS,
    POSITION_COLUMNS,
    ROW_ID_COLUMNS,
    format_header_label,
)
from aerosift.sources.csv_files import explode_by_header
from aerosift.sources.tables import CSV_READ_OPTIONS

RAW_COLUMNS = (
    *ROW_ID_COLUMNS,
    "serial",
    "country",
    "site_name",
    "timestamp",
    "longitude",
    "latitude",
    "is_indoor",
    *CORE_MEASURES,
    "device_status",
    "cadence_min",
)

_HEADER_ROW = len(LEGACY_PREAMBLE) + 1
_TABLE_HEADER_NAMES = {
    column: LEGACY_HEADERS[column][0] for column in LEGACY_TABLE_COLUMNS
}


def model_glob(model_prefix: str = LEGACY_MODEL_PREFIX) -> str:
    """Return the glob that matches one model's files. File names start with the serial."""
    return f"{model_prefix}*.csv"


def matches_model(model_prefix: str = LEGACY_MODEL_PREFIX) -> Column:
    """Return whether ``source_file`` matches :func:`model_glob`."""
    name = file_name("source_file")
    return name.startswith(model_prefix) & name.endswith(".csv")


def _split_cells(line: Column) -> Column:
    return F.split(line, ",")


def split_file_sections(files: DataFrame) -> DataFrame:
    """Split each file into its metadata values, its ``header`` and ``units`` cells and its non-empty ``rows``."""
    lines = F.col("lines")
    # Split on the first comma only, so that site names may contain commas.
    metadata = [
        blank_to_null(F.get(F.split(F.get(lines, idx), ",", 2), 1)).alias(key)
        for idx, key in enumerate(LEGACY_PREAMBLE)
    ]
    sections = files.select(
        "source_file", split_lines(F.col("body")).alias("lines")
    ).select(
        "source_file",
        *metadata,
        _split_cells(F.get(lines, _HEADER_ROW)).alias("header"),
        _split_cells(F.get(lines, _HEADER_ROW + 1)).alias("units"),
        non_empty_lines_after(lines, _HEADER_ROW + 2).alias("rows"),
    )
    return sections.withColumnRenamed("friendlyName", "site_name")


def parse_legacy_files(
    files: DataFrame,
    extra_columns: Mapping[str, str] | None = None,
    spread: bool = False,
) -> DataFrame:
    """Build the raw table: one row of strings per reading, with its file's metadata and ``cadence_min``.

    ``extra_columns`` maps additional header names to their units; they are output as ``name (unit)``.
    Cadence is computed while each file is still a single row. There is no shuffle unless ``spread`` is set,
    which reduces skew from huge files.
    """
    extra_headers = {
        format_header_label(name, unit): name
        for name, unit in (extra_columns or {}).items()
    }
    time_idx = (
        F.array_position("header", _TABLE_HEADER_NAMES["timestamp"]).cast("int") - 1
    )
    time_cells = F.transform("rows", lambda line: F.get(_split_cells(line), time_idx))
    times = F.array_compact(
        F.transform(time_cells, lambda text: F.unix_micros(to_legacy_time(text)))
    )
    tables = (
        split_file_sections(files)
        .withColumn("times", F.sort_array(F.array_distinct(times)))
        .withColumns(
            {
                "cadence_min": modal_gap_minutes("times"),
                "country": F.lit(None).cast("string"),
            }
        )
        .drop("device_id", "model", "units", "times")
    )
    rows = explode_by_header(
        tables, {**_TABLE_HEADER_NAMES, **extra_headers}, _split_cells, spread
    )
    return rows.select(*RAW_COLUMNS, *map(quoted, extra_headers))


def _cast_serial() -> Column:
    return F.coalesce(to_whole_number(F.col("serial")), F.lit(0)).alias("serial")


def get_first_reading_metadata(files: DataFrame) -> DataFrame:
    """Return the Level 0 serial and position of each file's first reading, taken from the metadata lines alone."""
    non_empty_files = split_file_sections(files).filter(F.size("rows") > 0)
    position = (to_number(F.col(name)).alias(name) for name in POSITION_COLUMNS)
    return non_empty_files.select(
        "source_file", F.lit(0).alias("row_idx"), _cast_serial(), *position
    )


def cast_raw_table(raw: DataFrame, clock_offset: timedelta = timedelta(0)) -> DataFrame:
    """Cast the raw table to Level 0 types and add ``clock_offset`` to its timestamps. An unknown serial becomes 0."""
    typed = raw.withColumns(
        {
            "serial": _cast_serial(),
            "timestamp": shift_time(to_legacy_time(F.col("timestamp")), clock_offset),
            "is_indoor": to_flag(F.col("is_indoor")),
            "device_status": to_whole_number(F.col("device_status"), "int"),
        }
    )
    return parse_numbers(typed, POSITION_COLUMNS + CORE_MEASURES)


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw table from CSV files that all start with the same header row and unit row.

    Known columns are resolved by name, and others are labelled ``name (unit)``. If the table has no row lineage
    (``row_idx``), rows are identified by their input file and a generated ID.
    """
    csv_rows = spark.read.csv(path, **CSV_READ_OPTIONS)
    units = csv_rows.first() or [None] * len(csv_rows.columns)
    renames = {name: column for column, (name, _) in LEGACY_HEADERS.items()}
    table = csv_rows.toDF(
        *(
            renames.get(name, format_header_label(name, unit))
            for name, unit in zip(csv_rows.columns, units)
        )
    )

    defaults = {
        name: F.lit(None).cast("string")
        for name in RAW_COLUMNS
        if name not in table.columns
    }
    if "row_idx" in defaults:
        defaults |= {
            "source_file": F.input_file_name(),
            "row_idx": F.monotonically_increasing_id(),
        }
    is_unit_row = F.array(*map(quoted, table.columns)) == F.lit(list(units)).cast(
        "array<string>"
    )
    return (
        table.filter(~is_unit_row)
        .withColumns(defaults)
        .withColumns(
            {
                "row_idx": F.col("row_idx").cast("long"),
                "cadence_min": to_number(F.col("cadence_min")),
            }
        )
        .select(*map(quoted, dict.fromkeys([*RAW_COLUMNS, *table.columns])))
    )


def audit_files(files: DataFrame, model_prefix: str = LEGACY_MODEL_PREFIX) -> DataFrame:
    """Report each file's device, its counts of readings, ragged rows and missing columns, and a ``verdict``."""
    header = F.coalesce("header", F.array())
    verdict = (
        F.when(~matches_model(model_prefix), "not_selected")
        .when(~F.array_contains(header, _TABLE_HEADER_NAMES["timestamp"]), "no_table")
        .when(F.size("rows") == 0, "no_readings")
        .when(F.isnull("serial"), "no_serial")
        .otherwise("ok")
    )
    ragged_rows = F.filter(
        "rows", lambda line: F.size(_split_cells(line)) != F.size(header)
    )
    return split_file_sections(files).select(
        "source_file",
        "device_id",
        "serial",
        "site_name",
        F.size("rows").cast("long").alias("n_rows"),
        F.size(ragged_rows).cast("long").alias("n_ragged"),
        F.size(F.array_except(F.lit(list(_TABLE_HEADER_NAMES.values())), header)).alias(
            "n_missing_columns"
        ),
        verdict.alias("verdict"),
    )


def build_column_inventory(files: DataFrame) -> DataFrame:
    """List every column name and unit in the files that have a table, with its label and its file and row counts.

    This reveals columns that the merge would drop, and files that report in an unexpected unit.
    """
    tables = split_file_sections(files).filter(
        F.array_contains("header", _TABLE_HEADER_NAMES["timestamp"])
    )

    def normalize_header(name: Column, unit: Column) -> Column:
        return F.struct(
            name.alias("name"),
            F.when(~unit.startswith("Unnamed"), unit).otherwise("").alias("unit"),
        )

    pairs = F.inline(
        F.array_distinct(
            F.zip_with("header", F.coalesce("units", F.array()), normalize_header)
        )
    )
    label = F.when(F.col("unit") == "", F.col("name")).otherwise(
        F.format_string("%s (%s)", "name", "unit")
    )
    return (
        tables.select("header", "units", F.size("rows").alias("n_rows"))
        .select("n_rows", pairs)
        .filter("name != ''")
        .groupBy("name", "unit")
        .agg(F.count("*").alias("n_files"), F.sum("n_rows").alias("n_rows"))
        .withColumns(
            {
                "label": label,
                "is_merged": F.col("name").isin(*_TABLE_HEADER_NAMES.values()),
            }
        )
    )


def find_extra_columns(files: DataFrame, at_most: int = 200) -> dict[str, str]:
    """Map each header name that is not in the legacy schema to its most common unit.

    Raises ``ValueError`` if there are more than ``at_most``, which suggests corrupt headers.
    """
    unknown = build_column_inventory(files).filter(
        ~F.col("name").isin([name for name, _ in LEGACY_HEADERS.values()])
    )
    units = (
        unknown.groupBy("name")
        .agg(F.max_by("unit", F.struct("n_files", "unit")))
        .take(at_most + 1)
    )
    if len(units) > at_most:
        raise ValueError(f"the files have more than {at_most} unknown columns")
    return dict(sorted(units))

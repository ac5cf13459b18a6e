"""Parsers for CSV files whose columns differ from file to file.

Spark's CSV reader applies one header to a whole folder and maps cells by position, which would silently put
values in the wrong columns. These parsers resolve columns against each file's own header instead.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.functions.evaluation import let
from aerosift.functions.parsing import (
    blank_to_null,
    non_empty_lines_after,
    split_csv,
    split_lines,
    to_flag,
    to_time,
    to_whole_number,
)
from aerosift.functions.text import quoted
from aerosift.operators.selection import parse_numbers
from aerosift.schema import (
    FLAG_COLUMNS,
    LEGACY_LABELS,
    MEASURES,
    POSITION_COLUMNS,
    REGISTRY_TYPES,
    TELEMETRY_COLUMNS,
)
from aerosift.sources.files import explode_records


def explode_by_header(
    df: DataFrame,
    columns: Mapping[str, str],
    split_line: Callable[[Column], Column],
    spread: bool,
) -> DataFrame:
    """Explode each file's ``rows`` (lines) into rows of string columns, resolved against its ``header`` (cells).

    ``columns`` maps output columns to header names. Missing columns and empty cells become null, and
    ``row_idx`` is the zero-based row index within the file. The other columns of ``df`` are passed through.
    """
    passthrough_columns = [
        name for name in df.columns if name not in ("header", "rows")
    ]
    indices = F.transform(
        F.lit(list(columns.values())),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )

    def reorder_cells(cells: Column) -> Column:
        return F.transform("_places", lambda idx: blank_to_null(F.get(cells, idx)))

    column_exprs = [
        f"_cells[{idx}] AS {quoted(name)}" for idx, name in enumerate(columns)
    ]
    return (
        explode_records(
            df.withColumn("_places", indices).drop("header"), "rows", spread
        )
        .filter("row_idx IS NOT NULL")
        .withColumn("_cells", let(split_line(F.col("record")), reorder_cells))
        .selectExpr(*passthrough_columns, "row_idx", *column_exprs)
    )


def parse_csv_files(
    files: DataFrame,
    columns: Sequence[str],
    labels: Mapping[str, str] | None = None,
    spread: bool = False,
) -> DataFrame:
    """Parse CSV bodies with a header line into ``source_file``, ``row_idx`` and ``columns`` as strings.

    ``labels`` maps column names to header names where the two differ.
    """
    lines = F.col("lines")
    tables = files.select(
        "source_file", split_lines(F.col("body")).alias("lines")
    ).select(
        "source_file",
        split_csv(lines[0]).alias("header"),
        non_empty_lines_after(lines, 1).alias("rows"),
    )
    return explode_by_header(
        tables,
        {name: (labels or {}).get(name, name) for name in columns},
        split_csv,
        spread,
    )


def parse_telemetry_csv(files: DataFrame, spread: bool = False) -> DataFrame:
    """Parse per-device CSV files into typed Level 0 readings. Set ``spread`` to reduce skew from huge files."""
    converters = {
        "serial": to_whole_number,
        "timestamp": to_time,
        **dict.fromkeys(FLAG_COLUMNS, to_flag),
    }
    rows = parse_numbers(
        parse_csv_files(files, TELEMETRY_COLUMNS, spread=spread),
        POSITION_COLUMNS + MEASURES,
    )
    return rows.withColumns(
        {name: convert(F.col(name)) for name, convert in converters.items()}
    )


def parse_registry_csv(files: DataFrame) -> DataFrame:
    """Parse six-, eight- or nine-column registry files into the nine-column registry schema."""
    return parse_csv_files(files, list(REGISTRY_TYPES)).withColumns(
        {
            "serial_number": to_whole_number(F.col("serial_number")),
            "is_indoor": to_flag(F.col("is_indoor")),
        }
    )


def parse_calibration_csv(files: DataFrame) -> DataFrame:
    """Parse manually maintained calibration files with the columns ``Site Name``, ``Slope`` and ``Intercept``."""
    columns = ["site_name", "slope", "intercept"]
    return parse_numbers(
        parse_csv_files(files, columns, LEGACY_LABELS), columns[1:]
    ).select(*columns)


def parse_country_csv(files: DataFrame) -> DataFrame:
    """Parse manually maintained serial-to-country lookup files with the columns ``Serial Number`` and ``Country``."""
    rows = parse_csv_files(files, ["serial", "country"], LEGACY_LABELS)
    return rows.select(to_whole_number(F.col("serial")).alias("serial"), "country")

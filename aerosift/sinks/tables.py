"""Table writers.

Each writer overwrites previous output at its path, but raises if the path contains anything else. Most read the
table back and return it for downstream steps.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosift.functions.clock import utc_text
from aerosift.functions.text import flag_text, quoted
from aerosift.operators.ordering import row_index_in_partition
from aerosift.schema import clean_unit
from aerosift.session import small_file_settings
from aerosift.sources.tables import read_csv
from aerosift.storage.filesystem import find, has_content

TableFormat = Literal["parquet", "csv"]

CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    if has_content(spark, path) and not find(
        spark, path, "{_SUCCESS,_temporary,part-00000*}"
    ):
        raise FileExistsError(
            f"{path} is not the output of an earlier run and will not be replaced"
        )


def format_for_csv(df: DataFrame) -> DataFrame:
    """Format timestamps like ``2022-12-02 15:00:00`` (UTC) and booleans as ``True`` or ``False``."""
    formatters = {"timestamp": utc_text, "boolean": flag_text}
    return df.withColumns(
        {
            name: formatters[dtype](F.col(quoted(name)))
            for name, dtype in df.dtypes
            if dtype in formatters
        }
    )


def write_table(
    df: DataFrame,
    path: str,
    table_format: TableFormat = "parquet",
    order_by: Sequence[str] = (),
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite a table. With ``order_by``, rows are globally sorted when the files are read in name order.

    ``labels`` renames columns in the written files only.
    """
    spark = df.sparkSession
    _check_safe_to_overwrite(spark, path)
    sorted_df = df.orderBy(*order_by) if order_by else df
    renamed_df = sorted_df.toDF(
        *((labels or {}).get(name, name) for name in df.columns)
    )
    if table_format == "csv":
        format_for_csv(renamed_df).write.csv(
            path, mode="overwrite", header=True, **CSV_WRITE_OPTIONS
        )
        return read_csv(spark, path, renamed_df.schema).toDF(*df.columns)
    if table_format == "parquet":
        renamed_df.write.parquet(path, mode="overwrite")
        return spark.read.schema(renamed_df.schema).parquet(path).toDF(*df.columns)
    raise ValueError(f"unknown table format {table_format!r}")


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite a Parquet table partitioned by ``partition_column``. Large partitions are split into several files."""
    spark = df.sparkSession
    _check_safe_to_overwrite(spark, path)
    writer = df.hint("rebalance", partition_column).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)
    with small_file_settings(spark):
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_two_header_csv(
    df: DataFrame, path: str, headers: Mapping[str, tuple[str, str | None]]
) -> None:
    """Overwrite a CSV table in which every file starts with a row of names and a row of units.

    ``headers`` maps each column to its name and unit. Missing and ``Unnamed`` units are left blank.
    """
    _check_safe_to_overwrite(df.sparkSession, path)
    names, units = zip(*(headers[column] for column in df.columns))
    data_row = F.array(*(F.expr(f"string({quoted(column)})") for column in df.columns))
    unit_row = F.lit([clean_unit(unit) or None for unit in units])
    # Each task writes one file, so prepend the unit row to each partition.
    lines = (
        format_for_csv(df)
        .withColumn("_opens_file", row_index_in_partition() == 0)
        .select(
            F.explode(
                F.when(F.col("_opens_file"), F.array(unit_row, data_row)).otherwise(
                    F.array(data_row)
                )
            ).alias("cells")
        )
        .selectExpr(*(f"cells[{index}]" for index in range(len(names))))
    )
    writer = lines.toDF(*names).write.option("maxRecordsPerFile", 0)
    writer.csv(path, mode="overwrite", header=True, **CSV_WRITE_OPTIONS)

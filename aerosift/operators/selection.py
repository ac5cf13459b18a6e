"""Row and column selection, filtering and deduplication."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from aerosift.functions.clock import Period
from aerosift.functions.parsing import to_number
from aerosift.functions.text import quoted
from aerosift.operators.sizing import has_hot_key, compute_num_partitions
from aerosift.schema import POSITION_COLUMNS, READING_KEY, ROW_ID_COLUMNS


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column. Spark would otherwise rank NaN above every number."""
    double_columns = [
        field.name for field in df.schema if field.dataType == DoubleType()
    ]
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, null)") for name in double_columns}
    )


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string ``columns`` as finite doubles; any other value becomes null."""
    # Use a single array transform: with one expression per column, the generated method is too large for the JVM to compile.
    parsed_df = df.withColumn("_numbers", F.transform(F.array(*columns), to_number))
    return parsed_df.withColumns(
        {name: F.expr(f"_numbers[{i}]") for i, name in enumerate(columns)}
    ).drop("_numbers")


def drop_null_timestamps(df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp."""
    return df.filter("timestamp IS NOT NULL")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with ``aggregates`` computed over all of the key's rows.

    Uses an aggregation rather than a window, so duplicates are combined before the shuffle.
    Select the columns you need first: Spark cannot prune them through the aggregate.
    """
    return _keep_one_per_key(df, keys, order_by, F.min_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``. See :func:`keep_first`."""
    return _keep_one_per_key(df, keys, order_by, F.max_by, aggregates)


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*non_key_columns), F.struct(*order_by)).alias(
        "_winner"
    )
    grouped = df.groupBy(*keys).agg(
        selected_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns),
        *aggregates,
    )


def deduplicate(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first reading per sensor and timestamp, with its row id, ``columns`` and ``n_copies``.

    Counts ``readings`` first, so the number of rows sorted per task does not grow with the table.
    """
    df = nan_to_null(
        drop_null_timestamps(readings).select(*READING_KEY, *ROW_ID_COLUMNS, *columns)
    )
    # Pre-aggregate hot keys across many tasks to handle skew, at the cost of a second shuffle.
    partition_keys = (
        [*READING_KEY, *ROW_ID_COLUMNS] if has_hot_key(df, READING_KEY) else READING_KEY
    )
    return keep_first(
        df.repartition(compute_num_partitions(readings), *partition_keys),
        READING_KEY,
        ROW_ID_COLUMNS,
        n_copies=F.count("*"),
    )


def filter_by_period(
    readings: DataFrame, period: Period, devices: DataFrame | None = None
) -> DataFrame:
    """Filter readings to ``period`` and, optionally, to the ``cloud_device_id`` values in ``devices``."""
    filtered = readings.filter(period.contains())
    if devices is None:
        return filtered
    return filtered.join(
        devices.select("cloud_device_id"), "cloud_device_id", "left_semi"
    )


def filter_recent(readings: DataFrame, age_days: float, as_of: datetime) -> DataFrame:
    """Return the readings taken in the ``age_days`` days before ``as_of``."""
    return filter_by_period(readings, Period.ending_at(as_of, timedelta(days=age_days)))


def select_fields(readings: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Select the columns for a download's field list, always including the account id, device id and timestamp."""
    columns = ["cloud_account_id", "cloud_device_id", "timestamp"]
    for field in fields:
        columns.extend(POSITION_COLUMNS if field == "location" else [field])
    return readings.select(*dict.fromkeys(columns))


def flatten(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into top-level columns, named by joining each field path with ``separator``.

    Arrays and maps are left unchanged.
    """

    def iter_leaf_paths(
        schema: StructType, path: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*path, field.name))
            else:
                yield (*path, field.name)

    paths = list(iter_leaf_paths(df.schema, ()))
    names = [separator.join(path) for path in paths]
    if duplicate_names := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"separator {separator!r} gives several columns the names {duplicate_names}"
        )
    return df.select(*(".".join(map(quoted, path)) for path in paths)).toDF(*names)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Distributed row numbering that avoids sending a whole table or a skewed group to a single task.

Rows are range-partitioned on the full sort key and numbered within each partition. Per-partition
row counts then provide the offsets that make the numbering consecutive across partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.storage.scratch import checkpoint_partitions


def row_index_in_partition() -> Column:
    """Return the 0-based row index within a partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are resampled on every evaluation, so checkpoint the partitions before they are reused.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint_partitions(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": row_index_in_partition()}
        )
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str = "position"
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``. The result is sorted, so files written from it are too."""
    partitioned_df = _sort_into_partitions(df, order_by)
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return partitioned_df.withColumn(output_column, offset + F.col("_row")).drop(
        "_slice", "_row"
    )


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each non-null key, ordered by ``order_by``, and the key's ``group_size``."""
    partitioned_df = _sort_into_partitions(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("_n").over(group_window.orderBy("_slice"))
    offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_n"), F.max("_row").alias("_last_row"))
        .select(
            *keys,
            "_slice",
            (cumulative_count - F.col("_last_row")).alias("_offset"),
            F.sum("_n").over(group_window).alias("group_size"),
        )
    )
    row_number = (F.col("_row") + F.col("_offset")).cast("int").alias(output_column)
    return partitioned_df.join(offsets, [*keys, "_slice"]).select(
        *df.columns, row_number, "group_size"
    )

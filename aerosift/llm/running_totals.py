"""Running totals over arbitrarily large groups, using only the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMALL_GROUP = 256


def with_exclusive_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
    max_group_size: int,
) -> DataFrame:
    """Add a column ``name`` with the sum of ``value`` over the preceding rows in each group.

    The first ``order_by`` column must be a 64-bit hash, and the ``group_by`` columns must not be null. Large groups
    are split into hash ranges that are summed in parallel, then offset by the total of the preceding ranges.
    ``max_group_size`` does not affect the result; window partitions hold at most about its square root in rows.
    """
    if max_group_size <= SMALL_GROUP:
        return rows.withColumn(name, _exclusive_running_sum(value, group_by, order_by))
    range_keys = [*group_by, "_range"]
    range_bits = max_group_size.bit_length() // 2
    bucketed = rows.withColumn("_range", F.shiftright(order_by[0], 64 - range_bits))
    totals = bucketed.groupBy(*range_keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *range_keys,
        _exclusive_running_sum(F.col("_total"), group_by, ["_range"]).alias("_carried")
    )
    running_total = F.col("_carried") + _exclusive_running_sum(
        value, range_keys, order_by
    )
    return bucketed.join(offsets, range_keys).select(
        *rows.columns, running_total.alias(name)
    )


def _exclusive_running_sum(
    value: Column, group_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - value

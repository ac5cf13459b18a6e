"""Order-dependent operators on per-sensor time series.

The data can be heavily skewed towards one sensor, so no window here spans a whole series. Each operator
partitions by fixed time blocks, then merges the blocks using a few rows at their boundaries.
Inputs have one row per key and timestamp, so the block duration bounds the number of rows in a block.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerosift.functions.clock import floor_time, to_micros, micros_between
from aerosift.operators.sizing import compute_num_partitions

BLOCK_DURATION = timedelta(hours=6)


def runs(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    *,
    time: str = "timestamp",
    max_gap: timedelta | None = None,
    totals: Sequence[str] = (),
    keep: Column | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive rows with equal ``value_columns`` (gaps and islands, null-safe).

    Returns the keys, the values, ``first_seen``, ``last_seen``, ``n_points``, ``next_seen`` (the timestamp of
    the row after the run) and the sum of each column in ``totals``. A gap longer than ``max_gap``
    ends a run. ``keep`` filters the result, and is applied early to runs that lie inside one block.
    The partition count is based on the row count of ``df``; pass ``sized_like`` if that is cheaper to count.
    """
    num_partitions = compute_num_partitions(df if sized_like is None else sized_like)
    keep = F.lit(True) if keep is None else keep
    spans = df.select(
        *keys,
        *totals,
        floor_time(time, BLOCK_DURATION).alias("_part"),
        F.struct(*value_columns).alias("_value"),
        F.col(time).alias("first_seen"),
        F.col(time).alias("last_seen"),
        F.lit(None).cast("timestamp").alias("next_seen"),
        F.lit(1).alias("n_points"),
    )
    sum_columns = ["n_points", *totals]
    block_runs = _merge_adjacent_spans(
        spans, keys, sum_columns, max_gap, num_partitions
    ).filter(F.col("_at_edge") | keep)
    # Only the first and last run of each block can merge across blocks; the rest stay partitioned by block.
    regrouped = block_runs.withColumn(
        "_part", F.when(~F.col("_at_edge"), F.col("_part"))
    )
    return (
        _merge_adjacent_spans(regrouped, keys, sum_columns, max_gap, num_partitions)
        .filter(keep)
        .select(
            *keys, *value_columns, "first_seen", "last_seen", "next_seen", *sum_columns
        )
    )


def _merge_adjacent_spans(
    spans: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str],
    max_gap: timedelta | None,
    num_partitions: int,
) -> DataFrame:
    """Within each ``_part``, merge a span into the previous one if that has the same value and no ``next_seen``."""
    window = Window.partitionBy(*keys, "_part").orderBy("first_seen")
    previous_end = F.lag("last_seen").over(window)
    next_start = F.lead("first_seen").over(window)
    continues_run = F.lag("next_seen").over(window).isNull() & (
        F.lag("_value").over(window) == F.col("_value")
    )
    if max_gap is not None:
        continues_run &= micros_between(previous_end, "first_seen") <= to_micros(
            max_gap
        )
    flagged = spans.repartition(num_partitions, *keys, "_part").withColumns(
        {
            "_starts": F.when(continues_run, 0).otherwise(1),
            "_at_edge": previous_end.isNull() | next_start.isNull(),
            "_next": F.coalesce("next_seen", next_start),
        }
    )
    return (
        flagged.withColumn(
            "_run",
            F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_part", "_run", "_value")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max_by("_next", "first_seen").alias("next_seen"),
            F.max("_at_edge").alias("_at_edge"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .select("*", "_value.*")
    )


def with_surrounding_values(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    radius: int,
    time: str = "timestamp",
) -> DataFrame:
    """Add ``surrounding``: the non-null ``value_column`` values of each row and up to ``radius`` rows on each side."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(time)
    cross_block_window = Window.partitionBy(*keys).orderBy(time)

    def collect_surrounding(window: WindowSpec) -> Column:
        return F.array(
            *(
                F.lead(value_column, offset).over(window)
                for offset in range(-radius, radius + 1)
            )
        )

    def is_near_boundary(num_rows: int) -> Column:
        return F.isnull(F.lead(value_column, -num_rows).over(block_window)) | F.isnull(
            F.lead(value_column, num_rows).over(block_window)
        )

    flagged = df.withColumn("_block", floor_time(time, BLOCK_DURATION)).withColumns(
        {
            "surrounding": collect_surrounding(block_window),
            "_cut_short": is_near_boundary(radius),
            "_near_edge": is_near_boundary(2 * radius),
        }
    )
    # A window frame truncated by a block boundary only needs rows that are themselves near a boundary.
    boundary_rows = flagged.filter("_near_edge").withColumn(
        "surrounding", F.array_compact(collect_surrounding(cross_block_window))
    )
    return (
        flagged.filter("NOT _cut_short")
        .union(boundary_rows.filter("_cut_short"))
        .select(*df.columns, "surrounding")
    )


def with_earlier_max(
    df: DataFrame, keys: Sequence[str], value_column: str, time: str
) -> DataFrame:
    """Add ``earlier_max``: the running maximum of ``value_column`` per key over rows with an earlier ``time``."""
    block_keys = [*keys, "_block"]
    preceding_frame = (Window.unboundedPreceding, -1)
    block_df = df.withColumn("_block", floor_time(time, BLOCK_DURATION))
    prior_blocks_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    prior_blocks_max = block_df.groupBy(*block_keys).agg(
        F.max(F.max(value_column)).over(prior_blocks_window).alias("_carried")
    )
    in_block_max = F.max(value_column).over(
        Window.partitionBy(*block_keys).orderBy(time).rowsBetween(*preceding_frame)
    )
    return block_df.join(prior_blocks_max, block_keys).select(
        *df.columns, F.greatest(in_block_max, "_carried").alias("earlier_max")
    )

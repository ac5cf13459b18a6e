"""Logging intervals. A series' *cadence* is the most frequent gap between its distinct reading times.

Gaps are computed in timestamp order, so out-of-order files and duplicate readings do not affect the cadence.
Ties are broken by the smallest gap.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.clock import MINUTE, floor_time, hour_start, to_micros
from aerosift.functions.gaps import collect_distinct_times, compute_gap_counts
from aerosift.operators.joins import materialize_lookup, lookup_join
from aerosift.operators.selection import drop_null_timestamps
from aerosift.operators.series import BLOCK_DURATION
from aerosift.schema import FILE_KEY


def count_gaps(
    readings: DataFrame, keys: Sequence[str], block: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Count the gaps in each key's series, returning ``gap`` (microseconds), ``n_gaps`` and ``gap_end``.

    The series is split into time blocks that are counted separately, so a skewed key is spread over many
    tasks, and a gap length can occur in several rows. A gap that crosses a block boundary always
    has its own row, and only those rows have a ``gap_end``.
    """
    blocks = drop_null_timestamps(readings).groupBy(
        *keys, floor_time("timestamp", block).alias("block")
    )
    # Each block also yields one null gap, a placeholder for the gap since the previous block.
    block_gaps = (
        blocks.agg(collect_distinct_times().alias("times"))
        .withColumns(
            {
                "first": F.array_min("times"),
                "last": F.array_max("times"),
                "gaps": compute_gap_counts("times"),
            }
        )
        .select(*keys, "block", "first", "last", F.inline_outer("gaps"))
        .groupBy(*keys, "block", "first", "last", "gap")
        .agg(F.sum("n_gaps").alias("n_gaps"))
    )
    earlier_blocks = (
        Window.partitionBy(*keys)
        .orderBy("first")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return block_gaps.select(
        *keys,
        F.coalesce("gap", F.col("first") - F.max("last").over(earlier_blocks)).alias(
            "gap"
        ),
        "n_gaps",
        F.when(F.isnull("gap"), F.timestamp_micros("first")).alias("gap_end"),
    ).filter("gap IS NOT NULL")


def most_frequent_gap(count_column: str) -> Column:
    """Return an aggregate expression for the ``gap`` with the highest ``count_column``, or the smallest on ties."""
    return F.min_by("gap", F.struct(-F.col(count_column), "gap"))


def compute_cadences(readings: DataFrame, keys: Sequence[str] = FILE_KEY) -> DataFrame:
    """Compute ``cadence_min``, ``cadence_share``, ``max_gap_min`` and ``n_gaps`` for each key that has a gap."""
    histogram = (
        count_gaps(readings, keys).groupBy(*keys, "gap").agg(F.sum("n_gaps").alias("n"))
    )
    return histogram.groupBy(*keys).agg(
        (most_frequent_gap("n") / to_micros(MINUTE)).alias("cadence_min"),
        (F.max("n") / F.sum("n")).alias("cadence_share"),
        (F.max("gap") / to_micros(MINUTE)).alias("max_gap_min"),
        F.sum("n").alias("n_gaps"),
    )


def with_file_cadence(readings: DataFrame) -> DataFrame:
    """Add the ``cadence_min`` of each row's sensor and file, unless the column already exists."""
    if "cadence_min" in readings.columns:
        return readings
    return lookup_join(
        readings, compute_cadences(readings).select(*FILE_KEY, "cadence_min"), FILE_KEY
    )


def aggregate_by_file_hour(
    df: DataFrame,
    aggregates: Sequence[Column],
    cadence_readings: DataFrame,
    bands: Sequence[Column] = (),
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``aggregates`` over ``df`` per sensor, hour and file, with the file's ``cadence_min``.

    The cadence is computed from ``cadence_readings`` unless ``df`` already has one. It is joined after
    aggregation, so raw readings are not shuffled and each file contributes only a few rows per hour to the join.
    Results are also grouped by the low-cardinality ``bands`` and by ``extra_keys``, which may have any cardinality.
    """
    keys = [hour_start().alias("timestamp"), *bands, *extra_keys]
    if "cadence_min" in df.columns:
        return df.groupBy("serial", "cadence_min", *keys).agg(*aggregates)
    file_cadences = compute_cadences(cadence_readings).select(*FILE_KEY, "cadence_min")
    # With extra keys a large file can remain skewed after aggregation, so Spark must be able to split the join.
    lookup = materialize_lookup(file_cadences) if extra_keys else file_cadences
    return (
        df.groupBy(*FILE_KEY, *keys)
        .agg(*aggregates)
        .join(lookup, list(FILE_KEY), "left")
        .drop("source_file")
    )

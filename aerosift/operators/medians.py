"""Exact median selection for overlapping sensor groups, without enumerating the values of large groups.

A group (``circle``) is a union of patches. Each patch builds a histogram of its values. These are summed per group
to find the bucket containing the median, which is then subdivided. Individual values are fetched only once few
remain, so each iteration costs a group one row per patch instead of one per member.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosift.operators.selection import union_by_name
from aerosift.storage.scratch import materialize

_KEY_COLUMNS = ["circle", "timestamp"]
_BITS_PER_STEP = 5
_MAX_VALUES_TO_FETCH = 64


def find_middle_values(
    group_keys: DataFrame, circle_patches: DataFrame, patch_values: DataFrame
) -> DataFrame:
    """Return the value count ``n`` and three middle values for each ``circle`` and ``timestamp`` in ``group_keys``.

    ``middle0``, ``middle1`` and ``middle2`` are the values at 1-based rank ``n div 2`` and the next two ranks.
    ``circle_patches`` maps ``circle`` to ``patch``; ``patch_values`` has one row for each ``value`` of a ``patch``
    at a ``timestamp``.
    """
    value_counts = materialize(
        patch_values.groupBy("patch", "timestamp", "value").count()
    )
    patch_sizes = value_counts.groupBy("patch", "timestamp").agg(
        F.sum("count").alias("n")
    )
    group_sizes = (
        group_keys.join(circle_patches, "circle")
        .join(patch_sizes, ["patch", "timestamp"])
        .groupBy(_KEY_COLUMNS)
        .sum("n")
    )
    search_ranges = materialize(
        group_sizes.toDF(*_KEY_COLUMNS, "n").selectExpr(
            "*", "0L AS range", "0L AS below", "n AS inside"
        )
    )

    is_within_fetch_limit = F.col("inside") <= _MAX_VALUES_TO_FETCH
    fetched_dfs = [
        _fetch_values_in_range(
            search_ranges.filter(is_within_fetch_limit),
            circle_patches,
            value_counts.withColumn("range", F.lit(0)),
        )
    ]
    if not (search_ranges := search_ranges.filter(~is_within_fetch_limit)).isEmpty():
        ranked_df = materialize(_with_value_rank(value_counts))
        shift = ranked_df.agg(F.max("place")).first()[0].bit_length()
        while not search_ranges.isEmpty():
            bits = min(shift, _BITS_PER_STEP)
            shift -= bits
            bucketed_df = ranked_df.withColumn("range", F.shiftright("place", shift))
            search_ranges = materialize(
                _narrow_search_ranges(search_ranges, circle_patches, bucketed_df, bits)
            )
            is_done = is_within_fetch_limit | (shift == 0)
            fetched_dfs.append(
                _fetch_values_in_range(
                    search_ranges.filter(is_done), circle_patches, bucketed_df
                )
            )
            search_ranges = search_ranges.filter(~is_done)

    histogram = (
        union_by_name(*fetched_dfs)
        .groupBy(*_KEY_COLUMNS, "n", "below", "value")
        .agg(F.sum("count").alias("count"))
    )
    rank = F.col("below") + F.sum("count").over(
        Window.partitionBy(*_KEY_COLUMNS, "below").orderBy("value")
    )
    middle_aggs = (
        F.expr(f"min(if(rank >= n div 2 + {offset}, value, null)) AS middle{offset}")
        for offset in range(3)
    )
    return (
        histogram.withColumn("rank", rank).groupBy(*_KEY_COLUMNS, "n").agg(*middle_aggs)
    )


def _with_value_rank(value_counts: DataFrame) -> DataFrame:
    """Add ``place``, each value's 0-based dense rank per timestamp. Ranks bucket evenly for any distribution."""
    rank = F.row_number().over(Window.partitionBy("timestamp").orderBy("value")) - 1
    value_ranks = (
        value_counts.select("timestamp", "value").distinct().withColumn("place", rank)
    )
    return value_counts.join(value_ranks, ["timestamp", "value"])


def _fetch_values_in_range(
    search_ranges: DataFrame, circle_patches: DataFrame, bucketed_df: DataFrame
) -> DataFrame:
    joined_df = search_ranges.join(circle_patches, "circle").join(
        bucketed_df, ["patch", "timestamp", "range"]
    )
    return joined_df.select(*_KEY_COLUMNS, "n", "below", "value", "count")


def _narrow_search_ranges(
    search_ranges: DataFrame,
    circle_patches: DataFrame,
    bucketed_df: DataFrame,
    bits: int,
) -> DataFrame:
    """Split each search range into ``2^bits`` buckets and keep those containing one of the three middle ranks."""
    buckets = range(1 << bits)
    cumulative_counts = (
        F.expr(
            f"sum(if(range % {len(buckets)} <= {bucket}, count, 0)) AS up_to{bucket}"
        )
        for bucket in buckets
    )
    patch_histograms = bucketed_df.groupBy(
        "patch", "timestamp", F.shiftright("range", bits).alias("whole")
    ).agg(*cumulative_counts)
    joined_df = search_ranges.join(circle_patches, "circle").join(
        patch_histograms.withColumnRenamed("whole", "range"),
        ["patch", "timestamp", "range"],
    )
    group_histograms = joined_df.groupBy(search_ranges.columns).agg(
        F.array(*(F.sum(f"up_to{bucket}") for bucket in buckets)).alias("ends")
    )
    bucket_bounds = group_histograms.selectExpr(
        "*", "posexplode(ends) AS (part, end)"
    ).withColumn("start", F.expr("coalesce(get(ends, part - 1), 0)"))
    subranges = bucket_bounds.selectExpr(
        *_KEY_COLUMNS,
        "n",
        f"range * {len(buckets)} + part AS range",
        "below + start AS below",
        "end - start AS inside",
    )
    return subranges.filter(
        "inside > 0 AND below < n div 2 + 2 AND below + inside >= n div 2"
    )

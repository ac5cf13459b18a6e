"""Shuffle partition sizing by row count, for stages that sort.

Spark sizes tasks by compressed bytes. Readings take many times more space in a sort than on disk, so a task of the
default size would hold millions of rows and use gigabytes of memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000
_SAMPLES_PER_TASK = 100


def compute_num_partitions(rows: DataFrame) -> int:
    """Return a partition count that uses all cores and limits each partition to about ``ROWS_PER_TASK`` rows."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / ROWS_PER_TASK),
    )


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key exceeds ``ROWS_PER_TASK`` rows, e.g. when a sensor's clock is stuck."""
    sample = rows.select(*keys).sample(
        min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0), seed=0
    )
    return (
        not sample.groupBy(*keys)
        .count()
        .filter(F.col("count") > _SAMPLES_PER_TASK)
        .isEmpty()
    )

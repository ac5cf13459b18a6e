"""Replay historical data through a streaming job to backfill its tables or test a change."""

from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from aerosift.session import small_file_settings


def split_into_ordered_batches(
    df: DataFrame, column: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` roughly equal batches by ascending ``column``. Nulls go in the first batch."""
    is_timestamp = df.schema[column].dataType == TimestampType()
    numeric_value = F.unix_micros(column) if is_timestamp else F.col(column)
    probabilities = [i / n_batches for i in range(n_batches)]
    quantiles = (
        df.select(F.percentile_approx(numeric_value, probabilities, 1000)).first()[0]
        or [0] * n_batches
    )
    bounds = [
        F.timestamp_micros(F.lit(quantile)) if is_timestamp else F.lit(quantile)
        for quantile in quantiles[1:]
    ]
    bound_filters = [
        F.lit(True),
        *(F.isnotnull(column) & (F.col(column) >= bound) for bound in bounds),
        F.lit(False),
    ]
    return [
        df.filter(at_least_lower & ~at_least_upper)
        for at_least_lower, at_least_upper in pairwise(bound_filters)
    ]


def replay(
    batches: Iterable[DataFrame],
    land: Callable[[DataFrame], None],
    start: Callable[[], StreamingQuery],
) -> None:
    """Write each batch with ``land``, then resume the stream from its checkpoint and run it until it catches up."""
    for batch in batches:
        land(batch)
        with small_file_settings(batch.sparkSession):
            start().awaitTermination()

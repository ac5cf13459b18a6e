"""Partition layouts for stored tables, and filters for partition pruning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.functions.clock import utc_date

DATE_COLUMN, BUCKET_COLUMN = DAY_AND_BUCKET = ("reading_date", "bucket")

ROWS_PER_FOLDER = 5_000_000
_MAX_BUCKET_BITS = 12


def by_day_and_sensor(
    readings: DataFrame, sized_like: DataFrame | None = None, key: str = "serial"
) -> DataFrame:
    """Apply :func:`with_partition_columns`, then rebalance and sort to write a few sorted files per partition."""
    bucketed = with_partition_columns(readings, sized_like, key)
    return bucketed.hint("rebalance", *DAY_AND_BUCKET).sortWithinPartitions(
        *DAY_AND_BUCKET, key, "timestamp"
    )


def with_partition_columns(
    readings: DataFrame, sized_like: DataFrame | None = None, key: str = "serial"
) -> DataFrame:
    """Add the ``DAY_AND_BUCKET`` partition columns.

    Each write derives its bucket count from its largest daily row count. Pass ``sized_like`` to count a cheaper
    DataFrame instead. The ``2^n`` bucket IDs start at ``2^n``, so writes with different counts can share a table.
    """
    daily_counts = (
        (readings if sized_like is None else sized_like).groupBy(utc_date()).count()
    )
    max_daily_rows = daily_counts.agg(F.max("count")).first()[0] or 0
    n_buckets = 1 << min(
        (max_daily_rows // ROWS_PER_FOLDER).bit_length(), _MAX_BUCKET_BITS
    )
    return readings.withColumns(
        {DATE_COLUMN: utc_date(), BUCKET_COLUMN: _hash_bucket(F.col(key), n_buckets)}
    )


def build_partition_filter(readings: DataFrame, key: str = "serial") -> Column:
    """Build a filter that prunes a :func:`by_day_and_sensor` table to the dates and buckets of ``readings``."""
    # Collects at most one value per date and per bucket. Passing them as literals enables partition pruning.
    finest_bucket = _hash_bucket(F.col(key), 1 << _MAX_BUCKET_BITS)
    dates, finest_ids = readings.agg(
        F.collect_set(utc_date()), F.collect_set(finest_bucket)
    ).first()
    buckets = {
        (1 << bits) + finest_id % (1 << bits)
        for finest_id in finest_ids
        for bits in range(_MAX_BUCKET_BITS + 1)
    }
    return F.col(DATE_COLUMN).isin(dates) & F.expr(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets or [0]))})"
    )


def build_sensor_filter(serial: int) -> Column:
    """Build a filter for one sensor's rows in a :func:`by_day_and_sensor` table, scanning only its buckets."""
    serial_literal = F.lit(serial).cast("bigint")
    buckets = (
        _hash_bucket(serial_literal, 1 << bits) for bits in range(_MAX_BUCKET_BITS + 1)
    )
    return F.col(BUCKET_COLUMN).isin(*buckets) & (F.col("serial") == serial_literal)


def _hash_bucket(value: Column, n_buckets: int) -> Column:
    return (n_buckets + F.pmod(F.xxhash64(value), F.lit(n_buckets))).cast("int")


@dataclass(frozen=True)
class HashBuckets:
    """A layout that hash-partitions rows by ``key`` into ``count`` buckets, sorted by key within each file.

    Supports single-key lookups without creating a directory and a small file for each of millions of keys.
    """

    key: str
    count: int = 16

    @property
    def column(self) -> str:
        """The partition column name. It includes the bucket count, so a mismatched reader fails instead of misreading."""
        return f"bucket_of_{self.count}"

    def arrange(self, rows: DataFrame, sort_columns: Sequence[str] = ()) -> DataFrame:
        """Add the partition column and sort for writing. Skewed buckets are split across several files."""
        bucketed = rows.withColumn(self.column, self._of(F.col(self.key)))
        return bucketed.hint("rebalance", self.column).sortWithinPartitions(
            self.column, self.key, *sort_columns
        )

    def only(self, df: DataFrame, value: int | str) -> DataFrame:
        """Return the rows whose key equals ``value``, scanning only that key's bucket."""
        key_literal = F.lit(value).cast(df.schema[self.key].dataType)
        return df.filter(
            (F.col(self.column) == self._of(key_literal))
            & (F.col(self.key) == key_literal)
        )

    def _of(self, value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(self.count)).cast("int")

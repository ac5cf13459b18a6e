"""Lookup joins that measure the lookup table's size before choosing a join strategy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from aerosift.functions.text import quoted
from aerosift.storage.scratch import materialize

BROADCAST_SETTING = "spark.aerosift.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_ROW_OVERHEAD_BYTES = 32
_SIEVE_BITS = 1 << 25


def _estimate_size_bytes(df: DataFrame) -> int:
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    variable_size_exprs = [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return df.selectExpr(
        f"coalesce(sum({' + '.join([str(fixed_bytes), *variable_size_exprs])}), 0)"
    ).first()[0]


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Check whether ``copies`` times the estimated in-memory size of ``df`` is within the broadcast threshold."""
    return _estimate_size_bytes(df) * copies <= _get_broadcast_threshold(
        df.sparkSession
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a join hint based on its size. Assumes few rows per join key."""
    return with_join_hint(materialize(df))


def with_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized lookup table based on its estimated size.

    A small lookup is broadcast to avoid shuffling the other side. A larger one uses a shuffle hash join, which
    avoids sorting the other side, if its size per partition is within the same threshold, and a sort-merge join
    otherwise. For both shuffle joins, adaptive query execution splits skewed partitions. Spark can only do this
    when the lookup is materialized, not when an aggregate feeds the join directly.
    """
    spark = lookup_df.sparkSession
    size_bytes = _estimate_size_bytes(lookup_df)
    threshold = _get_broadcast_threshold(spark)
    if size_bytes <= threshold:
        return F.broadcast(lookup_df)
    fits_partitions = size_bytes <= threshold * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return lookup_df.hint("shuffle_hash" if fits_partitions else "merge")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the columns of ``lookup_df`` to ``rows``, which may be skewed on the join keys."""
    lookup_columns = [name for name in lookup_df.columns if name not in keys]
    return rows.join(materialize_lookup(lookup_df), list(keys), how).select(
        *map(quoted, rows.columns + lookup_columns)
    )


def split_by_key_bitmap(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with ``other_df`` on ``keys``.

    The keys of ``other_df`` are hashed into a fixed-size bitmap, which is broadcast to avoid shuffling ``rows``.
    Hash collisions cause false positives, so the possible matches still need an exact join. The false positive
    rate grows with the number of distinct keys.
    """

    def hash_to_word_and_mask(key_columns: list[Column]) -> tuple[Column, Column]:
        bit_index = F.pmod(F.xxhash64(*key_columns), F.lit(_SIEVE_BITS))
        return F.shiftright(bit_index, 6), F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
        )

    word_index, bit_mask = hash_to_word_and_mask(
        [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    bitmap_df = F.broadcast(
        other_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    word_index, bit_mask = hash_to_word_and_mask([F.col(key) for key in keys])
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(bitmap_df, is_set, "left_semi"), rows.join(
        bitmap_df, is_set, "left_anti"
    )

"""Array expressions for gaps between reading timestamps, and the 75% coverage rule based on them."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerosift.functions.clock import MINUTE, to_micros
from aerosift.functions.evaluation import let

# An hour is complete when its readings cover at least 75% of it.
MIN_COVERAGE = timedelta(minutes=45)


def collect_distinct_times(time: Column | str = "timestamp") -> Column:
    """Aggregate a group's distinct timestamps into an ascending array of epoch microseconds.

    Use only on groups that span a short time window. The window then bounds the array size
    (3,600 entries per hour at the services' one-second resolution) regardless of the row count.
    """
    return F.sort_array(F.collect_set(F.unix_micros(time)))


def compute_gaps(times: Column | str) -> Column:
    """Return the gap from each of the ascending ``times`` to the next, with null for the last."""
    return F.zip_with(
        times,
        F.slice(times, 2, F.size(times)),
        lambda time, next_time: next_time - time,
    )


def compute_gap_counts(times: Column | str) -> Column:
    """Return :func:`compute_gaps` as ``(gap, n_gaps)`` structs, merging gaps equal to the first (the common case)."""

    def count_gaps(gaps: Column) -> Column:
        def prepend_first_gap(other_gaps: Column) -> Column:
            other_counts = F.transform(
                other_gaps,
                lambda gap: F.struct(gap.alias("gap"), F.lit(1).alias("n_gaps")),
            )
            first_gap_count = F.size(gaps) - F.size(other_gaps)
            return F.array_prepend(
                other_counts,
                F.struct(gaps[0].alias("gap"), first_gap_count.alias("n_gaps")),
            )

        return let(
            F.coalesce(F.array_remove(gaps, gaps[0]), F.array()), prepend_first_gap
        )

    return let(compute_gaps(times), count_gaps)


def modal_gap_minutes(times: Column | str) -> Column:
    """Return the most frequent gap between ascending distinct ``times`` (smallest on ties), or null if none exists."""

    def update_mode(acc: Column, gap: Column) -> Column:
        count = F.when(gap == acc["gap"], acc["streak"] + 1).otherwise(1)
        mode = F.when(count > acc["longest"], gap).otherwise(acc["best"])
        max_count = F.greatest(count, acc["longest"])
        return F.struct(
            gap.alias("gap"),
            count.alias("streak"),
            mode.alias("best"),
            max_count.alias("longest"),
        )

    def compute_mode(gaps: Column) -> Column:
        initial_state = F.expr(
            "struct(bigint(null) AS gap, 0 AS streak, bigint(null) AS best, 0 AS longest)"
        )
        mode = F.aggregate(
            F.sort_array(F.array_compact(gaps)),
            initial_state,
            update_mode,
            lambda acc: acc["best"],
        )
        # Fast path: the first gap is usually the majority value, so the aggregation can be skipped.
        first_gap = F.get(gaps, 0)
        return F.when(
            F.size(F.array_remove(gaps, first_gap)) * 2 <= F.size(gaps), first_gap
        ).otherwise(mode)

    return let(compute_gaps(times), compute_mode) / to_micros(MINUTE)


def covers(
    n_rows: Column, cadence_min: Column, needed: timedelta = MIN_COVERAGE
) -> Column:
    """Check whether ``n_rows`` readings, ``cadence_min`` apart, cover ``needed``. False if the cadence is null.

    Compares whole microseconds so that coverage exactly at the threshold passes at any cadence.
    """
    return F.coalesce(
        n_rows * F.rint(cadence_min * to_micros(MINUTE)) >= to_micros(needed),
        F.lit(False),
    )

"""Sensor health reports: faults, outages, stuck values, spikes and relocations."""

from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.clock import (
    HOUR,
    MINUTE,
    Period,
    hour_start,
    to_micros,
    micros_between,
    utc_date,
)
from aerosift.functions.evaluation import with_optimization_barrier
from aerosift.functions.geo import is_valid_position
from aerosift.functions.status import has_case_error, has_pm_error
from aerosift.operators.cadence import compute_cadences, count_gaps, most_frequent_gap
from aerosift.operators.hourly import get_complete_hours
from aerosift.operators.ordering import with_group_row_number
from aerosift.operators.selection import (
    deduplicate,
    filter_by_period,
    nan_to_null,
    drop_null_timestamps,
)
from aerosift.operators.series import runs, with_surrounding_values
from aerosift.schema import (
    COUNT_COLUMNS,
    MASS_COLUMNS,
    PARTICLE_COLUMNS,
    POSITION_COLUMNS,
    READING_KEY,
)

# SQL predicates that match physically impossible readings. Each size fraction includes the smaller ones.
PHYSICAL_RULES = {
    "mass_out_of_order": " OR ".join(
        f"{smaller} > {larger}" for smaller, larger in combinations(MASS_COLUMNS, 2)
    ),
    "count_out_of_order": " OR ".join(
        f"{smaller} > {larger}" for smaller, larger in combinations(COUNT_COLUMNS, 2)
    ),
    "negative_particles": f"least({', '.join(PARTICLE_COLUMNS)}) < 0",
    "humidity_out_of_range": "rh NOT BETWEEN 0 AND 100",
}


def find_fault_episodes(legacy_readings: DataFrame) -> DataFrame:
    """Find runs of consecutive reading timestamps with a ``case`` or ``pm`` fault, and their recovery times."""
    fault_flags = (
        drop_null_timestamps(legacy_readings)
        .groupBy(*READING_KEY)
        .agg(F.max(has_case_error()).alias("case"), F.max(has_pm_error()).alias("pm"))
    )
    per_fault = fault_flags.unpivot(
        list(READING_KEY), ["case", "pm"], "fault", "is_faulty"
    )
    episodes = runs(
        per_fault,
        ["serial", "fault"],
        ["is_faulty"],
        keep=F.col("is_faulty"),
        sized_like=legacy_readings,
    )
    return episodes.selectExpr(
        "serial",
        "fault",
        "first_seen",
        "last_seen",
        "n_points",
        "next_seen AS recovered_at",
    )


def detect_outages(
    readings: DataFrame, min_gap: timedelta = HOUR, min_cadences: float = 3
) -> DataFrame:
    """Find gaps longer than both ``min_gap`` and ``min_cadences`` cadences, and count the missed readings."""
    # With a block size of min_gap, every outage is a gap between blocks and therefore has an end time.
    gaps = count_gaps(readings, ["serial"], block=min_gap)
    gap, cadence = F.col("gap"), F.col("cadence")
    return (
        gaps.withColumn(
            "n_equal", F.sum("n_gaps").over(Window.partitionBy("serial", "gap"))
        )
        .withColumn(
            "cadence", most_frequent_gap("n_equal").over(Window.partitionBy("serial"))
        )
        .filter((gap > to_micros(min_gap)) & (gap > cadence * min_cadences))
        .select(
            "serial",
            F.timestamp_micros(F.unix_micros("gap_end") - gap).alias("last_before"),
            F.col("gap_end").alias("first_after"),
            (gap / to_micros(MINUTE)).alias("gap_min"),
            (cadence / to_micros(MINUTE)).alias("cadence_min"),
            F.expr("gap div cadence - 1 AS n_missed"),
        )
    )


def compute_uptime(
    registry: DataFrame, readings: DataFrame, period: Period
) -> DataFrame:
    """Compute uptime over ``period`` for every device that is registered, reporting or both."""
    period_readings = filter_by_period(readings, period).filter(
        "cloud_device_id IS NOT NULL"
    )
    # Pad the period so that hours spanning its boundaries are checked for completeness on all their readings.
    complete_hours = get_complete_hours(
        filter_by_period(readings, Period(period.start - HOUR, period.end + HOUR))
    )
    device_counts = (
        period_readings.groupBy(
            "cloud_device_id", "serial", hour_start().alias("timestamp")
        )
        .count()
        .join(
            complete_hours.withColumn("is_complete", F.lit(True)),
            list(READING_KEY),
            "left",
        )
        .groupBy("cloud_device_id", "timestamp")
        .agg(F.sum("count").alias("n_rows"), F.max("is_complete").alias("is_complete"))
        .groupBy("cloud_device_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("hours_seen"),
            F.count_if("is_complete").alias("hours_complete"),
        )
    )
    metric_columns = ["n_rows", "hours_seen", "hours_complete"]
    state = (
        F.when(F.isnull("is_registered"), "unregistered")
        .when(F.isnull("n_rows"), "silent")
        .otherwise("reporting")
    )
    return (
        registry.selectExpr("cloud_device_id", "dev_email", "true AS is_registered")
        .join(device_counts, "cloud_device_id", "full")
        .select("cloud_device_id", state.alias("state"), "dev_email", *metric_columns)
        .fillna(0, metric_columns)
        .withColumn("uptime", F.col("hours_complete") / (period.length / HOUR))
    )


def detect_cadence_changes(readings: DataFrame) -> DataFrame:
    """Find the dates on which a sensor's cadence differs from its last known daily cadence."""
    daily_cadences = compute_cadences(
        readings.withColumn("reading_date", utc_date()), ["serial", "reading_date"]
    )
    sensor_window = Window.partitionBy("serial").orderBy("reading_date")
    return daily_cadences.select(
        "serial",
        "reading_date",
        "cadence_min",
        F.lag("reading_date").over(sensor_window).alias("previous_date"),
        F.lag("cadence_min").over(sensor_window).alias("previous_cadence_min"),
    ).filter("cadence_min != previous_cadence_min")


def detect_stuck_runs(
    readings: DataFrame,
    min_points: int = 6,
    min_duration: timedelta = 2 * HOUR,
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Find periods in which a sensor reported a constant PM2.5 value."""
    is_stuck = (
        F.isnotnull("mcpm2x5")
        & (F.col("n_points") >= min_points)
        & (micros_between("first_seen", "last_seen") >= to_micros(min_duration))
    )
    points = deduplicate(readings, ["mcpm2x5"])
    stuck_runs = runs(
        points,
        ["serial"],
        ["mcpm2x5"],
        max_gap=max_gap,
        keep=is_stuck,
        sized_like=readings,
    )
    return stuck_runs.selectExpr(
        "serial",
        "first_seen AS run_start",
        "last_seen AS run_end",
        "n_points",
        "mcpm2x5",
    )


def _array_median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    n = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(n - 1, 1))
        + F.get(sorted_values, F.shiftright(n, 1))
    ) / 2


def detect_spikes(
    readings: DataFrame,
    half_window: int = 5,
    min_deviation: float = 50,
    min_mads: float = 5,
) -> DataFrame:
    """Detect PM2.5 spikes using a Hampel filter with ``half_window`` readings on each side.

    A spike differs from the local median by more than both ``min_deviation`` and ``min_mads`` median absolute
    deviations.
    """
    points = (
        deduplicate(readings, ["mcpm2x5"])
        .filter("mcpm2x5 IS NOT NULL")
        .select(*READING_KEY, "mcpm2x5")
    )
    median = F.col("local_median")
    deviation = F.abs(F.col("mcpm2x5") - median)
    window_deviations = F.transform("surrounding", lambda value: F.abs(value - median))
    return (
        with_surrounding_values(points, ["serial"], "mcpm2x5", half_window)
        .filter(F.array_max("surrounding") - F.array_min("surrounding") > min_deviation)
        .withColumn(
            "local_median",
            with_optimization_barrier(_array_median(F.col("surrounding"))),
        )
        .filter(deviation > min_deviation)
        .withColumn(
            "local_mad", with_optimization_barrier(_array_median(window_deviations))
        )
        .filter(deviation > F.col("local_mad") * min_mads)
        .drop("surrounding")
    )


def summarise_rule_violations(readings: DataFrame) -> DataFrame:
    """Summarise ``PHYSICAL_RULES`` violations per sensor and rule: count, share of rows, and first and last time."""

    def aggregate_violations(rule: str, predicate: str) -> Column:
        time_bounds = (
            F.expr(f"{agg_func}(if({predicate}, timestamp, null))")
            for agg_func in ("min", "max")
        )
        return F.struct(F.lit(rule), F.expr(f"count_if({predicate})"), *time_bounds)

    by_rule = F.array(
        *(aggregate_violations(*rule) for rule in PHYSICAL_RULES.items())
    ).alias("by_rule")
    sensor_stats = (
        nan_to_null(readings)
        .groupBy("serial")
        .agg(F.count("*").alias("n_all"), by_rule)
    )
    rule_stats = sensor_stats.select(
        "*", F.inline("by_rule").alias("rule", "n_rows", "first_seen", "last_seen")
    )
    columns = [
        "serial",
        "rule",
        "n_rows",
        "n_rows / n_all AS share",
        "first_seen",
        "last_seen",
    ]
    return rule_stats.filter("n_rows > 0").selectExpr(*columns)


def find_location_periods(readings: DataFrame) -> DataFrame:
    """Find and number each sensor's periods at one position, to distinguish calibration placements from deployments."""
    points = deduplicate(
        readings.filter(is_valid_position()), [*POSITION_COLUMNS, "is_indoor"]
    )
    points = points.withColumn("n_indoor", F.expr("if(is_indoor, 1, 0)"))
    periods = runs(
        points, ["serial"], POSITION_COLUMNS, totals=["n_indoor"], sized_like=readings
    )
    numbered = with_group_row_number(periods, ["serial"], ["first_seen"], "stint_no")
    return numbered.select(
        "serial",
        "stint_no",
        *POSITION_COLUMNS,
        "first_seen",
        "last_seen",
        "n_points",
        "n_indoor",
    )

"""Data quality reports on downloaded readings and the impact of quality assurance rules."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.clock import DAY, HOUR, to_micros, micros_between
from aerosift.functions.gaps import covers
from aerosift.functions.status import (
    has_case_error,
    highest_cap_exceeded,
    mass_cap,
    has_pm_error,
)
from aerosift.operators.cadence import compute_cadences, aggregate_by_file_hour
from aerosift.operators.hourly import compute_hourly_coverage
from aerosift.operators.joins import lookup_join
from aerosift.operators.quality import mask_faults
from aerosift.operators.selection import keep_first, nan_to_null, drop_null_timestamps
from aerosift.operators.series import with_earlier_max
from aerosift.schema import (
    ARRIVAL_ORDER,
    CORE_MEASURES,
    FILE_KEY,
    MASS_COLUMNS,
    MEASURES,
    READING_KEY,
    ROW_ID_COLUMNS,
)


def compute_file_regularity(
    readings: DataFrame, rows_per_block: int = 100_000
) -> DataFrame:
    """Compute the cadence, interval regularity and number of backward timestamp jumps per sensor and file.

    Row order is checked within blocks of ``rows_per_block`` rows and then across block boundaries, so large
    files are processed in parallel.
    """

    def previous_non_null(
        column: str, partition_cols: list[str], order_col: str
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(column, ignorenulls=True).over(preceding_window)

    timestamped_row_idx = F.when(F.isnotnull("timestamp"), F.col("row_idx"))
    block_stats = (
        readings.withColumn("block", F.floor(F.col("row_idx") / rows_per_block))
        .withColumn(
            "steps_back",
            F.col("timestamp")
            < previous_non_null("timestamp", [*FILE_KEY, "block"], "row_idx"),
        )
        .groupBy(*FILE_KEY, "block")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("steps_back").alias("n_backward"),
            F.min_by("timestamp", timestamped_row_idx).alias("opening_time"),
            F.max_by("timestamp", timestamped_row_idx).alias("closing_time"),
        )
    )
    file_stats = (
        block_stats.withColumn(
            "steps_back",
            F.col("opening_time")
            < previous_non_null("closing_time", [*FILE_KEY], "block"),
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_backward") + F.count_if("steps_back")).alias("n_backward"),
            F.least(F.count("opening_time"), F.lit(1)).alias("n_first_times"),
        )
    )
    return file_stats.join(
        compute_cadences(readings), list(FILE_KEY), "left"
    ).selectExpr(
        *FILE_KEY,
        "n_rows",
        "n_first_times + coalesce(n_gaps, 0) AS n_times",
        "cadence_min",
        "cadence_share",
        "max_gap_min",
        "n_backward",
    )


def summarise_download_overlaps(readings: DataFrame) -> DataFrame:
    """Count the readings in each file that are new, unchanged duplicates, revised, missing a timestamp or late.

    The first row to arrive for a sensor and timestamp is new. A new reading is also late if an
    earlier download for that sensor contained a later timestamp.
    """
    measurements = nan_to_null(readings).select(
        *READING_KEY, *ARRIVAL_ORDER, F.struct(*CORE_MEASURES).alias("measured")
    )
    first_arrivals = keep_first(
        drop_null_timestamps(measurements),
        READING_KEY,
        ARRIVAL_ORDER,
        has_copies=F.count("*") > 1,
    )
    originals = first_arrivals.filter("has_copies").select(
        *READING_KEY, F.struct(*ROW_ID_COLUMNS, "measured").alias("original")
    )
    is_duplicate = F.expr(
        "source_file != original.source_file OR row_idx != original.row_idx"
    )
    kind = (
        F.when(F.isnull("timestamp"), "untimed")
        .when(
            is_duplicate & (F.col("measured") == F.col("original.measured")), "repeated"
        )
        .when(is_duplicate, "revised")
        .otherwise("new")
    )
    classified = lookup_join(measurements, originals, READING_KEY).withColumn(
        "kind", kind
    )

    downloads = (
        drop_null_timestamps(readings)
        .groupBy("serial", "fetched_at")
        .agg(F.max("timestamp").alias("newest"))
    )
    high_water_marks = with_earlier_max(
        downloads, ["serial"], "newest", time="fetched_at"
    ).drop("newest")
    counts = [
        F.expr(f"count_if(kind = '{name}') AS n_{name}")
        for name in ("new", "repeated", "revised", "untimed")
    ]
    n_late = F.expr("count_if(kind = 'new' AND timestamp < earlier_max) AS n_late")
    file_groups = lookup_join(
        classified, high_water_marks, ["serial", "fetched_at"]
    ).groupBy("source_file")
    return file_groups.agg(F.count("*").alias("n_rows"), *counts, n_late)


def detect_clock_faults(
    readings: DataFrame, max_age: timedelta = 365 * DAY, max_lead: timedelta = HOUR
) -> DataFrame:
    """Find files with implausible timestamps, which would otherwise produce spurious hourly rows and outages.

    The fault is ``reset`` if a timestamp is more than ``max_age`` before ``fetched_at``, and ``ahead`` if it is
    more than ``max_lead`` after ``fetched_at``.
    """
    age_micros = micros_between("timestamp", "fetched_at")
    fault = F.when(age_micros > to_micros(max_age), "reset").when(
        age_micros < -to_micros(max_lead), "ahead"
    )
    return (
        readings.filter(fault.isNotNull())
        .groupBy(*FILE_KEY, fault.alias("fault"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
        )
    )


def profile_fields(readings: DataFrame) -> DataFrame:
    """Profile each measure by sensor model: row, non-null, negative and sensor counts, plus min, max and mean."""
    value = F.col("value")
    unpivoted = nan_to_null(readings).select(
        "model", "serial", F.posexplode(F.array(*MEASURES)).alias("number", "value")
    )
    sensor_stats = unpivoted.groupBy("model", "number", "serial").agg(
        F.count("*").alias("n_rows"),
        F.count(value).alias("n_present"),
        F.count_if(value < 0).alias("n_negative"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(value).alias("total"),
    )
    return sensor_stats.groupBy(
        "model", F.get(F.lit(list(MEASURES)), "number").alias("measure")
    ).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_present", "n_negative")),
        F.count("total").alias("n_serials"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.try_divide(F.sum("total"), F.sum("n_present")).alias("mean_value"),
    )


def compare_completeness_rules(readings: DataFrame) -> DataFrame:
    """Check each sensor-hour's completeness by hourly cadence (with and without duplicates) and by file cadence."""
    hourly_groups = aggregate_by_file_hour(
        drop_null_timestamps(readings), [F.count("*")], readings
    ).groupBy(*READING_KEY)
    coverage = compute_hourly_coverage(readings).join(
        hourly_groups.agg(F.max("cadence_min").alias("longest_file_cadence")),
        list(READING_KEY),
    )
    n_rows = F.col("n_rows")
    hour_cadence = F.col("hour_cadence_min")
    completeness_checks = {
        "passes_current": covers(n_rows, hour_cadence),
        "passes_distinct": covers(F.col("n_times"), hour_cadence),
        "passes_legacy": covers(n_rows, F.col("longest_file_cadence")),
    }
    return coverage.withColumns(completeness_checks).drop("longest_file_cadence")


def summarise_qa_losses(legacy_readings: DataFrame) -> DataFrame:
    """Count flagged and capped readings, and the hours retained at each processing level, per legacy sensor.

    An hour passes the file-cadence completeness rule if its row with the longest cadence does, so there is
    no need to build the hourly tables.
    """
    is_valid = F.isnotnull("mcpm1x0") & F.isnotnull("timestamp")
    flags = {
        "n_rows": F.lit(True),
        "n_untimed": F.isnull("timestamp"),
        "n_case_error": has_case_error(),
        "n_pm_error": has_pm_error(),
    }
    counts = [
        F.count_if(flag).alias(name)
        for name, flag in {**flags, "n_valid": is_valid}.items()
    ]
    exceeded_cap = highest_cap_exceeded(f"greatest({', '.join(MASS_COLUMNS)})").alias(
        "above"
    )
    partial_counts = aggregate_by_file_hour(
        mask_faults(legacy_readings), counts, legacy_readings, [exceeded_cap]
    )

    hourly_stats = partial_counts.groupBy(*READING_KEY).agg(
        *(F.sum(name).alias(name) for name in flags),
        F.sum(F.when(F.col("above") >= mass_cap(), F.col("n_rows")).otherwise(0)).alias(
            "n_capped"
        ),
        covers(F.expr("sum(n_rows - n_untimed)"), F.max("cadence_min")).alias(
            "in_level0"
        ),
        covers(
            F.sum("n_valid"), F.expr("max(if(n_valid > 0, cadence_min, null))")
        ).alias("in_level1"),
    )
    return hourly_stats.groupBy("serial").agg(
        *(F.sum(name).alias(name) for name in [*flags, "n_capped"]),
        F.count("timestamp").alias("hours_seen"),
        F.count_if("in_level0").alias("hours_level0"),
        F.count_if("in_level1").alias("hours_level1"),
    )

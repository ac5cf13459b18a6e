"""Row-level quality assurance. Values are set to null or capped without dropping rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.functions.status import (
    CAP_TIERS,
    CapTiers,
    has_case_error,
    mass_cap,
    has_pm_error,
)
from aerosift.operators.cadence import with_file_cadence
from aerosift.operators.selection import nan_to_null
from aerosift.schema import CLIMATE_COLUMNS, MASS_COLUMNS, PARTICLE_COLUMNS


def mask_case_errors(readings: DataFrame) -> DataFrame:
    """Set temperature and humidity to null where the status reports a case error."""
    return _mask_where(readings, has_case_error(), CLIMATE_COLUMNS)


def mask_pm_errors(readings: DataFrame) -> DataFrame:
    """Set mass, counts and particle size to null where the status reports a particle sensor error."""
    return _mask_where(readings, has_pm_error(), PARTICLE_COLUMNS)


def _mask_where(
    readings: DataFrame, is_faulty: Column, columns: Sequence[str]
) -> DataFrame:
    is_valid = ~is_faulty
    return readings.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in columns}
    )


def cap_by_cadence(
    readings: DataFrame,
    columns: Sequence[str] = MASS_COLUMNS,
    tiers: CapTiers = CAP_TIERS,
) -> DataFrame:
    """Cap values at the limit for each row's ``cadence_min``, preserving nulls."""
    capped_exprs = {
        name: F.expr(f"if({name} > _cap, _cap, {name})") for name in columns
    }
    return (
        readings.withColumn("_cap", mass_cap(tiers=tiers))
        .withColumns(capped_exprs)
        .drop("_cap")
    )


def mask_faults(readings: DataFrame) -> DataFrame:
    """Set NaNs and values flagged as faulty to null. Only legacy readings have a ``device_status`` to flag faults."""
    cleaned_df = nan_to_null(readings)
    return (
        mask_pm_errors(mask_case_errors(cleaned_df))
        if "device_status" in cleaned_df.columns
        else cleaned_df
    )


def level1(readings: DataFrame, tiers: CapTiers = CAP_TIERS) -> DataFrame:
    """Compute Level 1 for either sensor generation by masking faults and capping mass concentrations."""
    return cap_by_cadence(mask_faults(with_file_cadence(readings)), tiers=tiers)


def filter_fault_free_pm25(readings: DataFrame) -> DataFrame:
    """Keep legacy readings that have a PM2.5 value and no particle sensor error."""
    return readings.filter(
        F.isnotnull("mcpm2x5") & ~F.isnan("mcpm2x5") & ~has_pm_error()
    )

"""Sensor status bits and plausibility limits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CASE_ERROR_BIT = 8
PM_ERROR_BIT = 16

# (minimum logging interval in minutes, maximum plausible mass concentration in ug/m3). Each reading is
# averaged over its interval, so longer intervals have lower plausible peaks.
CAP_TIERS = ((10, 1000), (5, 2000), (1, 5000))

CapTiers = Sequence[tuple[float, float]]


def _has_bit(status_col: str, mask: int) -> Column:
    return F.col(status_col).bitwiseAND(mask).eqNullSafe(mask)


def has_case_error(status_col: str = "device_status") -> Column:
    """Check the status for a case error, which invalidates temperature and humidity. Never returns null."""
    return _has_bit(status_col, CASE_ERROR_BIT)


def has_pm_error(status_col: str = "device_status") -> Column:
    """Check the status for a particle sensor fault. Never returns null."""
    return _has_bit(status_col, PM_ERROR_BIT)


def mass_cap(cadence_col: str = "cadence_min", tiers: CapTiers = CAP_TIERS) -> Column:
    """Return the cap for a logging interval in minutes, or null if the interval is unknown or below every tier."""
    caps = [
        F.when(F.col(cadence_col) >= minutes, float(cap))
        for minutes, cap in sorted(tiers, reverse=True)
    ]
    return F.coalesce(*caps, F.lit(None).cast("double"))


def highest_cap_exceeded(value: str, tiers: CapTiers = CAP_TIERS) -> Column:
    """Return the highest cap that the SQL expression ``value`` exceeds, or 0 if it exceeds none.

    A value is capped if and only if this result is at least its :func:`mass_cap`. Grouping by the result
    allows values to be summed before their cadence is known and capped afterwards.
    """
    cases = " ".join(
        f"WHEN {value} > {cap} THEN {cap}D"
        for cap in sorted((cap for _, cap in tiers), reverse=True)
    )
    return F.expr(f"CASE {cases} ELSE 0D END" if tiers else "0D")

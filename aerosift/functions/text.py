"""Format typed values as strings for output files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_DIGITS = 17


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def flag_text(flag: Column) -> Column:
    """Format a boolean as ``True`` or ``False``, preserving nulls."""
    return F.when(flag, "True").when(~flag, "False")


def plain_decimal(value: Column) -> Column:
    """Format a double in fixed-point notation with the fewest decimal places (at least one) that round-trip.

    Returns null for non-finite values.
    """
    min_decimals = F.greatest(-F.floor(F.log10(F.abs(value))), F.lit(1)).cast("int")
    candidates = F.transform(
        F.sequence(min_decimals, min_decimals + _DOUBLE_DIGITS),
        lambda decimals: F.printf(
            F.concat(F.lit("%."), decimals.cast("string"), F.lit("f")), value
        ),
    )
    shortest = F.get(
        F.filter(candidates, lambda text: text.try_cast("double") == value), 0
    )
    return F.when(F.abs(value) < float("inf"), shortest)

"""Helpers that prevent expensive expressions from being evaluated more than once per row.

Spark inlines an expression at every reference, including downstream filters that refer to it by alias.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def with_optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` so downstream filters read the column instead of recomputing it. Use one per ``select``."""
    return F.explode(F.array(value))

"""UTC timestamp arithmetic.

These helpers operate on epoch microseconds because ``date_trunc``, ``to_date`` and ``date_format``
use the session time zone, which would shift hour and day boundaries.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """A half-open time range, ``[start, end)``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("a period needs time-zone-aware bounds")
        if self.end < self.start:
            raise ValueError(
                f"period ends at {self.end}, before its start {self.start}"
            )

    @classmethod
    def ending_at(cls, end: datetime, duration: timedelta) -> Self:
        """Return the period spanning ``duration`` of elapsed time before ``end``, even across a DST transition."""
        return cls(end.astimezone(UTC) - duration, end)

    @property
    def length(self) -> timedelta:
        return self.end.astimezone(UTC) - self.start.astimezone(UTC)

    def contains(self, column: str = "timestamp") -> Column:
        return (F.col(column) >= F.lit(self.start)) & (F.col(column) < F.lit(self.end))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned bucket of length ``interval``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def hour_start(time: Column | str = "timestamp") -> Column:
    """Truncate ``time`` to the UTC hour."""
    return floor_time(time, HOUR)


def shift_time(
    time: Column | str, offset: timedelta, multiplier: Column | int = 1
) -> Column:
    """Shift ``time`` by ``offset * multiplier``, which may be negative."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(to_micros(offset)).cast("long") * multiplier
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_since_epoch(time: Column | str = "timestamp") -> Column:
    """Return whole hours since the epoch, so consecutive clock hours differ by one."""
    return F.floor(F.unix_seconds(time) / 3600)


def hour_of_day(time: Column | str = "timestamp") -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return F.pmod(hours_since_epoch(time), F.lit(24)).cast("int")


def utc_date(time: Column | str = "timestamp") -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def utc_text(time: Column | str) -> Column:
    """Format ``time`` in UTC like ``2022-12-02 15:00:00``, with fractional seconds only when nonzero."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), epoch).cast("string")


def format_compact_timestamp(time: Column | str) -> Column:
    """Format ``time`` in UTC like ``20221202T150000Z``, which is safe to use in file names."""
    return F.concat(
        F.translate(F.substring(utc_text(time), 1, 19), " -:", "T"), F.lit("Z")
    )


def calendar_columns(time: Column | str = "timestamp") -> dict[str, Column]:
    """Return string columns for the UTC time (``05/31/2022 09:05``) and its zero-padded year, month, day and hour."""
    text = utc_text(time)
    year = F.substring(text, 1, 4)
    month = F.substring(text, 6, 2)
    day = F.substring(text, 9, 2)
    slash = F.lit("/")
    return {
        "time_text": F.concat(month, slash, day, slash, year, F.substring(text, 11, 6)),
        "year_text": year,
        "month_text": month,
        "day_text": day,
        "hour_text": F.substring(text, 12, 2),
    }

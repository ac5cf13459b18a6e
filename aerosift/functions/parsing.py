"""Parse strings into typed values. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate the format first, because Spark's casts also accept strings such as "1d", "0x1p3", "inf" and "2022".
_DECIMAL = r"^ *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,4})? *\z"
_ISO_TIME = r"^\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)\z"
_MONTH_FIRST_TIME = r"^(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d)\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding spaces. ``NaN`` returns null."""
    return F.when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def to_whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer that fits ``data_type``, allowing a zero fractional part as in ``8.0``."""
    value = text.try_cast("decimal(38,18)")
    return F.when(
        text.rlike(_DECIMAL) & (value == F.floor(value)), value.try_cast(data_type)
    )


def digits_to_serial(text: Column) -> Column:
    """Parse a listing's serial number as a bigint if it consists solely of 1 to 18 ASCII digits."""
    return F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))


def to_flag(text: Column) -> Column:
    """Parse ``True`` or ``False`` (case-insensitive) as a boolean."""
    return F.when(text.rlike(r"(?i)^true\z"), True).when(
        text.rlike(r"(?i)^false\z"), False
    )


def to_time(text: Column) -> Column:
    """Parse a valid UTC timestamp formatted like ``2022-12-02 15:00:00`` or ``2022-12-02T15:00:00Z``."""
    utc_string = F.concat(F.substring(text, 1, 19), F.lit("Z"))
    return F.when(text.rlike(_ISO_TIME), utc_string.try_cast("timestamp"))


def to_legacy_time(text: Column) -> Column:
    """Parse like :func:`to_time`, also accepting month-first formats: ``05/31/2022 09:05`` or ``5/31/2022 9:05``."""
    utc_string = F.regexp_replace(text, _MONTH_FIRST_TIME, "$3-$1-$2 $4:00Z")
    return F.when(
        text.rlike(_MONTH_FIRST_TIME), utc_string.try_cast("timestamp")
    ).otherwise(to_time(text))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace is preserved."""
    return F.when(text != "", text)


def split_lines(body: Column) -> Column:
    """Split a string or binary body into lines on LF or CRLF."""
    return F.split(F.replace(body.cast("string"), F.lit("\r\n"), F.lit("\n")), "\n")


def non_empty_lines_after(lines: Column, skip: int) -> Column:
    """Return the non-empty lines after the first ``skip`` lines."""
    return F.array_remove(F.slice(lines, skip + 1, F.size(lines)), "")


def split_csv(line: Column) -> Column:
    """Split a CSV record into fields. Fields may be double-quoted, with embedded quotes escaped by doubling."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(r'("(?:[^"]++|"")*+"|[^,]*),')
    )

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unquoted).otherwise(field)

    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )

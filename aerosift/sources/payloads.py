"""Parsers for JSON responses from the current telemetry service."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.functions.evaluation import let
from aerosift.functions.parsing import finite, to_number, to_time, to_whole_number
from aerosift.schema import FLAG_COLUMNS, MEASURES, POSITION_COLUMNS, TELEMETRY_COLUMNS
from aerosift.sources.json_arrays import (
    STRICT_JSON_OPTIONS,
    explode_json_arrays,
    json_flag,
)

_NUMERIC_COLUMNS = POSITION_COLUMNS + MEASURES
_NON_NUMERIC_COLUMNS = [
    name for name in TELEMETRY_COLUMNS if name not in _NUMERIC_COLUMNS
]


def element_schema(number_type: str) -> str:
    """Return the DDL schema of a raw reading. The serial, timestamp and flags are cast in a later step."""
    fields = [
        f"{name} {'variant' if name in FLAG_COLUMNS else 'string'}"
        for name in _NON_NUMERIC_COLUMNS
    ]
    return ", ".join(
        [
            *fields,
            *(f"{name} {number_type}" for name in _NUMERIC_COLUMNS),
            "_unfit string",
        ]
    )


def _parse_element(element: Column) -> Column:
    """Parse an element into its non-numeric fields and a ``numbers`` array of its coordinates and measures.

    Parsing numbers as doubles is fast but fails on strings and malformed values. Those elements are reparsed with
    string fields, so that only the invalid value becomes null.
    """

    def parse_as(number_type: str) -> Column:
        return F.from_json(
            element,
            element_schema(number_type),
            {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unfit"},
        )

    def pack_numbers(fields: Column, convert: Callable[[Column], Column]) -> Column:
        numbers = F.transform(
            F.array(*(fields[name] for name in _NUMERIC_COLUMNS)), convert
        )
        return fields.dropFields(*_NUMERIC_COLUMNS, "_unfit").withField(
            "numbers", numbers
        )

    string_fallback = let(
        parse_as("string"), lambda fields: pack_numbers(fields, to_number)
    )
    return let(
        parse_as("double"),
        lambda fields: F.when(
            fields["_unfit"].isNull(), pack_numbers(fields, finite)
        ).otherwise(string_fallback),
    )


def parse_payloads(
    payloads: DataFrame, spread: bool = False, keep_content: bool = False
) -> DataFrame:
    """Parse each ``body`` into one typed, validated row per element, or a single row if it is unparseable.

    Split the result with :func:`select_readings` and :func:`rejects_of`. Other columns are passed through.
    Set ``spread`` to reduce skew from huge bodies. Only rejects retain their JSON as ``content``, unless
    ``keep_content`` is set.
    """
    elements = explode_json_arrays(payloads, _parse_element, spread)
    passthrough_columns = [
        name
        for name in elements.columns
        if name not in ("record", "body_problem", "content")
    ]
    converters = {
        "serial": to_whole_number,
        "timestamp": to_time,
        **dict.fromkeys(FLAG_COLUMNS, json_flag),
    }
    typed = elements.select("*", "record.*").withColumns(
        {
            "is_reading": F.isnotnull("serial") | F.isnotnull("timestamp"),
            **{name: convert(F.col(name)) for name, convert in converters.items()},
            **{
                name: F.expr(f"numbers[{idx}]")
                for idx, name in enumerate(_NUMERIC_COLUMNS)
            },
        }
    )
    element_problem = (
        F.when(~F.col("is_reading"), "not_reading")
        .when(F.isnull("serial"), "bad_serial")
        .when(F.isnull("timestamp"), "bad_timestamp")
    )
    validated = typed.withColumn("reason", F.coalesce("body_problem", element_problem))
    content = F.when(F.isnotnull("reason") | keep_content, F.col("content")).alias(
        "content"
    )
    return validated.select(
        *passthrough_columns, *TELEMETRY_COLUMNS, "is_reading", "reason", content
    )


def select_readings(parsed: DataFrame) -> DataFrame:
    """Return the Level 0 readings. Rows with an unparseable serial or timestamp are kept, with null in that column."""
    return parsed.filter("is_reading").drop("is_reading", "reason", "content")


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Return the bodies and elements that are not valid readings, with their ``reason`` and ``content``."""
    return parsed.filter("reason IS NOT NULL").drop("is_reading", *TELEMETRY_COLUMNS)

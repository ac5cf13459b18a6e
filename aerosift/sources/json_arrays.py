"""Strict parsing of bodies that should each be one JSON array of objects."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.functions.evaluation import with_optimization_barrier, let
from aerosift.sources.files import explode_records

WHOLE_BODY_ROW_IDX = -1
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "end of body"


def explode_json_arrays(
    files: DataFrame, parse_object: Callable[[Column], Column], spread: bool = False
) -> DataFrame:
    """Explode each ``body`` into one row per array element, or a single row if it is not a JSON array.

    The other columns of ``files`` are passed through, and these are added:

    - ``row_idx``: the element's zero-based index, or ``WHOLE_BODY_ROW_IDX``;
    - ``record``: the result of ``parse_object`` on the element's JSON; null unless it is an object;
    - ``body_problem``: ``no_body``, ``invalid_json`` or ``not_array`` for a body-level error, otherwise null;
    - ``content``: the element's JSON, or the raw bytes of the unparseable body.

    Invalid UTF-8 bytes are dropped before parsing. An empty array produces no rows.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    text, element = F.col("_text"), F.col("record")
    body_problem = (
        F.when(F.isnotnull("_elements"), None)
        .when(text.isNull() | text.rlike(r"^[ \t\r\n]*\z"), "no_body")
        .when(_is_single_json_value(text), "not_array")
        .otherwise("invalid_json")
    )
    arrays = (
        files.withColumn("_text", _sanitize_utf8(F.col("body")))
        .withColumn("_elements", _parse_array_elements(text))
        .withColumn("body_problem", body_problem)
        .withColumn(
            "_unreadable",
            F.when(F.isnotnull("body_problem"), F.col("body").cast("binary")),
        )
        .drop("body", "_text")
    )
    elements = explode_records(arrays, "_elements", spread).filter(
        "row_idx IS NOT NULL OR body_problem IS NOT NULL"
    )
    record = F.when(element.startswith("{"), parse_object(element))
    return elements.select(
        *passthrough_columns,
        F.coalesce("row_idx", F.lit(WHOLE_BODY_ROW_IDX)).alias("row_idx"),
        with_optimization_barrier(record).alias("record"),
        "body_problem",
        F.coalesce("_unreadable", element.cast("binary")).alias("content"),
    )


def json_flag(value: Column) -> Column:
    """Convert a variant holding a JSON boolean to a boolean. Anything else, including ``"true"`` and 1, is null."""
    json_text = F.to_json(value)
    return F.when(json_text == "true", True).when(json_text == "false", False)


def mark_string_values(element: Column) -> Column:
    """Prefix each string field value in an element's JSON with a space, to distinguish strings from other types."""
    return F.replace(element, F.lit('":"'), F.lit('":" '))


def _sanitize_utf8(body: Column) -> Column:
    # make_valid_utf8 replaces invalid bytes with U+FFFD, so JSON-escape any existing U+FFFD first to preserve it.
    text = body.cast("string")
    replacement_char = F.lit("\N{REPLACEMENT CHARACTER}")
    escaped = F.replace(text, replacement_char, F.lit("\\ufffd"))
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.replace(F.make_valid_utf8(escaped), replacement_char, F.lit(""))
    )


def _wrap_with_sentinel(text: Column) -> Column:
    # from_json ignores anything after the first value, so append a sentinel to detect trailing content.
    return F.concat(F.lit("["), text, F.lit(f',["{_END_SENTINEL}"]]'))


def _is_single_json_value(text: Column) -> Column:
    values = F.from_json(
        _wrap_with_sentinel(text), "array<string>", STRICT_JSON_OPTIONS
    )
    return F.slice(values, 2, 2) == F.array(F.lit(f'["{_END_SENTINEL}"]'))


def _parse_array_elements(text: Column) -> Column:
    """Return the JSON of each element if ``text`` is exactly one array, otherwise null."""

    def extract_if_complete(values: Column) -> Column:
        is_complete = F.slice(values, 2, 2) == F.array(F.array(F.lit(_END_SENTINEL)))
        return F.when(is_complete, _requote_object_like_strings(values[0], text))

    return let(
        F.from_json(
            _wrap_with_sentinel(text), "array<array<string>>", STRICT_JSON_OPTIONS
        ),
        extract_if_complete,
    )


def _requote_object_like_strings(elements: Column, text: Column) -> Column:
    """Restore the quotes on string elements that start with a brace, so they are not mistaken for objects.

    They are detected by reparsing with a space between the quote and the brace. The second parse has no other use.
    """
    marked = F.from_json(
        F.regexp_replace(text, r'"(?=\{|\\u007[bB])', '" '),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )

    def requote(element: Column, marked_element: Column) -> Column:
        is_object_like_string = element.startswith("{") & ~marked_element.startswith(
            "{"
        )
        return F.when(
            is_object_like_string, F.to_json(element.cast("variant"))
        ).otherwise(element)

    may_need_requoting = text.contains('"{') | text.contains('"\\u007')
    return F.when(may_need_requoting, F.zip_with(elements, marked, requote)).otherwise(
        elements
    )

"""Schema drift handling: fields of JSON readings that no schema declares.

Nested objects are flattened recursively into dot-separated field names. Empty objects produce no fields and
arrays are not flattened. If an element has duplicate keys, the last value is kept.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from aerosift.schema import TELEMETRY_COLUMNS

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "text",
    list: "array",
}

_KNOWN_FIELDS = frozenset(TELEMETRY_COLUMNS)


def _deduplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    """Deduplicate an object's keys, keeping the value and position of each key's last occurrence."""
    fields = dict(pairs)
    return (
        fields
        if len(fields) == len(pairs)
        else {name: fields[name] for name in reversed(dict(pairs[::-1]))}
    )


def _flatten(fields: dict[str, Any], prefix: str = "") -> Iterator[tuple[str, Any]]:
    for name, value in fields.items():
        if isinstance(value, dict):
            yield from _flatten(value, f"{prefix}{name}.")
        else:
            yield _sanitize_surrogates(prefix + name), value


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON can represent but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _parse_fields(element: bytes) -> dict[str, Any]:
    return dict(_flatten(json.loads(element, object_pairs_hook=_deduplicate_keys)))


def build_field_inventory(parsed: DataFrame) -> DataFrame:
    """Profile each flattened ``field`` of the readings: whether it is ``known``, its JSON types, and where it occurs.

    ``parsed`` must retain its ``content`` and include ``source_file``, ``requested_device`` and ``fetched_at``.
    """
    file_columns = ["source_file", "requested_device", "fetched_at"]

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_idx_by_file, counts = {}, Counter()
            for idx, (file, element) in enumerate(
                zip(batch["source_file"].to_pylist(), batch["content"].to_pylist())
            ):
                first_idx = first_idx_by_file.setdefault(file, idx)
                counts.update(
                    (first_idx, name, JSON_TYPES[type(value)])
                    for name, value in _parse_fields(element).items()
                )
            indices, names, types = map(list, zip(*counts))
            files = batch.select(file_columns).take(indices)
            yield pa.record_batch(
                [*files.columns, names, types, list(counts.values())],
                names=schema.names,
            )

    readings = parsed.filter("is_reading").select(*file_columns, "content")
    schema = (
        StructType(readings.schema.fields[:-1])
        .add("field", "string")
        .add("type", "string")
        .add("n", "long")
    )
    type_counts = [
        F.expr(f"sum(if(type = '{name}', n, 0)) AS n_{name}")
        for name in dict.fromkeys(JSON_TYPES.values())
    ]
    return (
        readings.mapInArrow(count_fields, schema)
        .groupBy("field", F.col("field").isin(*TELEMETRY_COLUMNS).alias("known"))
        .agg(
            F.sum("n").alias("n_readings"),
            *type_counts,
            F.count_distinct("source_file").alias("n_files"),
            F.count_distinct("requested_device").alias("n_devices"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )


def with_extra_fields(parsed: DataFrame) -> DataFrame:
    """Add ``extra_fields``, a map of each reading's unknown fields. Values other than strings and nulls become JSON."""

    def serialize_value(value: Any) -> str | None:
        is_string = isinstance(value, str)
        return (
            None
            if value is None
            else _sanitize_surrogates(
                value if is_string else json.dumps(value, separators=(",", ":"))
            )
        )

    def extract_extra_fields(
        element: bytes, is_reading: bool
    ) -> list[tuple[str, str | None]]:
        fields = _parse_fields(element) if is_reading else {}
        return [
            (name, serialize_value(value))
            for name, value in fields.items()
            if name not in _KNOWN_FIELDS
        ]

    def append_extra_fields(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extra_fields = list(
                map(
                    extract_extra_fields,
                    batch["content"].to_pylist(),
                    batch["is_reading"].to_pylist(),
                )
            )
            yield batch.append_column(
                "extra_fields",
                pa.array(extra_fields, pa.map_(pa.string(), pa.string())),
            )

    schema = StructType(list(parsed.schema)).add(
        "extra_fields", MapType(StringType(), StringType())
    )
    return parsed.mapInArrow(append_extra_fields, schema)


def name_extra_columns(
    readings: DataFrame, taken: Sequence[str], max_fields: int = 5000
) -> dict[str, str]:
    """Map each field in ``extra_fields`` to a unique column name.

    A name that collides case-insensitively with ``taken`` or an earlier field gets a numeric suffix. Raises
    ``ValueError`` if there are more than ``max_fields`` fields, which suggests that values are being used as keys.
    """
    fields = (
        readings.select(F.explode(F.map_keys("extra_fields")))
        .distinct()
        .take(max_fields + 1)
    )
    if len(fields) > max_fields:
        raise ValueError(f"the responses have more than {max_fields} unknown fields")
    columns = {}
    used_names = {"", *map(str.casefold, taken)}
    for (field,) in sorted(fields):
        candidates = (
            field if suffix == 1 else f"{field}~{suffix}" for suffix in count(1)
        )
        columns[field] = next(
            name for name in candidates if name.casefold() not in used_names
        )
        used_names.add(columns[field].casefold())
    return columns

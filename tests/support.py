"""Helpers for building small tables and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerosift.sources.tables import SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)
TOLERANCE = 1e-9


def at(minutes):
    """Return the timestamp ``minutes`` minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark, name, rows):
    """Build a DataFrame with the schema of the stored table ``name``."""
    return make_df(spark, SCHEMAS[name], rows)


def make_download_rows(minutes, serial=1, file="a", **columns):
    """Build the reading rows of one source file at the given minute offsets.

    In ``columns``, a list supplies one value per row; any other value is used for every row.
    """
    return [
        {
            "serial": serial,
            "source_file": file,
            "row_idx": row_idx,
            "fetched_at": START,
            "timestamp": None if minute is None else at(minute),
            **{
                name: value[row_idx] if isinstance(value, list) else value
                for name, value in columns.items()
            },
        }
        for row_idx, minute in enumerate(minutes)
    ]


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(row):
    """Return a sort key with non-float values first, so floating-point error cannot change the order."""
    exact_keys = [
        (0, 0) if value is None else (1, 0 if isinstance(value, float) else value)
        for value in row
    ]
    return exact_keys, [
        f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
    ]


def collect_rows(df, *columns):
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            )
        ),
        key=_sort_key,
    )


def collect_column(df, column, order_by="row_idx"):
    """Collect the values of ``column``, sorted by the ``order_by`` column."""
    return [value for _, value in collect_rows(df, order_by, column)]


def _rows_match(actual, expected):
    return all(
        (
            math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of tuples match in any order, within floating-point tolerance."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if pair[0] != pair[1] and not _rows_match(*pair)
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def run_sql(statement, data_dir, tables=SCHEMAS):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_arrow_table(arrow_table):
    """Sort an Arrow table by its exact columns, then its rounded floats, as with :func:`_sort_key`."""
    exact_keys = [
        column for column in arrow_table.columns if not _is_inexact(column.type)
    ]
    float_keys = [
        pc.round(column, 7)
        for column in arrow_table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(i): column for i, column in enumerate(exact_keys + float_keys)}
    )
    return arrow_table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _is_inexact(data_type):
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def assert_matches_sql(df, statement, data_dir, tables=SCHEMAS):
    """Assert that ``df`` has the DuckDB result's column names, types and rows, within floating-point tolerance."""
    actual = _sort_arrow_table(df.toArrow())
    expected = _sort_arrow_table(run_sql(statement, data_dir, tables))
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if _is_inexact(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            arrays = (
                pc.list_flatten(col) if pa.types.is_list(col.type) else col
                for col in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                *arrays, rtol=TOLERANCE, atol=TOLERANCE, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def km_between(a, b):
    """Return the great-circle distance in kilometres between two (latitude, longitude) pairs."""
    lat_term, lon_term = (math.sin(math.radians(q - p) / 2) ** 2 for p, q in zip(a, b))
    haversine = (
        lat_term
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * lon_term
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def random_positions(rng, centre, degrees, count):
    """Generate random positions around ``centre``, wrapped at the antimeridian and clamped at the poles."""
    return [
        (
            max(-90.0, min(90.0, centre[0] + rng.uniform(-degrees, degrees))),
            (centre[1] + rng.uniform(-degrees, degrees) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def make_legacy_file(
    lines, serial="81430000001", site="Lab, Roof", header=None, newline="\n"
):
    """Build the contents of a legacy file. The default columns are timestamp, PM1.0, PM2.5, temperature and status."""
    header = header or [
        "Timestamp,PM1.0,PM2.5,Temperature,Device Status",
        "UTC,ug/m3,ug/m3,Celsius,Unnamed: 4",
    ]
    preamble = [
        "device_id,dev-1",
        "model,8143",
        f"serial,{serial}",
        f"friendlyName,{site}",
        "is_indoor,False",
    ]
    return newline.join(
        [*preamble, "latitude,10.25", "longitude,20.5", "", *header, *lines, ""]
    )


@contextmanager
def counted_rows(spark, operators, measure="number of output rows"):
    """Sum the SQL metric ``measure`` over plan nodes matching ``operators`` for queries run in a ``with`` block.

    The sum is available as ``.total`` on the yielded object once the block exits.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    converters = spark._jvm.scala.jdk.javaapi.CollectionConverters

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = store.executionsList(max(store.executionsCount() - 1, 0), 1)
        return latest.head().executionId() if latest.nonEmpty() else -1

    baseline_id = get_last_execution_id()
    counter = SimpleNamespace(total=0)
    yield counter
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)(?:;|$)",
                store.executionMetrics(execution_id).mkString(";"),
            )
        )
        for node in converters.asJava(store.planGraph(execution_id).allNodes()):
            if re.search(operators, node.name()):
                for metric_id in re.findall(
                    rf"{measure},(\d+)", node.metrics().toString()
                ):
                    counter.total += int(values.pop(metric_id, "0").replace(",", ""))


def count_shuffled_rows(spark):
    """Count the shuffle records written inside a ``with`` block, exposing the result as ``.total``."""
    return counted_rows(spark, "^Exchange", "shuffle records written")


def make_minutely_readings(spark, n_sensors, n_minutes):
    """Generate one reading per minute for each sensor, with serials from 0 and one source file per sensor."""
    return (
        spark.range(n_sensors * n_minutes)
        .selectExpr(
            f"id div {n_minutes} AS serial",
            f"timestamp_seconds({START.timestamp():.0f} + id % {n_minutes} * 60) AS timestamp",
            f"string(id div {n_minutes}) AS source_file",
            f"id % {n_minutes} AS row_idx",
            f"timestamp_seconds({START.timestamp():.0f}) AS fetched_at",
        )
        .unionByName(table(spark, "readings", []), allowMissingColumns=True)
    )


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )

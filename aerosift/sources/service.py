"""Services that fetch downloads or replay stored responses.

A *service* takes a DataFrame of requests and returns the same rows with four more columns: the response ``body``,
an ``error`` if there is no body, a ``fetched_at`` timestamp, and an ``origin`` if it already has a file name.
The caller handles authentication and HTTP in the function passed to :func:`make_fetch_service`.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerosift.operators.selection import keep_last

Service = Callable[[DataFrame], DataFrame]
Fetch = Callable[[dict[str, Any]], bytes | None]

_NO_RESPONSE = "no response"


def make_fetch_service(
    fetch: Fetch, attempts: int = 3, first_pause_seconds: float = 1.0
) -> Service:
    """Create a service that calls ``fetch(request)`` on the executors, one request at a time per task.

    The number of partitions therefore limits the number of concurrent requests. A call that raises is retried
    with exponential backoff; if every attempt fails, the last error is recorded on its row. A call that returns
    anything other than bytes is also recorded as an error, without a retry.
    """

    def fetch_with_retries(request: dict[str, Any]) -> tuple[bytes | None, str | None]:
        error = _NO_RESPONSE
        for attempt in range(attempts):
            if attempt:
                time.sleep(first_pause_seconds * 2 ** (attempt - 1))
            try:
                body = fetch(request)
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            else:
                if isinstance(body, bytes | bytearray):
                    return body, None
                return None, (
                    _NO_RESPONSE
                    if body is None
                    else f"fetch returned {type(body).__name__}, not bytes"
                )
        return None, error

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for idx, request in enumerate(batch.to_pylist()):
                body, error = fetch_with_retries(request)
                row = batch.slice(idx, 1).append_column(
                    "body", pa.array([body], pa.binary())
                )
                yield row.append_column("error", pa.array([error], pa.string()))

    def service(requests: DataFrame) -> DataFrame:
        schema = (
            StructType(list(requests.schema))
            .add("body", "binary")
            .add("error", "string")
        )
        responses = requests.mapInArrow(fetch_partition, schema)
        return responses.selectExpr(
            "*", "current_timestamp() AS fetched_at", "string(null) AS origin"
        )

    return service


def make_replay_service(
    responses: DataFrame,
    keys: Sequence[str] = ("cloud_device_id", "start_date", "end_date"),
) -> Service:
    """Create a service that replays the latest stored response for each request, joined on ``keys``."""
    candidates = responses.select(
        *keys,
        "fetched_at",
        F.col("source_file").alias("origin"),
        F.col("body").cast("binary"),
    )
    latest = keep_last(candidates, keys, ["fetched_at", "origin"])

    def service(requests: DataFrame) -> DataFrame:
        # Force a sort-merge join: bodies compress so well that Spark could underestimate their size and broadcast them.
        joined = requests.join(latest.hint("merge"), list(keys), "left")
        return joined.withColumn("error", F.when(F.isnull("body"), _NO_RESPONSE))

    return service


def make_range_replay_service(responses: DataFrame) -> Service:
    """Create a service that replays a device's latest stored response whose date range covers the requested range."""
    ranges = responses.drop("body").withColumnsRenamed(
        {"start_date": "since", "end_date": "until"}
    )
    replay_by_file = make_replay_service(responses, ["source_file"])

    def service(requests: DataFrame) -> DataFrame:
        candidates = requests.join(ranges, "cloud_device_id").filter(
            "since <= start_date AND until >= end_date"
        )
        latest_file = F.max(F.struct("fetched_at", "source_file"))["source_file"].alias(
            "source_file"
        )
        requests_with_file = requests.join(
            candidates.groupBy("batch_name").agg(latest_file), "batch_name", "left"
        )
        return replay_by_file(requests_with_file).drop("source_file")

    return service

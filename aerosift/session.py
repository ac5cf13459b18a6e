"""Spark session setup, scoped configuration overrides and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Without the second setting, Spark does not split a skewed partition if that would add a downstream shuffle.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Results do not depend on these settings; they make the jobs faster and their output easier to read.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    **SKEW_JOIN_SETTINGS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches reuse more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There are no session-specific JARs. With isolation on, executors request every class they compile against.
    "spark.sql.artifact.isolation.enabled": "false",
}

# (session id, config key) -> the user's original value, then the override of each active scope, oldest first.
_OVERRIDES: dict[tuple[str, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one that uses the recommended settings as defaults.

    Leave ``master`` unset under ``spark-submit``.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("aerosift").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a ``with`` block.

    Scopes in different threads may overlap in any order. The most recently entered active scope takes precedence,
    and the user's original value is restored when the last one exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    scope_token = object()
    with _OVERRIDES_LOCK:
        for key, value in settings.items():
            _OVERRIDES.setdefault((session_id, key), {None: spark.conf.get(key, None)})[
                scope_token
            ] = str(value)
    try:
        _apply_latest_overrides(spark, session_id, settings)
        yield
    finally:
        _apply_latest_overrides(spark, session_id, settings, closing=scope_token)


def _apply_latest_overrides(
    spark: SparkSession, session_id: str, keys: Iterable[str], closing: object = False
) -> None:
    with _OVERRIDES_LOCK:
        for key in keys:
            values_by_scope = _OVERRIDES[session_id, key]
            values_by_scope.pop(closing, None)
            if (value := next(reversed(values_by_scope.values()))) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
            if len(values_by_scope) == 1:
                del _OVERRIDES[session_id, key]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that straggler tasks do not leave cores idle, and return their results.

    If a job fails, its error is raised only after the others finish, so no writes are still in progress on a retry.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for listing, reading or writing many small files.

    By default, Spark launches one listing task per folder and one read task per 32 files however small they are, but
    writes all folders of a small partitioned output from a single task. It also sends every listed file's block
    locations to the driver, although data locality does not help a task that reads hundreds of files.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.files.openCostInBytes": 128 * 1024,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 64 * 1024,
    }
    return scoped_settings(spark, settings)

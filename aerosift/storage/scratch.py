"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Lineage is only ever cut at that folder, so whatever a lost executor held can be computed again.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aerosift.session import SKEW_JOIN_SETTINGS, scoped_settings
from aerosift.storage import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A materialized step's shuffle files are never reused, so clean them up without waiting for garbage collection.
_STEP_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = _get_local_session_folder()
    return folder.rstrip("/")


@cache
def _get_local_session_folder() -> str:
    return tempfile.mkdtemp(prefix="aerosift-")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table, kept until application exit, and read it back.

    This truncates lineage like a checkpoint, but also allows column pruning and gives the optimizer accurate
    size statistics.
    """
    return Workspace(df.sparkSession).store(df)


class Workspace:
    """A context manager that stores a job's intermediate tables and deletes them on exit.

    The job's result must not depend on these tables: call :func:`materialize` on it inside the ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[filesystem.TemporaryFolder, DataFrame | None] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        while self._folders:
            self._folders.popitem()[0].remove()

    def new_folder(self) -> str:
        """Create an empty temporary directory and return its path."""
        return self._make_folder().path

    def store(self, df: DataFrame, compression: str = "snappy") -> DataFrame:
        """Write ``df`` to a new temporary Parquet table and read it back."""
        folder = self._make_folder()
        with scoped_settings(self._spark, _STEP_SETTINGS):
            df.write.mode("append").parquet(folder.path, compression=compression)
        table = self._folders[folder] = self._spark.read.schema(df.schema).parquet(
            folder.path
        )
        return table

    def discard(self, *tables: DataFrame | None) -> None:
        """Delete tables early, such as a previous iteration's output. Tables not stored here are ignored."""
        for folder, stored_table in list(self._folders.items()):
            if stored_table is not None and any(
                stored_table is table for table in tables
            ):
                folder.remove()
                del self._folders[folder]

    def _make_folder(self) -> filesystem.TemporaryFolder:
        folder = filesystem.TemporaryFolder(
            self._spark, get_shared_folder(self._spark), "step"
        )
        self._folders[folder] = None
        return folder


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, preserving its partitioning and the row order within each partition."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit, so long-running streams do not accumulate cached micro-batches."""
    with scoped_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()

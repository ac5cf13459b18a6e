"""Versioned Parquet tables with atomic, idempotent commits.

Each write goes to its own directory and becomes visible only once a numbered state file lists it in a snapshot.
A failure at any point therefore leaves the previous snapshot readable. Repeating a version number is a no-op, so
loads and micro-batches are safe to replay. A table supports one writer at a time and never deletes files:
:meth:`VersionedTable.superseded` lists the directories that a cleanup job may remove.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerosift.operators.joins import split_by_key_bitmap
from aerosift.operators.selection import keep_last
from aerosift.session import small_file_settings
from aerosift.storage import filesystem


class _Commit(NamedTuple):
    """Metadata for a committed directory. ``appends`` is the number of appends it holds, or 0 for a full rewrite."""

    version: int
    appends: int
    folder: str
    schema: dict


class VersionedTable:
    """A table with atomic overwrites and appends, applied at most once per version number.

    Compaction is tiered: every ``compact_after`` commits in one tier are merged into a single commit in the next.
    Both the directories to scan and the rewrites per row therefore grow logarithmically with the number of appends.
    ``arrange`` controls how rows are partitioned and sorted during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        compact_after: int = 20,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.compact_after = compact_after
        self.arrange = arrange or self._evenly
        self._states_seen = 0

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if the table does not exist yet."""
        return next((commits[-1].version for commits in self._states()), None)

    def exists(self) -> bool:
        return self._count_states() > 0

    def has_version(self, version: int) -> bool:
        """Return whether the latest committed version is at least ``version``."""
        latest_version = self.last_version()
        return latest_version is not None and latest_version >= version

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if (version := self._unused(version)) is not None:
            self._publish([], df, version, appends=0)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to the table."""
        if (version := self._unused(version)) is not None:
            self._compact_if_due(
                self._publish(next(self._states(), []), df, version, appends=1)
            )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at version ``as_of``."""
        return self._scan(self._live_writes(as_of)).drop("write_id")

    def added_by(self, version: int) -> DataFrame:
        """Return the rows appended in ``version``."""
        commit = next(
            commits[-1] for commits in self._states() if commits[-1][:2] == (version, 1)
        )
        return self._scan([commit]).drop("write_id")

    def compact(self) -> None:
        """Rewrite the table into a single directory without changing its content or version number."""
        self._publish([], self.arrange(self.read()), self.last_version(), appends=0)

    def superseded(self) -> list[str]:
        """List the committed directories that the current snapshot no longer references."""
        active = self._live_writes()
        return sorted(
            f"{self.path}/{commits[-1].folder}"
            for commits in self._states()
            if commits[-1] not in active
        )

    def _evenly(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by)

    def _unused(self, version: int | None) -> int | None:
        """Resolve the version to write, defaulting to the next one. Return None if the table has already reached it."""
        latest_version = self.last_version()
        next_version = 0 if latest_version is None else latest_version + 1
        return (
            next_version
            if version is None
            else version if version >= next_version else None
        )

    def _compact_if_due(self, commits: list[_Commit]) -> None:
        while [commit.appends for commit in commits[-self.compact_after :]] == [
            commits[-1].appends
        ] * self.compact_after:
            retained = commits[: -self.compact_after]
            to_compact = commits[-self.compact_after :]
            df = self.arrange(self._scan(to_compact).drop("write_id"))
            commits = self._publish(
                retained,
                df,
                to_compact[-1].version,
                appends=to_compact[-1].appends * len(to_compact),
            )

    def _publish(
        self, retained: list[_Commit], df: DataFrame, version: int, appends: int
    ) -> list[_Commit]:
        commit = _Commit(
            version,
            appends,
            f"write_id={version:012d}-{uuid4().hex}",
            df.schema.jsonValue(),
        )
        with (
            small_file_settings(df.sparkSession) if self.partition_by else nullcontext()
        ):
            df.write.partitionBy(*self.partition_by).parquet(
                f"{self.path}/{commit.folder}"
            )
        filesystem.write_text_atomically(
            self.spark,
            self._state_file(self._count_states() + 1),
            json.dumps([*retained, commit]),
        )
        return [*retained, commit]

    def _state_file(self, sequence_number: int) -> str:
        return f"{self.path}/_states/{sequence_number:012d}.json"

    def _count_states(self) -> int:
        """Count the state files. They are numbered consecutively, so exponential search avoids a directory listing."""
        step = 1
        while step:
            found = filesystem.exists(
                self.spark, self._state_file(self._states_seen + step)
            )
            self._states_seen += step * found
            step = step * 2 if found else step // 2
        return self._states_seen

    def _states(self) -> Iterator[list[_Commit]]:
        """Yield each snapshot's list of commits, newest snapshot first."""
        for sequence_number in range(self._count_states(), 0, -1):
            yield [
                _Commit(*entry)
                for entry in json.loads(
                    filesystem.read_text(self.spark, self._state_file(sequence_number))
                )
            ]

    def _live_writes(self, as_of: int | None = None) -> list[_Commit]:
        for commits in self._states():
            if as_of is None or commits[-1].version <= as_of:
                return commits
        raise FileNotFoundError(f"no finished write in {self.path}")

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        fields = {
            field.name: field
            for commit in commits
            for field in StructType.fromJson(commit.schema)
        }
        reader = self.spark.read.schema(
            StructType(list(fields.values())).add("write_id", "string")
        )
        with small_file_settings(self.spark):
            return reader.option("basePath", self.path).parquet(
                *(f"{self.path}/{commit.folder}" for commit in commits)
            )


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per non-null key, updated by upserts.

    An upsert writes only the changed rows as a delta, which readers merge with the base version. The table is
    compacted after ``compact_after`` upserts, which bounds the number of deltas per read.

    A read shuffles only the base rows that may match a changed row on the ``sift_by`` columns. These must be equal
    across all versions of a key. They default to ``keys``; use coarser columns if changes arrive in larger groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        compact_after: int = 20,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        sift_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, partition_by, compact_after, arrange)
        self.keys = list(keys)
        self.sift_by = list(sift_by or keys)

    def upsert(
        self, df: DataFrame, version: int | None = None, delete_if: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete_if`` delete their key instead."""
        is_deleted = (
            F.lit(False) if delete_if is None else F.coalesce(delete_if, F.lit(False))
        )
        super().append(df.withColumn("is_deleted", is_deleted), version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Delegate to :meth:`upsert`, since keys must stay unique."""
        self.upsert(df, version)

    def read(self, as_of: int | None = None, only: Column | None = None) -> DataFrame:
        """Read the merged table. ``only`` filters before the merge, so it must match all versions of a requested key."""

        def scan_filtered(selected_commits: list[_Commit]) -> DataFrame:
            return (
                self._scan(selected_commits)
                if only is None
                else self._scan(selected_commits).filter(only)
            )

        commits = self._live_writes(as_of)
        deltas = [commit for commit in commits if commit.appends]
        if not deltas:
            return scan_filtered(commits).drop("write_id")
        changes = scan_filtered(deltas)
        latest_changes = (
            keep_last(changes, self.keys, ["write_id"]) if len(deltas) > 1 else changes
        )
        upserts = latest_changes.filter(~F.col("is_deleted")).drop(
            "write_id", "is_deleted"
        )
        if deltas == commits:
            return upserts
        candidates, unmatched = split_by_key_bitmap(
            scan_filtered(commits[:1]), changes, self.sift_by
        )
        unchanged = candidates.join(
            changes.select(*self.keys).hint("merge"), self.keys, "left_anti"
        ).unionByName(unmatched)
        return upserts.unionByName(unchanged.drop("write_id"), allowMissingColumns=True)

    def _evenly(self, df: DataFrame) -> DataFrame:
        return super()._evenly(df).sortWithinPartitions(*self.partition_by, *self.keys)

    def _compact_if_due(self, commits: list[_Commit]) -> None:
        if len(commits) > self.compact_after:
            self.compact()

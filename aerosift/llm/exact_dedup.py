"""Exact deduplication using an extendible hash index on shared storage.

A directory maps the leading bits of a text's hash to a bucket, which covers a range of keys. An oversized bucket is
split on its next bit, and the directory doubles when the split exceeds its depth (Fagin et al., "Extendible Hashing",
1979). Each task processes a range of buckets one at a time: it resolves hash collisions by chaining and byte
comparison, then writes the bucket's file.

Identical texts are pre-aggregated into runs on the map side, so a text with millions of copies is shuffled only once
per input batch.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.llm.corpus import (
    ROW_KEY_TYPE,
    row_key,
    sanitize_text,
    semi_join_by_row_key,
    anti_join_by_row_key,
)
from aerosift.llm.words import to_list_array
from aerosift.operators.joins import with_join_hint
from aerosift.storage import filesystem
from aerosift.storage.scratch import Workspace, materialize

BUCKET_BYTES = 32 << 20
# The directory is planned on the driver, so it is capped at 2^24 slots. Beyond that, buckets grow instead.
MAX_DEPTH = 24

_ENTRY_SCHEMA = "bucket int, key bigint, text string, keep_id bigint, keep_run bigint, group_size bigint, runs array<bigint>"
_ENTRY_OVERHEAD_BYTES = 400
_KEYS_PER_BATCH = 1000


def plan_directory(prefix_sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bucket for each directory slot, given the size in bytes of the ``2^n`` longest key prefixes.

    A bucket exceeds ``capacity`` only if it covers a single prefix and cannot be split further.
    """
    directory = np.zeros(1, np.int64)
    depths = np.zeros(1, np.int64)
    while True:
        bucket_sizes = np.bincount(
            directory, prefix_sizes.reshape(len(directory), -1).sum(axis=1)
        )
        needs_split = (bucket_sizes > capacity) & (1 << depths < len(prefix_sizes))
        if not needs_split.any():
            return directory
        if 1 << depths[needs_split].max() == len(directory):
            directory = directory.repeat(2)
        next_bit = (
            np.arange(len(directory)) & (len(directory) >> (depths[directory] + 1)) != 0
        )
        new_bucket_ids = np.arange(len(depths)) + np.cumsum(needs_split) - needs_split
        directory = new_bucket_ids[directory] + (needs_split[directory] & next_bit)
        depths = (depths + needs_split).repeat(1 + needs_split)


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    hash_text: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the ``row`` key for each row.

    Texts are compared and hashed after ASCII lowercasing. Exactly one row per duplicate group is kept: one with the
    largest id, with nulls ranked lowest. Duplicate rows all count toward the group size. Null text is treated as
    empty. Texts are compared in full regardless of length, other columns are ignored, and empty input produces an
    empty result.

    The index is temporary unless ``index_dir`` specifies a new directory for it. That directory then contains
    ``directory.json`` and a ``buckets`` Parquet table of distinct texts with ``key``, ``keep_id`` and ``group_size``.
    """
    spark = docs.sparkSession
    rows = docs.select(row_key(docs).alias("row"), sanitize_text())
    preaggregated = rows.mapInArrow(
        _preaggregate_batches, f"text string, rows array<{ROW_KEY_TYPE}>"
    )
    hashed_runs = preaggregated.withColumns(
        {
            "run": F.monotonically_increasing_id(),
            "key": hash_text(F.col("text")),
            "bytes": F.octet_length("text"),
            "text_sha256": F.sha2("text", 256),
        }
    )
    with Workspace(spark) as work:
        runs = work.store(hashed_runs, "zstd")
        directory = plan_directory(
            _compute_prefix_sizes(runs, bucket_bytes), bucket_bytes
        )
        index = _write_index(runs, directory, index_dir or work.new_folder())
        groups = index.select(
            F.explode("runs").alias("run"), "keep_id", "keep_run", "group_size"
        )
        members = runs.join(groups, "run").select(
            "*", F.posexplode("rows").alias("rank", "row")
        )
        kept_expr = "run = keep_run AND rank = 0 AS kept"
        return materialize(
            members.selectExpr(
                "row.doc_id", "keep_id", "group_size", kept_expr, "text_sha256", "row"
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row that :func:`find_exact_duplicates` selects for each group."""
    flagged_rows = find_exact_duplicates(docs)
    duplicates = flagged_rows.filter("NOT kept")
    deduplicated = anti_join_by_row_key(docs, duplicates)
    # Identical rows share a row key, so the anti join also removes the row to keep. Restore one copy of it.
    same_id_duplicates = duplicates.filter("doc_id <=> keep_id")
    if same_id_duplicates.isEmpty():
        return deduplicated
    rows_to_restore = same_id_duplicates.join(
        flagged_rows.filter("kept"), "row", "left_semi"
    )
    return deduplicated.union(
        semi_join_by_row_key(docs, rows_to_restore).dropDuplicates(["doc_id", "text"])
    )


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group each batch by lowercased text and collect the row keys in descending id order."""
    for batch in batches:
        texts = pc.ascii_lower(batch["text"]).dictionary_encode()
        rows = batch["row"]
        keys = pa.table(
            {
                "run": texts.indices,
                "doc_id": rows.field("doc_id"),
                "text_hash": rows.field("text_hash"),
            }
        )
        order = pc.sort_indices(
            keys,
            [
                ("run", "ascending"),
                ("doc_id", "descending"),
                ("text_hash", "descending"),
            ],
        )
        yield pa.record_batch(
            {
                "text": texts.dictionary,
                "rows": to_list_array(rows.take(order), np.bincount(texts.indices)),
            }
        )


def _key_prefix(depth: int) -> Column:
    return (
        F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("bigint")
    ).alias("slot")


def _compute_prefix_sizes(runs: DataFrame, bucket_bytes: int) -> np.ndarray:
    """Estimate index bytes per key prefix, using a few more prefix bits than evenly sized buckets would need."""
    entries = runs.select(
        "key", (F.col("bytes").cast("bigint") + _ENTRY_OVERHEAD_BYTES).alias("bytes")
    )
    total_bytes = entries.agg(F.sum("bytes")).first()[0] or 0
    depth = min((total_bytes // bucket_bytes).bit_length() + 2, MAX_DEPTH)
    prefix_sizes = (
        entries.distinct()
        .groupBy(_key_prefix(depth))
        .agg(F.sum("bytes").alias("bytes"))
        .toArrow()
    )
    return np.bincount(
        prefix_sizes["slot"].to_numpy(), prefix_sizes["bytes"].to_numpy(), 1 << depth
    )


def _write_index(runs: DataFrame, directory: np.ndarray, index_dir: str) -> DataFrame:
    """Repartition the runs by bucket range, write the index, and return the stored entries."""
    spark = runs.sparkSession
    depth = len(directory).bit_length() - 1
    n_buckets = int(directory[-1]) + 1
    n_partitions = min(n_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    slots = spark.createDataFrame(
        pa.table(
            {"slot": np.arange(len(directory)), "bucket": directory.astype(np.int32)}
        )
    )
    summary_exprs = [
        "rows[0].doc_id AS doc_id",
        "rows[0].text_hash AS text_hash",
        "size(rows) AS n",
    ]
    entries = (
        runs.select("*", _key_prefix(depth))
        .join(with_join_hint(slots), "slot")
        .selectExpr("bucket", "key", "text", "run", *summary_exprs)
        .repartitionById(
            n_partitions, F.expr(f"int(bucket * {n_partitions}L div {n_buckets})")
        )
        .sortWithinPartitions("bucket")
        .mapInArrow(_build_buckets, _ENTRY_SCHEMA)
    )
    entries.write.partitionBy("bucket").parquet(
        f"{index_dir}/buckets", compression="zstd"
    )
    filesystem.write_text_atomically(
        spark, f"{index_dir}/directory.json", json.dumps(directory.tolist())
    )
    return spark.read.schema(entries.schema).parquet(f"{index_dir}/buckets")


@dataclass(slots=True)
class _IndexEntry:
    """A distinct text and its runs. ``best`` is the highest rank seen: (has id, id, tie-breaker, run)."""

    text: bytes
    best: tuple[bool, int, int, int]
    group_size: int = 0
    runs: list[int] = field(default_factory=list)


def _build_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        rows.filter(pc.equal(rows["bucket"], bucket))
        for rows in batches
        for bucket in rows["bucket"].unique()
    )
    for bucket, bucket_batches in groupby(chunks, lambda chunk: chunk["bucket"][0]):
        yield from _build_bucket_entries(bucket, bucket_batches)


def _build_bucket_entries(
    bucket: pa.Scalar, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a bucket's runs by text, chaining on hash collisions, and yield the entries in key order."""
    chains: dict[int, list[_IndexEntry]] = {}
    for batch in batches:
        columns = [
            batch["text"].cast(pa.binary()),
            *batch.select(["key", "run", "doc_id", "text_hash", "n"]).columns,
        ]
        for text, key, run, max_id, tie_breaker, n_rows in zip(
            *(column.to_pylist() for column in columns)
        ):
            rank = (max_id is not None, max_id or 0, tie_breaker, run)
            chain = chains.setdefault(key, [])
            entry = next((entry for entry in chain if entry.text == text), None)
            if entry is None:
                chain.append(entry := _IndexEntry(text, rank))
            entry.best = max(entry.best, rank)
            entry.group_size += n_rows
            entry.runs.append(run)

    for key_batch in batched(sorted(chains), _KEYS_PER_BATCH):
        keys, entries = zip(
            *((key, entry) for key in key_batch for entry in chains.pop(key))
        )
        yield pa.record_batch(
            {
                "bucket": pa.repeat(bucket, len(keys)),
                "key": pa.array(keys, pa.int64()),
                "text": pa.array([entry.text for entry in entries], pa.string()),
                "keep_id": pa.array(
                    [entry.best[1] if entry.best[0] else None for entry in entries],
                    pa.int64(),
                ),
                "keep_run": [entry.best[3] for entry in entries],
                "group_size": [entry.group_size for entry in entries],
                "runs": [entry.runs for entry in entries],
            }
        )

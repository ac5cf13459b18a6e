"""Line-level deduplication: remove lines shared across documents, such as boilerplate, from all but one document.

Most lines are unique. The first pass builds Bloom filters from the line hashes, and the second applies them on the map
side so that only candidate duplicates are shuffled. Candidates are then verified by text, so false positives add work
but never cause a line to be dropped.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.llm.bloom import (
    MAX_FILTER_BYTES,
    DuplicateBloomFilter,
    build_duplicate_filter,
)
from aerosift.llm.corpus import ROW_KEY_TYPE, doc_id, map_texts, row_key, sanitize_text
from aerosift.llm.words import hash_strings
from aerosift.storage.scratch import Workspace, materialize


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 2,
    keep_largest_id: bool = False,
    bits_per_line: float = 16,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original line count ``n_lines``, and ``n_dropped``.

    Texts are split on line feeds; null or empty text counts as one empty line. Lines are compared after ASCII
    whitespace trimming and lowercasing. A normalized line of at least ``min_chars`` code points that occurs under at
    least ``min_docs`` distinct ids is removed from every document except the one with the smallest id, or the largest
    if ``keep_largest_id`` is set. Rows sharing an id count as one document. Rows with a null id are not counted and
    keep all their lines. Texts are processed in full regardless of length, other columns are ignored, and empty input
    produces an empty result.

    ``max_filter_bytes`` caps the size of the broadcast Bloom filter. Like ``bits_per_line``, it only affects how many
    lines are shuffled; four bytes per distinct duplicated line is sufficient.
    """
    if min_docs < 2:
        raise ValueError("a line must be in at least two documents to be a repeat")
    rows = docs.select(doc_id(), row_key(docs).alias("row"), sanitize_text())
    rows_with_id = rows.filter("doc_id IS NOT NULL").drop("doc_id")

    with Workspace(docs.sparkSession) as work:
        hashes = work.store(
            map_texts(
                rows_with_id.select("text"),
                lambda batch: _extract_long_lines(batch, min_chars),
                "hash bigint",
            )
        )
        candidates = _store_candidate_lines(
            rows_with_id,
            min_chars,
            build_duplicate_filter(hashes, bits_per_line, max_filter_bytes),
            work,
        )
        duplicate_keys = work.store(
            _verify_duplicate_lines(
                candidates, min_docs, F.max if keep_largest_id else F.min
            )
        )
        duplicate_lines = candidates.join(duplicate_keys, "key").filter(
            "row.doc_id != keeper"
        )
        lines_to_drop = materialize(
            duplicate_lines.groupBy("row").agg(F.collect_set("line").alias("lines"))
        )

    split_docs = rows.join(lines_to_drop, "row", "left").withColumn(
        "all_lines", F.split("text", "\n")
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(all_lines) - 1), lines), line -> all_lines[line])"
    )
    return split_docs.select(
        "doc_id",
        F.when(F.col("lines").isNull(), F.col("text"))
        .otherwise(F.array_join(retained_lines, "\n"))
        .alias("text"),
        F.array_size("all_lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def _extract_long_lines(
    batch: pa.RecordBatch, min_chars: int
) -> dict[str, np.ndarray | pa.Array]:
    """Return the row index (``number``), ``line`` index, ``key`` and ``hash`` of lines of at least ``min_chars``."""
    lines = pc.split_pattern(batch["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    row_idx = pc.list_parent_indices(lines).to_numpy()[eligible_idx]
    keys = keys.take(eligible_idx)
    line_idx = eligible_idx - lines.offsets.to_numpy()[row_idx]
    return {
        "number": row_idx,
        "line": line_idx,
        "key": keys,
        "hash": hash_strings(keys).view(np.int64),
    }


def _store_candidate_lines(
    rows: DataFrame, min_chars: int, bloom_filter: DuplicateBloomFilter, work: Workspace
) -> DataFrame:
    """Store and return the ``row``, ``line`` and ``key`` of lines the Bloom filter flags as possible duplicates."""
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_candidates(batch: pa.RecordBatch) -> dict[str, object]:
        lines = _extract_long_lines(batch, min_chars)
        candidates = pa.record_batch(lines).filter(
            broadcast_filter.value.suspects(lines["hash"])
        )
        return {
            "row": batch["row"].take(candidates["number"]),
            "line": candidates["line"],
            "key": candidates["key"],
        }

    try:
        return work.store(
            map_texts(
                rows, filter_candidates, f"row {ROW_KEY_TYPE}, line int, key string"
            )
        )
    finally:
        broadcast_filter.destroy()


def _verify_duplicate_lines(
    candidates: DataFrame, min_docs: int, keep_id_agg: Callable[[str], Column]
) -> DataFrame:
    """Return each ``key`` found under at least ``min_docs`` distinct ids, and the id that retains it (``keeper``)."""
    docs_by_key = candidates.select("key", "row.doc_id").distinct().groupBy("key")
    doc_counts = docs_by_key.agg(
        keep_id_agg("doc_id").alias("keeper"), F.count("*").alias("n_docs")
    )
    return doc_counts.filter(F.col("n_docs") >= min_docs).drop("n_docs")

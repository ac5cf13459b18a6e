"""Detect candidate duplicate hashes with a pair of Bloom filters.

The ``once`` filter holds bits set at least once, and ``twice`` holds bits set at least twice. Pairs merge losslessly:
a bit is set in the merged ``twice`` if it is set in either ``twice`` or in both ``once`` filters. A duplicate hash
therefore always has all its bits in ``twice``, giving no false negatives and few false positives.

All bits for a hash fall in one 64-bit word, so a filter is stored as a table of its nonzero words. Each task builds
partial filters from its own rows, and these are merged by word index, so no node has to hold a full pair in memory.
Only the sparse ``twice`` filter is sent to every task, after being folded into a bounded number of words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.llm.words import flag_run_starts

MAX_FILTER_BYTES = 64 << 20

# A hash sets one bit in each 16-bit lane of its word. Its low 16 bits select those bits; the rest select the word.
_LANES = range(4)
_CAN_MATCH_PREDICATE = " AND ".join(
    f"(shiftright(twice, {16 * lane}) & 65535) != 0" for lane in _LANES
)
_WORD_PAIR_SCHEMA = "word bigint, once bigint, twice bigint"


class DuplicateBloomFilter(NamedTuple):
    """A Bloom filter of duplicate hashes, with its ``word_count`` words OR-folded into the ``folded`` array."""

    folded: np.ndarray
    word_count: int

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that flags every duplicate hash, plus a few false positives."""
        word_indices, masks = _get_word_indices_and_masks(hashes, self.word_count)
        return self.folded[word_indices % len(self.folded)] & masks == masks


def build_duplicate_filter(
    df: DataFrame, bits_per_hash: float = 16, max_bytes: int = MAX_FILTER_BYTES
) -> DuplicateBloomFilter:
    """Build a duplicate filter from the 64-bit ``hash`` column of a materialized DataFrame.

    At 16 bits per hash, the false positive rate is about 0.5%. Folding the filter into ``max_bytes`` never causes
    false negatives, and adds few false positives as long as it leaves at least four bytes per distinct duplicate hash.
    """
    word_count = int(df.count() * bits_per_hash / 64) + 1

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, masks = _get_word_indices_and_masks(
                batch["hash"].to_numpy(), word_count
            )
            yield _merge_words(
                pa.table(
                    {"word": words, "once": masks, "twice": np.zeros_like(masks)}
                ).sort_by("word")
            )

    partial = df.select("hash").mapInArrow(build_partial_filters, _WORD_PAIR_SCHEMA)
    merged = (
        partial.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(_merge_sorted_batches, _WORD_PAIR_SCHEMA)
    )
    folded = np.zeros(max(1, min(word_count, max_bytes // 8)), np.int64)
    folded_words = (
        merged.filter(_CAN_MATCH_PREDICATE)
        .groupBy(F.col("word") % len(folded))
        .agg(F.bit_or("twice"))
    )
    indices, masks = (column.to_numpy() for column in folded_words.toArrow().columns)
    folded[indices] = masks
    return DuplicateBloomFilter(folded, word_count)


def _get_word_indices_and_masks(
    hashes: np.ndarray, word_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and its bitmask within that word."""
    hashes, masks = hashes.view(np.uint64), np.zeros(len(hashes), np.uint64)
    for lane in map(np.uint64, _LANES):
        masks |= np.uint64(1) << (16 * lane + (hashes >> 4 * lane & 15))
    return ((hashes >> 16) % word_count).view(np.int64), masks.view(np.int64)


def _merge_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        merged = _merge_words(pa.Table.from_batches([*carryover, batch]))
        carryover = [merged.slice(len(merged) - 1)]
        yield merged.slice(0, len(merged) - 1)
    yield from carryover


def _merge_words(table: pa.Table) -> pa.RecordBatch:
    """Merge consecutive rows with the same word index by pairwise reduction."""
    word, once, twice = (column.to_numpy().copy() for column in table.columns)
    while not (is_run_start := flag_run_starts(word)).all():
        row_idx = np.arange(len(word))
        is_right = (row_idx - np.maximum.accumulate(row_idx * is_run_start)) % 2 == 1
        right_idx = row_idx[is_right]
        twice[right_idx - 1] |= twice[right_idx] | (
            once[right_idx - 1] & once[right_idx]
        )
        once[right_idx - 1] |= once[right_idx]
        word = word[~is_right]
        once = once[~is_right]
        twice = twice[~is_right]
    return pa.record_batch([word, once, twice], schema=table.schema)

"""Build each document's set of word shingles, sorted by ascending document frequency.

A corpus has about as many shingles as words, so one row per shingle is too expensive. Instead, documents are
hash-partitioned into blocks and shingles into buckets. Each block sends each bucket one array of distinct shingles
with their counts, and receives the corpus-wide counts in the same order. This pre-aggregation limits skew: a shingle
is shuffled at most once per block, however frequent it is.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.llm.corpus import doc_id, iter_text_slices, sanitize_text
from aerosift.llm.words import (
    combine_hashes,
    hash_strings,
    to_list_array,
    flag_run_starts,
    split_words,
)

BLOCK_BYTES = 6 << 20

# Number of hash bits used as a shingle's count key within its bucket. Colliding shingles share a count, but it is
# the same for every document, so the ordering stays consistent. Set comparisons always use all 64 bits.
_KEY_BITS = 32


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes, concatenated, and the size of each text's set."""

    hashes: np.ndarray
    sizes: np.ndarray

    def slices(self) -> Iterator[slice]:
        ends = np.cumsum(self.sizes)
        return map(slice, (ends - self.sizes).tolist(), ends.tolist())


def compute_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the ``width``-word shingles of each ASCII-lowercased text. Shorter texts form a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    padded = np.append(
        hash_strings(words.vocabulary)[words.ids], np.zeros(width, np.uint64)
    )
    remaining = words.remaining()
    hashes = np.zeros(len(words.ids), np.uint64)
    for offset in range(width):
        hashes = combine_hashes(
            hashes, padded[offset : offset + len(hashes)] * (remaining > offset)
        )

    is_shingle_start = remaining >= np.minimum(words.counts, width)[words.text_of]
    hashes = hashes[is_shingle_start]
    text_indices = words.text_of[is_shingle_start]
    for text_slice in ShingleSets(hashes, np.bincount(text_indices)).slices():
        hashes[text_slice].sort()
    is_distinct = flag_run_starts(hashes) | flag_run_starts(text_indices)
    return ShingleSets(
        hashes[is_distinct],
        np.bincount(text_indices[is_distinct], minlength=len(texts)),
    )


def build_frequency_ordered_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the shingle set ``size``, ``fingerprint`` and ``shared`` shingles per distinct non-null ``doc_id``.

    ``shared`` lists the shingles that also occur in other documents, rarest first. Unique shingles would sort before
    them but can never match. ``shared`` is empty if the shared fraction of the set is below ``threshold``.
    """
    valid_docs = docs.select(doc_id(), sanitize_text()).filter("doc_id IS NOT NULL")
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_count = max(
        text_bytes // BLOCK_BYTES + 1,
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )
    unused_bits = np.uint64(64 - _KEY_BITS - (block_count - 1).bit_length())

    def count_block_shingles(block: pa.Table) -> pa.Table:
        _, sets = _shingle_block(block, width)
        keys, counts = np.unique(sets.hashes >> unused_bits, return_counts=True)
        buckets, lengths = np.unique(keys >> np.uint64(_KEY_BITS), return_counts=True)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(buckets)),
                "bucket": buckets.astype(np.int64),
                "keys": _pack(keys, lengths),
                "counts": _pack(counts, lengths),
            }
        )

    def sort_block_shingles(block: pa.Table, totals: pa.Table) -> pa.Table:
        doc_ids, sets = _shingle_block(block, width)
        _, key_indices = np.unique(sets.hashes >> unused_bits, return_inverse=True)
        return _sort_shingles_by_frequency(
            doc_ids,
            sets,
            _unpack(totals.sort_by("bucket")["counts"])[key_indices],
            threshold,
        )

    blocks = valid_docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(block_count))
    ).groupBy("block")
    partial_counts = blocks.applyInArrow(
        count_block_shingles, "block bigint, bucket bigint, keys binary, counts binary"
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, "block bigint, bucket bigint, counts binary"
    )
    schema = "doc_id bigint, size bigint, fingerprint binary, shared array<bigint>"
    return blocks.cogroup(global_counts.groupBy("block")).applyInArrow(
        sort_block_shingles, schema
    )


def _shingle_block(block: pa.Table, width: int) -> tuple[pa.ChunkedArray, ShingleSets]:
    block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    block = block.filter(flag_run_starts(block["doc_id"].to_numpy()))
    chunk_sets = [
        compute_shingle_sets(chunk["text"], width)
        for batch in block.to_batches()
        for chunk in iter_text_slices(batch)
    ]
    return block["doc_id"], ShingleSets(*map(np.concatenate, zip(*chunk_sets)))


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    _, key_indices = np.unique(_unpack(bucket["keys"]), return_inverse=True)
    totals = np.minimum(
        np.bincount(key_indices, _unpack(bucket["counts"])), np.iinfo(np.uint32).max
    )
    lengths = pc.binary_length(bucket["keys"]).to_numpy() // 4
    return bucket.select(["block", "bucket"]).append_column(
        "counts", _pack(totals[key_indices], lengths)
    )


def _sort_shingles_by_frequency(
    doc_ids: pa.ChunkedArray,
    sets: ShingleSets,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    text_indices = np.repeat(np.arange(len(doc_ids)), sets.sizes)
    shared_counts = np.bincount(text_indices[frequencies > 1], minlength=len(doc_ids))
    shared_counts[
        shared_counts * threshold.denominator < sets.sizes * threshold.numerator
    ] = 0
    fingerprints = []
    shared = [np.zeros(0, np.uint64)]
    for text_slice, count in zip(sets.slices(), shared_counts.tolist()):
        fingerprints.append(xxhash.xxh3_128_digest(sets.hashes[text_slice].tobytes()))
        if count:
            shared.append(
                sets.hashes[text_slice][
                    np.argsort(frequencies[text_slice], kind="stable")[-count:]
                ]
            )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sets.sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shared": to_list_array(
                np.concatenate(shared).view(np.int64), shared_counts
            ),
        }
    )


def _pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of ``values`` into one binary value per consecutive slice of the given ``lengths``."""
    offsets = (4 * np.concatenate([[0], np.cumsum(lengths)])).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(np.uint32))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint32)

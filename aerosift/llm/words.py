"""Vectorized word operations on batches of texts, using flat arrays to avoid per-word Python loops."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    For each word, ``ids`` holds its index in ``vocabulary`` and ``text_of`` holds the index of its source text.
    ``counts`` holds the word count per text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    text_of: np.ndarray
    counts: np.ndarray

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.text_of] - np.arange(len(self.ids))

    def total(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Sum values over each text's words, given one number or boolean per vocabulary entry."""
        values = vocabulary_values.to_numpy(zero_copy_only=False)[self.ids]
        return np.bincount(self.text_of, values, len(self.counts)).astype(np.int64)

    def in_repeated_run(self, width: int) -> np.ndarray:
        """Return a mask of the words in any ``width``-word n-gram that occurs more than once in the same text."""
        starts = np.flatnonzero(self.remaining() >= width)
        # Build a collision-free key per (text, n-gram), re-indexing whenever the next word could overflow int64.
        keys = self.text_of[starts]
        key_bound = len(self.counts)
        vocab_size = len(self.vocabulary)
        for offset in range(width):
            if key_bound * vocab_size >= 1 << 63:
                keys, key_bound = np.unique(keys, return_inverse=True)[1], len(keys)
            keys = keys * vocab_size + self.ids[starts + offset]
            key_bound = key_bound * vocab_size
        _, key_indices, occurrences = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_repeated = np.zeros(len(self.ids), dtype=bool)
        is_repeated[starts[occurrences[key_indices] > 1, None] + np.arange(width)] = (
            True
        )
        return is_repeated


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings and the end offset of each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets[1:] - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of unsigned 64-bit hashes element-wise."""
    mixed = (left + right) * _ODD_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) * _ODD_MULTIPLIER


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )

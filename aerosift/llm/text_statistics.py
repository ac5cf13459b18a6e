"""Document-level text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerosift.llm.words import flag_run_starts, split_words, utf8_bytes

STATISTICS = tuple(
    "n_words word_chars n_symbols n_lines n_dup_lines n_repeat_words n_upper_words n_sign_words n_marks".split()
)

_SYMBOLS = b"#*$%&|<>"
_EMPHASIS_MARKS = b"!?"


def count_statistics(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Compute the following counts for each ``text`` in the batch.

    - ``n_words``: words
    - ``word_chars``: code points in words
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_lines``: non-blank lines
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in any trigram that occurs more than once
    - ``n_upper_words``: uppercase words
    - ``n_sign_words``: words with no letters or digits
    - ``n_marks``: characters in ``!?``
    """
    texts = batch["text"]
    words = split_words(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(_count_matching_bytes(words.vocabulary, _SYMBOLS)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": np.bincount(
            words.text_of[words.in_repeated_run(3)], minlength=len(texts)
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_sign_words": words.total(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"[\pL\pN]"))
        ),
        "n_marks": words.total(
            _count_matching_bytes(words.vocabulary, _EMPHASIS_MARKS)
        ),
    }


def _count_matching_bytes(strings: pa.Array, target_bytes: bytes) -> pa.Array:
    data, ends = utf8_bytes(strings)
    match_offsets = np.flatnonzero(np.isin(np.arange(256), list(target_bytes))[data])
    return pa.array(np.diff(np.searchsorted(match_offsets, ends), prepend=0))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_keys = np.sort(
        text_indices << 32
        | lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        line_keys[flag_run_starts(line_keys)] >> 32, minlength=len(texts)
    )

"""Document quality classification using ordinal regression on hashed text features.

All grades share one weight vector and differ only in their thresholds, so a single score per document determines both
its expected grade and its probability of reaching each grade.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.llm.corpus import doc_id, map_texts, sanitize_text
from aerosift.llm.ordinal_regression import OrdinalModel, SparseRows, fit_ordinal_model
from aerosift.llm.words import (
    combine_hashes,
    hash_strings,
    to_list_array,
    split_words,
    utf8_bytes,
)
from aerosift.operators.joins import materialize_lookup

_WORD_COLUMNS, _SHAPE_COLUMNS = 1 << 18, 1 << 12
_NUM_FEATURES = _WORD_COLUMNS + _SHAPE_COLUMNS
_SHAPE_WEIGHT = 3
# Prefix length used as an approximate stem, so that rare forms of a word share a feature.
_STEM_LENGTH = 5


def _hash_word_shapes(words: pa.Array, stripped: pa.Array) -> np.ndarray:
    """Hash each word's case, length bucket, punctuation count and trailing punctuation character."""
    data, ends = utf8_bytes(words)
    last_bytes = data[ends - 1]
    stripped_lengths = pc.binary_length(stripped).to_numpy()
    shape_features = [
        pc.utf8_is_upper(words).to_numpy(zero_copy_only=False),
        np.log2(stripped_lengths + 1),
        np.minimum(np.diff(ends, prepend=0) - stripped_lengths, 3),
        last_bytes * np.isin(last_bytes, list(string.punctuation.encode())),
    ]
    hashes = np.ones(len(words), np.uint64)
    for feature in shape_features:
        hashes = combine_hashes(hashes, feature.astype(np.uint64))
    return hashes >> np.uint64(32)


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Extract hashed binary word and stem features, plus the square root of each word shape's relative frequency.

    Binary features keep a word's contribution independent of text length. Words in repeated passages get separate
    shape features.
    """
    words = split_words(texts)
    stripped = pc.ascii_trim(words.vocabulary, string.punctuation)
    lowercased = pc.utf8_lower(stripped)
    forms = lowercased, pc.utf8_slice_codeunits(lowercased, 0, _STEM_LENGTH)
    word_cols, stem_cols = (
        (hash_strings(form) % _WORD_COLUMNS)[words.ids] for form in forms
    )
    shape_cols = (
        _hash_word_shapes(words.vocabulary, stripped)[words.ids]
        + words.in_repeated_run(3)
    ) % _SHAPE_COLUMNS + _WORD_COLUMNS
    flat_indices = [
        words.text_of * _NUM_FEATURES + columns.astype(np.int64)
        for columns in (word_cols, stem_cols, shape_cols)
    ]
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, _NUM_FEATURES)
    values = np.where(
        columns < _WORD_COLUMNS, 1, _SHAPE_WEIGHT * np.sqrt(counts / words.counts[rows])
    )
    return SparseRows(rows, columns, values.astype(np.float32), len(texts))


def train_grader(
    docs: DataFrame,
    ratings: DataFrame,
    training_rows: int = 10_000,
    penalty: float = 0.01,
    seed: int = 0,
) -> OrdinalModel | None:
    """Fit a model to ``ratings`` (``doc_id`` and an integer ``grade``), or return None if no document is rated.

    At most ``training_rows`` rated documents are sampled by a hash of their ids. Null ids and grades are ignored.
    Duplicate ids are resolved by taking the lowest grade and the lexicographically greatest text.
    """
    grades = (
        ratings.groupBy(doc_id())
        .agg(F.min("grade").cast("int").alias("grade"))
        .dropna()
    )
    rated = grades.join(docs.select(doc_id()), "doc_id", "left_semi")
    sampled_grades = materialize_lookup(
        rated.orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(training_rows)
    )
    examples = docs.select(doc_id(), sanitize_text()).join(sampled_grades, "doc_id")
    deduplicated = examples.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))

    def featurize_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        features = extract_hashed_features(batch["text"])
        lengths = np.bincount(features.rows, minlength=len(batch))
        return {
            "columns": to_list_array(features.columns.astype(np.int32), lengths),
            "values": to_list_array(features.values, lengths),
        }

    schema = "doc_id bigint, grade int, columns array<int>, values array<float>"
    sample = (
        map_texts(deduplicated, featurize_batch, schema).toArrow().sort_by("doc_id")
    )
    if not len(sample):
        return None
    coo_arrays = [
        pc.list_parent_indices(sample["columns"]),
        *map(pc.list_flatten, sample.select(["columns", "values"])),
    ]
    features = SparseRows(*(array.to_numpy() for array in coo_arrays), len(sample))
    return fit_ordinal_model(
        features, sample["grade"].to_numpy(), _NUM_FEATURES, penalty
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, median ``grade``, ``tail_probability`` and ``kept`` for each row.

    A row is kept if its tail probability, P(grade >= ``min_grade``), is at least ``min_probability``. Null or empty
    text is graded from the thresholds alone and is never kept. Rows with null or duplicate ids are graded normally.
    If ``model`` is None, predictions are null and every row with at least one word is kept. Text is never truncated,
    other columns are ignored, and empty input returns an empty DataFrame.
    """

    def grade_batch(batch: pa.RecordBatch) -> dict[str, object]:
        features = extract_hashed_features(batch["text"])
        has_words = np.bincount(features.rows, minlength=len(batch)) > 0
        if model is None:
            nulls = [None] * len(batch)
            return {
                "expected_grade": nulls,
                "grade": nulls,
                "tail_probability": nulls,
                "kept": has_words,
            }
        tail_probs = model.tail_probabilities(features)
        min_grade_prob = tail_probs[:, model.grades >= min_grade].max(axis=1, initial=0)
        return {
            "expected_grade": tail_probs @ np.diff(model.grades, prepend=0),
            "grade": model.grades[(tail_probs >= 0.5).sum(axis=1) - 1],
            "tail_probability": min_grade_prob,
            "kept": has_words & (min_grade_prob >= min_probability),
        }

    schema = "doc_id bigint, expected_grade double, grade int, tail_probability double, kept boolean"
    return map_texts(docs.select(doc_id(), sanitize_text()), grade_batch, schema)

"""Tests for the quality rules and classifier. All sample prose, spam and insults are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerosift.llm.corpus import read_corpus_table
from aerosift.llm.isolation_forest import fit_isolation_forest
from aerosift.llm.ordinal_regression import SparseRows, fit_ordinal_model
from aerosift.llm.quality_classifier import grade_documents, train_grader
from aerosift.llm.quality_rules import (
    DEFAULT_THRESHOLD,
    calibrate_threshold,
    drop_low_quality,
    evaluate_quality,
)
from aerosift.llm.queries import CLEAN_PROSE, labels_to_ratings
from aerosift.llm.text_statistics import count_statistics
from tests.llm.support import make_corpus, random_words, split_words
from tests.support import make_df, collect_rows

LABELS = "doc_id bigint, quality int"
RATINGS = "doc_id bigint, grade int"


def brute_force_statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        for j in range(3)
        if trigrams.count(trigram) > 1
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    num_non_alnum = sum(not any(map(str.isalnum, word)) for word in words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        num_non_alnum,
    )


@given(
    st.lists(st.text("ab   \n\n\r\x0b\x1c é😀#<", max_size=80), min_size=2, max_size=6)
)
def test_statistics_match_brute_force(texts):
    stats = count_statistics(pa.record_batch({"text": texts}).slice(1))
    stat_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_sign_words",
    )
    assert list(zip(*(stats[name] for name in stat_names))) == [
        brute_force_statistics(text) for text in texts[1:]
    ]


def test_isolation_forest_detects_outlier_in_constant_feature():
    points = np.column_stack(
        [np.random.default_rng(0).uniform(0.4, 0.6, 1000), np.zeros(1000)]
    )
    forest = fit_isolation_forest(
        points, trees=50, points_per_tree=256, depth=8, seed=0
    )
    assert (
        forest.anomaly_scores(np.array([[0.5, 0.6], [0.95, 0.0]])).min()
        > forest.anomaly_scores(points).max()
    )


def test_calibrated_threshold_is_midpoint_between_classes(spark):
    rows = [
        (0.3, True),
        (0.4, True),
        (0.6, False),
        (0.7, False),
        (0.65, False),
        (0.9, True),
        (0.45, None),
    ]
    scored_df = make_df(spark, "anomaly_score double, good boolean", rows)
    assert calibrate_threshold(scored_df) == 0.5
    assert calibrate_threshold(scored_df.filter("good")) == DEFAULT_THRESHOLD


def test_base_rules_handle_boundary_values_and_edge_case_rows(spark):
    def make_text(num_distinct, num_repeated=0):
        return " ".join([f"w{n}" for n in range(num_distinct)] + ["x"] * num_repeated)

    valid_rows = [
        (0, make_text(50)),
        (1, make_text(25, 25)),
        (None, make_text(60)),
        (2, make_text(70)),
        (2, make_text(70)),
        (3, make_text(200_000)),
    ]
    docs_df = make_corpus(
        spark,
        [
            *valid_rows,
            (2, make_text(49)),
            (5, make_text(25, 26)),
            (6, None),
            (7, ""),
            (None, "short"),
        ],
    )
    filtered_df = drop_low_quality(
        docs_df, make_df(spark, LABELS, [(0, 1), (0, 1), (1, None), (None, 0), (99, 0)])
    )
    assert (
        filtered_df.columns,
        Counter(collect_rows(filtered_df, "doc_id", "text")),
    ) == (docs_df.columns, Counter(valid_rows))


@pytest.mark.parametrize(
    "known", ["doc_id % 2 = 0", "false"], ids=["calibrated", "without labels"]
)
def test_isolation_forest_error_rates_on_held_out_documents(spark, data_dir, known):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predictions_df = evaluate_quality(docs_df, labels_df.filter(known)).filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(
        collect_rows(
            predictions_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20_000, 2))
    ratings = np.array([1, 2, 4, 5])[
        np.searchsorted([-1, 0.5, 2], points @ [2, -1] + rng.logistic(size=20_000))
    ]
    features = SparseRows(
        np.arange(20_000).repeat(2), np.tile([3, 7], 20_000), points.ravel(), 20_000
    )
    model = fit_ordinal_model(features, ratings, 8, penalty=0.01)
    assert model.grades.tolist() == [1, 2, 4, 5]
    assert [*model.weights[[3, 7]], *model.thresholds] == pytest.approx(
        [2, -1, -1, 0.5, 2], abs=0.08
    )


def test_classifier_learns_five_grades_from_capped_training_sample(spark):
    rng = Random(0)
    grade_words = ["awful", "poor", "fair", "good", "superb"]
    docs_df = make_corpus(
        spark,
        [
            " ".join([*random_words(rng, 30), grade_words[doc_id % 5]])
            for doc_id in range(1200)
        ],
    )
    ratings_df = make_df(
        spark, RATINGS, [(doc_id, doc_id % 5) for doc_id in range(1000)]
    )
    graded_df = grade_documents(
        docs_df.filter("doc_id >= 1000"),
        train_grader(docs_df, ratings_df, training_rows=600),
        min_grade=3,
    )
    rows = collect_rows(graded_df)
    assert (
        np.mean(
            [abs(expected_grade - doc_id % 5) for doc_id, expected_grade, *_ in rows]
        )
        < 0.15
    )
    assert (
        np.mean([is_kept == (doc_id % 5 >= 3) for doc_id, *_, is_kept in rows]) > 0.95
    )
    assert all(
        is_kept == (tail_prob >= 0.5) == (grade >= 3)
        for _, _, grade, tail_prob, is_kept in rows
    )


def test_classifier_accuracy_on_held_out_documents(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    ratings_df = labels_to_ratings(read_corpus_table(spark, data_dir, "labels"))
    graded_df = grade_documents(
        docs_df,
        train_grader(docs_df, ratings_df.filter("doc_id % 4 != 0")),
        CLEAN_PROSE,
    )
    pairs = collect_rows(
        graded_df.join(
            ratings_df.filter("doc_id % 4 = 0").toDF("doc_id", "truth"), "doc_id"
        ),
        "grade",
        "truth",
    )
    assert np.mean([predicted == label for predicted, label in pairs]) > 0.9


def test_classifier_handles_edge_case_rows_with_single_class_or_empty_training_set(
    spark,
):
    docs_df = make_corpus(
        spark,
        [(None, "a"), (1, "b"), (1, "b"), (2, None), (3, ""), (4, "long " * 300_000)],
    )
    expected = [(None, True), (1, True), (1, True), (2, False), (3, False), (4, True)]
    for ratings, grade in [
        ([(1, 2), (1, 3), (2, 2), (3, None), (None, 0)], 2),
        ([(99, 1)], None),
    ]:
        graded_df = grade_documents(
            docs_df,
            train_grader(docs_df, make_df(spark, RATINGS, ratings)),
            min_grade=2,
        )
        assert collect_rows(graded_df, "doc_id", "kept", "grade") == [
            (*row, grade) for row in expected
        ]

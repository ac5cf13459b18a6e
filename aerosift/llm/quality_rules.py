"""Document quality filtering using fixed rules and anomaly detection on text statistics.

Two fixed rules reject documents that are too short or too repetitive. The rest are scored by an isolation forest
trained on the statistics of good documents, with the anomaly threshold calibrated on labelled rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosift.llm.corpus import (
    ROW_KEY_TYPE,
    doc_id,
    map_texts,
    row_key,
    sanitize_text,
    anti_join_by_row_key,
)
from aerosift.llm.isolation_forest import IsolationForest, fit_isolation_forest
from aerosift.llm.text_statistics import STATISTICS, count_statistics
from aerosift.storage.scratch import Workspace, materialize

TREES, POINTS_PER_TREE, TREE_DEPTH = 128, 256, 8
# Fallback when labels are insufficient for calibration. Rejects path lengths below about 60% of the average.
DEFAULT_THRESHOLD = 0.66
_SCORE_STEPS = 1000
_MIN_TRAINING_POINTS = 16
_INLIER_FRACTION = 0.85
_TYPICAL_WORD_LENGTH = 5
# Pseudo-count of distinct lines, so that one repeat in a short document does not inflate the duplicate-line ratio.
_PRIOR_LINE_COUNT = 8


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    training_rows: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``anomaly_score``, ``kept`` and the ``row`` key per row.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels are ignored and conflicts resolve to
    the lowest value. The forest is trained on at most ``training_rows`` good documents that pass the fixed rules,
    supplemented with unlabelled inliers if there are too few. The threshold is calibrated on all labelled rows that
    pass the fixed rules, and rows scoring exactly at the threshold are kept.

    Null or empty text fails the fixed rules. Rows with null or duplicate ids are evaluated normally. Text is never
    truncated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    fields = ", ".join(f"{name} bigint" for name in STATISTICS)
    keyed_docs = docs.select(doc_id(), row_key(docs).alias("row"), sanitize_text())
    counts = map_texts(
        keyed_docs, count_statistics, f"doc_id bigint, row {ROW_KEY_TYPE}, {fields}"
    )
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    doc_labels = labels.groupBy(doc_id()).agg((F.min("quality") > 0).alias("good"))

    with Workspace(docs.sparkSession) as workspace:
        statistics = workspace.store(
            counts.withColumn("base_failed", base_failed).join(
                doc_labels, "doc_id", "left"
            )
        )
        points = _sample_training_points(
            statistics.filter("NOT base_failed"), training_rows, seed
        )
        scored = materialize(
            _with_anomaly_scores(statistics, _fit_forest(points, seed))
        )
    # With too few training points every point is isolated quickly, so disable anomaly filtering.
    threshold = (
        calibrate_threshold(scored.filter("NOT base_failed"))
        if len(points) >= _MIN_TRAINING_POINTS
        else 1.0
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)
    ).drop("good")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows rejected by :func:`evaluate_quality`."""
    return anti_join_by_row_key(docs, evaluate_quality(docs, labels).filter("NOT kept"))


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the inclusive ``anomaly_score`` threshold that minimises classification errors on the ``good`` label.

    Ties resolve to the middle candidate. Falls back to ``DEFAULT_THRESHOLD`` unless both classes are present.
    """
    score_bin = F.ceil(F.col("anomaly_score") * _SCORE_STEPS).alias("step")
    bad_counts, good_counts = counts = np.zeros((2, _SCORE_STEPS + 1))
    for row in (
        scored.filter("good IS NOT NULL").groupBy("good", score_bin).count().collect()
    ):
        counts[int(row["good"]), row["step"]] = row["count"]
    if not (bad_counts.any() and good_counts.any()):
        return DEFAULT_THRESHOLD
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)


def _build_feature_matrix(statistics: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Normalise the statistics to ratios in [0, 1] that are largely independent of text length."""
    counts = {name: statistics[name].to_numpy() for name in STATISTICS}
    n_words = np.maximum(counts["n_words"], 1)
    n_lines = counts["n_lines"] + _PRIOR_LINE_COUNT
    ratios = [
        counts["word_chars"] / (counts["word_chars"] + _TYPICAL_WORD_LENGTH * n_words),
        np.sqrt(counts["n_symbols"] / (counts["n_symbols"] + n_words)),
        np.sqrt(counts["n_marks"] / (counts["n_marks"] + n_words)),
        counts["n_upper_words"] / n_words,
        np.sqrt(counts["n_sign_words"] / n_words),
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
    ]
    return np.column_stack(ratios)


def _sample_training_points(statistics: DataFrame, limit: int, seed: int) -> np.ndarray:
    def sample_points(condition: str, n_rows: int) -> np.ndarray:
        shuffled = statistics.filter(condition).orderBy(F.xxhash64("row", F.lit(seed)))
        return _build_feature_matrix(
            shuffled.limit(n_rows).select(*STATISTICS).toArrow()
        )

    good_points = sample_points("good", limit)
    if len(good_points) >= _MIN_TRAINING_POINTS:
        return good_points
    return np.vstack(
        [
            good_points,
            _select_inliers(
                sample_points("good IS NULL", limit - len(good_points)), seed
            ),
        ]
    )


def _select_inliers(points: np.ndarray, seed: int) -> np.ndarray:
    """Drop outliers from unlabelled points using a preliminary forest, so they cannot mask similar anomalies."""
    if not len(points):
        return points
    scores = _fit_forest(points, seed).anomaly_scores(points)
    return points[scores <= np.quantile(scores, _INLIER_FRACTION)]


def _fit_forest(points: np.ndarray, seed: int) -> IsolationForest:
    return fit_isolation_forest(points, TREES, POINTS_PER_TREE, TREE_DEPTH, seed)


def _with_anomaly_scores(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "anomaly_score",
                pa.array(forest.anomaly_scores(_build_feature_matrix(batch))),
            )

    return statistics.mapInArrow(
        score_batches,
        statistics.withColumn("anomaly_score", F.lit(None).cast("double")).schema,
    )

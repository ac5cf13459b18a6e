"""Per-site linear calibration using the Huber loss, which is robust to smoke spikes and monitor outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosift.models.calibration import MIN_PAIRS, compute_least_squares
from aerosift.operators.selection import keep_first
from aerosift.storage.scratch import materialize

# Outlier weights in the Hessian of a candidate step. At 1 the step is iteratively reweighted least squares,
# which always reduces the loss; near 0 it is a Newton step, which reaches the minimum once the outliers are known.
_DAMPING_FACTORS = (1.0, 0.3, 0.1, 0.02, 0.003, 1e-7)


def fit_robust_lines(
    pairs: DataFrame,
    min_pairs: int = MIN_PAIRS,
    threshold: float = 5.0,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Fit the line that minimises mean Huber loss, within ``tolerance``, for each site with a least-squares fit.

    All sites are optimised together, starting from their least-squares fits. Each iteration is one aggregation
    that evaluates several candidate steps per site and keeps the best, so a site's pairs are never collected in
    one place. A site stops iterating once its loss is provably close enough to the minimum.
    """
    pairs = materialize(pairs)
    initial = compute_least_squares(pairs, min_pairs).selectExpr(
        "site_name",
        "n_pairs",
        "x_mean",
        "greatest(x_max - x_mean, x_mean - x_min) AS x_reach",
        "double('inf') AS mean_loss",
        "array(struct(level, slope)) AS trials",
    )
    output_columns = [
        "site_name",
        "n_pairs",
        "slope",
        "level - slope * x_mean AS intercept",
        "mean_loss",
    ]
    is_converged = _has_converged(threshold, tolerance) | (
        F.col("mean_loss") >= F.col("previous_loss")
    )
    next_candidates = F.transform(F.lit(list(_DAMPING_FACTORS)), _apply_damped_step)

    active, converged = materialize(initial), None
    while True:
        best = materialize(
            _select_best_candidate(pairs, active, threshold).withColumn(
                "is_settled", is_converged
            )
        )
        newly_converged = best.filter("is_settled").selectExpr(*output_columns)
        converged = (
            newly_converged if converged is None else converged.union(newly_converged)
        )
        active = (
            best.filter("NOT is_settled")
            .withColumn("trials", next_candidates)
            .select(*initial.columns)
        )
        if active.isEmpty():
            return converged


def _select_best_candidate(
    pairs: DataFrame, sites: DataFrame, threshold: float
) -> DataFrame:
    """Return each site's lowest-loss candidate line, with the gradient and Hessian sums of the loss at that line.

    A line is parameterised by its ``level`` at the site's mean sensor value and its ``slope``.
    """
    group_columns = [
        "site_name",
        "n_pairs",
        "x_mean",
        "x_reach",
        "previous_loss",
        "trial",
        "level",
        "slope",
    ]
    candidates = sites.withColumnRenamed("mean_loss", "previous_loss").selectExpr(
        "*", "posexplode(trials) AS (trial, line)"
    )
    abs_r = F.abs("r")
    residuals = (
        pairs.join(candidates.select("*", "line.*").select(*group_columns), "site_name")
        .selectExpr(
            *group_columns,
            "mcpm2x5 - x_mean AS x",
            "ref_pm25 - level - slope * (mcpm2x5 - x_mean) AS r",
        )
        .withColumns(
            {
                "loss": F.when(abs_r <= threshold, abs_r * abs_r / 2).otherwise(
                    threshold * (abs_r - threshold / 2)
                ),
                "inlier": F.when(abs_r <= threshold, 1.0).otherwise(0.0),
                "outlier": F.when(abs_r <= threshold, 0.0).otherwise(threshold / abs_r),
            }
        )
    )
    powers = ["1", "x", "x * x"]
    sums = [
        f"sum((inlier + outlier) * r * {powers[k]}) AS gradient{k}" for k in range(2)
    ]
    sums += [
        f"sum({kind} * {powers[k]}) AS {kind}{k}"
        for kind in ("inlier", "outlier")
        for k in range(3)
    ]
    evaluated = residuals.groupBy(*group_columns).agg(
        F.avg("loss").alias("mean_loss"), *map(F.expr, sums)
    )
    return keep_first(evaluated, ["site_name"], ["mean_loss", "trial"])


def _compute_damped_step(damping: Column) -> tuple[Column, Column]:
    """Solve the damped 2x2 normal equations for the level and slope updates; both are zero if singular."""
    h0, h1, h2 = (
        F.col(f"inlier{k}") + damping * F.col(f"outlier{k}") for k in range(3)
    )
    g0, g1 = F.col("gradient0"), F.col("gradient1")
    inverse_det = F.coalesce(F.try_divide(F.lit(1.0), h0 * h2 - h1 * h1), F.lit(0.0))
    return (h2 * g0 - h1 * g1) * inverse_det, (h0 * g1 - h1 * g0) * inverse_det


def _apply_damped_step(damping: Column) -> Column:
    level_step, slope_step = _compute_damped_step(damping)
    return F.struct(
        (F.col("level") + level_step).alias("level"),
        (F.col("slope") + slope_step).alias("slope"),
    )


def _has_converged(threshold: float, tolerance: float) -> Column:
    """Check convergence with a duality bound on the excess loss, derived from the size of one reweighted step."""
    level_step, slope_step = _compute_damped_step(F.lit(1.0))
    max_change = F.abs(level_step) + F.abs(slope_step) * F.col("x_reach")
    loss = F.col("mean_loss")
    return 2 * max_change * (loss / threshold + max_change) <= tolerance * loss + 1e-18

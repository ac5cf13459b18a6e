"""Clustering of sensors by their diurnal PM2.5 profile, independent of absolute concentration."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.clock import hour_of_day
from aerosift.storage.scratch import materialize

_HOURS = range(24)
# Every k-means iteration lowers the cost, so it always converges and needs no iteration limit.
_NO_LIMIT = 2**31 - 1
_DISTANCE_TO_CENTROID = "sqrt(aggregate(zip_with(shape, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, d) -> sum + d))"


def compute_diurnal_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each sensor's ``shape``: log median PM2.5 per UTC hour of day, centred on the mean of the 24 values."""
    levels = (
        hourly.filter("mcpm2x5 > 0")
        .groupBy("serial", hour_of_day().alias("hour"))
        .agg(F.ln(F.median("mcpm2x5")).alias("level"))
    )
    centred = levels.withColumn(
        "level", F.col("level") - F.avg("level").over(Window.partitionBy("serial"))
    )
    profile = F.sort_array(F.collect_list(F.struct("hour", "level")))["level"]
    return (
        centred.groupBy("serial")
        .agg(profile.alias("shape"))
        .filter(F.size("shape") == len(_HOURS))
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Add ``cluster_id`` (the cluster's lowest serial) and the ``distance`` to the cluster centroid.

    Uses the best of ``restarts`` k-means runs. There are fewer than ``n_clusters`` clusters only if there are
    fewer distinct profiles.
    """
    points = materialize(profiles).withColumn("features", array_to_vector("shape"))
    if points.isEmpty():
        return points.selectExpr(
            "serial", "shape", "serial AS cluster_id", "0D AS distance"
        )
    # The default block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=n_clusters, maxIter=_NO_LIMIT, tol=1e-6, solver="row")
    models = [k_means.setSeed(seed).fit(points) for seed in range(restarts)]
    assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    # k-means can leave a cluster empty. If so, start a new one from the profile furthest from its centroid,
    # considering only clusters with more than one distinct profile.
    for new_label in range(n_clusters, 2 * n_clusters):
        clusters = materialize(_summarise_clusters(assigned))
        scored = assigned.join(F.broadcast(clusters), "prediction").withColumn(
            "distance", F.expr(_DISTANCE_TO_CENTROID)
        )
        outlier = (
            scored.filter("is_mixed").orderBy(F.desc("distance")).first()
            if clusters.count() < n_clusters
            else None
        )
        if outlier is None:
            break
        prediction = F.when(
            F.col("shape") == F.lit(outlier["shape"]), new_label
        ).otherwise(F.col("prediction"))
        assigned = assigned.withColumn("prediction", prediction)
    return scored.select("serial", "shape", "cluster_id", "distance")


def _summarise_clusters(assigned: DataFrame) -> DataFrame:
    """Return one summary row per cluster, so the row count is bounded by the requested number of clusters."""
    return assigned.groupBy("prediction").agg(
        F.min("serial").alias("cluster_id"),
        F.expr(
            f"array({', '.join(f'avg(shape[{hour}])' for hour in _HOURS)}) AS centre"
        ),
        (F.min("shape") != F.max("shape")).alias("is_mixed"),
    )

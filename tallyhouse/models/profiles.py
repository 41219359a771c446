"""Cluster products by mismatch profile."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, count, count_if

from tallyhouse.functions.accuracy import (
    EXACT_MATCH_SCORE,
    export_accuracy,
    gap,
    mean_score,
    to_tenths,
)
from tallyhouse.operators.series import PRODUCT_KEY, aggregate_product_totals
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize

PROFILE_FEATURES = ["short_share", "over_share", "waiting_share", "accuracy_share"]


def mismatch_profiles(history: DataFrame) -> DataFrame:
    """Compute mean accuracy and the share of snapshots with a shortage, surplus or waiting stock, per branch and product."""
    score_aggs = {"rows": count("*"), "tenths": F.sum(to_tenths(export_accuracy()))}
    totals = aggregate_product_totals(
        history, gap=F.sum(gap()), waiting=F.sum("waiting_qty"), **score_aggs
    )
    return totals.groupBy(*PRODUCT_KEY).agg(
        (count_if(col("gap") < 0) / count("*")).alias("short_share"),
        (count_if(col("gap") > 0) / count("*")).alias("over_share"),
        (count_if(col("waiting") != 0) / count("*")).alias("waiting_share"),
        (mean_score(F.sum("tenths"), F.sum("rows")) / EXACT_MATCH_SCORE).alias(
            "accuracy_share"
        ),
    )


def cluster_profiles(
    history: DataFrame, num_clusters: int = 5, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return profiles with a ``cluster_no`` from the lowest-cost k-means fit, numbered from 0 by descending accuracy."""
    profiles = materialize(mismatch_profiles(history), "profiles")
    # Fit on weighted points rounded to whole percentages, so the training set barely grows with the product count.
    points = materialize(
        profiles.groupBy(
            *[F.round(name, 2).alias(name) for name in PROFILE_FEATURES]
        ).count(),
        "points",
    )
    centroids = sorted(
        _fit_centroids(points, num_clusters, seeds), key=lambda centroid: -centroid[-1]
    )
    distances = array(
        *[
            sum(
                (col(name) - value) ** 2
                for name, value in zip(PROFILE_FEATURES, centroid, strict=True)
            )
            for centroid in centroids
        ]
    ).cast("array<double>")
    return profiles.withColumn(
        "cluster_no", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(
    points: DataFrame, num_clusters: int, seeds: Sequence[int]
) -> list[Sequence[float]]:
    if (
        len(first_points := points.select(*PROFILE_FEATURES).take(num_clusters + 1))
        <= num_clusters
    ):
        return first_points
    training_df = points.withColumn(
        "features", array_to_vector(array(*PROFILE_FEATURES))
    )
    fit_tasks = [
        partial(
            KMeans(k=num_clusters, seed=seed, weightCol="count", tol=0.01).fit,
            training_df,
        )
        for seed in seeds
    ]
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]

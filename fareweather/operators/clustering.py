"""k-means with restarts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweather.sources.scratch import materialize

# Effectively unlimited: Spark needs a value, but each iteration lowers the cost, so runs converge.
_MAX_ITERATIONS = 2**31 - 1
_CONVERGENCE_TOLERANCE = 1e-12


def k_means(
    points_df: DataFrame,
    key_col: str,
    vector_col: str,
    dimensions: int,
    k: int,
    restarts: int = 8,
) -> DataFrame:
    """Add each point's ``cluster`` (the cluster's minimum key) and ``distance`` to its centroid.

    ``vector_col`` is an array of doubles. Produces ``k`` non-empty clusters, or one per distinct
    vector if there are fewer than ``k``. Uses the lowest-cost model of ``restarts`` converged runs.
    Raises ``RuntimeError`` if every run leaves a cluster empty.
    """
    materialized_df = materialize(points_df)
    if materialized_df.select(vector_col).distinct().count() <= k:
        labelled_df = materialized_df.withColumn("label", F.col(vector_col))
    elif k == 1:
        labelled_df = materialized_df.withColumn("label", F.lit(0))
    else:
        features_df = materialized_df.withColumn(
            "features", array_to_vector(F.col(vector_col))
        )
        labelled_df = _fit_best_model(features_df, k, restarts).transform(features_df)

    centroid = F.array(
        *(F.avg(F.col(vector_col)[index]) for index in range(dimensions))
    )
    clusters_df = labelled_df.groupBy("label").agg(
        F.min(key_col).alias("cluster"), centroid.alias("mean")
    )
    squared_diffs = F.zip_with(vector_col, "mean", lambda x, mean: (x - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return labelled_df.join(clusters_df, "label").select(
        *points_df.columns, "cluster", distance.alias("distance")
    )


def _fit_best_model(features_df: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Fit models as concurrent Spark jobs and return the lowest-cost one with no empty cluster."""

    @inheritable_thread_target(features_df.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
            predictionCol="label",
        ).fit(features_df)

    with ThreadPoolExecutor(restarts) as pool:
        models = list(pool.map(fit, range(restarts)))
    valid_models = [
        model for model in models if sum(map(bool, model.summary.clusterSizes)) == k
    ]
    if not valid_models:
        raise RuntimeError(
            f"none of {restarts} runs found {k} clusters; allow more restarts"
        )
    return min(valid_models, key=lambda model: model.summary.trainingCost)

"""Deterministic k-means clustering, independent of input partitioning."""

from collections.abc import Sequence
from functools import partial
from math import ceil, sqrt

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from tickloom.workspace import caching, run_concurrently


def fit_kmeans(
    df: DataFrame,
    key_cols: Sequence[str],
    clusters: int,
    starts: int = 3,
    tolerance: float = 1e-4,
) -> KMeansModel | None:
    """Fit k-means on ``features`` with several seeds and return the best model, or None if ``df`` is empty.

    MLlib samples its initial centroids per partition, so the rows are first repartitioned and sorted
    by ``key_cols`` to make their layout depend only on the data.
    """
    row_count = df.count()
    if row_count == 0:
        return None
    # Partition count and size grow together: 16 partitions for a million rows, 16,000 for a trillion.
    num_partitions = ceil(sqrt(row_count / 4000))
    estimators = [
        KMeans(k=clusters, seed=seed, initSteps=4, maxIter=300, tol=tolerance)
        for seed in range(starts)
    ]
    with caching() as cache:
        features_df = cache(
            df.repartition(num_partitions, *key_cols)
            .sortWithinPartitions(*key_cols)
            .select("features")
        )
        models = run_concurrently(
            df.sparkSession,
            *(partial(estimator.fit, features_df) for estimator in estimators),
        )

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return clusters - len(model.clusterCenters()), float(
            f"{model.summary.trainingCost:.9g}"
        )

    return min(models, key=selection_key)

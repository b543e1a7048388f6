"""K-means clustering on feature vectors of proportions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shelfledger.scratch import materialize

_SEEDS = range(5)
_MAX_ITERATIONS = 100


def with_cluster(
    df: DataFrame, features: Column, num_clusters: int, output_col: str
) -> DataFrame:
    """Add the zero-based index of the cluster whose centroid is nearest to each row's ``features`` array.

    Retries with another seed if a fit leaves a cluster empty.
    """
    points = materialize(df.withColumn("features", array_to_vector(features)))
    if points.isEmpty():
        return df.withColumn(output_col, lit(0))
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters, maxIter=_MAX_ITERATIONS, solver="row", predictionCol=output_col
    )
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model.transform(points).drop("features")

"""K-means clustering with convergence checks."""

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    get,
    lit,
    sqrt,
)

_REASSIGNMENT_TOLERANCE = 0.005
_MAX_ITERATIONS = 100

Centroids = list[list[float]]


def fit_kmeans(df: DataFrame, features_col: str, k: int) -> tuple[DataFrame, Centroids]:
    """Add ``cluster_no`` and the ``distance`` to its centroid; return the result and the centroids.

    Produces ``k`` clusters unless there are fewer distinct points. ``df`` is read
    many times, so materialize it first.
    """
    distinct_points = [
        point for (point,) in df.select(features_col).distinct().take(k + 1)
    ]
    if not distinct_points:
        return df.withColumns({"cluster_no": lit(0), "distance": lit(0.0)}), []
    if len(distinct_points) <= k or k == 1:
        return refine_clusters(
            df, features_col, sorted(distinct_points)[:k], min(k, len(distinct_points))
        )
    model = KMeans(k=k, seed=0, tol=1e-3).fit(
        df.select(array_to_vector(col(features_col)).alias("features"))
    )
    return refine_clusters(
        df, features_col, [centroid.tolist() for centroid in model.clusterCenters()], k
    )


def refine_clusters(
    df: DataFrame, features_col: str, centroids: Centroids, k: int
) -> tuple[DataFrame, Centroids]:
    """Run Lloyd's algorithm until no cluster is empty and the reassignment rate is within tolerance.

    MLlib's stopping criterion is centroid movement, which guarantees neither.
    """
    point = col(features_col)
    mean = array(*(avg(point[index]) for index in range(len(centroids[0]))))
    for _ in range(_MAX_ITERATIONS):
        distances = _centroid_distances(point, centroids)
        nearest_cluster = (
            array_position(distances, array_min(distances)).cast("int") - 1
        )
        assigned_df = df.withColumn("cluster_no", nearest_cluster)
        new_centroids = [
            centroid
            for _, centroid in sorted(
                assigned_df.groupBy("cluster_no").agg(mean).collect()
            )
        ]
        new_distances = _centroid_distances(point, new_centroids)
        if len(new_centroids) < k:
            farthest_row = df.orderBy(array_min(new_distances).desc()).first()
            centroids = [*new_centroids, farthest_row[features_col]]
            continue
        clustered_df = assigned_df.withColumn(
            "distance", get(new_distances, "cluster_no")
        )
        (reassignment_rate,) = clustered_df.select(
            avg((array_min(new_distances) < col("distance")).cast("int"))
        ).first()
        if reassignment_rate <= _REASSIGNMENT_TOLERANCE:
            return clustered_df, new_centroids
        centroids = new_centroids
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _centroid_distances(point: Column, centroids: Centroids) -> Column:
    """Return the Euclidean distance from the point to each centroid."""

    def distance_to(centroid: list[float]) -> Column:
        return sqrt(
            reduce(
                operator.add,
                (
                    F.pow(point[index] - value, 2)
                    for index, value in enumerate(centroid)
                ),
            )
        )

    return array(*map(distance_to, centroids))

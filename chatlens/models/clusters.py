"""Topic clustering of documents, using k-means on their unit vectors in concept space."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.models.linalg import sum_over_partitions, to_matrix
from chatlens.operators.copies import repartition_deterministically
from chatlens.session import materialize

_ROWS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4
_SAME_POINT_TOLERANCE = 1e-12


def cluster_vectors(
    df: DataFrame, n_clusters: int = 10, seed: int = 1, iterations: int = 20
) -> DataFrame:
    """Replace ``vector`` with ``cluster_id`` and the ``sq_distance`` to that cluster's mean.

    ``df`` is read several times, so it should be materialized. No cluster is empty, and there are
    fewer than ``n_clusters`` only if there are fewer distinct vectors.
    """
    n_rows = df.count()
    if not n_rows:
        return df.withColumns({"cluster_id": F.lit(0), "sq_distance": F.lit(0.0)}).drop(
            "vector"
        )
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_rows / _ROWS_PER_PARTITION))
    points = materialize(
        repartition_deterministically(df.select("vector"), n_partitions)
    )
    estimator = KMeans(k=n_clusters, seed=seed, maxIter=iterations)
    model = estimator.fit(points.select(array_to_vector("vector").alias("features")))
    centroids, means = _non_empty_clusters(points, np.array(model.clusterCenters()))

    # MLlib may leave clusters empty. Reseed each with the point farthest from its nearest centroid.
    while len(centroids) < n_clusters:
        distance = _cluster_assignment(centroids, centroids)["sq_distance"].alias(
            "distance"
        )
        farthest = (
            points.select(distance, "vector")
            .orderBy(F.desc("distance"), "vector")
            .first()
        )
        if farthest.distance <= _SAME_POINT_TOLERANCE:
            break
        centroids, means = _non_empty_clusters(
            points, np.vstack([centroids, farthest.vector])
        )
    assigned = df.withColumn("placement", _cluster_assignment(centroids, means))
    return assigned.select("*", "placement.*").drop("placement", "vector")


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def _non_empty_clusters(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids with at least one assigned point, and the mean of each one's points."""

    def add_batch(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        vectors = to_matrix(batch["vector"])
        np.add.at(
            sums,
            _nearest_centroids(vectors, centroids),
            np.c_[vectors, np.ones(len(vectors))],
        )

    sums = sum_over_partitions(
        points, add_batch, (len(centroids), centroids.shape[1] + 1)
    )
    non_empty = sums[:, -1] > 0
    return centroids[non_empty], sums[non_empty, :-1] / sums[non_empty, -1:]


def _cluster_assignment(centroids: np.ndarray, means: np.ndarray) -> Column:
    @F.arrow_udf("cluster_id int, sq_distance double")
    def assign_clusters(column: pa.Array) -> pa.Array:
        vectors = to_matrix(column)
        nearest = _nearest_centroids(vectors, centroids).astype(np.int32)
        distances = ((vectors - means[nearest]) ** 2).sum(axis=1)
        return pa.record_batch(
            {"cluster_id": nearest, "sq_distance": distances}
        ).to_struct_array()

    return assign_clusters("vector")

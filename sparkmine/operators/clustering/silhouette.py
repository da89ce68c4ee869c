"""Silhouette scores for measuring cluster separation, using squared Euclidean distance.

The mean squared distance from a vector to all members of a cluster equals its squared distance to the cluster mean
plus the cluster variance. This avoids pairwise distances, so the cost is the same as assigning vectors to centers.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    when,
)

from sparkmine.functions.vectors import vector_indices, vector_values
from sparkmine.kernels.vectors import VectorBlock
from sparkmine.operators.clustering.centers import Centers

# If both of a member's distances are below this tolerance, it coincides with both clusters and its silhouette is 0.
DISTANCE_EPSILON = 1e-9
DECIMALS = 6


def silhouettes(assignments: DataFrame, means: Centers) -> DataFrame:
    """Replace each member's ``features`` with ``own_distance``, ``other_distance`` and ``silhouette``.

    ``means`` holds the mean vector of each cluster. ``own_distance`` is the mean distance to the other members of the
    same cluster, and ``other_distance`` is the mean distance to the members of the nearest other cluster. If there are
    no such members, the distance is null and the silhouette is 0.
    """
    stats = (
        means.measure(assignments)
        .groupBy("cluster_id")
        .agg(count("*"), avg("sq_distance"))
        .collect()
    )
    sizes, variances = (
        np.array([row[1:] for row in sorted(stats)], float).reshape(-1, 2).T
    )
    ids = means.ids
    means_bc = assignments.sparkSession.sparkContext.broadcast(means.matrix)

    @arrow_udf("own_distance double, other_distance double")
    def mean_distances(
        indices: pa.Array, values: pa.Array, cluster_ids: pa.Array
    ) -> pa.Array:
        distances = (
            VectorBlock(indices, values).squared_distances(means_bc.value) + variances
        )
        row_idx = np.arange(len(distances))
        cluster_idx = np.searchsorted(ids, cluster_ids.to_numpy())
        num_peers = sizes[cluster_idx] - 1
        intra_dist = pa.array(
            distances[row_idx, cluster_idx]
            * (num_peers + 1)
            / np.maximum(num_peers, 1),
            mask=num_peers == 0,
        )
        distances[row_idx, cluster_idx] = np.inf
        inter_dist = distances.min(axis=1)
        columns = {
            "own_distance": intra_dist,
            "other_distance": pa.array(inter_dist, mask=np.isinf(inter_dist)),
        }
        return pa.record_batch(columns).to_struct_array()

    features = col("features")
    intra_dist = col("own_distance")
    inter_dist = col("other_distance")
    max_dist = greatest(intra_dist, inter_dist)
    silhouette = coalesce(
        when(
            max_dist >= DISTANCE_EPSILON,
            F.round((inter_dist - intra_dist) / max_dist, DECIMALS),
        ),
        lit(0.0),
    )
    return (
        assignments.withColumn(
            "features",
            mean_distances(
                vector_indices(features), vector_values(features), "cluster_id"
            ),
        )
        .select("*", "features.*")
        .drop("features")
        .withColumn("silhouette", silhouette)
    )


def mean_silhouettes(scores: DataFrame) -> DataFrame:
    """Return ``cluster_size`` and mean ``cluster_silhouette`` per cluster, plus an overall row with a null id."""
    return scores.rollup("cluster_id").agg(
        count("*").alias("cluster_size"), avg("silhouette").alias("cluster_silhouette")
    )

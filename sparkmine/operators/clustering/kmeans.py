"""K-means and bisecting k-means on a ``features`` column, fitted with ``pyspark.ml``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unwrap_udt, xxhash64

from sparkmine.operators.clustering.centers import Centers, check_model_size
from sparkmine.operators.clustering.summaries import cluster_errors
from sparkmine.operators.text.features import explode_vector_entries
from sparkmine.parallelism import choose_num_partitions, run_concurrently

# Algorithm display names used in reports.
KMEANS = "K-Means"
BISECTING_KMEANS = "Bisecting K-Means"

# With fewer vectors than this, a task spends more time on its dense partial sums than on the vectors themselves.
VECTORS_PER_TASK = 20_000


@dataclass(frozen=True)
class FitSettings:
    """Clustering hyperparameters: number of clusters, maximum iterations and random seed."""

    k: int = 8
    max_iter: int = 20
    seed: int = 42


@dataclass(frozen=True)
class Clustering:
    """Fitted centers, and a function that adds a 1-based ``cluster_id`` and ``sq_distance`` to a vector DataFrame."""

    centers: Centers
    assign: Callable[[DataFrame], DataFrame]


def kmeans(vectors: DataFrame, settings: FitSettings = FitSettings()) -> Clustering:
    """Fit Euclidean k-means, which assigns each vector to its nearest center. May return fewer than ``k`` centers."""
    if trivial := _trivial_clustering(vectors, settings):
        return trivial
    model = KMeans(k=settings.k, maxIter=settings.max_iter, seed=settings.seed).fit(
        vectors.select("features")
    )
    centers = Centers.numbered(np.array(model.clusterCenters()))
    return Clustering(centers, centers.assign)


def bisecting_kmeans(
    vectors: DataFrame, settings: FitSettings = FitSettings()
) -> Clustering:
    """Fit bisecting k-means. Vectors are assigned by traversing the cluster tree, not always to the nearest center."""
    if trivial := _trivial_clustering(vectors, settings):
        return trivial
    estimator = BisectingKMeans(
        k=settings.k,
        maxIter=settings.max_iter,
        seed=settings.seed,
        predictionCol="leaf",
    )
    model = estimator.fit(vectors.select("features"))
    centers = Centers.numbered(np.array(model.clusterCenters()))

    def assign(df: DataFrame) -> DataFrame:
        return centers.measure(
            model.transform(df).withColumn("cluster_id", col("leaf") + 1).drop("leaf")
        )

    return Clustering(centers, assign)


ALGORITHMS: dict[str, Callable[[DataFrame, FitSettings], Clustering]] = {
    KMEANS: kmeans,
    BISECTING_KMEANS: bisecting_kmeans,
}


def sweep_k(
    vectors: DataFrame, k_values: Sequence[int], settings: FitSettings = FitSettings()
) -> DataFrame:
    """Fit both algorithms for each ``k`` and report each fit's ``wsse`` and the ``total_ss`` about the global mean."""
    spark = vectors.sparkSession
    num_documents = vectors.count()
    trials = list(product(ALGORITHMS, k_values))
    coalesced_df = vectors.coalesce(
        choose_num_partitions(spark, num_documents, VECTORS_PER_TASK, len(trials))
    )
    value = col("value")
    bucket_ss = F.sum(value * value) - F.sum(value) * F.sum(value) / num_documents
    total_ss = (
        explode_vector_entries(vectors)
        .groupBy("bucket")
        .agg(bucket_ss.alias("ss"))
        .agg(F.sum("ss"))
        .first()[0]
    )

    def evaluate(trial: tuple[str, int]) -> dict:
        algorithm, k = trial
        clusters = cluster_errors(
            ALGORITHMS[algorithm](coalesced_df, replace(settings, k=k)).assign(
                coalesced_df
            )
        ).collect()
        return {
            "algorithm": algorithm,
            "k": k,
            "documents": num_documents,
            "total_ss": total_ss or 0.0,
            "clusters_used": len(clusters),
            "largest_size": max(
                (cluster.cluster_size for cluster in clusters), default=0
            ),
            "wsse": sum((cluster.cluster_error**2 for cluster in clusters), 0.0),
        }

    results = run_concurrently(spark, evaluate, trials)
    return spark.createDataFrame(
        pa.Table.from_pylist(results),
        "algorithm string, k int, documents bigint, total_ss double, "
        "clusters_used int, largest_size bigint, wsse double",
    )


def _trivial_clustering(vectors: DataFrame, settings: FitSettings) -> Clustering | None:
    """Return a trivial clustering if there are fewer than two distinct vectors, otherwise ``None``.

    ``pyspark.ml`` fails on such input. Also checks the model size limit.
    """
    hashed_df = vectors.select(
        "features", xxhash64(unwrap_udt("features")).alias("mark")
    )
    first_rows = hashed_df.head(2)
    if first_rows:
        check_model_size(settings.k * first_rows[0].features.size)
        if (
            first_rows[0].mark != first_rows[-1].mark
            or not hashed_df.filter(col("mark") != first_rows[0].mark).isEmpty()
        ):
            return None
    centers = Centers.numbered(
        first_rows[0].features.toArray()[None] if first_rows else np.empty((0, 0))
    )
    return Clustering(centers, centers.assign)

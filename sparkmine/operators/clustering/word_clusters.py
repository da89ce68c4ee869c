"""One-dimensional k-means clustering of the vocabulary by word weight.

Words of equal weight always share a cluster, so the iterations run on the much smaller table of distinct weights.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, md5

from sparkmine.functions.numbers import round_score
from sparkmine.operators.clustering.summaries import cluster_report, top_terms_by_weight
from sparkmine.operators.text.words import (
    Vocabulary,
    build_count_vocabulary,
    build_tfidf_vocabulary,
)
from sparkmine.workspace import cached, measure

# Seed for sampling the initial centroids.
SEED = 20181031

COUNT = "W"
LEGACY_TFIDF = "T"
MEAN_TFIDF = "M"
FEATURES = (COUNT, LEGACY_TFIDF, MEAN_TFIDF)

WEIGHTS_PER_TASK = 250_000


def word_weights(documents: DataFrame, feature: str) -> Vocabulary:
    """Compute the ``weight`` of each ``word``: its count (W), legacy TF-IDF score (T) or mean TF-IDF score (M)."""
    if feature not in FEATURES:
        raise ValueError(
            f"feature must be one of {', '.join(FEATURES)}, not {feature!r}"
        )
    if feature == COUNT:
        return build_count_vocabulary(documents, "weight")
    vocabulary = build_tfidf_vocabulary(documents)
    score = col("last_score" if feature == LEGACY_TFIDF else "mean_score")
    return replace(
        vocabulary,
        table=vocabulary.table.select("word", round_score(score).alias("weight")),
    )


def weight_histogram(weights: DataFrame) -> DataFrame:
    """Return each distinct ``weight`` with its number of ``words`` and its first word in sort order as ``name``."""
    return weights.groupBy("weight").agg(
        count("*").alias("words"), F.min("word").alias("name")
    )


def seed_centroids(histogram: DataFrame, k: int, seed: int = SEED) -> list[Row]:
    """Return ``name`` and ``weight`` for up to ``k`` distinct weights, sampled by hash for reproducibility."""
    return (
        histogram.orderBy(md5(concat(lit(str(seed)), "name")))
        .select("name", "weight")
        .limit(k)
        .collect()
    )


def assign_nearest(weights: DataFrame, centroids: Sequence[float]) -> DataFrame:
    """Add the 1-based ``cluster_id`` and the value of the nearest ``centroid``. Ties go to the lowest id."""
    centroids_sql = _array_literal(centroids)
    return weights.withColumn("cluster_id", _nearest_centroid(centroids)).withColumn(
        "centroid", expr(f"element_at({centroids_sql}, cluster_id)")
    )


def kmeans_1d(
    histogram: DataFrame, centroids: Sequence[float], max_iter: int
) -> list[float]:
    """Run Lloyd's algorithm until convergence or ``max_iter`` iterations. Empty clusters keep their centroid."""
    centroids = [float(centroid) for centroid in centroids]
    weighted_mean = F.sum(col("weight") * col("words")) / F.sum("words")
    with cached(histogram.select("weight", "words")) as points:
        for _ in range(max_iter):
            means = dict(
                points.groupBy(_nearest_centroid(centroids))
                .agg(weighted_mean)
                .collect()
            )
            new_centroids = [
                means.get(cluster_id, centroid)
                for cluster_id, centroid in enumerate(centroids, start=1)
            ]
            if new_centroids == centroids:
                break
            centroids = new_centroids
    return centroids


@dataclass(frozen=True)
class WordClusters:
    """Clustering result: each word's ``weight``, ``cluster_id`` and ``centroid``, plus the centroids ordered by id."""

    assigned: DataFrame
    centroids: list[float]
    vocabulary_size: int
    documents: int

    def report(self) -> DataFrame:
        """Return one row per cluster with its size, error and highest-weighted words."""
        ids = pa.array(range(1, len(self.centroids) + 1), pa.int32())
        clusters = pa.table(
            {"cluster_id": ids, "centroid": pa.array(self.centroids, pa.float64())}
        )
        distance = col("weight") - col("centroid")
        return cluster_report(
            self.assigned.sparkSession.createDataFrame(clusters),
            self.assigned.withColumn("sq_distance", distance * distance),
            top_terms_by_weight(self.assigned),
        )


def cluster_terms(
    documents: DataFrame,
    feature: str,
    k: int = 5,
    max_iter: int = 20,
    init: Sequence[float] | None = None,
) -> WordClusters:
    """Weight words by ``feature`` and cluster them, initializing from ``init`` or from ``k`` sampled weights."""
    vocabulary = word_weights(documents, feature)
    histogram, metrics = measure(weight_histogram(vocabulary.table), size=count("*"))
    if init is None:
        init = [row.weight for row in seed_centroids(histogram, k)]
    num_partitions = max(1, math.ceil(metrics["size"] / WEIGHTS_PER_TASK))
    centroids = kmeans_1d(histogram.repartition(num_partitions), init, max_iter)
    return WordClusters(
        assign_nearest(vocabulary.table, centroids),
        centroids,
        vocabulary.size,
        vocabulary.documents,
    )


def _nearest_centroid(centroids: Sequence[float]) -> Column:
    """Return the nearest centroid's id. Using a single array literal lets every iteration reuse the generated code."""
    candidates = f"transform({_array_literal(centroids)}, (c, i) -> named_struct('gap', abs(weight - c), 'id', i + 1))"
    return expr(f"array_min({candidates}).id")


def _array_literal(values: Sequence[float]) -> str:
    return f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS array<double>)"

"""Queries that cluster the review texts and dense document embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, posexplode

from sparkmine.jobs.clustering import (
    MIXTURE_BUCKETS,
    cluster_documents,
    fit_and_save_mixture,
)
from sparkmine.operators.clustering.kmeans import FitSettings, kmeans, sweep_k
from sparkmine.operators.clustering.mixture import gaussian_mixture
from sparkmine.operators.clustering.summaries import (
    attach_clusters,
    cluster_errors,
    cluster_sizes,
)
from sparkmine.operators.text.features import HASH_BUCKETS, dense_vectors, tfidf_vectors
from sparkmine.parallelism import spread
from sparkmine.plans.text import read_review_documents
from sparkmine.sources.tables import read_table, table_path
from sparkmine.workspace import materialize, new_scratch_path, write_table

SETTINGS = FitSettings(k=8, max_iter=20)
SWEEP_K_VALUES = (2, 4, 8, 16)

EMBEDDING_WIDTH = 64
EMBEDDING_MIXTURE_SETTINGS = FitSettings(k=3, max_iter=20)


def document_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's k-means cluster with its size and top words. Also writes the JSON report."""
    return _run_job(spark, data_dir, "K", "sq_distance")


def document_bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's bisecting k-means cluster with its size and top words. Also writes the JSON report."""
    return _run_job(spark, data_dir, "B", "sq_distance")


def document_gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's most probable mixture component with its size and top words. Also saves the model."""
    return _run_job(spark, data_dir, "G", "probability")


def document_kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the k-means centers, one row per cluster and bucket, with each cluster's size."""
    vectors = _review_vectors(spark, data_dir, HASH_BUCKETS)
    model = kmeans(vectors, SETTINGS)
    centers_df = model.centers.to_table(spark).join(
        cluster_sizes(model.assign(vectors)), "cluster_id", "left"
    )
    return write_table(
        centers_df.fillna(0, ["cluster_size"]), new_scratch_path(spark, "centers")
    )


def mixture_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights, means and covariances of the reviews' Gaussian mixture after a save/load round trip."""
    vectors = _review_vectors(spark, data_dir, MIXTURE_BUCKETS)
    return fit_and_save_mixture(
        vectors, MIXTURE_BUCKETS, SETTINGS, new_scratch_path(spark, "mixture")
    ).parameters(spark)


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k-means and bisecting k-means on the reviews with 2, 4, 8 and 16 clusters."""
    return sweep_k(
        _review_vectors(spark, data_dir, HASH_BUCKETS), SWEEP_K_VALUES, SETTINGS
    )


def embedding_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster and distance, with that cluster's size and error."""
    vectors = _load_embeddings(spark, data_dir)
    assignments = materialize(
        kmeans(vectors, SETTINGS).assign(vectors).drop("features")
    )
    with_cluster_stats = attach_clusters(assignments, cluster_errors(assignments))
    return with_cluster_stats.select(
        *assignments.columns, "cluster_size", "cluster_error"
    )


def embedding_mixture_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's membership probabilities in a three-component Gaussian mixture."""
    vectors = _load_embeddings(spark, data_dir)
    memberships = gaussian_mixture(
        vectors, EMBEDDING_WIDTH, EMBEDDING_MIXTURE_SETTINGS
    ).assign(vectors)
    probabilities = memberships.select(
        "vec_id", posexplode("probabilities").alias("component", "probability")
    )
    return probabilities.withColumn("component", col("component") + 1)


def _run_job(
    spark: SparkSession, data_dir: str, algorithm: str, metric_col: str
) -> DataFrame:
    corpus_path = table_path(data_dir, "review_texts")
    output_path = new_scratch_path(spark, "document-clusters")
    result = cluster_documents(
        spark, corpus_path, algorithm, SETTINGS.k, SETTINGS.max_iter, output_path
    )
    clusters = result.report.select(
        "cluster_id", "cluster_size", array_join("terms", " ").alias("terms")
    )
    return attach_clusters(result.assignments, clusters).select(
        "doc_id", "cluster_id", metric_col, "cluster_size", "terms"
    )


def _review_vectors(spark: SparkSession, data_dir: str, num_features: int) -> DataFrame:
    return materialize(
        tfidf_vectors(read_review_documents(spark, data_dir), num_features).select(
            "features"
        )
    )


def _load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = spread(read_table(spark, data_dir, "embeddings"), "vec_id")
    return materialize(dense_vectors(embeddings, "embedding", EMBEDDING_WIDTH))

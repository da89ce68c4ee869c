"""Queries that run one-dimensional k-means (k=5) on the review vocabulary, using a single weight per word."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from sparkmine.jobs.clustering import cluster_words
from sparkmine.operators.clustering import word_clusters
from sparkmine.plans.text import read_review_documents
from sparkmine.sources.tables import table_path
from sparkmine.workspace import new_scratch_path

NUM_CLUSTERS = 5
NUM_ITERATIONS = 20


def word_clusters_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster words by occurrence count. Also writes a JSON report."""
    return _build_cluster_report(spark, data_dir, word_clusters.COUNT)


def word_clusters_by_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster words by legacy TF-IDF score. Also writes a JSON report."""
    return _build_cluster_report(spark, data_dir, word_clusters.LEGACY_TFIDF)


def word_seed_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each word to the initial centroid nearest its count, before any k-means iterations."""
    weights_df = word_clusters.word_weights(
        read_review_documents(spark, data_dir), word_clusters.COUNT
    ).table
    seeds = word_clusters.seed_centroids(
        word_clusters.weight_histogram(weights_df), NUM_CLUSTERS
    )
    assignments_df = word_clusters.assign_nearest(
        weights_df, [seed.weight for seed in seeds]
    )
    is_seed = col("word").isin([seed.name for seed in seeds])
    return assignments_df.withColumns(
        {"centroid": col("centroid").cast("bigint"), "is_seed": is_seed}
    )


def word_kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster words by mean TF-IDF score and return each word's final assignment."""
    documents_df = read_review_documents(spark, data_dir)
    return word_clusters.cluster_terms(
        documents_df, word_clusters.MEAN_TFIDF, NUM_CLUSTERS, NUM_ITERATIONS
    ).assigned


def _build_cluster_report(
    spark: SparkSession, data_dir: str, feature: str
) -> DataFrame:
    corpus_path = table_path(data_dir, "review_texts")
    output_path = new_scratch_path(spark, "word-clusters")
    report_df = cluster_words(
        spark, corpus_path, feature, NUM_CLUSTERS, NUM_ITERATIONS, output_path
    ).report
    return report_df.withColumn("terms", array_join("terms", " "))

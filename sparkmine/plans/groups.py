"""Queries that use the reviews' star ratings as cluster labels. Reviews without a rating belong to no cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, desc

from sparkmine.operators.clustering import centers
from sparkmine.operators.clustering.silhouette import mean_silhouettes, silhouettes
from sparkmine.operators.clustering.summaries import (
    attach_clusters,
    number_cluster_members,
    cluster_report,
    cluster_word_counts,
    top_terms_by_count,
)
from sparkmine.operators.ordering import number_rows_within_group
from sparkmine.operators.text.features import HASH_BUCKETS, tfidf_vectors
from sparkmine.plans.text import read_review_documents
from sparkmine.sources.reports import (
    read_cluster_report,
    write_cluster_report,
    write_csv_report,
)
from sparkmine.sources.tables import read_table
from sparkmine.workspace import materialize, new_scratch_path

ALGORITHM = "Star Ratings"


def cluster_by_stars(reviews: DataFrame) -> DataFrame:
    """Drop unrated reviews and rename ``stars`` to ``cluster_id``."""
    return reviews.filter(col("stars").isNotNull()).withColumnRenamed(
        "stars", "cluster_id"
    )


def group_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words for each star rating."""
    top_terms = top_terms_by_count(
        cluster_by_stars(read_review_documents(spark, data_dir))
    )
    return _rename_cluster_to_stars(top_terms).select(
        "stars", "rank_no", "word", "occurrences"
    )


def group_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all word counts for each star rating, ranked by descending frequency."""
    counts = cluster_word_counts(
        cluster_by_stars(read_review_documents(spark, data_dir))
    )
    ranked = number_rows_within_group(
        counts, "cluster_id", [desc("occurrences"), "word"], "rank_no"
    )
    return _rename_cluster_to_stars(ranked).select(
        "stars", "rank_no", "word", "occurrences"
    )


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents numbered within each star rating, for plotting cluster membership."""
    reviews = (
        read_table(spark, data_dir, "review_texts")
        .filter(col("text").isNotNull())
        .drop("text")
    )
    return _rename_cluster_to_stars(number_cluster_members(cluster_by_stars(reviews)))


def group_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the center of each star rating in hashed TF-IDF space, one row per non-empty bucket."""
    return _rename_cluster_to_stars(
        centers.compute_cluster_centers(
            cluster_by_stars(tfidf_vectors(read_review_documents(spark, data_dir)))
        )
    )


def group_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON report of each star rating's size, error and top words, then read it back and return it."""
    documents = read_review_documents(spark, data_dir)
    vectors, star_centers = _vectors_and_centers(documents)
    assignments = star_centers.measure(cluster_by_stars(vectors))
    top_terms = top_terms_by_count(cluster_by_stars(documents))
    path = new_scratch_path(spark, "star-report")
    write_cluster_report(
        cluster_report(star_centers.id_table(spark), assignments, top_terms),
        ALGORITHM,
        path,
    )
    report = read_cluster_report(spark, path).drop("algorithm")
    return _rename_cluster_to_stars(report).withColumn(
        "terms", array_join("terms", " ")
    )


def group_silhouette_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's silhouette score for its star rating. Also writes per-rating and overall means as CSV."""
    vectors, star_centers = _vectors_and_centers(read_review_documents(spark, data_dir))
    scores = materialize(silhouettes(cluster_by_stars(vectors), star_centers))
    mean_scores = mean_silhouettes(scores)
    write_csv_report(
        mean_scores,
        new_scratch_path(spark, "silhouettes"),
        ["cluster_id"],
        mean_scores.columns,
    )
    return _rename_cluster_to_stars(
        attach_clusters(scores, mean_scores).select(
            *scores.columns, "cluster_silhouette"
        )
    )


def nearest_center_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document, including unrated ones, to the star rating with the nearest center."""
    vectors, star_centers = _vectors_and_centers(read_review_documents(spark, data_dir))
    assignments = star_centers.assign(vectors)
    return assignments.select(
        "doc_id", "stars", col("cluster_id").alias("nearest_stars"), "sq_distance"
    )


def document_kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster after 20 k-means iterations initialized from the star rating centers."""
    vectors, star_centers = _vectors_and_centers(read_review_documents(spark, data_dir))
    return (
        centers.refine_centers(vectors, star_centers)
        .assign(vectors)
        .select("doc_id", "cluster_id", "sq_distance")
    )


def _vectors_and_centers(documents: DataFrame) -> tuple[DataFrame, centers.Centers]:
    vectors = materialize(tfidf_vectors(documents).drop("words"))
    return vectors, centers.collect_centers(cluster_by_stars(vectors), HASH_BUCKETS)


def _rename_cluster_to_stars(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("cluster_id", "stars")

"""Queries that backfill a streaming job from a table in micro-batches and return the job's final results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkmine.jobs.ratings import train_als
from sparkmine.operators.batching import timestamp_sort_key
from sparkmine.operators.clustering.centers import collect_centers
from sparkmine.operators.clustering.text_model import TextClusterModel
from sparkmine.operators.text.features import (
    HASH_BUCKETS,
    compute_idf_weights,
    weighted_vectors,
)
from sparkmine.plans.groups import cluster_by_stars
from sparkmine.plans.recommenders import training_means
from sparkmine.plans.text import read_review_documents
from sparkmine.sources.tables import read_table, table_path
from sparkmine.streaming.backfill import backfill
from sparkmine.streaming.baskets import WatchedSetSupport
from sparkmine.streaming.clusters import ClusterAssignment, OnlineKMeans
from sparkmine.streaming.job import StreamJob
from sparkmine.streaming.ratings import (
    AlsScoring,
    BusinessMeans,
    DailyPredictionError,
    LatestRatings,
)
from sparkmine.streaming.salaries import SalaryStats
from sparkmine.streaming.text import WordStatistics
from sparkmine.workspace import new_scratch_path


def stream_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute salary statistics per country from a stream of survey responses."""
    responses_df = read_table(spark, data_dir, "survey_responses")
    return backfill(
        SalaryStats(spark, *_new_job_paths(spark)), responses_df, col("respondent")
    )


def stream_business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean stars per business from a feed that may contain duplicates."""
    return _backfill_from_feed(BusinessMeans(spark, *_new_job_paths(spark)), data_dir)


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per (user, business) pair from a feed with late, updated and duplicate ratings."""
    return _backfill_from_feed(LatestRatings(spark, *_new_job_paths(spark)), data_dir)


def stream_daily_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline predictor's error histogram and RMSE on the feed, grouped by rating date (event time)."""
    return _backfill_from_feed(
        DailyPredictionError(
            spark, *_new_job_paths(spark), training_means(spark, data_dir)
        ),
        data_dir,
    )


def stream_als_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload an ALS model, then return one prediction per rating in the feed."""
    model_path = new_scratch_path(spark, "als-model")
    train_als(spark, table_path(data_dir, "train_ratings"), model_path)
    return _backfill_from_feed(
        AlsScoring(spark, *_new_job_paths(spark), model_path), data_dir
    )


def stream_watched_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the support of the watched itemsets, streaming basket rows in file order."""
    job = WatchedSetSupport(
        spark, *_new_job_paths(spark), read_table(spark, data_dir, "watched_sets")
    )
    return backfill(
        job, read_table(spark, data_dir, "basket_items"), col("_metadata.row_index")
    )


def stream_word_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each word's count, document frequency and IDF from a stream of reviews."""
    return _backfill_from_reviews(
        WordStatistics(spark, *_new_job_paths(spark)), data_dir
    )


def stream_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign streamed reviews to the nearest saved star-rating center and return each cluster's size and error."""
    documents_df = read_review_documents(spark, data_dir)
    idf_weights = compute_idf_weights(documents_df)
    centers = collect_centers(
        weighted_vectors(cluster_by_stars(documents_df), idf_weights), HASH_BUCKETS
    )
    model_path = new_scratch_path(spark, "star-centers")
    TextClusterModel(centers, idf_weights).save(spark, model_path)
    return _backfill_from_reviews(
        ClusterAssignment(spark, *_new_job_paths(spark), model_path), data_dir
    )


def stream_online_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run online k-means (k=8) over batches of reviews and return each center's non-zero entries and cluster size."""
    return _backfill_from_reviews(OnlineKMeans(spark, *_new_job_paths(spark)), data_dir)


def _new_job_paths(spark: SparkSession) -> tuple[str, str]:
    """Return new input and working directory paths for a streaming job."""
    root = new_scratch_path(spark, "stream")
    return f"{root}/inbox", f"{root}/home"


def _backfill_from_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(
        job,
        read_table(job.spark, data_dir, "rating_feed"),
        timestamp_sort_key("logged_at"),
    )


def _backfill_from_reviews(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(job, read_table(job.spark, data_dir, "review_texts"), col("doc_id"))

"""Streaming jobs on the rating feed, which has at-least-once delivery and can deliver ratings weeks late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from sparkmine.operators.ratings.als import AlsModel, als_predict
from sparkmine.operators.ratings.cold_start import baseline_predictions
from sparkmine.operators.ratings.evaluation import (
    ERROR_BUCKETS,
    absolute_error,
    error_counts,
)
from sparkmine.operators.ratings.matrix import (
    PAIR_KEYS,
    Profiles,
    latest_ratings,
    filter_valid_ratings,
)
from sparkmine.sources import tables
from sparkmine.streaming.job import StreamJob
from sparkmine.streaming.redeliveries import deduplicate_stream


def deduplicate_valid_ratings(feed: DataFrame) -> DataFrame:
    """Return the valid ratings, deduplicated by ``rating_id`` no matter how late a duplicate arrives."""
    return deduplicate_stream(filter_valid_ratings(feed), ["rating_id"])


class BusinessMeans(StreamJob):
    """Maintains the rating count and mean star rating per business."""

    input_schema = tables.RATING_FEED_SCHEMA
    result_schema = "business_id string, ratings bigint, mean_stars double"
    result_keys = ("business_id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        ratings = deduplicate_valid_ratings(stream_df)
        return ratings.groupBy("business_id").agg(
            count("*").alias("ratings"), avg("stars").alias("mean_stars")
        )


class LatestRatings(StreamJob):
    """Maintains the latest rating per (user, business) pair. A late-arriving rating never overwrites a newer one."""

    input_schema = tables.RATING_FEED_SCHEMA
    result_schema = "user_id string, business_id string, rating_id bigint, stars double, versions bigint"
    result_keys = PAIR_KEYS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return latest_ratings(deduplicate_valid_ratings(stream_df))


class DailyPredictionError(StreamJob):
    """Maintains the baseline predictor's error histogram and RMSE per event date, including late-arriving ratings."""

    input_schema = tables.RATING_FEED_SCHEMA
    result_schema = (
        "rated_day date, ratings bigint, squared_error double, "
        + ", ".join(f"{name} bigint" for name in ERROR_BUCKETS)
    )

    def __init__(
        self, spark: SparkSession, input_dir: str, job_dir: str, means: Profiles
    ):
        super().__init__(spark, input_dir, job_dir)
        self.means = means

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_valid_ratings(stream_df.filter(col("rated_at").isNotNull()))

    def finish(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        error = col("error")
        deltas = (
            baseline_predictions(batch_df, self.means)
            .select(
                col("rated_at").cast("date").alias("rated_day"),
                absolute_error().alias("error"),
            )
            .groupBy("rated_day")
            .agg(
                count("*").alias("ratings"),
                F.sum(error * error).alias("squared_error"),
                *error_counts(error),
            )
        )
        sum_exprs = (F.sum(name).alias(name) for name in deltas.columns[1:])
        return (
            deltas.unionByName(self.results.read_last_batch())
            .groupBy("rated_day")
            .agg(*sum_exprs)
        )

    def current(self) -> DataFrame:
        rmse = sqrt(col("squared_error") / col("ratings"))
        return self.results.read_last_batch().select(
            "rated_day", "ratings", rmse.alias("rmse"), *ERROR_BUCKETS
        )


class AlsScoring(StreamJob):
    """Appends one prediction per incoming rating, using a saved ALS model and its cold-start fallbacks."""

    input_schema = tables.RATING_FEED_SCHEMA
    result_schema = "rating_id bigint, user_id string, business_id string, tier string, prediction double"

    def __init__(
        self, spark: SparkSession, input_dir: str, job_dir: str, model_path: str
    ):
        super().__init__(spark, input_dir, job_dir)
        self.model = AlsModel.load(spark, model_path)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_valid_ratings(stream_df).select("rating_id", *PAIR_KEYS)

    def finish(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return als_predict(self.model, batch_df)

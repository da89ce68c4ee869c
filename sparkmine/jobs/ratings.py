"""Jobs that train rating models, predict test ratings and write evaluation reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators.ratings.als import (
    AlsModel,
    AlsSettings,
    als_fit,
    fold_in_users,
    recommend_als,
)
from sparkmine.operators.ratings.evaluation import (
    error_histogram,
    join_actuals,
    liked_businesses,
    ranking_metrics,
)
from sparkmine.operators.ratings.graph import SimilarityGraph
from sparkmine.operators.ratings.matrix import RatingMatrix
from sparkmine.operators.ratings.recommendations import top_recommendations
from sparkmine.operators.ratings.user_cf import NeighborRules, recommend_user_cf
from sparkmine.sources import reports
from sparkmine.sources.readers import read_ratings
from sparkmine.sources.tables import RATING_FEED_SCHEMA
from sparkmine.workspace import materialize, write_table


@dataclass(frozen=True)
class PredictionRun:
    """Result of a prediction job, as written to ``predictions`` and ``errors`` under the output path."""

    predictions: DataFrame
    error_report: list[str]


@dataclass(frozen=True)
class RankingRun:
    """Result of a ranking evaluation, as written to ``users`` and ``report`` under the output path."""

    users: DataFrame
    report: list[str]


def predict_with_als(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    settings: AlsSettings = AlsSettings(),
) -> PredictionRun:
    """Predict the test ratings with ALS matrix factorization."""
    train = read_ratings(spark, train_path)
    test = read_ratings(spark, test_path)
    return _write_prediction_outputs(
        recommend_als(train, test, settings), test, output_path, reports.ALS_HEADER
    )


def evaluate_recommendations(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    settings: AlsSettings = AlsSettings(),
    n: int = 10,
) -> RankingRun:
    """Evaluate the top-``n`` ALS recommendations against the businesses each user liked in the test ratings."""
    train = RatingMatrix.from_rows(read_ratings(spark, train_path))
    ground_truth = materialize(liked_businesses(read_ratings(spark, test_path), train))
    eval_users = ground_truth.select("user_id").distinct()
    recommendations = top_recommendations(
        als_fit(train, settings), train.ratings, n, for_users=eval_users
    )
    user_metrics = write_table(
        ranking_metrics(recommendations, ground_truth, n), f"{output_path}/users"
    )
    report = reports.format_ranking_report(user_metrics, n)
    reports.write_summary(spark, report, f"{output_path}/report")
    return RankingRun(user_metrics, report)


def train_als(
    spark: SparkSession,
    train_path: str,
    model_path: str,
    settings: AlsSettings = AlsSettings(),
) -> None:
    """Train an ALS model and save it, along with its fallback mean ratings, for ``AlsModel.load``."""
    als_fit(RatingMatrix.from_rows(read_ratings(spark, train_path)), settings).save(
        model_path
    )


def update_als(
    spark: SparkSession,
    model_path: str,
    train_path: str,
    feed_path: str,
    new_path: str,
    reg: float = AlsSettings.reg,
) -> AlsModel:
    """Fold the users from a Parquet rating feed into a saved ALS model, and save the result as a new model."""
    feed = spark.read.schema(RATING_FEED_SCHEMA).parquet(feed_path)
    updated_model = fold_in_users(
        AlsModel.load(spark, model_path), read_ratings(spark, train_path), feed, reg
    )
    updated_model.save(new_path)
    return updated_model


def predict_with_neighbors(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    rules: NeighborRules = NeighborRules(),
) -> PredictionRun:
    """Predict the test ratings with user-based collaborative filtering."""
    train, test = (
        read_ratings(spark, path, rules.needs_line_numbers)
        for path in (train_path, test_path)
    )
    return _write_prediction_outputs(
        recommend_user_cf(train, test, rules), test, output_path, reports.USER_CF_HEADER
    )


def build_and_save_similarity_graph(
    spark: SparkSession, train_path: str, graph_path: str
) -> SimilarityGraph:
    """Build and save the user similarity graph in its compact form, then return the reloaded graph."""
    SimilarityGraph.of(RatingMatrix.from_rows(read_ratings(spark, train_path))).save(
        graph_path
    )
    return SimilarityGraph.load(spark, graph_path)


def _write_prediction_outputs(
    predictions: DataFrame, test: DataFrame, output_path: str, header: str
) -> PredictionRun:
    predictions = materialize(predictions)
    reports.write_predictions(predictions, f"{output_path}/predictions", header)
    error_report = reports.format_error_report(
        error_histogram(join_actuals(test, predictions))
    )
    reports.write_summary(test.sparkSession, error_report, f"{output_path}/errors")
    return PredictionRun(predictions, error_report)

"""Queries that predict the test ratings and evaluate the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from sparkmine.functions.numbers import round_score
from sparkmine.jobs.ratings import (
    evaluate_recommendations,
    predict_with_als,
    predict_with_neighbors,
    train_als,
    update_als,
)
from sparkmine.operators.ratings import als, user_cf
from sparkmine.operators.ratings.cold_start import (
    baseline_predictions,
    unpredicted_pairs,
)
from sparkmine.operators.ratings.evaluation import (
    absolute_error,
    compare_by_history,
    error_histogram,
    join_actuals,
)
from sparkmine.operators.ratings.matrix import (
    PAIR_KEYS,
    Profiles,
    requested_pairs,
    filter_valid_ratings,
)
from sparkmine.operators.ratings.recommendations import top_recommendations
from sparkmine.parallelism import run_concurrently
from sparkmine.plans.ratings import training_matrix
from sparkmine.sources.lines import read_lines
from sparkmine.sources.reports import USER_CF_HEADER, write_predictions
from sparkmine.sources.tables import read_table, table_path
from sparkmine.workspace import materialize, new_scratch_path, write_table

NEAREST_RULES = user_cf.NeighborRules(nearest=20)
ALS_PARAM_GRID = [
    als.AlsSettings(rank=rank, reg=reg) for rank in (10, 20) for reg in (0.1, 0.3)
]


def training_means(spark: SparkSession, data_dir: str) -> Profiles:
    """Return the mean training rating of each user and business."""
    return Profiles.from_rows(_read_train_ratings(spark, data_dir))


def cold_start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test pairs that no model can score because the user, business or both were unseen in training."""
    return unpredicted_pairs(
        _read_test_ratings(spark, data_dir), training_means(spark, data_dir)
    )


def fallback_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline prediction for each test pair: the user mean, falling back to the business mean, then 3."""
    return baseline_predictions(
        requested_pairs(_read_test_ratings(spark, data_dir)),
        training_means(spark, data_dir),
    )


def fallback_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error histogram and RMSE of the baseline."""
    predictions_df = baseline_predictions(
        filter_valid_ratings(_read_test_ratings(spark, data_dir)),
        training_means(spark, data_dir),
    )
    return error_histogram(predictions_df.withColumn("error", absolute_error())).drop(
        "test_rows"
    )


def fallback_prediction_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline predictions to a file and read its lines back, header first."""
    path = new_scratch_path(spark, "baseline-predictions")
    rounded_df = fallback_predictions(spark, data_dir).withColumn(
        "prediction", round_score(col("prediction"))
    )
    write_predictions(rounded_df, path, USER_CF_HEADER)
    return read_lines(spark, path).drop("file_name")


def neighbor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbors, similarity weights and ratings used for each user-based prediction."""
    return user_cf.neighbor_ratings(
        requested_pairs(_read_test_ratings(spark, data_dir)),
        training_matrix(spark, data_dir),
    )


def user_cf_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair with user-based collaborative filtering, writing the prediction file and error report."""
    return _run_user_cf(spark, data_dir, user_cf.NeighborRules()).select(
        *PAIR_KEYS, "tier", "prediction"
    )


def user_cf_nearest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair from the 20 nearest neighbors who rated the business."""
    predictions_df = user_cf.recommend_user_cf(
        _read_train_ratings(spark, data_dir),
        _read_test_ratings(spark, data_dir),
        NEAREST_RULES,
    )
    return predictions_df.select(*PAIR_KEYS, "neighbors", "prediction")


def user_cf_legacy_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the legacy rules: only higher-index users are neighbors, and all-zero weights add 3 stars."""
    return _run_user_cf(spark, data_dir, user_cf.LEGACY_RULES).select(
        *PAIR_KEYS, "prediction"
    )


def user_cf_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test rating with its user-based prediction and absolute error, for error analysis."""
    test_df = _read_test_ratings(spark, data_dir)
    scored_df = join_actuals(
        test_df,
        user_cf.recommend_user_cf(_read_train_ratings(spark, data_dir), test_df),
    )
    return scored_df.select(
        "line_no", *PAIR_KEYS, "stars", "tier", "prediction", "error"
    )


def user_cf_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error histogram and RMSE of the user-based recommender."""
    return error_histogram(user_cf_errors(spark, data_dir)).drop("test_rows")


def als_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair with ALS matrix factorization, writing the prediction file and error report."""
    return predict_with_als(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "als")
    ).predictions


def als_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error histogram and RMSE of the ALS recommender, including fallback predictions."""
    test_df = _read_test_ratings(spark, data_dir)
    return error_histogram(
        join_actuals(
            test_df, als.recommend_als(_read_train_ratings(spark, data_dir), test_df)
        )
    )


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user and business latent factors, keyed by string ID."""
    model = als.als_fit(training_matrix(spark, data_dir))
    return write_table(model.factor_table(), new_scratch_path(spark, "factors"))


def als_user_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the feed's users into a saved ALS model, then write and return the factors with each ID's outcome."""
    base_dir, (train_path, _) = new_scratch_path(spark, "fold-in"), _input_paths(
        data_dir
    )
    train_als(spark, train_path, f"{base_dir}/trained")
    updated_model = update_als(
        spark,
        f"{base_dir}/trained",
        train_path,
        table_path(data_dir, "rating_feed"),
        f"{base_dir}/updated",
    )
    return write_table(updated_model.factor_table("outcome"), f"{base_dir}/factors")


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over rank and regularization, returning training and test RMSE with the best setting flagged."""
    return als.tune_hyperparameters(
        training_matrix(spark, data_dir),
        _read_test_ratings(spark, data_dir),
        ALS_PARAM_GRID,
    )


def als_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 businesses by ALS score, excluding those they have already rated."""
    train_matrix = training_matrix(spark, data_dir)
    return top_recommendations(als.als_fit(train_matrix), train_matrix.ratings)


def als_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's precision, recall and NDCG at 10 on the test data, and write the mean metrics."""
    user_metrics_df = evaluate_recommendations(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "ranking")
    ).users
    renamed_df = user_metrics_df.withColumnsRenamed(
        {metric: f"{metric}_at_10" for metric in ("precision", "recall", "ndcg")}
    )
    return renamed_df.withColumn("businesses", array_join("businesses", ","))


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of the baseline and both recommenders, grouped by how many businesses the user has rated."""
    train_matrix = training_matrix(spark, data_dir)
    test_df = _read_test_ratings(spark, data_dir)
    pairs_df = requested_pairs(test_df)
    predictors = {
        "baseline": lambda: baseline_predictions(pairs_df, train_matrix.means),
        "user_cf": lambda: user_cf.user_cf_predict(pairs_df, train_matrix),
        "als": lambda: als.als_predict(als.als_fit(train_matrix), pairs_df),
    }
    prediction_dfs = run_concurrently(
        spark, lambda predict: materialize(predict()), list(predictors.values())
    )
    return compare_by_history(
        test_df, train_matrix.means, dict(zip(predictors, prediction_dfs))
    )


def _read_train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_ratings")


def _read_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_ratings")


def _input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "train_ratings"), table_path(data_dir, "test_ratings")


def _run_user_cf(
    spark: SparkSession, data_dir: str, rules: user_cf.NeighborRules
) -> DataFrame:
    return predict_with_neighbors(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "user-cf"), rules
    ).predictions

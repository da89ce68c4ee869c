"""Metrics for evaluating predictions and recommendations against actual ratings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from sparkmine.functions.numbers import round_score
from sparkmine.operators.joins import lookup_join, prefilter_by_keys
from sparkmine.operators.ratings.matrix import (
    PAIR_KEYS,
    USER,
    Profiles,
    RatingMatrix,
    average_ratings,
    filter_valid_ratings,
)
from sparkmine.workspace import materialize

# Absolute error buckets: [0, 1), [1, 2), [2, 3), [3, 4) and [4, inf).
ERROR_BUCKETS = [f"errors_{bucket}" for bucket in range(5)]

# Users with at least this many training ratings fall into the "heavy" history band.
HEAVY_HISTORY_THRESHOLD = 10

MIN_LIKED_STARS = 4.0


def absolute_error(prediction_col: str = "prediction") -> Column:
    """Return the rounded absolute difference between ``stars`` and the prediction."""
    return round_score(F.abs(col("stars") - col(prediction_col)))


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(error * error))


def error_counts(error: Column) -> list[Column]:
    """Return one count aggregate per bucket in ``ERROR_BUCKETS``."""
    bucket = least(floor(error), lit(len(ERROR_BUCKETS) - 1))
    return [
        count_if(bucket == index).alias(name)
        for index, name in enumerate(ERROR_BUCKETS)
    ]


def join_actuals(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each valid test row, including duplicates, to its pair's prediction and add the absolute ``error``."""
    return lookup_join(filter_valid_ratings(test), predictions, PAIR_KEYS).withColumn(
        "error", absolute_error()
    )


def error_histogram(scored: DataFrame) -> DataFrame:
    """Count ``ratings`` per error ``bucket``, including empty ones, alongside overall ``test_rows`` and ``rmse``."""
    error = col("error")
    totals = scored.agg(
        *error_counts(error), count("*").alias("test_rows"), rmse(error).alias("rmse")
    )
    return totals.select(
        posexplode(array(*ERROR_BUCKETS)).alias("bucket", "ratings"),
        "test_rows",
        "rmse",
    )


def compare_by_history(
    test: DataFrame, means: Profiles, predictions: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the RMSE of each named prediction set by user training history band: none, light or heavy."""
    joined = means.attach(filter_valid_ratings(test), (USER,))
    for name, prediction_df in predictions.items():
        joined = lookup_join(
            joined,
            prediction_df.select(*PAIR_KEYS, col("prediction").alias(name)),
            PAIR_KEYS,
        )
    rating_count = col("user_ratings")
    band = (
        when(rating_count.isNull(), "none")
        .when(rating_count < HEAVY_HISTORY_THRESHOLD, "light")
        .otherwise("heavy")
    )
    rmse_cols = (
        rmse(absolute_error(name)).alias(f"{name}_rmse") for name in predictions
    )
    return joined.groupBy(band.alias("band")).agg(
        count("*").alias("test_rows"), *rmse_cols
    )


def liked_businesses(test: DataFrame, train: RatingMatrix) -> DataFrame:
    """Return test pairs averaging at least ``MIN_LIKED_STARS`` whose user is in the training set but the pair isn't."""
    liked = materialize(
        average_ratings(test).filter(col("stars") >= MIN_LIKED_STARS).select(*PAIR_KEYS)
    )
    # Few test pairs appear in training. Prefilter by hash so that full ids are compared only for candidate matches.
    pair_hash = xxhash64(*PAIR_KEYS).alias("pair_hash")
    candidates = liked.select("*", pair_hash).join(
        train.ratings.select(pair_hash).hint("merge"), "pair_hash", "semi"
    )
    unseen_likes = lookup_join(
        liked,
        prefilter_by_keys(train.ratings, candidates.select(*PAIR_KEYS)),
        PAIR_KEYS,
        "anti",
    )
    return (
        train.means.attach(unseen_likes, (USER,))
        .filter("user_ratings > 0")
        .select(*PAIR_KEYS)
    )


def ranking_metrics(recommendations: DataFrame, likes: DataFrame, n: int) -> DataFrame:
    """Compute top-``n`` ranking metrics for each user with at least one liked business.

    Each row has the ``liked`` count, the recommended ``businesses``, ``hits``, ``precision``, ``recall`` and ``ndcg``.
    """
    flagged = lookup_join(
        recommendations, likes.withColumn("is_hit", lit(True)), PAIR_KEYS, "left"
    )
    ranked_lists = flagged.groupBy("user_id").agg(
        expr(
            "sort_array(collect_list(struct(rank_no, business_id, is_hit))) AS entries"
        )
    )

    def dcg_sql(ranks: str) -> str:
        return (
            f"aggregate({ranks}, 0D, (total, rank_no) -> total + 1 / log2(rank_no + 1))"
        )

    return (
        likes.groupBy("user_id")
        .agg(count("*").alias("liked"))
        .join(ranked_lists, "user_id", "left")
        .withColumn(
            "hit_ranks",
            expr("nvl(filter(entries, entry -> entry.is_hit).rank_no, array())"),
        )
        .selectExpr(
            "user_id",
            "liked",
            "nvl(entries.business_id, array()) AS businesses",
            "size(hit_ranks) AS hits",
            f"size(hit_ranks) / {n} AS precision",
            "size(hit_ranks) / liked AS recall",
            f"{dcg_sql('hit_ranks')} / {dcg_sql(f'sequence(1, least({n}, liked))')} AS ndcg",
        )
    )

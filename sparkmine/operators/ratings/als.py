"""Rating prediction by matrix factorization with alternating least squares."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    posexplode,
    struct,
    when,
)

from sparkmine.functions.ratings import clamp_prediction
from sparkmine.functions.vectors import dot_product
from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.operators.ratings.als_blocks import RatingBlocks
from sparkmine.operators.ratings.cold_start import fill_cold_start
from sparkmine.operators.ratings.evaluation import rmse
from sparkmine.operators.ratings.ids import TEST, TRAIN, union_all
from sparkmine.operators.ratings.matrix import (
    BUSINESS,
    PAIR_KEYS,
    USER,
    Profiles,
    RatingMatrix,
    latest_ratings,
    requested_pairs,
    filter_valid_ratings,
)
from sparkmine.parallelism import run_concurrently
from sparkmine.workspace import materialize, settle

# Fallback predictions for when both ids are unseen and when the prediction is zero or negative, respectively.
DEFAULT_STARS = 3.3
LOW_PREDICTION_FILL = 3.0

# Upsert outcomes for an id's factor vector after folding in new ratings.
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

_ID_COLUMNS = ["kind", "text_id"]

MODEL_SCHEMA = "kind string, text_id string, ratings bigint, mean_stars double, features array<float>"


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters: the number of latent factors, the iteration count and the per-rating regularization."""

    rank: int = 20
    max_iter: int = 21
    reg: float = 0.3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.max_iter < 1 or self.reg <= 0:
            raise ValueError(
                "The rank, the number of iterations and the regularization must be positive"
            )


@dataclass(frozen=True)
class AlsModel:
    """Latent ``features`` of every user and business with ratings, keyed by text id, plus cold-start mean ratings."""

    profiles: Profiles
    rank: int

    def score(self, pairs: DataFrame) -> DataFrame:
        """Join the profiles to ``pairs`` and add their factors' dot product as ``score``, null for an unseen id."""
        score = dot_product("user_features", "business_features", self.rank)
        return self.profiles.attach(pairs).withColumn("score", score)

    def factor_table(self, *extra_cols: str) -> DataFrame:
        """Return ``kind``, ``text_id``, ``factor_no`` and ``factor_value``, plus ``extra_cols`` from the profiles."""
        factors = posexplode(col("features").cast("array<double>")).alias(
            "factor_no", "factor_value"
        )
        return self.profiles.table.select(*_ID_COLUMNS, factors, *extra_cols)

    def save(self, path: str) -> None:
        """Write the model as a Parquet table."""
        self.profiles.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AlsModel":
        """Load a model written by ``save``."""
        table = spark.read.schema(MODEL_SCHEMA).parquet(path)
        first_row = table.select("features").first()
        return cls(Profiles(table), len(first_row.features) if first_row else 1)


def als_fit(train: RatingMatrix, settings: AlsSettings = AlsSettings()) -> AlsModel:
    """Fit an ALS model on all training ratings."""
    with RatingBlocks(train) as blocks:
        return _fit(blocks, settings)


def fold_in_users(
    model: AlsModel, train: DataFrame, feed: DataFrame, reg: float = AlsSettings.reg
) -> AlsModel:
    """Recompute the factors of every user who has a rating in ``feed``, leaving all other factors unchanged.

    ``train`` holds the raw rows that the model was fitted on. A pair's latest feed rating replaces its training rating,
    and ratings of businesses not in the model are ignored. Each profile gets an ``outcome`` column.
    """
    updates = materialize(
        lookup_join(
            latest_ratings(feed), model.profiles.of(BUSINESS), "business_id", "semi"
        )
    )
    blocks = RatingBlocks(
        RatingMatrix(_upsert_user_ratings(train, updates)), by_community=False
    )

    existing = model.profiles.table.select(
        *_ID_COLUMNS, "ratings", "mean_stars", "features"
    )
    business_factors = (
        blocks.ids.filter(col("kind") == BUSINESS)
        .join(existing, _ID_COLUMNS)
        .select("no", "features")
    )
    recomputed = blocks.ids.join(
        blocks.solve_users(business_factors, model.rank, reg), "no"
    ).select(*existing.columns)
    old, new = col("old"), col("new")
    joined = existing.withColumn("old", struct("*")).join(
        recomputed.withColumn("new", struct("*")), _ID_COLUMNS, "full"
    )
    outcome = when(new.isNull(), KEPT).when(old.isNull(), INSERTED).otherwise(UPDATED)
    merged = joined.select(
        coalesce(new, old).alias("profile"), outcome.alias("outcome")
    )
    return AlsModel(
        Profiles.materialized(merged.select("profile.*", "outcome")), model.rank
    )


def als_predict(model: AlsModel, pairs: DataFrame) -> DataFrame:
    """Add ``tier`` and ``prediction`` to ``pairs``, falling back to mean ratings for unseen ids."""
    predictions = fill_cold_start(model.score(pairs), DEFAULT_STARS, model=col("score"))
    return predictions.select(
        *pairs.columns,
        "tier",
        clamp_prediction(col("prediction"), LOW_PREDICTION_FILL).alias("prediction"),
    )


def recommend_als(
    train: DataFrame, test: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Fit on ``train`` and return ``tier`` and ``prediction`` for each distinct pair in the raw ``test`` rows."""
    return als_predict(
        als_fit(RatingMatrix.from_rows(train), settings), requested_pairs(test)
    )


def tune_hyperparameters(
    train: RatingMatrix, test: DataFrame, candidates: Sequence[AlsSettings]
) -> DataFrame:
    """Return the training and test RMSE of each candidate's unclamped scores, flagging the lowest test RMSE."""
    spark = test.sparkSession
    blocks = RatingBlocks(train, len(candidates))
    ratings = union_all(
        {
            TRAIN: train.ratings,
            TEST: filter_valid_ratings(test).select(*PAIR_KEYS, "stars"),
        }
    )
    errors = {
        origin: when(col("origin") == origin, col("stars") - col("score"))
        for origin in (TRAIN, TEST)
    }

    def evaluate(settings: AlsSettings) -> dict:
        metrics = (
            _fit(blocks, settings)
            .score(ratings)
            .agg(
                count(errors[TEST]).alias("scored_rows"),
                rmse(errors[TRAIN]).alias("train_rmse"),
                rmse(errors[TEST]).alias("test_rmse"),
            )
        )
        return {"model_rank": settings.rank, "regularization": settings.reg} | settle(
            metrics
        ).first().asDict()

    with blocks:
        results = run_concurrently(spark, evaluate, candidates)
    best = min(results, key=lambda result: result["test_rmse"] or 0.0)
    records = [
        {"setting_no": i} | result | {"is_best": result is best}
        for i, result in enumerate(results, start=1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records),
        "setting_no int, model_rank int, regularization double, scored_rows bigint, "
        "train_rmse double, test_rmse double, is_best boolean",
    )


def _upsert_user_ratings(train: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all ratings of the users in ``updates``, averaging training rows and upserting in one aggregation."""
    existing = lookup_join(
        filter_valid_ratings(train),
        materialize_lookup_table(updates.select("user_id").distinct()),
        "user_id",
        "semi",
    )
    combined = existing.selectExpr(*PAIR_KEYS, "stars", "NULL AS newer").union(
        updates.selectExpr(*PAIR_KEYS, "NULL", "stars")
    )
    return combined.groupBy(*PAIR_KEYS).agg(
        coalesce(F.max("newer"), avg("stars")).alias("stars")
    )


def _fit(blocks: RatingBlocks, settings: AlsSettings) -> AlsModel:
    """Run ALS, initializing user factors to positive, roughly unit-norm vectors determined by the id and seed."""
    init_value_sql = f"(abs(double(xxhash64(text_id, {settings.seed}L, factor))) / pow(2, 63)) * sqrt(3 / {settings.rank})"
    initial_features = expr(
        f"transform(sequence(1, {settings.rank}), factor -> float({init_value_sql})) AS features"
    )
    user_factors = blocks.ids.filter(col("kind") == USER).select("no", initial_features)
    factors = blocks.alternate(
        user_factors, settings.rank, settings.reg, settings.max_iter
    )
    return AlsModel(
        Profiles.materialized(blocks.ids.join(factors, "no").drop("no")), settings.rank
    )

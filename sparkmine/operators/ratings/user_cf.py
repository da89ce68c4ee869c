"""User-based collaborative filtering.

The neighbors of a (user, business) pair are the business's other raters who have co-rated at least one business with
the user. The prediction is the user's mean plus the similarity-weighted average of the neighbors' deviations::

    sum(weight * (neighbor's stars - neighbor's mean over the co-rated businesses)) / sum(|weight|)
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from sparkmine.functions.numbers import round_score
from sparkmine.functions.ratings import clamp_prediction
from sparkmine.operators.joins import lookup_join
from sparkmine.operators.ratings import ids
from sparkmine.operators.ratings.cold_start import fill_cold_start
from sparkmine.operators.ratings.matrix import (
    PAIR_KEYS,
    RatingMatrix,
    SkewLimits,
    requested_pairs,
)
from sparkmine.operators.ratings.neighborhoods import Neighborhoods
from sparkmine.workspace import materialize

# The fallback when both the user and the business are unseen, and the replacement for non-positive predictions.
DEFAULT_STARS = 3.0
LOW_PREDICTION_FILL = 0.3

_ENCODED_ID_COLUMNS = {"user_id": "user_no", "business_id": "business_no"}


@dataclass(frozen=True)
class NeighborRules:
    """Neighbor selection settings.

    ``nearest`` keeps the top k neighbors by weight, among those with a positive weight. ``later_only`` keeps neighbors
    who first appear after the user in the rating files. ``zero_offset`` is added to the user's mean if neighbors exist
    but all have zero weight. ``pool`` holds the bounds for ``ids.legacy_neighbor_pool``; if set, neighbors come from
    that mix of training and test ratings, with duplicate pairs averaged, instead of from the training ratings.
    """

    nearest: int | None = None
    later_only: bool = False
    zero_offset: float = 0.0
    pool: tuple[int, int] | None = None

    @property
    def needs_line_numbers(self) -> bool:
        """Whether the result depends on the order in which users appear in the files."""
        return self.later_only or self.pool is not None


# The settings used to generate the legacy prediction files, kept for comparison against those files.
LEGACY_RULES = NeighborRules(later_only=True, zero_offset=3.0)


def recommend_user_cf(
    train: DataFrame,
    test: DataFrame,
    rules: NeighborRules = NeighborRules(),
    limits: SkewLimits = SkewLimits(),
) -> DataFrame:
    """Return the ``tier``, ``neighbors`` count and ``prediction`` for each distinct pair in the raw ``test`` rows."""
    if not rules.needs_line_numbers:
        return user_cf_predict(
            requested_pairs(test), RatingMatrix.from_rows(train, limits), rules
        )

    # These rules depend on order of appearance, so encode all ids as integers and decode them after predicting.
    labeled = ids.labeled_ratings(train, test)
    id_dictionary = ids.build_id_dictionary(labeled)
    encoded = id_dictionary.replace_ids(labeled.select("origin", *PAIR_KEYS, "stars"))
    train, test = (
        encoded.filter(col("origin") == origin) for origin in (ids.TRAIN, ids.TEST)
    )
    neighbor_pool = rules.pool and ids.EncodedMatrix(
        ids.legacy_neighbor_pool(encoded, *rules.pool), limits
    )
    pairs = ids.NumberedMatrix.as_ids(test).distinct()
    predictions = user_cf_predict(
        pairs, ids.EncodedMatrix(train, limits), rules, neighbor_pool
    )
    decoded = ids.decode_ids(
        predictions.withColumnsRenamed(_ENCODED_ID_COLUMNS), id_dictionary
    )
    return decoded.select(predictions.columns)


def user_cf_predict(
    pairs: DataFrame,
    train: RatingMatrix,
    rules: NeighborRules = NeighborRules(),
    neighbor_pool: RatingMatrix | None = None,
) -> DataFrame:
    """Predict ratings for distinct ``pairs``. Here ``later_only`` compares the user ids directly."""
    encoded_pairs, neighborhoods = _build_neighborhoods(pairs, neighbor_pool or train)
    offset = when(F.sum("neighbors") > 0, F.sum("pull") / F.sum("mass"))
    if rules.nearest is not None:
        terms = neighborhoods.nearest_terms(rules.nearest, rules.later_only)
    else:
        terms = neighborhoods.all_terms(
            rules.later_only, with_zero_weights=rules.zero_offset != 0
        )
    if rules.zero_offset:
        offset = offset.when(F.sum("raters") > 0, rules.zero_offset)
    join_keys = list(_ENCODED_ID_COLUMNS.values())
    offsets = (
        terms.groupBy(*PAIR_KEYS)
        .agg(F.sum("neighbors"), offset)
        .toDF(*join_keys, "neighbors", "offset")
    )
    pairs_with_means = train.means.attach(
        lookup_join(encoded_pairs, offsets.hint("merge"), join_keys, "left")
    )
    predictions = fill_cold_start(
        pairs_with_means,
        DEFAULT_STARS,
        neighbors=col("user_mean_stars") + col("offset"),
    )
    return predictions.select(
        *pairs.columns,
        "tier",
        coalesce("neighbors", lit(0)).cast("int").alias("neighbors"),
        clamp_prediction(round_score(col("prediction")), LOW_PREDICTION_FILL).alias(
            "prediction"
        ),
    )


def neighbor_ratings(pairs: DataFrame, train: RatingMatrix) -> DataFrame:
    """Return one row per distinct pair and neighbor, regardless of weight, with the neighbor's stars and mean."""
    return _build_neighborhoods(pairs, train)[1].evidence()


def _build_neighborhoods(
    pairs: DataFrame, ratings: RatingMatrix
) -> tuple[DataFrame, Neighborhoods]:
    """Return the materialized ``pairs`` with encoded ids, and the neighborhoods of pairs where both ids are known."""
    if isinstance(ratings, ids.EncodedMatrix):
        pairs = materialize(pairs)
        encoded_pairs = pairs.withColumns(
            {
                encoded_col: col(id_col)
                for id_col, encoded_col in _ENCODED_ID_COLUMNS.items()
            }
        )
        return encoded_pairs, Neighborhoods(pairs.select(*PAIR_KEYS), ratings)
    matrix = ids.NumberedMatrix(ratings)
    encoded_pairs = materialize(matrix.dictionary.attach(pairs))
    return encoded_pairs, Neighborhoods(matrix.as_ids(encoded_pairs), matrix)

"""Cold-start fallback predictions for user-business pairs that a model cannot score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from sparkmine.operators.ratings.matrix import (
    BUSINESS,
    PAIR_KEYS,
    USER,
    Profiles,
    filter_valid_ratings,
)

DEFAULT_TIER = "default"

# Baseline prediction when neither the user nor the business appears in the training data.
BASELINE_DEFAULT = 3.0


def fill_cold_start(df: DataFrame, default: float, **estimates: Column) -> DataFrame:
    """Add a ``prediction`` and its source ``tier`` to a DataFrame that already has the profile columns attached.

    Uses the first non-null value of: the named ``estimates``, the user mean, the business mean, ``default``.
    """
    tiers = estimates | {
        USER: col("user_mean_stars"),
        BUSINESS: col("business_mean_stars"),
        DEFAULT_TIER: lit(default),
    }
    tier = coalesce(*(when(value.isNotNull(), name) for name, value in tiers.items()))
    return df.withColumns({"tier": tier, "prediction": coalesce(*tiers.values())})


def baseline_predictions(pairs: DataFrame, means: Profiles) -> DataFrame:
    """Add ``tier`` and ``prediction`` using only the training means."""
    return fill_cold_start(means.attach(pairs), BASELINE_DEFAULT).select(
        *pairs.columns, "tier", "prediction"
    )


def unpredicted_pairs(test: DataFrame, means: Profiles) -> DataFrame:
    """Return test pairs whose user or business has no training ratings, with a ``reason`` and ``test_rows`` count."""
    is_new_user = col("user_ratings").isNull()
    is_new_business = col("business_ratings").isNull()
    reason = (
        when(is_new_user & is_new_business, "both_new")
        .when(is_new_user, "new_user")
        .otherwise("new_business")
    )
    pairs = (
        filter_valid_ratings(test)
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("test_rows"))
    )
    return (
        means.attach(pairs)
        .filter(is_new_user | is_new_business)
        .select(*PAIR_KEYS, reason.alias("reason"), "test_rows")
    )

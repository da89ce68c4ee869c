"""Dictionary encoding of user and business string ids as dense integers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, lit, when

from sparkmine.operators.joins import broadcast_if_small, lookup_join
from sparkmine.operators.ordering import number_rows, number_rows_within_group
from sparkmine.operators.ratings.matrix import (
    KINDS,
    PAIR_KEYS,
    Profiles,
    RatingMatrix,
    SkewLimits,
    unpivot_by_kind,
    filter_valid_ratings,
)

TRAIN = "train"
TEST = "test"


def union_all(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, keeping duplicates, and tag each row with its source's name as ``origin``."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("origin", lit(name)) for name, df in dfs.items()),
    )


def labeled_ratings(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the valid training and test rows, tagged with their ``origin``."""
    return filter_valid_ratings(union_all({TRAIN: train, TEST: test}))


def build_id_dictionary(labeled: DataFrame, kinds: tuple[str, ...] = KINDS) -> Profiles:
    """Assign each id a 1-based ``no`` within its kind by first appearance, with test rows before training rows."""
    first_line_cols = [
        F.min(when(col("origin") == name, col("line_no"))).alias(name)
        for name in (TEST, TRAIN)
    ]
    ids = unpivot_by_kind(labeled, "origin", "line_no").filter(col("kind").isin(*kinds))
    first_seen = ids.groupBy("kind", "text_id").agg(*first_line_cols)
    numbered = number_rows_within_group(
        first_seen, "kind", [asc_nulls_last(TEST), TRAIN, "text_id"], "no"
    )
    return Profiles.materialized(numbered.select("kind", "text_id", "no"))


def encode_ids(
    ratings: DataFrame, dictionary: Profiles, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """Replace ``user_id`` and ``business_id`` with ``user_no`` and ``business_no``."""
    return dictionary.attach(ratings, kinds).drop(*(f"{kind}_id" for kind in kinds))


def decode_ids(
    ratings: DataFrame, dictionary: Profiles, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """Add the original string ids alongside the encoded ids."""
    return dictionary.attach(ratings, kinds, by="no")


class NumberedMatrix(RatingMatrix):
    """A rating matrix with order-preserving integer ids, for workloads that shuffle each id many times.

    ``dictionary`` maps each string id to its ``no``. Means and counts are reused from the source matrix.
    """

    def __init__(self, source: RatingMatrix):
        numbered = number_rows(source.means.table, ["kind", "text_id"], "no")
        self.dictionary = Profiles(
            numbered.select("kind", "text_id", "no"), source.means.size_bytes
        )
        means = numbered.withColumn("text_id", col("no")).drop("no")
        ratings = self.as_ids(self.dictionary.replace_ids(source.ratings), "stars")
        super().__init__(ratings, source.limits, (means, source.figures))

    @staticmethod
    def as_ids(encoded: DataFrame, *extra_cols: str) -> DataFrame:
        """Select ``user_no`` and ``business_no`` as the id columns, dropping rows where either is null."""
        return encoded.selectExpr(
            "user_no AS user_id", "business_no AS business_id", *extra_cols
        ).dropna(subset=PAIR_KEYS)

    def named(self, df: DataFrame, *id_columns: str) -> DataFrame:
        """Decode ``id_columns`` back to the original string ids."""
        id_lookup = broadcast_if_small(
            self.dictionary.table.select("no", "text_id"), self.dictionary.size_bytes
        )
        for column in id_columns:
            df = (
                lookup_join(df, id_lookup.toDF(column, "_id"), column)
                .withColumn(column, col("_id"))
                .select(df.columns)
            )
        return df


class EncodedMatrix(RatingMatrix):
    """A rating matrix of valid rows encoded using ``build_id_dictionary``. Duplicate pairs are averaged."""

    def __init__(self, encoded: DataFrame, limits: SkewLimits = SkewLimits()):
        ratings = NumberedMatrix.as_ids(encoded, "stars")
        super().__init__(
            ratings.groupBy(*PAIR_KEYS).agg(avg("stars").alias("stars")), limits
        )


def legacy_neighbor_pool(
    encoded: DataFrame, train_below: int, test_above: int
) -> DataFrame:
    """Select the legacy neighbor pool by ``user_no``: training rows < ``train_below`` and test rows > ``test_above``.

    The pool leaks test ratings, so errors measured with it are too optimistic.
    """
    user_no = col("user_no")
    return encoded.filter(
        when(col("origin") == TRAIN, user_no < train_below).otherwise(
            user_no > test_above
        )
    )

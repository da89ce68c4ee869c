"""Star ratings as a sparse user-business matrix."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from sparkmine.functions.ratings import is_valid_rating
from sparkmine.operators.joins import (
    broadcast_if_small,
    broadcast_threshold,
    lookup_join,
    materialize_lookup_table,
    total_bytes,
)
from sparkmine.workspace import materialize, measure

USER = "user"
BUSINESS = "business"
KINDS = (USER, BUSINESS)
PAIR_KEYS = ["user_id", "business_id"]

# The materialized ``mean_ratings_by_id`` result for a matrix, and the statistics collected on it.
MeasuredMeans = tuple[DataFrame, dict]


def filter_valid_ratings(rows: DataFrame) -> DataFrame:
    """Keep rows that have both ids and a star rating from 1 to 5."""
    return rows.filter(is_valid_rating())


def average_ratings(rows: DataFrame) -> DataFrame:
    """Average the valid ratings of each user-business pair into a single row."""
    return (
        filter_valid_ratings(rows).groupBy(*PAIR_KEYS).agg(avg("stars").alias("stars"))
    )


def requested_pairs(rows: DataFrame) -> DataFrame:
    """Return the distinct pairs among the valid rows. ``stars`` is dropped so it cannot leak into predictions."""
    return filter_valid_ratings(rows).select(*PAIR_KEYS).distinct()


def latest_ratings(feed: DataFrame) -> DataFrame:
    """Return each pair's latest valid ``rated_at``, ``rating_id`` and ``stars``, with its number of ``versions``.

    Null timestamps sort as oldest, and ties are broken by highest ``rating_id``. Also supports streaming DataFrames.
    """
    latest = F.max(struct("rated_at", "rating_id", "stars"))
    return (
        filter_valid_ratings(feed)
        .groupBy(*PAIR_KEYS)
        .agg(latest.alias("latest"), count("*").alias("versions"))
        .select(*PAIR_KEYS, "latest.*", "versions")
    )


def unpivot_by_kind(ratings: DataFrame, *columns: str) -> DataFrame:
    """Unpivot both ids into ``kind`` and ``text_id`` so that users and businesses can be aggregated in one pass."""
    id_structs = (
        struct(lit(kind).alias("kind"), col(f"{kind}_id").alias("text_id"))
        for kind in KINDS
    )
    return ratings.select(inline(array(*id_structs)), *columns)


def mean_ratings_by_id(ratings: DataFrame) -> DataFrame:
    """Compute the ``ratings`` count and ``mean_stars`` of each user and business, keyed by ``kind`` and ``text_id``."""
    return (
        unpivot_by_kind(ratings, "stars")
        .groupBy("kind", "text_id")
        .agg(count("*").alias("ratings"), avg("stars").alias("mean_stars"))
    )


@dataclass(frozen=True)
class Profiles:
    """A lookup table with one row per ``kind`` and ``text_id``, and its size in bytes if known."""

    table: DataFrame
    size_bytes: int | None = None

    @classmethod
    def materialized(cls, table: DataFrame) -> "Profiles":
        """Materialize the table and record its size."""
        materialized_df, stats = measure(table, bytes=total_bytes(table))
        return cls(materialized_df, stats["bytes"])

    @classmethod
    def from_rows(cls, rows: DataFrame) -> "Profiles":
        """Build profiles with the rating count and mean of every user and business from raw rating rows."""
        return cls.materialized(mean_ratings_by_id(average_ratings(rows)))

    def of(self, kind: str) -> DataFrame:
        """Return the rows of one kind with prefixed column names, such as ``user_id`` and ``user_mean_stars``."""
        prefixed_cols = (
            f"{name} AS {kind}_{name}"
            for name in self.table.columns
            if name not in ("kind", "text_id")
        )
        return self.table.filter(f"kind = '{kind}'").selectExpr(
            f"text_id AS {kind}_id", *prefixed_cols
        )

    def attach(
        self, rows: DataFrame, kinds: tuple[str, ...] = KINDS, by: str = "id"
    ) -> DataFrame:
        """Left-join the user and business profile columns onto ``rows``; they are null for ids without a profile."""
        for kind in kinds:
            lookup = (
                self.of(kind)
                if self.size_bytes is None
                else broadcast_if_small(self.of(kind), self.size_bytes)
            )
            rows = lookup_join(rows, lookup, f"{kind}_{by}", "left")
        return rows

    def replace_ids(self, rows: DataFrame) -> DataFrame:
        """Like ``attach``, but drop the id columns. Every id in ``rows`` must have a profile.

        When a shuffle is required, id hashes are used as the join keys, unless there is a hash collision.
        """
        can_broadcast = (
            self.size_bytes is not None
            and self.size_bytes <= broadcast_threshold(rows.sparkSession)
        )
        hashed = Profiles(self.table.withColumn("text_id", _id_hash("text_id")))
        if (
            can_broadcast
            or not hashed.table.groupBy("kind", "text_id")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            return self.attach(rows).drop(*PAIR_KEYS)
        rows = rows.withColumns({name: _id_hash(name) for name in PAIR_KEYS})
        for kind in KINDS:
            rows = rows.join(hashed.of(kind).hint("merge"), f"{kind}_id", "left")
        return rows.drop(*PAIR_KEYS)


@dataclass(frozen=True)
class SkewLimits:
    """Rating count thresholds above which the work for a single id is split across tasks."""

    crowded_business: int = 4_000
    heavy_user: int = 5_000
    solver_shard: int = 100_000

    @property
    def popular_business(self) -> int:
        """Rater count above which grouping a business's raters into equivalence classes by rating may be worthwhile."""
        return self.crowded_business // 8

    @property
    def rater_block(self) -> int:
        """Approximate number of raters per block when a crowded business is split."""
        return math.ceil(self.crowded_business / 4)


class RatingMatrix:
    """Materialized ratings with one row per pair, plus the statistics used for partitioning and skew handling."""

    def __init__(
        self,
        ratings: DataFrame,
        limits: SkewLimits = SkewLimits(),
        precomputed: MeasuredMeans | None = None,
    ):
        self.limits = limits
        self.ratings = materialize(ratings)
        means, stats = precomputed or _compute_means_with_stats(self.ratings, limits)
        self.figures = stats
        self.means = Profiles(means, stats["bytes"])
        self.id_count: int = stats["ids"]
        self.rating_count: int = stats["ratings"] or 0
        self.most_per_user: int = stats["most_per_user"] or 0
        self.most_per_business: int = stats["most_per_business"] or 0
        self.ordinary_rater_pairs: float = stats["ordinary_pairs"] or 0.0

    @classmethod
    def from_rows(
        cls, rows: DataFrame, limits: SkewLimits = SkewLimits()
    ) -> "RatingMatrix":
        """Build the matrix from raw rows, dropping invalid ones and averaging duplicate pairs."""
        return cls(average_ratings(rows), limits)

    @cached_property
    def crowded_businesses(self) -> DataFrame | None:
        """Businesses with too many raters to collect into one row, or None if there are none."""
        return self.ids_above(BUSINESS, self.limits.crowded_business)

    @cached_property
    def heavy_users(self) -> DataFrame | None:
        """Users with too many ratings to compare in one task, or None if there are none."""
        return self.ids_above(USER, self.limits.heavy_user)

    def split_by_crowd(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into those of ordinary and of crowded businesses.

        The second DataFrame includes ``business_ratings``, and is None if the matrix has no crowded businesses.
        """
        crowded = self.crowded_businesses
        if crowded is None:
            return rows, None
        return lookup_join(rows, crowded, "business_id", "anti"), lookup_join(
            rows, crowded, "business_id"
        )

    def ids_above(self, kind: str, threshold: int) -> DataFrame | None:
        """Return a lookup table of one kind's ids with more than ``threshold`` ratings, or None if there are none."""
        if (
            self.most_per_user if kind == USER else self.most_per_business
        ) <= threshold:
            return None
        rating_counts = self.means.of(kind).select(f"{kind}_id", f"{kind}_ratings")
        return materialize_lookup_table(
            rating_counts.filter(col(f"{kind}_ratings") > threshold)
        )


def _id_hash(col_name: str) -> Column:
    return when(col(col_name).isNotNull(), xxhash64(col_name))


def _compute_means_with_stats(ratings: DataFrame, limits: SkewLimits) -> MeasuredMeans:
    means = mean_ratings_by_id(ratings)
    per_user, per_business = (
        when(col("kind") == kind, col("ratings")) for kind in KINDS
    )
    return measure(
        means,
        bytes=total_bytes(means),
        ids=count("*"),
        ratings=F.sum(per_user),
        most_per_user=F.max(per_user),
        most_per_business=F.max(per_business),
        ordinary_pairs=F.sum(
            when(per_business <= limits.crowded_business, per_business**2 / 2)
        ),
    )

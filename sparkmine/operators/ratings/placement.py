"""Partition users and businesses into blocks so that most ratings have their user and business in the same block.

Users mostly rate nearby businesses. These communities are detected from the ratings alone, using label propagation
(Raghavan, Albert and Kumara, 2007). They only affect data locality, never the result. If the ratings have no
community structure, the blocks have the same balance and cost as hash partitioning.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from sparkmine.operators.joins import broadcast_if_small, lookup_join
from sparkmine.operators.ordering import running_total
from sparkmine.operators.ratings.matrix import (
    BUSINESS,
    KINDS,
    USER,
    Profiles,
    RatingMatrix,
)
from sparkmine.workspace import settle

# Below this many ratings, community detection takes longer than the shuffles it avoids.
MIN_RATINGS = 500_000

LABEL_PROPAGATION_PASSES = 3


class BlockAssignment:
    """Assigns ids to ``count`` blocks balanced by rating count. ``ids`` is the means table with a unique ``no``."""

    def __init__(self, matrix: RatingMatrix, count: int, by_community: bool = True):
        self.count = count
        self._size_bytes = matrix.means.size_bytes
        self._width = None
        if by_community and matrix.rating_count >= MIN_RATINGS:
            sort_keys = ["community", xxhash64("kind", "text_id")]
            self.ids = settle(
                running_total(
                    _detect_communities(matrix), sort_keys, col("ratings"), "no"
                ).drop("community")
            )
            self._width = math.ceil(2 * matrix.rating_count / count)
        else:
            # The means table is materialized, so the generated ids are stable across reads.
            self.ids = matrix.means.table.withColumn(
                "no", monotonically_increasing_id()
            )

    def block_of(self, id_col: str) -> Column:
        """Return the block index for the numeric id (``no``) in ``id_col``."""
        if self._width is None:
            return pmod(F.hash(id_col), lit(self.count))
        return expr(f"int(({id_col} - 1) DIV {self._width})")

    def by_user(
        self, rows: DataFrame, user_filter: DataFrame | None = None
    ) -> DataFrame:
        """Add each user's ``block``, optionally keeping only the users in ``user_filter`` as part of the same join."""
        if self._width is None:
            rows = (
                rows
                if user_filter is None
                else lookup_join(rows, user_filter, "user_id", "semi")
            )
            return rows.withColumn("block", pmod(F.hash("user_id"), lit(self.count)))
        user_blocks = (
            Profiles(self.ids)
            .of(USER)
            .select("user_id", self.block_of("user_no").alias("block"))
        )
        if user_filter is not None:
            user_blocks = lookup_join(user_blocks, user_filter, "user_id", "semi")
        user_blocks = broadcast_if_small(user_blocks, self._size_bytes)
        return lookup_join(
            rows, user_blocks, "user_id", "left" if user_filter is None else "inner"
        ).select(*rows.columns, "block")


def _detect_communities(matrix: RatingMatrix) -> DataFrame:
    """Return the means table with a ``community`` label for each id.

    High-degree ids are excluded from label propagation, which also bounds the window partition sizes. The remaining
    ids are keyed by a 32-bit hash, since a collision only places two ids in the same block.
    """
    edges = matrix.ratings
    for kind in KINDS:
        if (
            high_degree_ids := matrix.ids_above(kind, matrix.limits.popular_business)
        ) is not None:
            edges = lookup_join(edges, high_degree_ids, f"{kind}_id", "anti")
    edges = edges.select(*(F.hash(f"{kind}_id").alias(f"{kind}_key") for kind in KINDS))
    edges, most_common_label = edges.withColumn("community", col("user_key")), mode(
        "community", deterministic=True
    )
    for kind in [BUSINESS, USER] * LABEL_PROPAGATION_PASSES:
        edges = edges.withColumn(
            "community", most_common_label.over(Window.partitionBy(f"{kind}_key"))
        )
    user_labels, business_labels = (
        edges.groupBy(lit(kind), f"{kind}_key").agg(most_common_label) for kind in KINDS
    )
    labels = (
        user_labels.union(business_labels)
        .toDF("kind", "key", "community")
        .hint("merge")
    )
    labeled = matrix.means.table.withColumn("key", F.hash("text_id")).join(
        labels, ["kind", "key"], "left"
    )
    return settle(
        labeled.withColumn("community", coalesce("community", "key")).drop("key")
    )

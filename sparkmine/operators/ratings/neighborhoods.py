"""Neighbor search for requested pairs: other raters of the business who have co-rated any business with the user.

Raters of an ordinary business are weighted in the task that holds the user's ratings, so the similarity graph is never
built or shuffled. Neighbors who share only popular businesses with the user are aggregated, ranked or listed by
equivalence class, so the cost of a request for a popular business depends on the user's edges and the business's
classes, not on its rater count. Links between classes grow quadratically with the number of classes, so classes are
only built where the savings outweigh that cost.
"""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from sparkmine.functions.numbers import round_score
from sparkmine.operators.joins import lookup_join, materialize_lookup_table, tiled_join
from sparkmine.operators.ordering import top_per_group
from sparkmine.operators.ratings.classes import later_spans, search_bar
from sparkmine.operators.ratings.graph import SplitRatings
from sparkmine.operators.ratings.ids import EncodedMatrix, NumberedMatrix
from sparkmine.operators.ratings.matrix import PAIR_KEYS
from sparkmine.operators.ratings.similarity import MIN_SHARED_FOR_WEIGHT, pair_means
from sparkmine.workspace import materialize, settle

EVIDENCE_COLUMNS = [
    *PAIR_KEYS,
    "neighbor_id",
    "weight",
    "neighbor_stars",
    "neighbor_mean",
]

# In order: neighbor count, count with a nonzero weight, sum of weighted deviations, and sum of absolute weights.
TERM_COLUMNS = ["raters", "neighbors", "pull", "mass"]

# Up to this many requests per business, joining raters to requests directly yields fewer rows than one per span.
FEW_REQUESTS_THRESHOLD = 16


class Neighborhoods:
    """Finds neighbors for distinct ``pairs`` of the matrix's encoded ids. ``evidence`` needs a ``NumberedMatrix``."""

    def __init__(self, pairs: DataFrame, matrix: NumberedMatrix | EncodedMatrix):
        self.pairs = pairs
        self.matrix = matrix
        self.split = SplitRatings(matrix, search_bar(matrix))
        self.classes = self.split.classes()
        self.raters = matrix.ratings.select(*PAIR_KEYS, "stars").toDF(
            "neighbor_id", "business_id", "neighbor_stars"
        )

    def evidence(self) -> DataFrame:
        """Return one row of ``EVIDENCE_COLUMNS`` per pair and neighbor, with the original string ids."""
        non_class_evidence = self._plain_under_names()
        if not self.classes:
            return non_class_evidence
        direct = settle(self._named(self._beside_classes()))
        pairs = self.matrix.named(self.pairs, *PAIR_KEYS)
        raters = self.matrix.named(self.raters, "neighbor_id", "business_id")
        classes = replace(
            self.classes,
            members=materialize_lookup_table(
                self.matrix.named(self.classes.members, "user_id")
            ),
        )
        return direct.union(
            classes.expand(pairs, raters, direct, ["business_id"]).select(
                *EVIDENCE_COLUMNS
            )
        ).union(non_class_evidence)

    def all_terms(
        self, later_only: bool = False, with_zero_weights: bool = False
    ) -> DataFrame:
        """Return partial ``TERM_COLUMNS`` rows that sum, per pair, to the totals over all its neighbors.

        With ``later_only``, only neighbors with a higher id than the user are included. The ``raters`` count is
        accurate only if ``with_zero_weights`` is set.
        """
        neighbor_filter = (
            col("neighbor_id") > col("user_id") if later_only else lit(True)
        )
        non_class_rows = self._plain(
            1 if with_zero_weights else MIN_SHARED_FOR_WEIGHT, later_only
        )
        non_class_rows = non_class_rows.select(*PAIR_KEYS, *_prediction_terms(lit(1)))
        if not self.classes:
            return non_class_rows

        # The class aggregates also include the direct neighbors and the user, so subtract their contributions.
        direct = self._beside_classes().filter(neighbor_filter)
        overcounted = direct.select(*PAIR_KEYS, "neighbor_id", "neighbor_stars")
        if not later_only:
            own_ratings = lookup_join(self.pairs, self.matrix.ratings, PAIR_KEYS)
            overcounted = overcounted.union(
                own_ratings.selectExpr(*PAIR_KEYS, "user_id AS neighbor_id", "stars")
            )
        overcounted = self.classes.linked(
            self.classes.of_neighbors(self.classes.of_users(overcounted))
        )
        corrections = direct.select(*PAIR_KEYS, *_prediction_terms(lit(1))).union(
            overcounted.select(*PAIR_KEYS, *_prediction_terms(lit(-1)))
        )
        join_sides = self.classes.of_users(self.pairs), self.classes.of_neighbors(
            self.raters
        )
        class_terms = (
            self._later_class_terms(*join_sides)
            if later_only
            else self._class_terms(*join_sides, ["business_id"])
        )
        return non_class_rows.union(corrections).union(class_terms)

    def nearest_terms(self, n: int, later_only: bool = False) -> DataFrame:
        """Like ``all_terms``, but for the top ``n`` neighbors by positive weight. Ties are broken by lowest id."""
        weight = round_score(col("weight"))
        neighbor_filter = (
            col("neighbor_id") > col("user_id") if later_only else lit(True)
        )
        candidates = self._plain(MIN_SHARED_FOR_WEIGHT, later_only)
        if self.classes:
            direct = self._beside_classes().filter(neighbor_filter)
            candidates = candidates.union(direct)
            pairs = self.pairs
            raters = self.raters
            join_keys = ["business_id"]
            if later_only:
                pairs, raters, join_keys = self._in_spans(pairs, raters)
                direct = later_spans(
                    direct, "neighbor_id", self._last_member, is_later=True
                )
            candidates = candidates.union(
                self.classes.strongest(
                    pairs, raters, direct, join_keys, [weight], n
                ).select(*EVIDENCE_COLUMNS)
            )
        nearest = top_per_group(
            candidates.filter("weight > 0"),
            PAIR_KEYS,
            [weight.desc(), "neighbor_id"],
            n,
        )
        return nearest.select(*PAIR_KEYS, *_prediction_terms(lit(1)))

    def _plain(self, min_shared: int, later_only: bool) -> DataFrame:
        """Return the evidence for ordinary businesses where the user or the neighbor belongs to no class."""
        split = self.split
        requests = split.members_apart(split.classified(self.pairs))
        ratings = split.members_apart(split.ordinary)
        return _evidence_from_moments(
            split.blocks.neighbor_moments(
                requests, ratings, min_shared=min_shared, later_only=later_only
            )
        )

    def _plain_under_names(self) -> DataFrame:
        """Return all ``_plain`` evidence with string ids, joined onto the ratings as they have far fewer rows."""
        split, decode = self.split, self.matrix.named
        requests = split.members_apart(split.classified(self.pairs))
        ratings = split.members_apart(split.ordinary)
        requests = decode(
            requests.selectExpr("*", "user_id AS name", "business_id AS asked"),
            "name",
            "asked",
        )
        raters = decode(ratings.selectExpr("*", "user_id AS name"), "name")
        moments = split.blocks.neighbor_moments(
            settle(requests), ratings, ["name"], raters=raters
        )
        return _evidence_from_moments(
            moments.withColumns({f"user_{side}": col(f"name_{side}") for side in "ab"})
        )

    def _beside_classes(self) -> DataFrame:
        """Materialize the remaining evidence from direct neighbors, who share an ordinary business with the user."""
        split = self.split
        requests, ratings = (
            df.dropna(subset="class_id")
            for df in (split.classified(self.pairs), split.ordinary)
        )
        member_moments = split.completed(
            split.blocks.neighbor_moments(requests, ratings, ["class_id"])
        )
        return settle(
            _evidence_from_moments(member_moments).union(self._for_popular(ratings))
        )

    def _for_popular(self, member_ratings: DataFrame) -> DataFrame:
        """Return the direct-neighbor evidence for popular businesses, whose raters all belong to a class.

        Each pair is joined first to the business's raters or to the user's edges, whichever has fewer rows.
        """
        split = self.split
        edge_keys = ["user_id", "neighbor_id"]
        pairs = lookup_join(self.pairs, split.popular, "business_id")
        requester_ratings = lookup_join(
            split.ordinary,
            materialize_lookup_table(pairs.select("user_id").distinct()),
            "user_id",
            "semi",
        )
        edges = pair_means(
            split.completed(
                split.blocks.moments_between(
                    requester_ratings, member_ratings, ["class_id"]
                )
            )
        )
        edges = settle(
            edges.select("user_a", "user_b", "weight", "mean_b").toDF(
                *edge_keys, "weight", "neighbor_mean"
            )
        )
        pairs_with_degree = materialize(
            lookup_join(pairs, edges.groupBy("user_id").count(), "user_id")
        )
        has_more_raters = col("business_ratings") > col("count")
        few_rater_pairs = pairs_with_degree.filter(~has_more_raters).select(*PAIR_KEYS)
        many_rater_pairs = pairs_with_degree.filter(has_more_raters).select(*PAIR_KEYS)
        popular_raters = materialize(
            lookup_join(self.raters, split.popular, "business_id", "semi")
        )
        from_raters = lookup_join(
            tiled_join(few_rater_pairs, popular_raters, ["business_id"]),
            edges.hint("merge"),
            edge_keys,
        )
        from_edges = lookup_join(
            tiled_join(many_rater_pairs, edges, ["user_id"]),
            materialize_lookup_table(popular_raters),
            ["neighbor_id", "business_id"],
        )
        return from_raters.select(*EVIDENCE_COLUMNS).union(
            from_edges.select(*EVIDENCE_COLUMNS)
        )

    def _named(self, evidence: DataFrame) -> DataFrame:
        """Decode the evidence to string ids. Both ids of the pair are added in a single join after the last shuffle."""
        encoded_cols = {"user_id": "user_no", "business_id": "business_no"}
        pair_lookup = self.matrix.named(
            self.pairs.withColumns(
                {no_col: col(id_col) for id_col, no_col in encoded_cols.items()}
            ),
            *PAIR_KEYS,
        )
        evidence = self.matrix.named(evidence, "neighbor_id").withColumnsRenamed(
            encoded_cols
        )
        return lookup_join(
            evidence, materialize_lookup_table(pair_lookup), list(encoded_cols.values())
        ).select(*EVIDENCE_COLUMNS)

    @cached_property
    def _last_member(self) -> int:
        return self.classes.members.agg(F.max("user_id")).first()[0]

    def _in_spans(
        self, pairs: DataFrame, raters: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return pairs and raters expanded by span, and join keys that match a rater once to each lower-id user's pair."""
        return (
            later_spans(pairs, "user_id", self._last_member, is_later=False),
            later_spans(raters, "neighbor_id", self._last_member, is_later=True),
            ["business_id", "span"],
        )

    def _later_class_terms(self, requests: DataFrame, raters: DataFrame) -> DataFrame:
        """Compute ``_class_terms`` for higher-id raters. Only businesses with many requests are expanded by span."""
        requests, raters = materialize(requests), settle(raters)
        request_counts = requests.groupBy("business_id").count()
        hot_businesses = materialize_lookup_table(
            request_counts.filter(col("count") > FEW_REQUESTS_THRESHOLD).select(
                "business_id"
            )
        )
        joined = lookup_join(
            raters,
            lookup_join(requests, hot_businesses, "business_id", "anti"),
            "business_id",
        )
        pairwise_terms = self.classes.linked(
            joined.filter("neighbor_id > user_id")
        ).select(*PAIR_KEYS, *_prediction_terms(lit(1)))
        hot_sides = (
            materialize(lookup_join(side, hot_businesses, "business_id", "semi"))
            for side in (requests, raters)
        )
        return pairwise_terms.union(self._class_terms(*self._in_spans(*hot_sides)))

    def _class_terms(
        self, requests: DataFrame, raters: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Aggregate the raters' terms by class, as if they shared only popular businesses with the requesting user."""
        request_keys = [*join_keys, "class_id"]
        raters_by_class = raters.groupBy(*join_keys, "neighbor_class")
        class_stats = raters_by_class.agg(
            F.count("*").alias("members"), avg("neighbor_stars").alias("neighbor_stars")
        )
        term_sums = (
            self.classes.meet(
                requests.select(*request_keys).distinct(), class_stats, join_keys
            )
            .select(*request_keys, *_prediction_terms(col("members")))
            .groupBy(*request_keys)
            .agg(*(F.sum(name).alias(name) for name in TERM_COLUMNS))
        )
        return lookup_join(requests, term_sums, request_keys).select(
            *PAIR_KEYS, *TERM_COLUMNS
        )


def _evidence_from_moments(moments: DataFrame) -> DataFrame:
    weighted = pair_means(moments, col("business_id"), col("neighbor_stars"))
    return weighted.select(
        "user_a", "business_id", "user_b", "weight", "neighbor_stars", "mean_b"
    ).toDF(*EVIDENCE_COLUMNS)


def _prediction_terms(count: Column) -> list[Column]:
    """Build ``TERM_COLUMNS`` from ``weight``, ``neighbor_stars`` and ``neighbor_mean``, scaled by ``count``."""
    exprs = (
        "1L",
        "bigint(weight <> 0)",
        "weight * (neighbor_stars - neighbor_mean)",
        "abs(weight)",
    )
    return [
        (count * F.expr(expr)).alias(name) for name, expr in zip(TERM_COLUMNS, exprs)
    ]

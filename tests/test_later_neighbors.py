"""Tests that predictions using only later users as neighbors are exact and shuffle no string IDs or unneeded raters."""

import hashlib
import random
from sparkmine.operators.ratings.ids import NumberedMatrix
from sparkmine.operators.ratings.matrix import PAIR_KEYS, RatingMatrix, SkewLimits
from sparkmine.operators.ratings.neighborhoods import Neighborhoods
from sparkmine.operators.ratings.user_cf import LEGACY_RULES, recommend_user_cf
from tests.support import create_df, collect_sorted_rows, measure_shuffle_bytes
from tests.test_user_cf import (
    RATINGS_SCHEMA,
    LOW_SKEW_LIMITS,
    assert_rows_close,
    reference_prediction,
)


def rating_lines(spark, rows: list[tuple]):
    return create_df(
        spark,
        [(line_no, *row) for line_no, row in enumerate(rows)],
        f"line_no bigint, {RATINGS_SCHEMA}",
    )


def measure_neighbor_search(
    spark, neighborhoods: Neighborhoods, later_only: bool
) -> tuple[int, int]:
    """Return the total neighbor count over all pairs and the bytes shuffled to compute it."""
    return measure_shuffle_bytes(
        spark,
        lambda: neighborhoods.all_terms(later_only, True)
        .selectExpr("sum(raters)")
        .first()[0],
    )


def test_ratings_are_not_shuffled_with_string_ids(spark, as_on_a_cluster):
    string_ids = [hashlib.shake_128(str(n).encode()).hexdigest(500) for n in range(400)]
    train_rows = [
        (string_ids[n], string_ids[(n + step * 7) % 400], 1.0 + step % 5)
        for step in range(40)
        for n in range(400)
    ]
    test_rows = [(string_ids[0], string_ids[14], 3.0), ("new", "new", 1.0)]
    input_dfs = rating_lines(spark, train_rows), rating_lines(spark, test_rows)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(
            recommend_user_cf(*input_dfs, LEGACY_RULES), *PAIR_KEYS
        ),
    )
    assert actual == [row[:2] for row in test_rows]
    assert shuffle_bytes < len(train_rows) * len(string_ids[0])


def test_raters_of_rarely_requested_businesses_are_not_replicated_across_spans(
    spark, as_on_a_cluster
):
    businesses_by_user = {
        n: ["hot", *(f"b{n // 2}-{k}" for k in range(10))] for n in range(1_500)
    }
    rows = [
        (f"u{n:04}", business, 1.0 + n % 5)
        for n, businesses in businesses_by_user.items()
        for business in businesses
    ]
    matrix = NumberedMatrix(
        RatingMatrix(
            create_df(spark, rows, RATINGS_SCHEMA), SkewLimits(crowded_business=80)
        )
    )
    neighborhoods = Neighborhoods(matrix.ratings.select(*PAIR_KEYS), matrix)
    assert neighborhoods.classes
    (all_count, all_bytes), (later_count, later_bytes) = (
        measure_neighbor_search(spark, neighborhoods, later_only)
        for later_only in (False, True)
    )
    assert (all_count, later_count) == (1_500 * (1_499 + 10), 750 * (1_499 + 10))
    assert later_bytes < all_bytes


def test_classes_preserve_appearance_order_after_many_cold_start_users(spark):
    rng = random.Random(6)
    business_ids = [f"b{n}" for n in range(24)]
    businesses_by_user = {
        f"u{n:02}": ["hot", *rng.sample(business_ids, 2)] for n in range(40)
    }
    stars = {
        user: {business: float(rng.randint(2, 4)) for business in businesses}
        for user, businesses in businesses_by_user.items()
    }
    train_rows = [
        (user, business, rating + offset)
        for user in stars
        for business, rating in stars[user].items()
        for offset in (-1, 1)
    ]
    pairs = [
        (user, business)
        for user in stars
        for business in (rng.choice(business_ids), "hot")
    ]
    cold_start_pairs = [(f"x{n:03}", "new") for n in range(236)]
    test_rows = [(*pair, 3.0) for pair in cold_start_pairs + pairs]
    predictions_df = recommend_user_cf(
        rating_lines(spark, train_rows[::-1]),
        rating_lines(spark, test_rows),
        LEGACY_RULES,
        LOW_SKEW_LIMITS,
    )
    expected = [
        (*pair, reference_prediction(stars, *pair, LEGACY_RULES)) for pair in pairs
    ] + test_rows[: len(cold_start_pairs)]
    assert_rows_close(
        collect_sorted_rows(predictions_df, *PAIR_KEYS, "prediction"), expected
    )

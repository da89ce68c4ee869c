"""Tests that user-pair aggregates are complete under any partitioning and that the pairs are not shuffled."""

import random
from itertools import combinations

import pytest

from sparkmine.operators.ratings import placement
from sparkmine.operators.ratings.matrix import RatingMatrix, SkewLimits
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    measure_shuffle_bytes,
)
from tests.test_user_cf import RATINGS_SCHEMA


@pytest.fixture(scope="module")
def stars() -> dict[str, dict[str, float]]:
    rng = random.Random(2)
    business_ids = [f"b{n}" for n in range(20)]
    businesses_by_user = {
        f"u{n:02}": rng.sample(business_ids, 3) + ["hot"] * (n % 2) for n in range(40)
    } | {"u20-guest": business_ids}
    return {
        user: {business: float(rng.randint(1, 5)) for business in businesses}
        for user, businesses in businesses_by_user.items()
    }


@pytest.fixture(scope="module")
def matrix(spark, stars) -> RatingMatrix:
    rows = [
        (user, *rating)
        for user, user_ratings in stars.items()
        for rating in user_ratings.items()
    ]
    return RatingMatrix(
        create_df(spark, rows, RATINGS_SCHEMA), SkewLimits(heavy_user=8)
    )


def assert_not_shuffled(pairs_df) -> None:
    downstream_plan, arrow_operator, _ = get_physical_plan(pairs_df).partition(
        "FlatMapGroupsInArrow"
    )
    assert arrow_operator and "Exchange" not in downstream_plan


def test_filtering_to_query_users_adds_no_extra_shuffle(
    spark, as_on_a_cluster, matrix, monkeypatch
):
    monkeypatch.setattr(placement, "MIN_RATINGS", 1)
    assignment = placement.BlockAssignment(matrix, 3)
    ratings_df = matrix.ratings.selectExpr(
        "*", "explode(sequence(1, 100)) AS copy"
    ).localCheckpoint()
    query_users_df = create_df(spark, [("u03",), ("u39",), ("new",)], "user_id string")
    all_rows, baseline_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted_rows(assignment.by_user(ratings_df))
    )
    filtered_rows, filtered_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(assignment.by_user(ratings_df, query_users_df)),
    )
    assert filtered_rows == [row for row in all_rows if row[0] in ("u03", "u39")]
    assert filtered_bytes < 1.3 * baseline_bytes

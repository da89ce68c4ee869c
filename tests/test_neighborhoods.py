"""Tests that neighbor weights for a requested pair are computed locally, without building the similarity graph."""

import random

import pytest
from sparkmine.operators.ratings.ids import NumberedMatrix
from sparkmine.operators.ratings.matrix import RatingMatrix, SkewLimits
from sparkmine.operators.ratings.neighborhoods import TERM_COLUMNS, Neighborhoods
from sparkmine.operators.ratings.user_cf import user_cf_predict
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from tests.test_user_blocks import assert_not_shuffled
from tests.test_user_cf import (
    RATINGS_SCHEMA,
    RULES,
    assert_rows_close,
    reference_prediction,
)


def test_neighbor_weights_are_computed_without_shuffling_pairs(spark):
    rows = [
        ("u", "a", 1.0),
        ("u", "b", 2.0),
        ("v", "a", 2.0),
        ("v", "b", 4.0),
        ("v", "c", 5.0),
        ("w", "c", 1.0),
    ]
    matrix = NumberedMatrix(RatingMatrix(create_df(spark, rows, RATINGS_SCHEMA)))
    pairs_df = matrix.dictionary.attach(
        create_df(spark, [("u", "c")], "user_id string, business_id string")
    )
    neighborhoods = Neighborhoods(matrix.as_ids(pairs_df), matrix)
    terms_df = neighborhoods.all_terms()
    assert_not_shuffled(terms_df)
    assert collect_sorted_rows(terms_df, *TERM_COLUMNS) == [(1, 1, 2.0, 1.0)]
    assert collect_sorted_rows(neighborhoods.evidence()) == [
        ("u", "c", "v", 1.0, 5.0, 3.0)
    ]


def test_evidence_resolves_string_ids_without_shuffle(spark, as_on_a_cluster):
    rows = [
        ("u", "a", 1.0),
        ("v", "a", 2.0),
        ("v", "c", 5.0),
        ("w", "c", 1.0),
        ("u", "c", 4.0),
    ]
    matrix = NumberedMatrix(RatingMatrix(create_df(spark, rows, RATINGS_SCHEMA)))
    pairs_df = matrix.dictionary.attach(
        create_df(spark, [("u", "c")], "user_id string, business_id string")
    )
    evidence_df = Neighborhoods(matrix.as_ids(pairs_df), matrix).evidence()
    assert_not_shuffled(evidence_df)
    assert collect_sorted_rows(evidence_df) == [
        ("u", "c", "v", 1.0, 5.0, 3.5),
        ("u", "c", "w", 0.0, 1.0, 1.0),
    ]


@pytest.fixture(scope="module")
def chains(spark) -> tuple[dict, RatingMatrix]:
    """Return ratings for 30 local user groups, plus three popular chain businesses with a small share of all ratings."""
    rng = random.Random(3)
    businesses_by_user = {
        f"u{n:03}": [f"b{n % 30}-{k}" for k in rng.sample(range(8), 5)]
        for n in range(300)
    }
    for user in list(businesses_by_user)[:75]:
        businesses_by_user[user] += rng.sample(["chain0", "chain1", "chain2"], 2)
    stars = {
        user: {business: float(rng.randint(1, 5)) for business in businesses}
        for user, businesses in businesses_by_user.items()
    }
    rows = [
        (user, *rating)
        for user, user_ratings in stars.items()
        for rating in user_ratings.items()
    ]
    matrix = RatingMatrix(
        create_df(spark, rows, RATINGS_SCHEMA), SkewLimits(crowded_business=160)
    )
    assert matrix.most_per_business > 2 * matrix.limits.popular_business
    return stars, matrix


@pytest.mark.parametrize("rules", ["default", "nearest", "legacy"])
def test_moderately_popular_businesses_are_scored_in_single_pass_without_classes(
    spark, chains, rules
):
    stars, matrix = chains
    pairs = sorted(
        (f"u{n:03}", business)
        for n in range(0, 300, 7)
        for business in (f"chain{n % 3}", f"b{n % 30}-0")[n % 2 :]
    )
    predictions_df = user_cf_predict(
        create_df(spark, pairs, "user_id string, business_id string"),
        matrix,
        RULES[rules],
    )
    assert (
        "Union"
        not in get_physical_plan(predictions_df).partition("FlatMapGroupsInArrow")[0]
    )
    expected = [
        (*pair, reference_prediction(stars, *pair, RULES[rules])) for pair in pairs
    ]
    assert_rows_close(
        collect_sorted_rows(predictions_df, "user_id", "business_id", "prediction"),
        expected,
    )


def test_business_rated_by_all_users_still_uses_classes(spark):
    rows = [
        (f"u{n}", business, 1.0 + n % 5)
        for n in range(1_500)
        for business in ("hot", f"b{n // 2}")
    ]
    matrix = NumberedMatrix(RatingMatrix(create_df(spark, rows, RATINGS_SCHEMA)))
    assert (
        Neighborhoods(matrix.ratings.drop("stars"), matrix).classes.links.count() == 25
    )

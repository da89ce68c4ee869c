"""Tests for user-based collaborative filtering, on a worked example and against brute force under heavy skew."""

import random
from itertools import combinations
from statistics import correlation, covariance, fmean

import pytest
from pytest import approx

from sparkmine.cli import main
from sparkmine.operators.ratings.matrix import RatingMatrix, SkewLimits
from sparkmine.operators.ratings.user_cf import (
    LEGACY_RULES,
    NeighborRules,
    neighbor_ratings,
    user_cf_predict,
)
from tests.support import (
    data_dir,
    create_df,
    get_physical_plan,
    read_report_text,
    collect_sorted_rows,
)

RATINGS_SCHEMA = "user_id string, business_id string, stars double"

TRAIN_FILE = "\n".join(
    "u,b,stars u1,a,5 u1,b,3 u1,c,3 u2,a,4 u2,b,2 u2,d,5 u3,a,1 u3,b,5 u3,d,2 u4,c,2 u4,e,4 u4,a,0".split()
)
TEST_FILE = "u,b,stars\nu1,d,5\nu1,e,1\nu2,c,4\nu3,z,3\nu9,a,2\nu9,z,5\n"

# With these thresholds, a few ratings are enough to treat a business or user as a hot key.
LOW_SKEW_LIMITS = SkewLimits(crowded_business=6, heavy_user=8)

RULES = {
    "default": NeighborRules(),
    "nearest": NeighborRules(nearest=2),
    "legacy": LEGACY_RULES,
    "zero offset": NeighborRules(zero_offset=-1),
    "nearest later": NeighborRules(nearest=3, later_only=True),
}


@pytest.mark.parametrize(
    ("options", "predictions", "counts", "rmse"),
    [
        ([], [5, 11 / 3, 8 / 3, 8 / 3, 10 / 3, 3], [2, 2, 2, 0, 0], 1.569383),
        (
            ["--later-only", "--zero-offset", "3"],
            [5, 5, 11 / 3, 8 / 3, 10 / 3, 3],
            [3, 1, 1, 0, 1],
            1.914854,
        ),
    ],
)
def test_cli_writes_predictions_and_error_report(
    spark, tmp_path, capsys, options, predictions, counts, rmse
):
    (tmp_path / "train").write_text(TRAIN_FILE)
    (tmp_path / "test").write_text(TEST_FILE)
    main(
        [
            "user-cf",
            f"{tmp_path}/train",
            f"{tmp_path}/test",
            f"{tmp_path}/out",
            *options,
        ]
    )

    header, *lines = read_report_text(tmp_path / "out/predictions").splitlines()
    assert header == "UserId,BusinessId,Pred_rating"
    assert [line[:4] for line in lines] == [
        "u1,d",
        "u1,e",
        "u2,c",
        "u3,z",
        "u9,a",
        "u9,z",
    ]
    assert [float(line[5:]) for line in lines] == approx(predictions)

    report = read_report_text(tmp_path / "out/errors")
    *buckets, rmse_line = report.splitlines()
    labels = [">= 0 and < 1", ">= 1 and < 2", ">= 2 and < 3", ">= 3 and < 4", ">= 4"]
    assert buckets == [f"{label}: {count}" for label, count in zip(labels, counts)]
    assert float(rmse_line.removeprefix("RMSE = ")) == approx(rmse)
    assert capsys.readouterr().out == report


@pytest.fixture(scope="module")
def stars() -> dict[str, dict[str, float]]:
    """Return skewed ratings by user: one hot business, two fairly popular ones, and a guest who rated every business."""
    rng = random.Random(3)
    probabilities = {"hot": 0.85, "warm": 0.5, "mild": 0.3} | {
        f"b{n}": 0.09 for n in range(24)
    }
    regular_users = {
        f"u{n:02}": [
            business for business, prob in probabilities.items() if rng.random() < prob
        ]
        for n in range(40)
    }
    businesses_by_user = regular_users | {"u20-guest": list(probabilities)}
    return {
        user: {business: rng.randrange(2, 11) / 2 for business in businesses}
        for user, businesses in businesses_by_user.items()
        if businesses
    }


@pytest.fixture(scope="module")
def skewed(spark, stars) -> RatingMatrix:
    rows = [
        (user, business, rating)
        for user, user_ratings in stars.items()
        for business, rating in user_ratings.items()
    ]
    matrix = RatingMatrix(create_df(spark, rows, RATINGS_SCHEMA), LOW_SKEW_LIMITS)
    assert matrix.crowded_businesses is not None and matrix.heavy_users is not None
    return matrix


@pytest.fixture(scope="module")
def requested(stars) -> list[tuple[str, str]]:
    return [
        (user, business)
        for user in sorted(stars)[::2] + ["u20-guest"]
        for business in ("hot", "mild", "b1", "b2")
    ]


def edge(stars, user_a: str, user_b: str) -> tuple[int, float, float, float] | None:
    """Compute two users' co-rating count, co-rated means and Pearson weight by brute force, or None if no overlap."""
    co_rated = sorted(stars[user_a].keys() & stars[user_b].keys())
    if not co_rated:
        return None
    x = [stars[user_a][business] for business in co_rated]
    y = [stars[user_b][business] for business in co_rated]
    is_correlated = len(co_rated) > 1 and abs(covariance(x, y)) > 1e-9
    return (
        len(co_rated),
        fmean(x),
        fmean(y),
        correlation(x, y) if is_correlated else 0.0,
    )


def evidence(stars, user: str, business: str) -> list[tuple[str, float, float, float]]:
    edges = {
        neighbor: edge(stars, user, neighbor)
        for neighbor in sorted(stars)
        if neighbor != user and business in stars[neighbor]
    }
    return [
        (neighbor, stats[3], stars[neighbor][business], stats[2])
        for neighbor, stats in edges.items()
        if stats
    ]


def reference_prediction(
    stars, user: str, business: str, rules: NeighborRules
) -> float:
    rows = [
        row
        for row in evidence(stars, user, business)
        if row[0] > user or not rules.later_only
    ]
    if rules.nearest:
        rows = sorted(
            (row for row in rows if row[1] > 0), key=lambda row: -round(row[1], 9)
        )[: rules.nearest]
    total_weight = sum(abs(weight) for _, weight, _, _ in rows)
    weighted_deviation = sum(
        weight * (rating - mean) for _, weight, rating, mean in rows
    )
    offset = (
        weighted_deviation / total_weight
        if total_weight
        else rules.zero_offset * bool(rows)
    )
    prediction = round(fmean(stars[user].values()) + offset, 9)
    return 0.3 if prediction <= 0 else min(prediction, 5)


def reference_nearest_neighbors(stars, user: str, n: int) -> list[tuple]:
    edges = (
        (neighbor, edge(stars, user, neighbor))
        for neighbor in stars
        if neighbor != user
    )
    ranked = sorted(
        (-round(stats[3], 9), -stats[0], neighbor)
        for neighbor, stats in edges
        if stats and stats[3] > 0
    )
    return [
        (user, rank, neighbor, -neg_overlap, -neg_weight)
        for rank, (neg_weight, neg_overlap, neighbor) in enumerate(ranked[:n], 1)
    ]


def assert_rows_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert actual == [approx(row, abs=1e-8) for row in expected]


@pytest.fixture(
    scope="module",
    params=[(2, 3_900), (4, 4_200)],
    ids=["two hot businesses", "four hot businesses"],
)
def hot(request, spark) -> tuple[dict, RatingMatrix, list[tuple[str, str]]]:
    """Return ratings by user, their rating matrix and the (user, business) pairs to predict.

    Each user rates every hot business, plus one business shared with exactly one other user.
    """
    (num_hot_businesses, num_users), rng = request.param, random.Random(4)
    businesses_by_user = {
        f"u{n}": [*(f"hot{k}" for k in range(num_hot_businesses)), f"b{n // 2}"]
        for n in range(num_users)
    }
    stars = {
        user: {business: float(rng.randint(1, 5)) for business in businesses}
        for user, businesses in businesses_by_user.items()
    }
    rows = [
        (user, business, rating)
        for user, user_ratings in stars.items()
        for business, rating in user_ratings.items()
    ]
    pairs = sorted(
        (f"u{n}", business) for n in range(8) for business in ("hot0", "b0", "b77")
    )
    return stars, RatingMatrix(create_df(spark, rows, RATINGS_SCHEMA)), pairs


@pytest.mark.parametrize("rules", ["default", "nearest", "legacy"])
def test_predictions_include_neighbors_sharing_only_hot_businesses(spark, hot, rules):
    stars, matrix, pairs = hot
    predictions_df = user_cf_predict(
        create_df(spark, pairs, "user_id string, business_id string"),
        matrix,
        RULES[rules],
    )
    expected = [
        (*pair, reference_prediction(stars, *pair, RULES[rules])) for pair in pairs
    ]
    assert_rows_close(
        collect_sorted_rows(predictions_df, "user_id", "business_id", "prediction"),
        expected,
    )


def test_neighbor_ratings_under_skew(spark, stars, skewed, requested):
    pairs_df = create_df(
        spark, sorted(set(requested)), "user_id string, business_id string"
    )
    expected = [
        (*pair, *row)
        for pair in sorted(set(requested))
        for row in evidence(stars, *pair)
    ]
    actual_df = neighbor_ratings(pairs_df, skewed)
    assert_rows_close(collect_sorted_rows(actual_df), expected)
    plan = get_physical_plan(actual_df)
    assert plan.index("Generate inline") < plan.index("Exchange")


@pytest.mark.parametrize("rules", RULES.values(), ids=RULES)
def test_predictions_under_skew(spark, stars, skewed, requested, rules):
    pairs = sorted(set(requested))
    predictions_df = user_cf_predict(
        create_df(spark, pairs, "user_id string, business_id string"), skewed, rules
    )
    expected = [(*pair, reference_prediction(stars, *pair, rules)) for pair in pairs]
    assert_rows_close(
        collect_sorted_rows(predictions_df, "user_id", "business_id", "prediction"),
        expected,
    )


def test_pool_option_includes_neighbors_from_test_ratings(spark, tmp_path):
    (tmp_path / "train").write_text(
        "u,b,stars\nu1,a,1\nu1,b,3\nu3,a,1\nu3,b,2\nu3,c,1\n"
    )
    (tmp_path / "test").write_text("u,b,stars\nu1,c,1\nu2,a,2\nu2,b,4\nu2,c,5\n")
    main(
        [
            "user-cf",
            f"{tmp_path}/train",
            f"{tmp_path}/test",
            f"{tmp_path}/out",
            "--pool",
            "3",
            "1",
        ]
    )
    assert read_report_text(tmp_path / "out/predictions").split()[1:] == [
        "u1,c,4.0",
        "u2,a,1.0",
        "u2,b,2.5",
        "u2,c,1.0",
    ]

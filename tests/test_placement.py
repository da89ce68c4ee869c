"""Tests that co-locating users with their businesses reduces shuffle and disk usage without changing the ALS factors."""

import random

import numpy as np
import pytest

from sparkmine.operators.ratings import als_blocks, placement
from sparkmine.operators.ratings.als import AlsSettings, als_fit
from sparkmine.operators.ratings.matrix import RatingMatrix, SkewLimits
from sparkmine.workspace import settle
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def towns(spark) -> RatingMatrix:
    """Return ratings for 40 disjoint groups of users and businesses, plus a guest account with a rating in each group."""
    rng = random.Random(1)
    pairs = [
        (f"u{user}", f"b{user % 40}-{n}")
        for user in range(800)
        for n in rng.sample(range(12), 8)
    ]
    rows = [
        (*pair, float(rng.randint(1, 5)))
        for pair in pairs + [("guest", f"b{n}-0") for n in range(40)]
    ]
    return RatingMatrix(
        create_df(spark, rows, "user_id string, business_id string, stars double"),
        SkewLimits(240, 30, 30),
    )


def test_each_factor_vector_is_sent_to_about_one_block(towns, monkeypatch):
    monkeypatch.setattr(placement, "MIN_RATINGS", 1)
    monkeypatch.setattr(als_blocks, "RATINGS_PER_BLOCK", 900)
    with als_blocks.RatingBlocks(towns) as blocks:
        user_factors_df = blocks.ids.filter("kind = 'user'").selectExpr(
            "no", "array(1F) AS features"
        )
        messages = (
            blocks.announce("user", user_factors_df, rank=1, reg=0.3)
            .filter("vectors IS NOT NULL")
            .collect()
        )
    assert (
        blocks.count == 8
        and 800 <= sum(len(message.vectors) for message in messages) / 4 < 1.3 * 800
    )


def test_factors_are_independent_of_block_placement(towns, monkeypatch):
    monkeypatch.setattr(als_blocks, "RATINGS_PER_BLOCK", 2_200)
    settings = AlsSettings(rank=3, max_iter=2)
    hashed_factors = collect_sorted_rows(als_fit(towns, settings).factor_table())
    monkeypatch.setattr(placement, "MIN_RATINGS", 1)
    colocated_factors = collect_sorted_rows(als_fit(towns, settings).factor_table())
    assert [row[:3] for row in colocated_factors] == [row[:3] for row in hashed_factors]
    np.testing.assert_allclose(
        [row[3] for row in colocated_factors],
        [row[3] for row in hashed_factors],
        atol=1e-5,
    )


def test_settle_removes_shuffle_files_and_keeps_source_usable(spark):
    def list_shuffle_files() -> set[str]:
        files = (
            spark._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
            .mkString("\n")
        )
        return {name for name in files.splitlines() if "shuffle_" in name}

    files_before = list_shuffle_files()
    counts_df = (
        spark.range(90)
        .repartition(4)
        .selectExpr("id % 3 AS key")
        .groupBy("key")
        .count()
    )
    materialized_df = settle(counts_df)
    assert list_shuffle_files() <= files_before
    assert (
        collect_sorted_rows(materialized_df)
        == collect_sorted_rows(counts_df)
        == [(0, 30), (1, 30), (2, 30)]
    )

"""Tests that rating operators minimize shuffles and shuffle long string IDs only when needed."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import length

from sparkmine.operators.ratings import als, matrix
from sparkmine.operators.ratings.evaluation import liked_businesses
from sparkmine.operators.ratings.ids import NumberedMatrix
from sparkmine.operators.ratings.matrix import PAIR_KEYS, RatingMatrix
from sparkmine.operators.ratings.recommendations import top_recommendations
from tests.support import create_df, collect_sorted_rows, measure_shuffle_bytes
from tests.test_user_cf import RATINGS_SCHEMA


@pytest.fixture(scope="module")
def long_ids(spark) -> RatingMatrix:
    string_ids = [hashlib.shake_128(str(n).encode()).hexdigest(500) for n in range(400)]
    rows = [
        (string_ids[n], string_ids[(n + step * step) % 400], 1.0 + step % 5)
        for n in range(400)
        for step in range(20)
    ]
    return RatingMatrix.from_rows(create_df(spark, rows, RATINGS_SCHEMA))


def test_replace_ids_avoids_shuffling_long_ids(spark, as_on_a_cluster, long_ids):
    expected, bytes_with_ids = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(
            long_ids.means.attach(long_ids.ratings).drop(*PAIR_KEYS)
        ),
    )
    actual, bytes_without_ids = measure_shuffle_bytes(
        spark, lambda: collect_sorted_rows(long_ids.means.replace_ids(long_ids.ratings))
    )
    assert actual == expected and bytes_without_ids < bytes_with_ids / 4


def test_replace_ids_handles_hash_collisions(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(matrix, "_id_hash", length)
    rating_matrix = RatingMatrix(
        create_df(
            spark, [("u", "a", 1.0), ("v", "a", 2.0), ("v", "b", 4.0)], RATINGS_SCHEMA
        )
    )
    assert collect_sorted_rows(
        rating_matrix.means.replace_ids(rating_matrix.ratings)
    ) == collect_sorted_rows(
        rating_matrix.means.attach(rating_matrix.ratings).drop(*PAIR_KEYS)
    )


def test_upsert_overwrites_averaged_ratings_with_newer_ones(spark):
    train_rows = [
        ("u", "a", 1.0),
        ("u", "a", 2.0),
        ("u", "a", 9.0),
        ("u", "b", 5.0),
        ("u", None, 3.0),
        ("v", "a", 3.0),
    ]
    updates = [("u", "b", 2.0), ("w", "a", 4.0)]
    upserted_df = als._upsert_user_ratings(
        create_df(spark, train_rows, RATINGS_SCHEMA),
        create_df(spark, updates, RATINGS_SCHEMA),
    )
    assert collect_sorted_rows(upserted_df) == [("u", "a", 1.5), *updates]


def test_id_encoding_shuffles_each_string_id_about_once(
    spark, as_on_a_cluster, long_ids
):
    encoded_matrix, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: NumberedMatrix(long_ids)
    )
    assert shuffle_bytes < 2 * long_ids.means.size_bytes
    assert collect_sorted_rows(
        encoded_matrix.named(encoded_matrix.ratings, *PAIR_KEYS)
    ) == collect_sorted_rows(long_ids.ratings)


def test_equal_norm_vectors_are_not_reshuffled_per_business_block(spark):
    vectors = np.random.default_rng(2).normal(size=(1_300, 8))
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )
    factors = {"user": vectors[:300], "business": vectors[300:]}
    rows = [
        (kind, f"{n:03}", 1, 3.0, list(vector))
        for kind in factors
        for n, vector in enumerate(factors[kind])
    ]
    model = als.AlsModel(
        matrix.Profiles(create_df(spark, rows, als.MODEL_SCHEMA)), rank=8
    )
    ranked_businesses = np.argsort(-factors["user"] @ factors["business"].T, axis=1)
    ratings_df = create_df(
        spark,
        [
            (f"{user:03}", f"{ranked_businesses[user, 0]:03}", 5.0)
            for user in range(300)
        ],
        RATINGS_SCHEMA,
    )
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(
            top_recommendations(model, ratings_df, n=3, slab_size=8)
        ),
    )
    expected = [
        (f"{user:03}", rank, f"{ranked_businesses[user, rank]:03}")
        for user in range(300)
        for rank in (1, 2, 3)
    ]
    assert [row[:3] for row in actual] == expected
    assert shuffle_bytes < 1_000_000


def test_liked_businesses_excludes_training_pairs_without_shuffling_them(
    spark, configure, long_ids
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    user, business, _ = long_ids.ratings.first()
    test_df = create_df(
        spark,
        [
            (user, business, 5.0),
            (user, "new", 4.0),
            (user, "poor", 3.0),
            ("new", "new", 5.0),
        ],
        RATINGS_SCHEMA,
    )
    liked_pairs, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted_rows(liked_businesses(test_df, long_ids))
    )
    assert liked_pairs == [(user, "new")] and shuffle_bytes < long_ids.means.size_bytes

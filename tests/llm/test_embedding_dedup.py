"""Tests for embedding near-duplicate detection, checked against brute-force results."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkmine.llm import queries
from sparkmine.llm.collisions import MAX_HASH_TABLES, CollisionSearch
from sparkmine.llm.embedding_dedup import group_similar_embeddings
from sparkmine.llm.queries_sql import EMBEDDING_GROUPS
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import (
    create_arrow_table,
    assert_tables_equal,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
)


def random_vector_at_cosine(rng, vector, cosine):
    """Return a random vector with the given cosine similarity to a unit vector."""
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def random_unit_vectors(rng, count):
    vectors = rng.normal(size=(count, 32))
    return list(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write embeddings with near-threshold chains, a dense cluster, many exact duplicates and skewed labels."""
    rng = np.random.default_rng(4)
    vectors = random_unit_vectors(rng, 150)
    for _ in range(350):
        vectors.append(
            random_vector_at_cosine(
                rng,
                vectors[rng.integers(len(vectors))],
                rng.choice([0.97, 0.9799, 0.9801, 0.99]),
            )
        )
    vectors += (
        [random_vector_at_cosine(rng, vectors[0], 0.991) for _ in range(80)]
        + [vectors[1]] * 60
        + [vectors[1] * 3]
    )
    labels = rng.choice([0, 0, 0, 0, 0, 0, 1, 2], len(vectors)).tolist()
    rows = zip(rng.permutation(len(vectors)).tolist(), map(list, vectors), labels)
    output_dir = tmp_path_factory.mktemp("embeddings")
    pq.write_table(
        create_arrow_table(list(rows), EMBEDDINGS_SCHEMA.replace("double", "float")),
        output_dir / "embeddings.parquet",
    )
    return str(output_dir)


def test_query_matches_brute_force(spark, crowded_dir):
    expected = run_duckdb_sql(EMBEDDING_GROUPS, crowded_dir)
    assert max(expected["n_links"].to_pylist()) > 40
    result_df = queries.embedding_dedup(spark, crowded_dir)
    assert_tables_equal(result_df.toArrow(), expected)

    table = pq.read_table(f"{crowded_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    labels = table["label"].to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(len(vectors), dtype=bool)
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert collect_sorted_rows(result_df) == [
        (i, degree, components[i], components[i] == i)
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tiling_preserves_all_edges(spark, crowded_dir):
    result_df = group_similar_embeddings(
        spark.read.parquet(f"{crowded_dir}/embeddings.parquet"), tile_size=24
    )
    assert_tables_equal(
        result_df.toArrow(), run_duckdb_sql(EMBEDDING_GROUPS, crowded_dir)
    )


def test_edges_are_counted_exactly_once_across_buckets_and_hash_tables(
    spark, crowded_dir
):
    embeddings = spark.read.parquet(f"{crowded_dir}/embeddings.parquet")
    result_df = group_similar_embeddings(
        embeddings, CollisionSearch(bucket_size=16), tile_size=48
    )
    assert_tables_equal(
        result_df.toArrow(), run_duckdb_sql(EMBEDDING_GROUPS, crowded_dir)
    )


@pytest.mark.parametrize("are_same", [False, True])
@pytest.mark.parametrize("projections", [2, 32])
def test_candidate_pairs_match_brute_force_collision_counts(are_same, projections):
    rng = np.random.default_rng(7)
    search = CollisionSearch(projections=projections)
    queries = rng.choice([0, 5, 10, 15, 20, 255], (300, projections)).astype(np.uint8)
    targets = queries if are_same else rng.permuted(queries[:70], axis=1)
    collision_counts = (
        np.abs(queries[:, None].astype(int) - targets) <= search.reach
    ).sum(axis=2)
    expected = collision_counts >= search.min_collisions
    actual = np.zeros_like(expected)
    for rows, columns, is_candidate in search.candidates(queries, targets, are_same):
        actual[np.ix_(rows, columns)] = is_candidate
    assert expected.any() and np.array_equal(
        actual, np.triu(expected, 1) if are_same else expected
    )


def test_collision_threshold_is_calibrated_to_target_recall(spark):
    rng = np.random.default_rng(5)
    vectors = random_unit_vectors(rng, 600)
    vectors += [random_vector_at_cosine(rng, vector, 0.98001) for vector in vectors]
    embeddings = create_df(
        spark,
        [(vec_id, list(vector), 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    search = CollisionSearch(recall=0.8)
    assert search.min_collisions > CollisionSearch().min_collisions
    actual = collect_sorted_rows(group_similar_embeddings(embeddings, search))
    assert 0.8 <= np.mean([row[1] for row in actual]) < 0.99
    assert (
        collect_sorted_rows(group_similar_embeddings(embeddings, search, tile_size=200))
        == actual
    )


@pytest.mark.parametrize("signs", [4, 12, 20])
def test_lsh_buckets_group_similar_vectors_and_separate_dissimilar_ones(signs):
    rng = np.random.default_rng(6)
    search = CollisionSearch(recall=0.9)
    vectors = random_unit_vectors(rng, 3_000)
    near = [random_vector_at_cosine(rng, vector, 0.98) for vector in vectors]
    far = random_unit_vectors(rng, len(vectors))
    buckets, near_buckets, far_buckets = (
        search.buckets(np.array(batch), signs) for batch in (vectors, near, far)
    )
    assert 0.94 < (buckets == near_buckets).any(axis=1).mean() < 1
    angles = np.arccos(np.vecdot(vectors, far))
    expected_collisions = buckets.shape[1] * ((1 - angles / math.pi) ** signs).sum()
    assert (buckets == far_buckets).sum() <= expected_collisions + 4 * math.sqrt(
        expected_collisions
    )


@pytest.mark.parametrize("min_cosine", [-1.0, 0.0, 0.98, 1.0])
def test_hash_table_count_grows_with_sign_bits_at_any_threshold(min_cosine):
    table_counts = list(CollisionSearch(min_cosine).deals_by_signs.values())
    assert (
        table_counts == sorted(table_counts)
        and table_counts[0] == 1
        and table_counts[-1] <= MAX_HASH_TABLES
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ] + [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], 1),
        (4, [1.0, 0.0, 0.0], 0),
        (5, [1e300, -0.0], 0),
        (6, [1e-300, 0.0], 0),
        (7, [0.0, 2.0], 0),
        (7, [-0.0, 2.0], 0),
        (None, [0.01, 1.0], 0),
        (8, [-1.0, 0.0], 0),
    ]
    assert collect_sorted_rows(
        group_similar_embeddings(
            with_conflicting_columns(
                create_df(spark, rows, EMBEDDINGS_SCHEMA), "copies", "bucket"
            )
        )
    ) == [
        (None, 2, 7, False),
        *((vec_id, 0, vec_id, True) for vec_id in (1, 2, 3, 4)),
        (5, 1, 5, True),
        (6, 1, 5, False),
        (7, 2, 7, True),
        (7, 2, 7, True),
        *((vec_id, 0, vec_id, True) for vec_id in (8, *range(100, 112))),
    ]


def test_rejects_invalid_recall():
    with pytest.raises(ValueError):
        CollisionSearch(recall=1.0)

"""Tests for product quantization against naive Lloyd's algorithm, and for the bounds that prune distance computations."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, nullifzero

from sparkmine.llm import queries
from sparkmine.llm.grid import Grid
from sparkmine.llm.shortlists import Shortlists, ceil_sqrt, floor_sqrt
from sparkmine.llm.vector_codes import (
    Codebooks,
    QuantizationSettings,
    compress_vectors,
    encode_vectors,
)
from sparkmine.sources.filesystem import glob
from sparkmine.workspace import get_shared_dir
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    assert_conflicting_columns_unchanged,
    generated,
    run_as_stream,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df, collect_sorted_rows


def reference_lloyd(
    vectors: list[list[float]], settings: QuantizationSettings
) -> tuple[np.ndarray, list[tuple[bytes, int]]]:
    """Return the codebooks and each vector's code and error, computing all distances in every iteration."""
    padded_dim = settings.parts * math.ceil(max(map(len, vectors)) / settings.parts)
    points = [
        [math.floor(settings.scale * x) for x in vector]
        + [0] * (padded_dim - len(vector))
        for vector in vectors
    ]
    subvectors = (
        np.array(points).reshape(len(points), settings.parts, -1).swapaxes(0, 1)
    )
    codebooks = subvectors[:, : settings.entries].copy()
    for iteration in range(settings.rounds + 1):
        distances = ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        for subspace, centroid in np.ndindex(codebooks.shape[:2]):
            members = subvectors[subspace, nearest[subspace] == centroid]
            if len(members) and iteration < settings.rounds:
                codebooks[subspace, centroid] = members.sum(axis=0) // len(members)
    return codebooks, list(
        zip(map(bytes, nearest.T.tolist()), distances.min(axis=2).sum(axis=0).tolist())
    )


def assert_matches_lloyd(spark, rows: list[tuple], settings: QuantizationSettings):
    """Assert that compression matches ``reference_lloyd``. ``rows`` must be in codebook initialization order."""
    invalid_rows = [(-1 - i, vector, 1) for i, vector in enumerate(INVALID_VECTORS)]
    compression = compress_vectors(
        create_df(spark, rows + invalid_rows, EMBEDDINGS_SCHEMA).repartition(3),
        settings,
    )
    codebooks, encoded = reference_lloyd([vector for _, vector, _ in rows], settings)
    np.testing.assert_array_equal(compression.codebooks.entries, codebooks)
    expected = [
        (vec_id, label, *result) for (vec_id, _, label), result in zip(rows, encoded)
    ]
    assert Counter(map(tuple, compression.codes.collect())) == Counter(expected)
    return compression


def test_integer_square_roots_are_exact_beyond_double_precision():
    squares = [
        n * n + delta for n in (1, 2, 94_906_267, (1 << 31) - 1) for delta in (-1, 0, 1)
    ]
    assert floor_sqrt(np.array(squares)).tolist() == list(map(math.isqrt, squares))
    assert ceil_sqrt(np.array(squares)).tolist() == [
        math.isqrt(n - 1) + 1 if n else 0 for n in squares
    ]


@pytest.mark.parametrize("spread", [3, 500])
def test_bounds_stay_valid_as_centroids_move_and_shortlists_resize(spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (400, 3))
    codebook = rng.integers(-spread, spread, (12, 3))
    shortlists = Shortlists.unknown(len(points), 3, far=100 * spread)
    for length in (3, 3, 5, 11, 2, 0, 4, 4):
        shifts = rng.integers(
            -1 - spread // 50, 2 + spread // 50, codebook.shape
        ) * rng.integers(0, 2, (12, 1))
        codebook = codebook + shifts
        shortlists.resize(length, len(codebook))
        shortlists.loosen(ceil_sqrt((shifts**2).sum(axis=1)))
        assert shortlists.settle(points, codebook).sum() == len(points)

        distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
        shortlist_distances = np.take_along_axis(distances, shortlists.entries, axis=1)
        assert shortlists.entries[:, 0].tolist() == distances.argmin(axis=1).tolist()
        assert (shortlists.bounds[:, 0] ** 2 >= shortlist_distances[:, 0]).all() and (
            shortlists.bounds[:, 1:-1] ** 2 <= shortlist_distances[:, 1:]
        ).all()
        assert (np.diff(shortlists.bounds[:, 1:]) >= 0).all() and all(
            len(set(row)) == length + 1 for row in shortlists.entries
        )
        np.put_along_axis(distances, shortlists.entries, shortlists.far**2, axis=1)
        assert (shortlists.bounds[:, -1] ** 2 <= distances.min(axis=1)).all()


def test_bounds_prune_most_distances_and_shortlists_shrink_as_codebooks_converge(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 4))[rng.integers(0, 40, 3_000)] + rng.normal(
        0, 0.05, (3_000, 4)
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    existing_paths = set(glob(spark, f"{get_shared_dir(spark)}/vector-codes-*"))
    compression = assert_matches_lloyd(
        spark, rows, QuantizationSettings(parts=2, entries=32, rounds=7)
    )
    first_round = compression.passed[0]
    last_round = compression.passed[-1]
    assert (
        first_round[-1] == 6_000
        and last_round[0] > 3_000
        and last_round[-1] < 600
        and len(last_round) < len(first_round)
    )
    assert (
        len(
            set(glob(spark, f"{get_shared_dir(spark)}/vector-codes-*")) - existing_paths
        )
        == 1
    )

    decoded = (
        compression.codes.orderBy("vec_id")
        .select(compression.codebooks.decode(col("code")), "error")
        .collect()
    )
    errors = (
        (
            np.floor(4_096 * vectors)
            + 0.5
            - 4_096 * np.array([row[0] for row in decoded])
        )
        ** 2
    ).sum(axis=1)
    assert errors.tolist() == [row.error for row in decoded]


def test_handles_ties_and_empty_clusters(spark):
    vectors = [[0.0] * 4] * 3 + np.random.default_rng(2).integers(
        -2, 3, (200, 4)
    ).astype(float).tolist()
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    assert_matches_lloyd(
        spark, rows, QuantizationSettings(parts=2, entries=8, rounds=3, scale=1)
    )


def test_fewer_rows_than_centroids_with_duplicates_null_ids_and_ragged_vectors(spark):
    rows = [
        (1, [-0.3, 0.2], 0),
        (1, [0.5] * 11, 0),
        (2, [], None),
        *[(3, [9_000.0, -1e-9], 1)] * 2,
        (None, [0.1], 2),
    ]
    assert_matches_lloyd(spark, rows, QuantizationSettings())
    assert_matches_lloyd(spark, rows[:1], QuantizationSettings())


def test_preserves_other_columns(spark):
    column_names = ("point", "entries", "bounds", "tally")
    embeddings = with_conflicting_columns(
        create_df(spark, [(1, [0.5] * 8, 0)], EMBEDDINGS_SCHEMA),
        *column_names,
        "code",
        "ERROR",
    )
    codes_df = compress_vectors(embeddings).codes
    assert_conflicting_columns_unchanged(codes_df, *column_names)
    assert collect_sorted_rows(codes_df, "code", "error") == [(bytes(8), 0)]


def test_empty_input_returns_no_codes(spark, tmp_path):
    create_df(spark, [], EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.vector_codes(spark, str(tmp_path)).collect() == []


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="lower scale"):
        compress_vectors(create_df(spark, [(1, [1e7] * 8, 0)], EMBEDDINGS_SCHEMA))


def test_saved_codebooks_encode_stream_of_training_and_much_larger_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (40, 4)).astype(float).tolist()
    train_df = create_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)], EMBEDDINGS_SCHEMA
    )
    compression = compress_vectors(
        train_df, QuantizationSettings(parts=2, entries=8, rounds=1, scale=2)
    )
    compression.codebooks.to_table(spark).write.parquet(f"{tmp_path}/books")
    codebooks = Codebooks.from_table(spark.read.parquet(f"{tmp_path}/books"))

    vectors += [*rng.normal(0, 1e6, (9, 4)).tolist(), [1.0], []]
    input_df = create_df(
        spark,
        [(n, vector, None) for n, vector in enumerate(vectors + INVALID_VECTORS)],
        EMBEDDINGS_SCHEMA,
    )
    codes_df = run_as_stream(
        with_conflicting_columns(input_df, "point", "code"),
        lambda stream: encode_vectors(stream, codebooks),
        tmp_path,
    )
    points = np.floor(
        [np.pad(vector, (0, 4 - len(vector))) * 2 for vector in vectors]
    ).astype(np.int64)
    distances = (
        (points.reshape(-1, 2, 1, 2) - compression.codebooks.entries) ** 2
    ).sum(axis=3)
    expected = [
        (
            n,
            bytes(row_distances.argmin(axis=1).tolist()),
            row_distances.min(axis=1).sum(),
        )
        for n, row_distances in enumerate(distances)
    ]
    assert collect_sorted_rows(codes_df, "vec_id", "code", "error") == expected
    assert (
        collect_sorted_rows(compression.codes, "vec_id", "code", "error")
        == expected[:40]
    )
    assert_conflicting_columns_unchanged(codes_df, "point")


@pytest.mark.parametrize(
    ("vector", "complaint"),
    [([-1e30], "too large"), ([0.0] * 3, "more than the 2 components")],
)
def test_rejects_vectors_incompatible_with_codebooks(spark, vector, complaint):
    codebooks = Codebooks(
        Grid(scale=1, dimension=2, reach=1), np.zeros((1, 1, 2), np.int64)
    )
    with pytest.raises(PythonException, match=complaint):
        encode_vectors(
            create_df(spark, [(0, vector, 0)], EMBEDDINGS_SCHEMA), codebooks
        ).collect()


@pytest.mark.parametrize("kept", ["false", "part + entry > 0"])
def test_rejects_incomplete_codebooks(spark, kept):
    codebooks_df = Codebooks(
        Grid(scale=1, dimension=2, reach=1), np.zeros((2, 2, 1), np.int64)
    ).to_table(spark)
    with pytest.raises(ValueError, match="exactly once"):
        Codebooks.from_table(codebooks_df.filter(kept))


def test_query_matches_reference_lloyd(spark, tmp_path):
    rows = sorted(
        (row["vec_id"], row["embedding"], row["label"] or None)
        for row in generated("embeddings")
    )
    embeddings = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    embeddings.withColumn("label", nullifzero("label")).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    codebooks, encoded = reference_lloyd(
        [vector for _, vector, _ in rows], QuantizationSettings()
    )
    label_errors = Counter()
    for (_, _, label), (_, error) in zip(rows, encoded):
        label_errors[label] += error
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    expected = [
        (row[0], code.hex(), error, label_errors[row[2]], digest)
        for row, (code, error) in zip(rows, encoded)
    ]
    assert collect_sorted_rows(queries.vector_codes(spark, str(tmp_path))) == expected

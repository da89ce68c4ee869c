"""Tests for whitening against a dense eigendecomposition, and for Lanczos bidiagonalization on difficult spectra."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from sparkmine.llm import queries, whitening
from sparkmine.llm.grid import Grid
from sparkmine.llm.lanczos import compute_top_triplets
from sparkmine.llm.whitening import CenteringStats, Whitening, fit_whitening, whiten
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    assert_conflicting_columns_unchanged,
    generated,
    run_as_stream,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df, collect_sorted_rows

SPECTRA = {
    "flat": np.linspace(1.1, 1, 64),
    "flat but singular": np.append(np.linspace(1.1, 1, 60), [0] * 4),
    "falling": 1 / np.arange(1, 201),
    "repeated at the top": np.append([9, 9, 9, 5, 4, 3], np.linspace(0.1, 0.01, 60)),
    "all equal": np.ones(10),
    "one dominant": np.append(1e3, np.linspace(2, 1, 30)),
    "rank two": np.append([3, 2], [0] * 30),
    "one column": np.ones(1),
}


def reference_whitening(
    vectors: list[list[float]], num_components: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and explained variance ratios, computed from the covariance matrix."""
    points = np.floor(256 * np.array(vectors))
    distinct_points = np.unique(points, axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    top_variances = variances[::-1][:num_components]
    axes = axes[:, ::-1][:, :num_components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(num_components)])
    return (points - distinct_points.mean(axis=0)) @ axes / np.sqrt(
        top_variances
    ), top_variances / variances.sum()


@pytest.mark.parametrize("name", SPECTRA)
def test_top_singular_triplets_match_known_spectrum(name):
    singular_values = SPECTRA[name]
    rng = np.random.default_rng(5)
    projections = []
    left, right = (
        np.linalg.qr(rng.normal(size=(num_rows, len(singular_values))))[0]
        for num_rows in (300, len(singular_values))
    )
    matrix = left * singular_values @ right.T

    def compute_products(probes):
        projections.append(probes @ matrix.T)
        return (projections[-1] ** 2).sum(axis=1), projections[-1] @ matrix

    eigenvalues, vectors, converged = compute_top_triplets(
        compute_products, len(singular_values), (singular_values**2).sum(), 4
    )
    assert converged
    assert_allclose(
        eigenvalues, singular_values[singular_values > 0][:4] ** 2, rtol=1e-9
    )
    assert_allclose(vectors @ vectors.T, np.eye(len(eigenvalues)), atol=1e-13)
    assert_allclose(
        vectors @ matrix.T @ matrix,
        eigenvalues[:, None] * vectors,
        atol=1e-13 * eigenvalues[0],
        rtol=0,
    )
    assert len(projections) <= {"falling": 20, "rank two": 4}.get(
        name, len(singular_values)
    )


def test_fit_deduplicates_vectors_and_whiten_handles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(whitening, "NUMBERS_PER_BLOCK", 50)
    monkeypatch.setattr(whitening, "MIN_NUMBERS_PER_TASK", 100)
    vectors = (np.random.default_rng(1).normal(size=(60, 5)) * [5, 1, 3, 2, 4]).tolist()
    vectors += [vectors[0]] * 40 + [[1.0, -2.0], []]
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    rows = [(None, vectors[3], 1), *rows, rows[-1]]
    embeddings = create_df(
        spark, rows + [(-1, vector, 1) for vector in INVALID_VECTORS], EMBEDDINGS_SCHEMA
    ).repartition(3)
    embeddings = with_conflicting_columns(embeddings, "point", "block", "whitened")

    model = fit_whitening(embeddings)
    expected, explained_ratios = reference_whitening(
        [vector + [0.0] * (5 - len(vector)) for _, vector, _ in rows]
    )
    result = whiten(embeddings, model)
    assert_allclose(
        [row[1] for row in collect_sorted_rows(result, "vec_id", "whitened")],
        expected,
        atol=1e-11,
    )
    assert_allclose(model.explained, explained_ratios, rtol=1e-12)
    assert model.centre.count == 62 and model.identity_error < 1e-12
    assert_conflicting_columns_unchanged(result, "point", "block")


@pytest.mark.parametrize(
    "sizes", [[1e6], [1e9, 1e5]], ids=["one", "two of different sizes"]
)
def test_smaller_components_stay_accurate_with_extreme_outliers(spark, sizes):
    vectors = np.random.default_rng(7).normal(size=(200, 6))
    vectors[: len(sizes)] *= np.array(sizes)[:, None]
    model = fit_whitening(
        create_df(
            spark, [(vector,) for vector in vectors.tolist()], "embedding array<double>"
        )
    )

    points = np.floor(256 * vectors)
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    assert_allclose(
        model.explained,
        singular_values[:4] ** 2 / (singular_values**2).sum(),
        rtol=1e-6,
    )
    assert_allclose(np.abs(model.components @ axes[:4].T), np.eye(4), atol=1e-6)
    assert model.identity_error < 1e-5


def test_outlier_rounding_errors_do_not_create_spurious_components(spark):
    vectors = np.random.default_rng(8).normal(size=(4, 6)) * [[1e7], [1], [1], [1]]
    model = fit_whitening(
        create_df(
            spark, [(vector,) for vector in vectors.tolist()], "embedding array<double>"
        )
    )
    assert len(model.components) == 3 and model.identity_error < 1e-5


def test_saved_model_whitens_stream(spark, tmp_path):
    vectors = (np.random.default_rng(3).normal(size=(30, 5)) * [5, 1, 3, 2, 4]).tolist()
    embeddings = create_df(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors + INVALID_VECTORS)],
        EMBEDDINGS_SCHEMA,
    )
    fit_whitening(embeddings).to_table(spark).write.parquet(f"{tmp_path}/model")
    model = Whitening.from_table(spark.read.parquet(f"{tmp_path}/model"))
    whitened = collect_sorted_rows(
        run_as_stream(embeddings, lambda stream: whiten(stream, model), tmp_path),
        "vec_id",
        "whitened",
    )
    assert_allclose(
        [row[1] for row in whitened], reference_whitening(vectors)[0], atol=1e-11
    )


def test_model_round_trips_with_sums_over_64_bits_and_no_components(spark):
    centering_stats = CenteringStats(
        Grid(scale=256, dimension=2, reach=1 << 41), 1 << 40, ((1 << 80) + 1, -3)
    )
    model_df = Whitening(
        centering_stats, np.empty((0, 2)), np.empty(0), np.empty(0), 0.0
    ).to_table(spark)
    model = Whitening.from_table(model_df)
    assert model.centre == centering_stats and model.components.shape == (0, 2)
    with pytest.raises(ValueError, match="one row"):
        Whitening.from_table(model_df.union(model_df))


def test_large_offset_does_not_lose_precision(spark):
    vectors = np.random.default_rng(2).integers(-9, 9, (30, 4)) / 256
    embeddings = create_df(
        spark,
        [(n, vector, 0) for n, vector in enumerate((vectors + 1e9).tolist())],
        EMBEDDINGS_SCHEMA,
    )
    whitened = collect_sorted_rows(
        whiten(embeddings, fit_whitening(embeddings)), "vec_id", "whitened"
    )
    assert_allclose(
        [row[1] for row in whitened], reference_whitening(vectors)[0], atol=1e-11
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[1.0, 2.0]] * 3, []),
        (
            [[0.0, 0.0], [3 / 256, 4 / 256]],
            [(0, 1, 2, 25, -1, 1, 0), (1, 1, 2, 25, 1, 1, 0)],
        ),
        ([[0.0], [1e9]], [(0, 1, 2, None, -1, 1, 0), (1, 1, 2, None, 1, 1, 0)]),
    ],
    ids=["no rows", "one point", "two points", "a deviation beyond 63 bits"],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, expected):
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    create_df(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_sorted_rows(
        queries.whitened_embeddings(spark, str(tmp_path))
    ) == list(map(pytest.approx, expected))


def test_query_matches_dense_eigendecomposition(spark):
    ids, vectors = zip(
        *sorted((row["vec_id"], row["embedding"]) for row in generated("embeddings"))
    )
    whitened, explained_ratios = reference_whitening(vectors)
    points = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct_points = np.unique(points, axis=0)
    deviations = (
        ((len(distinct_points) * points - distinct_points.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )

    result = collect_sorted_rows(queries.whitened_embeddings(spark, data_dir("sf0.01")))
    expected = [
        (vec_id, n, len(distinct_points), deviation)
        for vec_id, deviation in zip(ids, deviations)
        for n in (1, 2, 3, 4)
    ]
    assert [row[:4] for row in result] == expected
    assert_allclose([row[4] for row in result], whitened.ravel(), atol=1e-10)
    assert_allclose(
        [row[5] for row in result], np.tile(explained_ratios, len(ids)), rtol=1e-12
    )
    assert max(row[6] for row in result) < 1e-12

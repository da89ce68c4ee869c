"""Tests that clustering recovers ground-truth clusters and that reported metrics match a NumPy reference."""

import csv
import json
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from sparkmine.cli import main
from sparkmine.jobs.clustering import cluster_documents
from sparkmine.operators.clustering.centers import Centers, refine_centers
from sparkmine.operators.clustering.kmeans import FitSettings, bisecting_kmeans, kmeans
from sparkmine.operators.clustering.mixture import Mixture, gaussian_mixture
from sparkmine.operators.clustering.vector_sums import vector_table
from sparkmine.operators.text.features import dense_vectors, tfidf_vectors
from sparkmine.plans import document_clusters
from sparkmine.plans.text import read_review_documents
from sparkmine.sources.tables import read_table
from tests.support import data_dir, create_df, read_report_text, collect_sorted_rows


def create_vectors_df(spark, points: np.ndarray):
    df = create_df(
        spark, list(enumerate(points.tolist())), "id bigint, point array<double>"
    )
    return dense_vectors(df, "point", points.shape[1])


def collect_column(df, column: str, order_by: str = "id") -> np.ndarray:
    return np.array([value for _, value in collect_sorted_rows(df, order_by, column)])


def build_review_matrix(spark, folder: str, num_features: int) -> np.ndarray:
    rows = collect_sorted_rows(
        tfidf_vectors(read_review_documents(spark, folder), num_features),
        "doc_id",
        "features",
    )
    return np.array([features.toArray() for _, features in rows])


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def nearest_centroid_accuracy(points: np.ndarray, labels: np.ndarray) -> float:
    cluster_ids = np.unique(labels)
    distances = [
        ((points - points[labels == cluster_id].mean(axis=0)) ** 2).sum(axis=1)
        for cluster_id in cluster_ids
    ]
    return np.mean(cluster_ids[np.argmin(distances, axis=0)] == labels)


@pytest.fixture(params=["generated", "odd"])
def small_folder(request, odd_dir) -> str:
    """Return a dataset directory whose 15,000-dimensional review vectors fit in memory as a dense matrix."""
    return odd_dir if request.param == "odd" else data_dir("sf0.001")


@pytest.fixture(scope="module")
def blobs() -> tuple[np.ndarray, np.ndarray]:
    labels = np.arange(300) % 3
    centers = np.array([[0, 0, 0], [30, 0, 5], [0, 90, -5]])
    return centers[labels] + np.random.default_rng(0).normal(size=(300, 3)), labels


@pytest.mark.parametrize("fit", [kmeans, bisecting_kmeans])
def test_recovers_ground_truth_clusters(spark, blobs, fit):
    points, true_labels = blobs
    vectors = create_vectors_df(spark, points)
    model = fit(vectors, FitSettings(k=3))
    labels = collect_column(model.assign(vectors), "cluster_id")
    assert set(labels) == {1, 2, 3} and len(set(zip(labels, true_labels))) == 3
    sq_distances = ((points - model.centers.matrix[labels - 1]) ** 2).sum(axis=1)
    np.testing.assert_allclose(
        collect_column(model.assign(vectors), "sq_distance"), sq_distances, atol=1e-9
    )


@pytest.mark.parametrize("fit", [kmeans, bisecting_kmeans])
@pytest.mark.parametrize("copies", [0, 3])
def test_identical_vectors_form_one_cluster(spark, fit, copies):
    vectors = create_vectors_df(spark, np.ones((copies, 2)))
    assert (
        collect_sorted_rows(fit(vectors).assign(vectors), "cluster_id", "sq_distance")
        == [(1, 0.0)] * copies
    )


def test_tree_aggregation_sums_across_partitions(spark, blobs):
    points, _ = blobs
    with vector_table(
        create_vectors_df(spark, points).repartition(9), fan_in=2
    ) as table:
        np.testing.assert_allclose(
            table.sum(lambda block: block.dense(3).sum(axis=0), (3,)),
            points.sum(axis=0),
        )


def test_refine_centers_breaks_ties_by_id_and_preserves_unused_centers(spark):
    initial_centers = Centers(
        np.array([2, 5, 9], np.int32), np.array([[0.0], [2.0], [50.0]])
    )
    refined = refine_centers(
        create_vectors_df(spark, np.array([[-1.0], [1.0], [3.0]])), initial_centers
    )
    assert refined.matrix.ravel().tolist() == [0, 3, 50]


def test_rejects_model_too_large_for_one_task(spark, blobs):
    with pytest.raises(ValueError, match="at most"):
        gaussian_mixture(create_vectors_df(spark, blobs[0]), width=15_000)


def test_mixture_posteriors_match_saved_parameters(spark, blobs, tmp_path):
    points = np.vstack([blobs[0] / 20, [[40, 40, 40]]])
    vectors = create_vectors_df(spark, points)
    fitted = gaussian_mixture(
        vectors.where("id < 300"), 3, FitSettings(k=3, max_iter=2)
    )
    fitted.save(spark, f"{tmp_path}/model")
    loaded = Mixture.load(spark, f"{tmp_path}/model")
    assert all(
        np.array_equal(value, vars(loaded)[name])
        for name, value in vars(fitted).items()
    )

    def compute_log_joint(weight, mean, covariance):
        sq_mahalanobis = np.einsum(
            "ni,ij,nj->n", points - mean, np.linalg.inv(covariance), points - mean
        )
        return np.log(weight) - (sq_mahalanobis + np.linalg.slogdet(covariance)[1]) / 2

    log_joint = np.column_stack(
        list(map(compute_log_joint, fitted.weights, fitted.means, fitted.covariances))
    )
    expected = np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))
    np.testing.assert_allclose(
        collect_column(loaded.assign(vectors), "probabilities"), expected, atol=1e-9
    )


def test_mixture_handles_duplicate_points_and_constant_feature(spark, blobs):
    points = np.column_stack(
        [np.vstack([blobs[0], np.full((150, 3), 200.0)]), np.full(450, 7.0)]
    )
    vectors = create_vectors_df(spark, points)
    mixture = gaussian_mixture(vectors, 4, FitSettings(k=4))
    labels = collect_column(mixture.assign(vectors), "cluster_id")
    assert len(set(labels[300:])) == 1 and labels[300] not in labels[:300]
    assert (np.linalg.eigvalsh(mixture.covariances) > 0).all()


@pytest.mark.parametrize(
    "query",
    [document_clusters.document_kmeans, document_clusters.document_bisecting_kmeans],
)
def test_review_cluster_quality_and_top_terms(spark, small_folder, query):
    result = query(spark, small_folder).toPandas().sort_values("doc_id")
    points = build_review_matrix(spark, small_folder, 15_000)
    labels = result.cluster_id.to_numpy()
    assert len(set(labels)) >= 4
    assert result.sq_distance.sum() == approx(
        within_cluster_sum_of_squares(points, labels), rel=0.01
    )
    assert within_cluster_sum_of_squares(
        points, labels
    ) < 0.99 * within_cluster_sum_of_squares(points, np.zeros(len(points)))
    assert (
        query is not document_clusters.document_kmeans
        or nearest_centroid_accuracy(points, labels) >= 0.95
    )
    words_by_doc = dict(
        collect_sorted_rows(
            read_review_documents(spark, small_folder), "doc_id", "words"
        )
    )
    for _, members in result.groupby("cluster_id"):
        counts = Counter(
            word for doc_id in members.doc_id for word in words_by_doc[doc_id]
        )
        assert set(members.terms) == {
            " ".join(sorted(counts, key=lambda word: (-counts[word], word))[:10])
        }
        assert set(members.cluster_size) == {len(members)}


def test_cluster_summaries_are_unchanged_without_broadcast_join(
    spark, configure, odd_dir
):
    expected = collect_sorted_rows(
        document_clusters.document_kmeans(spark, odd_dir).drop("sq_distance")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        collect_sorted_rows(
            document_clusters.document_kmeans(spark, odd_dir).drop("sq_distance")
        )
        == expected
    )


def test_exported_centers_reproduce_reported_cluster_sizes(spark, small_folder):
    result = document_clusters.document_kmeans_centers(spark, small_folder).toPandas()
    centers = result.pivot(
        index="cluster_id", columns="bucket", values="center_value"
    ).to_numpy()
    points = build_review_matrix(spark, small_folder, 15_000)
    labels = np.argmin(
        [((points - center) ** 2).sum(axis=1) for center in centers], axis=0
    )
    assert centers.min() >= 0
    assert list(result.groupby("cluster_id").cluster_size.first()) == list(
        np.bincount(labels, minlength=len(centers))
    )


def test_review_mixture_reduces_within_cluster_variance(spark, folder):
    result = (
        document_clusters.document_gaussian_mixture(spark, folder)
        .toPandas()
        .sort_values("doc_id")
    )
    points = build_review_matrix(spark, folder, 32)
    assert result.probability.between(0.125, 1).all()
    assert within_cluster_sum_of_squares(
        points, result.cluster_id.to_numpy()
    ) < 0.9 * within_cluster_sum_of_squares(points, np.zeros(len(points)))


def test_review_mixture_matches_sample_mean_and_variance(spark, odd_dir):
    params = (
        document_clusters.mixture_parameters(spark, odd_dir)
        .orderBy("component", "bucket_a", "bucket_b")
        .toPandas()
    )
    weights, means, covariances = (
        params[name].to_numpy().reshape(8, 32, 32) for name in params.columns[3:]
    )
    weights = weights[:, 0, 0]
    means = means[:, :, 0]
    points = build_review_matrix(spark, odd_dir, 32)
    assert weights.sum() == approx(1)
    assert (
        np.array_equal(covariances, covariances.transpose(0, 2, 1))
        and np.linalg.eigvalsh(covariances).min() > 0
    )
    np.testing.assert_allclose(weights @ means, points.mean(axis=0), atol=1e-9)
    variances = (
        weights @ (np.diagonal(covariances, axis1=1, axis2=2) + means**2)
        - (weights @ means) ** 2
    )
    np.testing.assert_allclose(variances, points.var(axis=0), rtol=1e-4, atol=1e-9)


def test_larger_k_reduces_wsse(spark, odd_dir):
    sweep = (
        document_clusters.kmeans_k_sweep(spark, odd_dir)
        .toPandas()
        .set_index(["algorithm", "k"])
    )
    points = build_review_matrix(spark, odd_dir, 15_000)
    assert len(sweep) == 8 and set(sweep.documents) == {len(points)}
    np.testing.assert_allclose(
        sweep.total_ss, within_cluster_sum_of_squares(points, np.zeros(len(points)))
    )
    assert (sweep.wsse < sweep.total_ss).all() and (
        sweep.largest_size * sweep.clusters_used >= len(points)
    ).all()
    assert (sweep.wsse.xs(16, level="k") < sweep.wsse.xs(2, level="k")).all()


def test_embedding_kmeans_excludes_invalid_vectors(spark, odd_dir):
    result = document_clusters.embedding_kmeans(spark, odd_dir).toPandas()
    embeddings = dict(collect_sorted_rows(read_table(spark, odd_dir, "embeddings")))
    points = np.array([embeddings[vec_id] for vec_id in result.vec_id])
    assert points.shape == (65, 64)
    assert result.sq_distance.sum() == approx(
        within_cluster_sum_of_squares(points, result.cluster_id.to_numpy())
    )
    distances_by_cluster = result.groupby("cluster_id").sq_distance
    np.testing.assert_allclose(
        result.cluster_error, np.sqrt(distances_by_cluster.transform("sum"))
    )
    assert (result.cluster_size == distances_by_cluster.transform("size")).all()


def test_embedding_kmeans_converges_and_beats_single_cluster_baseline(spark, folder):
    result = document_clusters.embedding_kmeans(spark, folder).toPandas()
    embeddings = dict(collect_sorted_rows(read_table(spark, folder, "embeddings")))
    points = np.array([embeddings[vec_id] for vec_id in result.vec_id])
    labels = result.cluster_id.to_numpy()
    assert nearest_centroid_accuracy(points, labels) >= 0.95
    assert result.sq_distance.sum() <= 0.98 * within_cluster_sum_of_squares(
        points, np.zeros(len(points))
    )


def test_embedding_memberships_sum_to_one_and_are_stable_after_em_step(spark, folder):
    result = document_clusters.embedding_mixture_memberships(spark, folder).toPandas()
    posteriors = result.pivot(index="vec_id", columns="component", values="probability")
    assert (
        list(posteriors.columns) == [1, 2, 3]
        and posteriors.idxmax(axis=1).nunique() >= 2
    )
    np.testing.assert_allclose(posteriors.sum(axis=1), 1)
    embeddings = dict(collect_sorted_rows(read_table(spark, folder, "embeddings")))
    points = np.array([embeddings[vec_id] for vec_id in posteriors.index])

    def compute_log_joint(weights: np.ndarray) -> np.ndarray:
        centered = points - np.average(points, axis=0, weights=weights)
        covariance = (centered.T * weights) @ centered / weights.sum() + 1e-6 * np.eye(
            points.shape[1]
        )
        sq_mahalanobis = np.einsum(
            "ni,in->n", centered, np.linalg.solve(covariance, centered.T)
        )
        return (
            np.log(weights.mean())
            - (sq_mahalanobis + np.linalg.slogdet(covariance)[1]) / 2
        )

    updated_labels = np.argmax(
        list(map(compute_log_joint, posteriors.to_numpy().T)), axis=0
    )
    assert np.mean(updated_labels == posteriors.to_numpy().argmax(axis=1)) >= 0.9


@pytest.mark.parametrize(
    ("code", "name"),
    [("K", "K-Means"), ("B", "Bisecting K-Means"), ("G", "Gaussian Mixture")],
)
def test_cli_clusters_corpus_and_writes_reports(spark, tmp_path, code, name):
    (tmp_path / "corpus").write_text('"tea" "tea" milk\\\n' * 3 + "bolt nut nut\n" * 2)
    main(["cluster-documents", f"{tmp_path}/corpus", code, "2", "5", f"{tmp_path}/out"])
    report = json.loads(read_report_text(tmp_path / "out/report"))
    assert (report["algorithm"], report["WSSE"]) == (name, approx(0, abs=1e-6))
    summaries = sorted(
        (cluster["size"], cluster["terms"]) for cluster in report["clusters"]
    )
    assert summaries == [(2, ["nut", "bolt"]), (3, ['"tea"', "milk\\"])]
    labels = collect_column(
        spark.read.parquet(f"{tmp_path}/out/assignments"), "cluster_id", "doc_id"
    )
    assert list(labels) in ([1, 1, 1, 2, 2], [2, 2, 2, 1, 1])
    if code == "G":
        components = [
            json.loads(line)
            for line in read_report_text(tmp_path / "out/components").splitlines()
        ]
        assert sorted(component["weight"] for component in components) == approx(
            [0.4, 0.6]
        )
        counts = [
            row[1:]
            for row in csv.reader(
                read_report_text(tmp_path / "out/word_counts").splitlines()
            )
        ]
        assert [row for row in counts if row[0] == "3"] == [
            ["3", '"tea"', "6"],
            ["3", "milk\\", "3"],
        ]


def test_rejects_unknown_algorithm(spark, tmp_path):
    with pytest.raises(ValueError, match="K, B, G"):
        cluster_documents(spark, f"{tmp_path}/corpus", "X", 2, 5, f"{tmp_path}/out")

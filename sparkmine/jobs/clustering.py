"""Jobs that cluster a corpus with one document per line and write cluster reports."""

from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from sparkmine.operators.clustering import summaries
from sparkmine.operators.clustering.kmeans import (
    ALGORITHMS,
    BISECTING_KMEANS,
    KMEANS,
    Clustering,
    FitSettings,
)
from sparkmine.operators.clustering.mixture import Mixture, gaussian_mixture
from sparkmine.operators.clustering.text_model import TextClusterModel
from sparkmine.operators.clustering.word_clusters import cluster_terms
from sparkmine.operators.joins import broadcast_threshold
from sparkmine.operators.text.features import (
    HASH_BUCKETS,
    bucket_doc_frequencies,
    hashing_tf,
    smoothed_idf,
    apply_bucket_weights,
)
from sparkmine.operators.text.words import split_documents
from sparkmine.sources.readers import read_corpus
from sparkmine.sources.reports import write_cluster_report, write_csv_report
from sparkmine.workspace import materialize, write_table

GAUSSIAN_MIXTURE = "Gaussian Mixture"

# Algorithm names keyed by their one-letter codes.
ALGORITHM_NAMES = {"K": KMEANS, "B": BISECTING_KMEANS, "G": GAUSSIAN_MIXTURE}

# Covariance matrices grow quadratically with the number of hash buckets, so Gaussian mixtures use fewer.
MIXTURE_BUCKETS = 32

# Estimated size in bytes of one (doc_id, cluster_id) row.
ASSIGNMENT_BYTES = 24


@dataclass(frozen=True)
class WordClusterRun:
    """Result of a word clustering job: the report rows, document count and vocabulary size."""

    report: DataFrame
    documents: int
    distinct_words: int


@dataclass(frozen=True)
class DocumentClusterRun:
    """Result of a document clustering job: the report rows and per-document cluster assignments."""

    report: DataFrame
    assignments: DataFrame


def cluster_words(
    spark: SparkSession,
    corpus_path: str,
    feature: str,
    k: int,
    iterations: int,
    output_path: str,
) -> WordClusterRun:
    """Cluster the vocabulary by word count (W), legacy TF-IDF (T) or mean TF-IDF (M), and write the JSON report."""
    clusters = cluster_terms(
        split_documents(read_corpus(spark, corpus_path)), feature, k, iterations
    )
    report = clusters.report()
    write_cluster_report(report, KMEANS, output_path)
    return WordClusterRun(report, clusters.documents, clusters.vocabulary_size)


def cluster_documents(
    spark: SparkSession,
    corpus_path: str,
    algorithm: str,
    k: int,
    iterations: int,
    output_path: str,
    num_features: int | None = None,
) -> DocumentClusterRun:
    """Cluster hashed TF-IDF vectors with k-means (K), bisecting k-means (B) or a Gaussian mixture (G).

    Writes ``report`` (JSON), ``assignments`` and ``centers`` under ``output_path``. The centers can be loaded as a
    ``TextClusterModel``. For a Gaussian mixture, also writes ``model``, ``components`` (the model parameters as JSON)
    and the full per-cluster ``word_counts``.
    """
    if algorithm not in ALGORITHM_NAMES:
        raise ValueError(
            f"algorithm must be one of {', '.join(ALGORITHM_NAMES)}, not {algorithm!r}"
        )
    algorithm_name = ALGORITHM_NAMES[algorithm]
    settings = FitSettings(k, iterations)
    num_buckets = num_features or (
        MIXTURE_BUCKETS if algorithm_name == GAUSSIAN_MIXTURE else HASH_BUCKETS
    )
    docs = read_corpus(spark, corpus_path)
    term_freqs = materialize(
        hashing_tf(split_documents(docs), num_buckets).drop("words")
    )
    num_docs, doc_freq = bucket_doc_frequencies(term_freqs, num_buckets)
    idf = smoothed_idf(num_docs, doc_freq)
    vectors = apply_bucket_weights(term_freqs, idf)
    if algorithm_name == GAUSSIAN_MIXTURE:
        mixture = fit_and_save_mixture(
            vectors, num_buckets, settings, f"{output_path}/model"
        )
        mixture.to_table(spark).write.json(f"{output_path}/components")
        clustering = Clustering(mixture.centers, mixture.assign)
    else:
        clustering = ALGORITHMS[algorithm_name](vectors, settings)
    TextClusterModel(clustering.centers, idf).save(spark, f"{output_path}/centers")
    assignments = write_table(
        clustering.assign(vectors).drop("features"), f"{output_path}/assignments"
    )

    if num_docs * ASSIGNMENT_BYTES <= broadcast_threshold(spark):
        labeled_docs = split_documents(
            docs.join(broadcast(assignments.select("doc_id", "cluster_id")), "doc_id")
        )
    else:
        # The assignments are too large to broadcast, and recomputing them is cheaper than shuffling the texts.
        labeled_docs = clustering.assign(
            apply_bucket_weights(hashing_tf(split_documents(docs), num_buckets), idf)
        )
    word_counts = summaries.cluster_word_counts(labeled_docs)
    if algorithm_name == GAUSSIAN_MIXTURE:
        word_counts = materialize(word_counts)
    top_terms = summaries.top_terms_by_weight(word_counts, weight="occurrences")
    report = summaries.cluster_report(
        clustering.centers.id_table(spark), assignments, top_terms
    )
    write_cluster_report(report, algorithm_name, f"{output_path}/report")
    if algorithm_name == GAUSSIAN_MIXTURE:
        _write_word_counts(word_counts, report, f"{output_path}/word_counts")
    return DocumentClusterRun(report, assignments)


def fit_and_save_mixture(
    vectors: DataFrame, num_features: int, settings: FitSettings, model_path: str
) -> Mixture:
    """Fit and save a Gaussian mixture, then return the reloaded model so all results come from the saved copy."""
    fitted = gaussian_mixture(vectors, num_features, settings)
    fitted.save(vectors.sparkSession, model_path)
    loaded = Mixture.load(vectors.sparkSession, model_path)
    if not all(map(np.array_equal, astuple(fitted), astuple(loaded))):
        raise RuntimeError(
            f"The model at {model_path} differs from the one that was saved"
        )
    return loaded


def _write_word_counts(word_counts: DataFrame, report: DataFrame, path: str) -> None:
    counts = summaries.attach_clusters(
        word_counts, report.select("cluster_id", "cluster_size")
    )
    sort_keys = ["cluster_id", desc("occurrences"), "word"]
    write_csv_report(
        counts, path, sort_keys, ["cluster_id", "cluster_size", "word", "occurrences"]
    )

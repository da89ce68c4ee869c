"""Feature vectors for clustering, as a ``features`` column of ``pyspark.ml`` vectors."""

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    explode,
    forall,
    inline,
    size,
)

from sparkmine.functions.vectors import vector_indices, vector_values

HASH_BUCKETS = 15_000


def hashing_tf(documents: DataFrame, num_features: int = HASH_BUCKETS) -> DataFrame:
    """Add a sparse ``features`` column with each document's term counts per hash bucket."""
    return HashingTF(
        numFeatures=num_features, inputCol="words", outputCol="features"
    ).transform(documents)


def bucket_doc_frequencies(
    tf_vectors: DataFrame, num_features: int
) -> tuple[int, np.ndarray]:
    """Return the document count and the document frequency of each bucket in the ``hashing_tf`` features."""
    # Append a sentinel bucket to every document to get the document count in the same pass.
    buckets = explode(array_append(vector_indices(col("features")), num_features))
    bucket_counts = (
        tf_vectors.select(buckets.alias("bucket")).groupBy("bucket").count().toArrow()
    )
    doc_freq = np.zeros(num_features + 1, np.int64)
    doc_freq[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return int(doc_freq[-1]), doc_freq[:-1]


def smoothed_idf(
    num_docs: int, doc_freq: np.ndarray, min_doc_freq: int = 0
) -> np.ndarray:
    """Return ``ln((num_docs + 1) / (doc_freq + 1))``, or 0 where ``doc_freq`` is below ``min_doc_freq``."""
    return np.where(
        doc_freq >= min_doc_freq, np.log((num_docs + 1) / (doc_freq + 1)), 0.0
    )


def compute_idf_weights(
    documents: DataFrame, num_features: int = HASH_BUCKETS, min_doc_freq: int = 0
) -> np.ndarray:
    """Compute the inverse document frequency of each hash bucket in a corpus."""
    return smoothed_idf(
        *bucket_doc_frequencies(hashing_tf(documents, num_features), num_features),
        min_doc_freq,
    )


def apply_bucket_weights(tf_vectors: DataFrame, weights: np.ndarray) -> DataFrame:
    """Multiply each bucket of the ``hashing_tf`` features by its weight."""
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="counts", outputCol="features"
    )
    return scaler.transform(tf_vectors.withColumnRenamed("features", "counts")).drop(
        "counts"
    )


def weighted_vectors(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``features`` column with each bucket's count multiplied by its weight. Supports streaming input."""
    return apply_bucket_weights(hashing_tf(documents, len(weights)), weights)


def tfidf_vectors(
    documents: DataFrame, num_features: int = HASH_BUCKETS, min_doc_freq: int = 0
) -> DataFrame:
    """Add hashed, unnormalized TF-IDF ``features``, with IDF weights fitted on the same corpus."""
    return weighted_vectors(
        documents, compute_idf_weights(documents, num_features, min_doc_freq)
    )


def dense_vectors(df: DataFrame, column: str, num_features: int) -> DataFrame:
    """Convert an array column to ``features``, keeping only rows with exactly ``num_features`` values, all finite."""
    values = col(column).cast("array<double>")
    is_valid = (size(values) == num_features) & forall(
        values, lambda value: F.abs(value) < float("inf")
    )
    return (
        df.filter(is_valid).withColumn("features", array_to_vector(values)).drop(column)
    )


def explode_vector_entries(vectors: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``features`` into one row per stored entry, with ``keep_cols``, ``bucket`` and ``value``."""
    features = col("features")
    entries = arrays_zip(vector_indices(features), vector_values(features))
    return vectors.select(*keep_cols, inline(entries).alias("bucket", "value"))

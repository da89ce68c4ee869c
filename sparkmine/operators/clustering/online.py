"""Online k-means that processes documents in batches without revisiting earlier batches."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from sparkmine.kernels.vectors import totals_by_nearest
from sparkmine.operators.clustering.centers import Centers, check_model_size
from sparkmine.operators.clustering.kmeans import FitSettings
from sparkmine.operators.clustering.vector_sums import VectorTable, vector_table
from sparkmine.operators.text.features import hashing_tf, smoothed_idf

STATE_SCHEMA = "documents bigint, doc_freq array<double>, sizes array<double>, mean_counts array<double>"


@dataclass(frozen=True)
class OnlineClusters:
    """Online k-means state for the documents processed so far.

    Inverse document frequencies drift as documents arrive, so each center is stored as the mean term counts of its
    documents and weighted with the latest IDF whenever distances are computed.
    """

    documents: int
    doc_freq: np.ndarray
    sizes: np.ndarray
    mean_counts: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The inverse document frequency of each hash bucket."""
        return smoothed_idf(self.documents, self.doc_freq)

    @property
    def centers(self) -> Centers:
        """The cluster centers in TF-IDF space."""
        return Centers.numbered(self.mean_counts * self.weights)

    def updated(
        self, documents: DataFrame, settings: FitSettings, decay: float = 1.0
    ) -> "OnlineClusters":
        """Return the state after running ``settings.max_iter`` iterations on a new batch.

        Each center becomes the mean of its previous and newly assigned documents. A ``decay`` below 1 down-weights
        previous documents so the centers track a changing corpus. Missing centers are initialized from the batch.
        """
        num_features = len(self.doc_freq)
        check_model_size(settings.k * num_features)
        with vector_table(hashing_tf(documents, num_features)) as batch:
            batch_counts = batch.sum(
                lambda block: block.column_usage(num_features), (num_features + 1,)
            )
            if not batch_counts[-1]:
                return self
            num_docs = self.documents + int(batch_counts[-1])
            doc_freq = self.doc_freq + batch_counts[:-1]
            weights = smoothed_idf(num_docs, doc_freq)
            new_centers = _sample_initial_centers(
                batch, settings.k - len(self.sizes), weights, settings.seed
            )
            means = prev_means = np.vstack([self.mean_counts, new_centers])
            sizes = prev_sizes = np.append(
                decay * self.sizes, np.zeros(len(new_centers))
            )[:, None]
            for _ in range(settings.max_iter):
                totals = batch.sum(
                    totals_by_nearest, (len(means), num_features + 1), means, weights
                )
                sizes = prev_sizes + totals[:, -1:]
                sums = prev_sizes * prev_means + totals[:, :-1]
                means = np.divide(sums, sizes, out=means.copy(), where=sizes > 0)
        return OnlineClusters(num_docs, doc_freq, sizes.ravel(), means)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return ``cluster_id``, ``bucket``, ``center_value`` and ``cluster_size`` for each non-zero center entry."""
        centers = self.centers
        sizes = pa.table(
            {
                "cluster_id": centers.ids,
                "cluster_size": np.rint(self.sizes).astype(np.int64),
            }
        )
        entries = centers.to_table(spark).filter(col("center_value") != 0)
        return entries.join(broadcast(spark.createDataFrame(sizes)), "cluster_id")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the state to a single-row DataFrame matching ``STATE_SCHEMA``."""
        arrays = {
            "doc_freq": [self.doc_freq],
            "sizes": [self.sizes],
            "mean_counts": [self.mean_counts.ravel()],
        }
        return spark.createDataFrame(pa.table({"documents": [self.documents]} | arrays))

    @classmethod
    def from_table(cls, state_df: DataFrame, num_features: int) -> "OnlineClusters":
        """Deserialize the output of ``to_table``. An empty DataFrame gives the initial state."""
        row = state_df.first()
        if row is None:
            return cls(
                0, np.zeros(num_features), np.empty(0), np.empty((0, num_features))
            )
        return cls(
            row.documents,
            np.array(row.doc_freq),
            np.array(row.sizes),
            np.reshape(row.mean_counts, (-1, num_features)),
        )


def _sample_initial_centers(
    batch: VectorTable, num_centers: int, weights: np.ndarray, seed: int
) -> np.ndarray:
    """Sample documents and scale them to unit norm, as the shortest would otherwise attract nearly the whole batch."""
    if num_centers <= 0:
        return np.empty((0, len(weights)))
    samples = batch.sample(num_centers, len(weights), seed)
    norms = np.linalg.norm(samples * weights, axis=1, keepdims=True)
    return np.divide(samples, norms, out=samples, where=norms > 0)

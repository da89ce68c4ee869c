"""A document clustering model that can be saved and applied to new text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators.clustering.centers import Centers
from sparkmine.operators.text.features import weighted_vectors

MODEL_SCHEMA = "ids array<int>, centers array<double>, weights array<double>"


@dataclass(frozen=True)
class TextClusterModel:
    """Cluster centers in hashed TF-IDF space, with the bucket weights needed to vectorize new text."""

    centers: Centers
    weights: np.ndarray

    def assign(self, documents: DataFrame) -> DataFrame:
        """Assign each document to its nearest center, returning ``doc_id``, ``cluster_id`` and ``sq_distance``."""
        vectors = weighted_vectors(documents, self.weights)
        return self.centers.assign(vectors).select(
            "doc_id", "cluster_id", "sq_distance"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        row = {
            "ids": [self.centers.ids],
            "centers": [self.centers.matrix.ravel()],
            "weights": [self.weights],
        }
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClusterModel":
        """Load a model written by ``save``."""
        ids, centers, weights = spark.read.schema(MODEL_SCHEMA).parquet(path).first()
        return cls(
            Centers(np.array(ids, np.int32), np.reshape(centers, (-1, len(weights)))),
            np.array(weights),
        )

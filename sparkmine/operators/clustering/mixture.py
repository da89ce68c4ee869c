"""Gaussian mixture models with full covariances, fitted by expectation maximization (EM).

The ``pyspark.ml`` implementation adds a constant to every density, which gives distant points uniform posteriors. It
also has no variance floor, so a large group of identical vectors collapses a component. This implementation uses log
densities and applies a variance floor. Each iteration is one pass over the vectors.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, lit, posexplode

from sparkmine.functions.vectors import vector_indices, vector_values
from sparkmine.kernels.gaussians import MixtureDensity
from sparkmine.kernels.vectors import VectorBlock
from sparkmine.operators.clustering.centers import (
    Centers,
    check_model_size,
    run_lloyd_iterations,
)
from sparkmine.operators.clustering.kmeans import FitSettings
from sparkmine.operators.clustering.vector_sums import VectorTable, vector_table

# Each variance is regularized by adding this fraction of the data's variance in that dimension, plus the absolute floor.
RELATIVE_VARIANCE_FLOOR = 1e-6
ABSOLUTE_VARIANCE_FLOOR = 1e-12

# Number of k-means iterations used to initialize the component means.
START_ITERATIONS = 3

# The fit has converged once an iteration changes the mean log-likelihood by less than this.
TOLERANCE = 1e-3

MODEL_SCHEMA = (
    "component int, weight double, mean array<double>, covariance array<array<double>>"
)


@dataclass(frozen=True)
class Mixture:
    """A Gaussian mixture with a weight, mean and covariance matrix per component. Components are numbered from 1."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @property
    def centers(self) -> Centers:
        """The component means as cluster centers."""
        return Centers.numbered(self.means)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add the posterior ``probabilities`` of all components, and the most probable one as ``cluster_id``.

        ``probability`` is that component's posterior, and ``sq_distance`` is the squared distance to its mean.
        """
        num_components, width = self.means.shape
        broadcast_params = vectors.sparkSession.sparkContext.broadcast(astuple(self))

        @arrow_udf(
            "cluster_id int, probability double, sq_distance double, probabilities array<double>"
        )
        def assign_clusters(indices: pa.Array, values: pa.Array) -> pa.Array:
            points = VectorBlock(indices, values).dense(width)
            density = MixtureDensity(*broadcast_params.value)
            posteriors, _ = density.posteriors(points)
            component_indices = posteriors.argmax(axis=1).astype(np.int32)
            columns = {
                "cluster_id": component_indices + 1,
                "probability": posteriors.max(axis=1),
                "sq_distance": ((points - density.means[component_indices]) ** 2).sum(
                    axis=1
                ),
                "probabilities": pa.array(list(posteriors), pa.list_(pa.float64())),
            }
            return pa.record_batch(columns).to_struct_array()

        assignment = assign_clusters(
            vector_indices(col("features")), vector_values(col("features"))
        )
        return (
            vectors.filter(lit(num_components > 0))
            .withColumn("_placed", assignment)
            .select(*vectors.columns, "_placed.*")
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and covariance entry, with the component's weight and mean at ``bucket_a``."""
        return (
            self.to_table(spark)
            .select(
                "component",
                "weight",
                "mean",
                posexplode("covariance").alias("bucket_a", "row"),
            )
            .select("*", posexplode("row").alias("bucket_b", "covariance"))
            .withColumn("mean_value", get("mean", "bucket_a"))
            .select(
                "component",
                "bucket_a",
                "bucket_b",
                "weight",
                "mean_value",
                "covariance",
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame matching ``MODEL_SCHEMA``."""
        vector_type = pa.list_(pa.float64())
        columns = {
            "component": self.centers.ids,
            "weight": self.weights,
            "mean": pa.array(self.means.tolist(), vector_type),
            "covariance": pa.array(self.covariances.tolist(), pa.list_(vector_type)),
        }
        return spark.createDataFrame(pa.table(columns))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table."""
        self.to_table(spark).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Mixture":
        """Load a model written by ``save``."""
        rows = sorted(spark.read.schema(MODEL_SCHEMA).parquet(path).collect())
        if not rows:
            return _empty_mixture()
        _, weights, means, covariances = map(np.array, zip(*rows))
        return cls(weights, means, covariances)


def gaussian_mixture(
    vectors: DataFrame, width: int, settings: FitSettings = FitSettings()
) -> Mixture:
    """Fit ``k`` Gaussians to ``features`` of dimension ``width``, capped at the number of distinct vectors."""
    check_model_size(settings.k * width * width)
    with vector_table(vectors) as table:
        initial_means = run_lloyd_iterations(
            table, table.sample(settings.k, width, settings.seed), START_ITERATIONS
        )
        if not len(initial_means):
            return _empty_mixture()
        global_fit, _ = _em_step(
            table, _spherical_mixture(initial_means[:1], 1.0), floor=np.zeros(width)
        )
        floor = (
            RELATIVE_VARIANCE_FLOOR * np.diag(global_fit.covariances[0])
            + ABSOLUTE_VARIANCE_FLOOR
        )
        # With such a small spherical variance, the first iteration hard-assigns each vector to its nearest mean.
        mixture, prev_log_likelihood = (
            _spherical_mixture(initial_means, floor.mean()),
            -np.inf,
        )
        for _ in range(settings.max_iter):
            mixture, log_likelihood = _em_step(table, mixture, floor)
            if abs(log_likelihood - prev_log_likelihood) < TOLERANCE:
                break
            prev_log_likelihood = log_likelihood
    return mixture


def _em_step(
    table: VectorTable, mixture: Mixture, floor: np.ndarray
) -> tuple[Mixture, float]:
    """Run one EM iteration. Return the updated mixture and the mean log-likelihood under the input mixture."""
    num_components, width = mixture.means.shape

    def compute_sufficient_stats(block: VectorBlock, *params: np.ndarray) -> np.ndarray:
        return np.append(*MixtureDensity(*params).moments(block.dense(width)))

    stats = table.sum(
        compute_sufficient_stats,
        (num_components * (width + 1) ** 2 + 1,),
        *astuple(mixture)
    )
    moments = stats[:-1].reshape(num_components, width + 1, width + 1)
    log_likelihood = stats[-1]
    soft_counts = np.maximum(moments[:, 0, 0], np.finfo(float).eps)
    moments = (moments + moments.transpose(0, 2, 1)) / (2 * soft_counts[:, None, None])
    mean_shifts = moments[:, 0, 1:]
    covariances = (
        moments[:, 1:, 1:]
        - mean_shifts[:, :, None] * mean_shifts[:, None, :]
        + np.diag(floor)
    )
    return (
        Mixture(
            soft_counts / soft_counts.sum(), mixture.means + mean_shifts, covariances
        ),
        log_likelihood / soft_counts.sum(),
    )


def _spherical_mixture(means: np.ndarray, variance: float) -> Mixture:
    num_components, width = means.shape
    return Mixture(
        np.full(num_components, 1 / num_components),
        means,
        np.tile(variance * np.eye(width), (num_components, 1, 1)),
    )


def _empty_mixture() -> Mixture:
    return Mixture(np.empty(0), np.empty((0, 0)), np.empty((0, 0, 0)))

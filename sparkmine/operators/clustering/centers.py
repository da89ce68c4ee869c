"""Compute cluster centers from assignments, assign vectors to centers, and refine centers with k-means."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, lit, posexplode

from sparkmine.functions.vectors import vector_indices, vector_values
from sparkmine.kernels.vectors import VectorBlock, nearest, totals_by_nearest
from sparkmine.operators.clustering.summaries import cluster_sizes
from sparkmine.operators.clustering.vector_sums import VectorTable, vector_table
from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.operators.text.features import explode_vector_entries
from sparkmine.workspace import measure

# Centers are broadcast to every task, so cap the total number of values they hold.
MAX_CENTER_VALUES = 16_000_000


def check_model_size(num_values: int) -> None:
    """Raise ``ValueError`` if the model is too large to broadcast."""
    if num_values > MAX_CENTER_VALUES:
        raise ValueError(
            f"The model would hold {num_values} numbers, and at most {MAX_CENTER_VALUES} are supported"
        )


@dataclass(frozen=True)
class Centers:
    """Cluster centers, with one ``matrix`` row per cluster in ascending order of ``ids``."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def numbered(cls, matrix: np.ndarray) -> "Centers":
        """Create centers with sequential ids starting at 1."""
        return cls(np.arange(1, len(matrix) + 1, dtype=np.int32), matrix)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centers as ``cluster_id``, ``bucket`` and ``center_value`` rows, including zero values."""
        table = pa.table(
            {
                "cluster_id": self.ids,
                "center": pa.array(list(self.matrix), pa.list_(pa.float64())),
            }
        )
        return spark.createDataFrame(table).select(
            "cluster_id", posexplode("center").alias("bucket", "center_value")
        )

    def id_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster_id``."""
        return spark.createDataFrame(pa.table({"cluster_id": self.ids}))

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add the nearest center's ``cluster_id`` and the ``sq_distance`` to it. Ties go to the lowest id."""
        return self._place(vectors, lit(None).cast("int"))

    def measure(self, assigned_df: DataFrame) -> DataFrame:
        """Add each vector's ``sq_distance`` to the center of its existing ``cluster_id``."""
        return self._place(assigned_df, col("cluster_id"))

    def _place(self, vectors: DataFrame, cluster_id_col: Column) -> DataFrame:
        ids = self.ids
        broadcast_matrix = vectors.sparkSession.sparkContext.broadcast(self.matrix)

        @arrow_udf("cluster_id int, sq_distance double")
        def assign_clusters(
            indices: pa.Array, values: pa.Array, assigned_ids: pa.Array
        ) -> pa.Array:
            distances = VectorBlock(indices, values).squared_distances(
                broadcast_matrix.value
            )
            center_indices = (
                nearest(distances)
                if assigned_ids.null_count
                else np.searchsorted(ids, assigned_ids.to_numpy())
            )
            columns = [
                ids[center_indices],
                distances[np.arange(len(center_indices)), center_indices],
            ]
            return pa.StructArray.from_arrays(columns, ["cluster_id", "sq_distance"])

        features = col("features")
        assigned_df = vectors.filter(lit(len(ids) > 0)).withColumn(
            "_placed",
            assign_clusters(
                vector_indices(features), vector_values(features), cluster_id_col
            ),
        )
        return (
            assigned_df.drop("cluster_id", "sq_distance")
            .select("*", "_placed.*")
            .drop("_placed")
        )


def compute_cluster_centers(assigned_df: DataFrame) -> DataFrame:
    """Return each cluster's mean vector as sparse ``cluster_id``, ``bucket`` and ``center_value`` rows."""
    return _cluster_means(
        assigned_df, materialize_lookup_table(cluster_sizes(assigned_df))
    )


def collect_centers(assigned_df: DataFrame, num_features: int) -> Centers:
    """Collect each cluster's mean vector to the driver, after checking the model size limit."""
    sizes_df, metrics = measure(cluster_sizes(assigned_df), clusters=count("*"))
    check_model_size(metrics["clusters"] * num_features)
    ids = np.array(sorted(row.cluster_id for row in sizes_df.collect()), np.int32)
    entries = _cluster_means(assigned_df, broadcast(sizes_df)).toArrow()
    cluster_ids, buckets, values = (column.to_numpy() for column in entries.columns)
    matrix = np.zeros((len(ids), num_features))
    matrix[np.searchsorted(ids, cluster_ids), buckets] = values
    return Centers(ids, matrix)


def refine_centers(
    vectors: DataFrame, initial_centers: Centers, max_iter: int = 20
) -> Centers:
    """Run k-means from the given initial centers, which ``pyspark.ml`` does not support."""
    with vector_table(vectors) as table:
        return Centers(
            initial_centers.ids,
            run_lloyd_iterations(table, initial_centers.matrix, max_iter),
        )


def run_lloyd_iterations(
    table: VectorTable, centers: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run Lloyd's algorithm until convergence or ``max_iter``. Centers of empty clusters are left unchanged."""
    num_clusters, num_features = centers.shape
    for _ in range(max_iter if num_clusters else 0):
        totals = table.sum(totals_by_nearest, (num_clusters, num_features + 1), centers)
        sums, sizes = totals[:, :-1], totals[:, -1:]
        new_centers = np.divide(sums, sizes, out=centers.copy(), where=sizes > 0)
        if np.allclose(new_centers, centers, rtol=1e-14, atol=0):
            break
        centers = new_centers
    return centers


def _cluster_means(assigned_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    sums_df = (
        explode_vector_entries(assigned_df, "cluster_id")
        .groupBy("cluster_id", "bucket")
        .agg(F.sum("value").alias("total"))
    )
    mean = col("total") / col("cluster_size")
    return lookup_join(sums_df, sizes_df, "cluster_id").select(
        "cluster_id", "bucket", mean.alias("center_value")
    )

"""Tree aggregation of a vector DataFrame into a model-sized array, as needed in each training iteration."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from sparkmine.functions.vectors import vector_indices, vector_values
from sparkmine.kernels.vectors import VectorBlock
from sparkmine.parallelism import freeze_worker_heap
from sparkmine.workspace import cached

# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 64


class VectorTable:
    """The ``features`` of a DataFrame, cached in executor memory for repeated passes."""

    def __init__(self, entries: DataFrame, fan_in: int):
        self._entries = entries
        self._partitions = entries.rdd.getNumPartitions()
        self._fan_in = fan_in

    def sum(
        self,
        block_fn: Callable[..., np.ndarray],
        shape: tuple[int, ...],
        *model: np.ndarray
    ) -> np.ndarray:
        """Sum ``block_fn(block, *model)`` over all blocks, first within each partition and then by tree reduction."""
        size = math.prod(shape)
        model_bc = self._entries.sparkSession.sparkContext.broadcast(model)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_worker_heap()
            block_sums = (
                block_fn(VectorBlock(*batch.columns), *model_bc.value).ravel()
                for batch in batches
            )
            yield _to_record_batch(sum(block_sums, np.zeros(size)))

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _to_record_batch(_sum_batches(batches, size))

        partial_sums = self._entries.mapInArrow(sum_partition, "part binary")
        num_partitions = self._partitions
        while num_partitions > self._fan_in:
            num_partitions = math.ceil(num_partitions / self._fan_in)
            partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
                merge_partial_sums, "part binary"
            )
        total = _sum_batches(partial_sums.toArrow().to_batches(), size)
        model_bc.destroy()
        return total.reshape(shape)

    def sample(self, num_samples: int, num_features: int, seed: int) -> np.ndarray:
        """Sample up to ``num_samples`` distinct vectors by hash, so the result is independent of partitioning.

        The smallest hashes are selected first, so only the sampled vectors are shuffled.
        """
        hashed = self._entries.withColumn(
            "draw", xxhash64("indices", "values", lit(seed))
        )
        min_hashes = [
            row.draw
            for row in hashed.select("draw")
            .distinct()
            .orderBy("draw")
            .limit(num_samples)
            .collect()
        ]
        samples = (
            hashed.filter(col("draw").isin(min_hashes))
            .distinct()
            .toArrow()
            .sort_by("draw")
            .drop_columns("draw")
        )
        return VectorBlock(
            *(column.combine_chunks() for column in samples.columns)
        ).dense(num_features)


@contextmanager
def vector_table(vectors: DataFrame, fan_in: int = FAN_IN) -> Iterator[VectorTable]:
    """Cache the ``features`` of ``vectors`` for the duration of the ``with`` block."""
    features = col("features")
    entries = vectors.select(
        vector_indices(features).alias("indices"),
        vector_values(features).alias("values"),
    )
    with cached(entries):
        yield VectorTable(entries, fan_in)


def _to_record_batch(total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"part": [total.tobytes()]})


def _sum_batches(batches: Iterable[pa.RecordBatch], size: int) -> np.ndarray:
    return sum(
        (
            np.frombuffer(part.as_buffer())
            for batch in batches
            for part in batch["part"]
        ),
        np.zeros(size),
    )

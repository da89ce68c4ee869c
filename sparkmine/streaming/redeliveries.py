"""Skew-resistant deduplication of redelivered rows in a stream."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_CACHED_KEYS = 4_096


def deduplicate_stream(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by ``keys`` over the lifetime of the stream. Null is treated as a regular key value."""
    return deduplicate_within_partitions(df, keys).dropDuplicates(keys)


def deduplicate_within_partitions(
    df: DataFrame, keys: list[str], max_cached_keys: int = MAX_CACHED_KEYS
) -> DataFrame:
    """Apply best-effort deduplication by ``keys`` within each partition, without a shuffle or a state store.

    Streaming ``dropDuplicates`` has no map-side combine, so it would shuffle all duplicates of a key to one task. Here
    each task caches its most frequent keys across Arrow batches in a Misra-Gries summary, which reduces a hot key to
    one row per task. A rare key may be evicted and emitted again, but its first row is always emitted.
    """
    key_names = [f"key_{index}" for index in range(len(keys))]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_cache = []
        for batch in batches:
            ones = np.ones(len(batch), np.int64)
            row_indices = np.arange(len(batch))
            batch_keys = pa.table(
                [*batch.select(keys).columns, ones, row_indices],
                [*key_names, "copies", "place"],
            )
            groups = pa.concat_tables([*key_cache, batch_keys]).group_by(
                key_names, use_threads=False
            )
            key_stats = groups.aggregate([("copies", "sum"), ("place", "min")])
            counts = key_stats["copies_sum"].to_numpy()
            first_indices = key_stats["place_min"].to_numpy()
            yield batch.take(first_indices[first_indices >= 0])

            if len(counts) > max_cached_keys:
                counts = counts - np.sort(counts)[-max_cached_keys - 1]
            seen_keys = pa.table(
                [
                    *key_stats.select(key_names).columns,
                    counts,
                    np.full(len(counts), -1),
                ],
                schema=batch_keys.schema,
            )
            key_cache = [seen_keys.filter(counts > 0)]

    return df.mapInArrow(deduplicate_batches, df.schema)

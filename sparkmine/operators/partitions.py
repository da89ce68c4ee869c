"""Profiling of row distribution across partitions and its effect on the run time of a grouped count."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from sparkmine.operators.joins import lookup_join
from sparkmine.workspace import materialize, measure

# Report labels for the original and repartitioned layouts.
AS_READ = "standard"
REPARTITIONED = "partition"


@dataclass(frozen=True)
class LayoutProfile:
    """A layout's row count per partition, with the group count and elapsed time of a sorted grouped count."""

    layout: str
    partition_rows: list[int]
    groups: int
    elapsed_ms: int


def partition_profile(df: DataFrame) -> DataFrame:
    """Return ``partition_no`` and ``partition_rows`` for every partition of ``df``, including empty ones."""
    rows = df.select(spark_partition_id().alias("partition_no"), lit(1).alias("rows"))
    partition_ids = df.sparkSession.range(df.rdd.getNumPartitions(), numPartitions=1)
    placeholders = partition_ids.select(col("id").cast("int"), lit(0))
    return (
        rows.union(placeholders)
        .groupBy("partition_no")
        .agg(F.sum("rows").alias("partition_rows"))
    )


def compare_partitioning(
    df: DataFrame, key: str, num_partitions: int = 2, partition_by: str | None = None
) -> list[LayoutProfile]:
    """Profile ``df`` before and after repartitioning, which is round-robin unless ``partition_by`` names a column."""
    repartitioned = (
        df.repartition(num_partitions)
        if partition_by is None
        else df.repartition(num_partitions, partition_by)
    )
    baseline = _profile_layout(AS_READ, df, df.rdd.getNumPartitions(), key)
    return [
        baseline,
        _profile_layout(REPARTITIONED, repartitioned, num_partitions, key),
    ]


def profile_key_partitions(
    df: DataFrame, key: str, num_partitions: int = 2
) -> DataFrame:
    """Return each key's ``rows``, ``partition_no`` and ``partition_rows`` under ``repartition(num_partitions, key)``.

    The partition depends only on the key, so the rows are counted first and only the counts are repartitioned.
    """
    counts = df.groupBy(key).agg(count("*").alias("rows"))
    assignments = materialize(
        counts.repartition(num_partitions, key).withColumn(
            "partition_no", spark_partition_id()
        )
    )
    partition_sizes = assignments.groupBy("partition_no").agg(
        F.sum("rows").alias("partition_rows")
    )
    return lookup_join(assignments, partition_sizes, "partition_no").select(
        key, "rows", "partition_no", "partition_rows"
    )


def _profile_layout(
    layout: str, df: DataFrame, num_partitions: int, key: str
) -> LayoutProfile:
    """Count rows by partition and key in one pass, then derive the partition sizes and group count from the result."""
    start_time = time.perf_counter()
    counts = materialize(
        df.groupBy(spark_partition_id().alias("partition_no"), key).count()
    )
    _, metrics = measure(
        counts.groupBy(key).sum("count").orderBy(key), groups=count("*")
    )
    elapsed_ms = round(1000 * (time.perf_counter() - start_time))
    partition_sizes = dict(counts.groupBy("partition_no").sum("count").collect())
    return LayoutProfile(
        layout,
        [partition_sizes.get(i, 0) for i in range(num_partitions)],
        metrics["groups"],
        elapsed_ms,
    )

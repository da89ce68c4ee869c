"""Helpers for partition sizing, broadcasting and concurrent job execution."""

import gc
import math
import pickle
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Setting = TypeVar("Setting")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def choose_num_partitions(
    spark: SparkSession, total_work: float, work_per_task: int, concurrent_jobs: int = 1
) -> int:
    """Return a partition count that uses every core and keeps each task within ``work_per_task``.

    Adaptive query execution sizes partitions by a stage's input bytes. Stages that expand their input or are
    compute-heavy need a count based on the amount of work instead. Concurrent jobs each get twice their
    share of the cores, since no job keeps its cores busy all the time.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        min(cores, math.ceil(2 * cores / concurrent_jobs)),
        math.ceil(total_work / work_per_task),
    )


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a file scan that has too few splits to keep the cores busy. Larger scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, partition_key)
        if 2 * df.rdd.getNumPartitions() <= cores
        else df
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its code. Each Python worker unpickles it only once."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def freeze_worker_heap() -> None:
    """Exclude the Python worker's existing objects from cyclic garbage collection. Call this inside a task.

    A reused worker runs a full collection after each task. With pandas and PyArrow loaded that takes longer than a
    short task of an iterative fit. The heap is frozen once per worker, and reference counting still frees its objects.
    """
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def run_concurrently(
    spark: SparkSession, job: Callable[[Setting], Result], settings: Sequence[Setting]
) -> list[Result]:
    """Run ``job`` concurrently, once per setting, so that one fit's short stages use cores left idle by another."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), setting)
            for setting in settings
        ]
        return [future.result() for future in futures]

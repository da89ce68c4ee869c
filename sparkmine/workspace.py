"""Storage for intermediate results that is resilient to executor loss.

All data is stored in the shared directory set by ``spark.checkpoint.dir``. DataFrames returned by the library still
read from it, so it is not cleaned up automatically; configure a retention policy for it.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, in which case a temporary directory is created and removed when Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="sparkmine-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving its partitions and their row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    # The copy has its own query plan, so ``df`` can still be recomputed.
    df_copy = df.select("*")
    materialized_df = materialize(df_copy)
    df_copy.rdd.cleanShuffleDependencies(blocking=True)
    return materialized_df


def measure(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute global aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for repeated reads within the context, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()

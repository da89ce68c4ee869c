"""Backfill a streaming job from historical data to bootstrap its state before live files arrive."""

import math

from pyspark.sql import Column, DataFrame

from sparkmine.operators.batching import split_batches
from sparkmine.parallelism import choose_num_partitions
from sparkmine.sources.filesystem import glob
from sparkmine.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3

# Target range of rows per state store partition. Each partition adds a few files of overhead per micro-batch.
MIN_ROWS_PER_PARTITION = 20_000
MAX_ROWS_PER_PARTITION = 50_000_000


def backfill(
    job: StreamJob,
    history: DataFrame,
    order_col: Column,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Write ``history`` to the job's input directory, run the job until it catches up, and return its results.

    Rows are split into batches by the numeric ``order_col``. The stream reads the oldest files first, with
    ``maxFilesPerTrigger`` set so that it runs about ``num_batches`` micro-batches.
    """
    batches, num_rows = split_batches(history, order_col, num_batches)
    for index, batch_df in enumerate(batches):
        batch_df.write.parquet(f"{job.inbox}/backfill-{index}")
    num_files = len(glob(job.spark, f"{job.inbox}/backfill-*/part-*"))
    num_partitions = min(
        choose_num_partitions(job.spark, num_rows, MAX_ROWS_PER_PARTITION),
        2 + num_rows // MIN_ROWS_PER_PARTITION,
    )
    job.catch_up(math.ceil(num_files / num_batches), num_partitions)
    return job.current()

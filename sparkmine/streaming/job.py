"""Base class for streaming jobs, providing a file source, checkpointing and exactly-once result tables."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkmine.sources.batch_table import BatchTable

# Defaults, used unless the session already sets these keys.
STATE_STORE_SETTINGS = {
    # Arbitrarily late rows are accepted, so state never expires and must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost an extra read per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents streams that start concurrently from restoring each other's session settings.
_STREAM_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Streams Parquet files from ``input_dir`` and stores its checkpoint and tables under ``job_dir``.

    On restart, Spark replays the unfinished micro-batch with the same files and batch ID, and each table skips batches
    it has already committed. A new job on the same two directories therefore neither loses nor duplicates rows.
    """

    input_schema: str
    result_schema: str
    result_keys: Sequence[str] = ()

    def __init__(self, spark: SparkSession, input_dir: str, job_dir: str):
        self.spark = spark
        self.inbox = input_dir
        self.home = job_dir
        self.results = BatchTable(
            spark, f"{job_dir}/results", self.result_schema, self.result_keys
        )

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. In update mode, aggregations emit only the rows a batch changed."""

    def finish(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Convert one micro-batch of ``transform`` output into the rows to commit to the result table."""
        return batch_df

    def current(self) -> DataFrame:
        """Return the results as of the last committed micro-batch."""
        return self.results.read()

    def start(
        self,
        max_files_per_batch: int | None = None,
        state_partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start the streaming query with an optional trigger, such as ``processingTime="1 minute"``.

        ``state_partitions`` defaults to one per core and cannot be changed after the first run.
        """
        reader = self.spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = (
            self.transform(reader.parquet(self.inbox))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.home}/checkpoint")
            .foreachBatch(self._commit)
        )
        num_partitions = state_partitions or self.spark.sparkContext.defaultParallelism
        state_settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_STORE_SETTINGS.items()
        }
        with _STREAM_START_LOCK, _override_settings(
            self.spark,
            state_settings | {"spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self,
        max_files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Process all available files, then stop."""
        self.start(
            max_files_per_batch, state_partitions, availableNow=True
        ).awaitTermination()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.results.has(batch_id):
            # Spark commits streaming state only when the batch is consumed, so write a replayed batch to a noop sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.results.commit(self.finish(batch_df, batch_id), batch_id)


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

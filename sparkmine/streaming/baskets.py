"""Streaming jobs on basket items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    inline,
    struct,
    zeroifnull,
)

from sparkmine.operators.itemsets.analysis import support_gains
from sparkmine.operators.itemsets.baskets import valid_items
from sparkmine.operators.itemsets.counting import (
    ItemsetCounter,
    normalize_watched_itemsets,
)
from sparkmine.sources import tables
from sparkmine.streaming.job import StreamJob
from sparkmine.streaming.redeliveries import deduplicate_stream
from sparkmine.workspace import materialize


class WatchedSetSupport(StreamJob):
    """Maintains the support count of each watched itemset. A basket's items may arrive over any length of time.

    The streaming state stores each basket's watched items with the timestamp of the micro-batch they arrived in. Each
    micro-batch emits only the updated baskets, and an itemset's support grows by the number of baskets that newly
    contain it. Unwatched items are not stored, so changing the itemsets requires a new job directory and a backfill.
    """

    input_schema = tables.BASKET_ITEMS_SCHEMA
    result_schema = "set_id bigint, support bigint"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        job_dir: str,
        watched_itemsets: DataFrame,
    ):
        super().__init__(spark, input_dir, job_dir)
        self.counter = ItemsetCounter(normalize_watched_itemsets(watched_itemsets))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(
                self.counter.relevant(valid_items(stream_df)), ["basket_id", "item"]
            )
            .withColumn("arrived", current_timestamp())
            .groupBy("basket_id")
            .agg(collect_list(struct("item", "arrived")).alias("held"))
            .withColumn("batch_time", current_timestamp())
        )

    def finish(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        current_items = materialize(batch_df).select(
            "basket_id", "batch_time", inline("held")
        )
        previous_items = current_items.filter(col("arrived") != col("batch_time"))
        deltas = support_gains(self.counter, previous_items, current_items)
        support = zeroifnull("support") + col("gain")
        return deltas.join(self.results.read_last_batch(), "set_id", "left").withColumn(
            "support", support
        )

    def current(self) -> DataFrame:
        watched_itemsets = self.counter.candidates.select("set_id", "set_size")
        return watched_itemsets.join(
            self.results.read_last_batch(), "set_id", "left"
        ).fillna(0, ["support"])

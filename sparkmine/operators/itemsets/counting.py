"""Support counting for a given list of candidate itemsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    monotonically_increasing_id,
    struct,
)

from sparkmine.kernels.bitmaps import count_itemset_support, find_containing_baskets
from sparkmine.operators.joins import (
    lookup_join,
    materialize_lookup_table,
    tiled_join,
    total_bytes,
)
from sparkmine.workspace import materialize, measure

# Candidate lists up to this size are broadcast. Larger ones are joined to the baskets.
MAX_BROADCAST_BYTES = 32 << 20


def normalize_watched_itemsets(watchlist: DataFrame) -> DataFrame:
    """Return ``set_id``, deduplicated ``items`` and ``set_size`` for itemsets with at least one non-empty member."""
    items = array_distinct(F.filter("members", lambda member: member != ""))
    return watchlist.select(
        "set_id", items.alias("items"), F.size(items).alias("set_size")
    ).filter(col("set_size") > 0)


def count_itemsets(
    rows: DataFrame,
    candidates: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each candidate's ``support`` in the basket ``rows``. Its ``items`` must be non-empty and distinct."""
    counter = ItemsetCounter(candidates, max_broadcast_bytes)
    return (
        counter.candidates.join(counter.supports(rows), "set_no", "left")
        .fillna(0, ["support"])
        .drop("set_no")
    )


class ItemsetCounter:
    """Candidate itemsets, keyed by ``set_no`` and prepared once for support counting across multiple DataFrames."""

    def __init__(
        self, candidates: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        with_ids = candidates.withColumn("set_no", monotonically_increasing_id())
        self.candidates, metrics = measure(with_ids, bytes=total_bytes(with_ids))
        can_broadcast = 0 < metrics["bytes"] <= max_broadcast_bytes
        self._method = (_BitmapCounter if can_broadcast else _JoinCounter)(
            self.candidates.select("set_no", "items")
        )

    def relevant(self, rows: DataFrame) -> DataFrame:
        """Filter basket rows to items that appear in any candidate. Also supports streaming DataFrames."""
        return lookup_join(rows, self._method.items, "item", "semi")

    def supports(self, rows: DataFrame) -> DataFrame:
        """Return ``set_no`` and ``support`` for the candidates contained in at least one basket."""
        return self._method.supports(rows)

    def holders(self, rows: DataFrame) -> DataFrame:
        """Return a (``set_no``, ``basket_id``) row for each candidate and each basket that contains it."""
        return self._method.holders(rows)


class _BitmapCounter:
    """Broadcast strategy: each task counts all candidates in its own baskets, and only the counts are shuffled.

    Baskets are filtered to the candidates' items before aggregation, which bounds their size.
    """

    def __init__(self, candidates: DataFrame):
        spark = candidates.sparkSession
        table = candidates.withColumn("size", F.size("items")).toArrow().sort_by("size")
        encoded_items = table["items"].combine_chunks().flatten().dictionary_encode()
        sizes, counts = np.unique(table["size"].to_numpy(), return_counts=True)
        codes_by_size = np.split(
            encoded_items.indices.to_numpy(), np.cumsum(sizes * counts)[:-1]
        )
        itemsets = [
            codes.reshape(-1, size) for codes, size in zip(codes_by_size, sizes)
        ]
        item_count = len(encoded_items.dictionary)
        item_codes = pa.table(
            {
                "item": encoded_items.dictionary,
                "code": np.arange(item_count, dtype=np.int32),
            }
        )
        self.items = broadcast(spark.createDataFrame(item_codes))
        self._index = spark.sparkContext.broadcast(
            (table["set_no"].to_numpy(), itemsets, item_count)
        )

    def supports(self, rows: DataFrame) -> DataFrame:
        index_bc = self._index

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            set_nos, itemsets, item_count = index_bc.value
            supports = sum(
                (
                    count_itemset_support(batch["codes"], itemsets, item_count)
                    for batch in batches
                ),
                np.zeros_like(set_nos),
            )
            yield pa.record_batch(
                {"set_no": set_nos[supports > 0], "support": supports[supports > 0]}
            )

        partial_counts = (
            self._encoded(rows)
            .select("codes")
            .mapInArrow(count_partition, "set_no bigint, support bigint")
        )
        return partial_counts.groupBy("set_no").agg(F.sum("support").alias("support"))

    def holders(self, rows: DataFrame) -> DataFrame:
        index_bc = self._index

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            set_nos, itemsets, item_count = index_bc.value
            for batch in batches:
                for itemset_idx, basket_idx in find_containing_baskets(
                    batch["codes"], itemsets, item_count
                ):
                    yield pa.record_batch(
                        {
                            "set_no": set_nos[itemset_idx],
                            "basket_id": batch["basket_id"].take(basket_idx),
                        }
                    )

        return self._encoded(rows).mapInArrow(
            match_partition,
            f"set_no bigint, basket_id {dict(rows.dtypes)['basket_id']}",
        )

    def _encoded(self, rows: DataFrame) -> DataFrame:
        return (
            rows.join(self.items, "item")
            .groupBy("basket_id")
            .agg(collect_set("code").alias("codes"))
        )


class _JoinCounter:
    """Join strategy: each candidate is joined to the baskets containing its rarest item, then verified item by item."""

    def __init__(self, candidates: DataFrame):
        self._members = candidates.withColumn("item", explode("items"))
        self.items = materialize_lookup_table(self._members.select("item").distinct())

    def supports(self, rows: DataFrame) -> DataFrame:
        return self.holders(rows).groupBy("set_no").agg(count("*").alias("support"))

    def holders(self, rows: DataFrame) -> DataFrame:
        basket_items = materialize(
            lookup_join(rows, self.items, "item", "semi")
            .select("basket_id", "item")
            .distinct()
        )
        rarest_items = (
            lookup_join(self._members, basket_items.groupBy("item").count(), "item")
            .groupBy("set_no", "items")
            .agg(F.min(struct("count", "item"))["item"].alias("item"))
        )
        required_items = tiled_join(
            materialize(rarest_items), basket_items, ["item"]
        ).select(
            "set_no",
            "basket_id",
            F.size("items").alias("set_size"),
            explode("items").alias("item"),
        )
        return (
            lookup_join(
                required_items,
                basket_items.hint("merge"),
                ["basket_id", "item"],
                "semi",
            )
            .groupBy("set_no", "basket_id", "set_size")
            .count()
            .filter(col("count") == col("set_size"))
            .select("set_no", "basket_id")
        )

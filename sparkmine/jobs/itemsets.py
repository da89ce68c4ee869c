"""Frequent itemset mining jobs, and a basket store that updates its frequent itemsets on each merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sparkmine.operators.itemsets.analysis import (
    ENTERED,
    LEFT,
    STAYED,
    association_rules,
    estimated_itemsets,
    item_suggestions,
    itemset_trends,
    order_itemsets,
    verified_candidates,
)
from sparkmine.operators.itemsets.baskets import Baskets, SupportRule, valid_items
from sparkmine.operators.itemsets.mining import frequent_itemsets
from sparkmine.operators.joins import lookup_join, prefilter_by_keys
from sparkmine.sources.batch_table import BatchTable
from sparkmine.sources.readers import read_basket_items
from sparkmine.sources.reports import write_itemsets
from sparkmine.sources.tables import BASKET_ITEMS_SCHEMA
from sparkmine.workspace import write_table

METHODS = ("projection", "son", "estimate")

TRENDS_SCHEMA = (
    "items array<string>, old_support bigint, new_support bigint, trend string"
)


def report_itemsets(
    spark: SparkSession,
    input_path: str,
    support: int | SupportRule,
    output_path: str,
    method: str = "projection",
    num_chunks: int | None = None,
) -> DataFrame:
    """Write all itemsets that occur in at least ``support`` baskets, and return them numbered in output order.

    "projection" and "son" produce the same itemsets. "son" splits the baskets into ``num_chunks`` chunks, mines each
    for candidates and then verifies them. "estimate" is a fast approximation from a sample, so itemsets near the
    support threshold may be false positives or false negatives.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {', '.join(METHODS)}, not {method!r}")
    basket_items = valid_items(read_basket_items(spark, input_path))
    if method == "estimate":
        itemsets = estimated_itemsets(basket_items, support)
    elif method == "son":
        candidates = verified_candidates(Baskets.of(basket_items), support, num_chunks)
        itemsets = candidates.filter("is_frequent").select("items", "support")
    else:
        itemsets = frequent_itemsets(Baskets.of(basket_items), support)
    ordered_itemsets = order_itemsets(itemsets)
    write_itemsets(ordered_itemsets, output_path)
    return ordered_itemsets


def recommend_items(
    spark: SparkSession,
    input_path: str,
    support: int | SupportRule,
    min_confidence: float,
    output_path: str,
) -> DataFrame:
    """Mine association rules and write the resulting item recommendations for each basket as Parquet."""
    baskets = Baskets.of(valid_items(read_basket_items(spark, input_path)))
    rules = association_rules(
        frequent_itemsets(baskets, support), baskets.count, min_confidence
    )
    return write_table(item_suggestions(baskets.rows, rules), output_path)


class ItemsetStore:
    """Persistent store of all ingested baskets and their frequent itemsets."""

    def __init__(
        self, spark: SparkSession, path: str, support: int | SupportRule = SupportRule()
    ):
        self.baskets = BatchTable(spark, f"{path}/baskets", BASKET_ITEMS_SCHEMA)
        self.trends = BatchTable(spark, f"{path}/trends", TRENDS_SCHEMA)
        self.support = support

    def merge(self, basket_items: DataFrame, batch_id: str) -> DataFrame:
        """Append basket rows, update the frequent itemsets, and return which became, stayed or ceased to be frequent.

        Rows that are already stored are skipped, so merging the same files is idempotent.
        """
        if not self.baskets.has(batch_id):
            new_df = valid_items(basket_items)
            if self.baskets.batches():
                new_df = lookup_join(
                    new_df,
                    prefilter_by_keys(self.baskets.read(), new_df).distinct(),
                    new_df.columns,
                    "anti",
                )
            self.baskets.commit(new_df, batch_id)
        if not self.trends.has(batch_id):
            self.trends.commit(self._trends_after(batch_id), batch_id)
        return self.trends.read_batches([batch_id])

    def frequent_sets(self) -> DataFrame:
        """Return the ``items`` and ``support`` of each frequent itemset as of the last completed merge."""
        latest_trends = self.trends.read_last_batch()
        return latest_trends.filter(col("trend") != LEFT).select(
            "items", col("new_support").alias("support")
        )

    def _trends_after(self, batch_id: str) -> DataFrame:
        stored_ids = self.baskets.batches()
        completed_ids = self.trends.batches()
        if stored_ids[-1] != batch_id:
            raise RuntimeError(
                f"Batch {batch_id} was interrupted, and a later merge has taken in its rows since"
            )
        if not completed_ids:
            initial_itemsets = self._mine().toDF("items", "new_support")
            return initial_itemsets.withColumns(
                {"old_support": lit(0), "trend": lit(ENTERED)}
            )
        offset = stored_ids.index(completed_ids[-1]) + 1
        old_df = self.baskets.read_batches(stored_ids[:offset])
        new_df = self.baskets.read_batches(stored_ids[offset:])
        if new_df.isEmpty():
            unchanged_cols = {
                "old_support": col("support"),
                "new_support": col("support"),
                "trend": lit(STAYED),
            }
            return self.frequent_sets().withColumns(unchanged_cols)
        return itemset_trends(self.frequent_sets(), self._mine(), old_df, new_df)

    def _mine(self) -> DataFrame:
        return frequent_itemsets(Baskets.of(self.baskets.read()), self.support)

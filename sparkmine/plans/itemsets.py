"""Queries on baskets and frequent itemsets.

Unless a query specifies otherwise, the minimum support is 0.1% of the baskets or 30 baskets, whichever is greater.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, size

from sparkmine.jobs.itemsets import ItemsetStore, report_itemsets, recommend_items
from sparkmine.operators.itemsets import analysis, baskets
from sparkmine.operators.itemsets.baskets import Baskets, SupportRule, valid_items
from sparkmine.operators.itemsets.counting import (
    count_itemsets,
    normalize_watched_itemsets,
)
from sparkmine.operators.itemsets.mining import frequent_itemsets
from sparkmine.operators.ratings.matrix import PAIR_KEYS, filter_valid_ratings
from sparkmine.operators.text.words import word_baskets
from sparkmine.plans.text import read_review_documents
from sparkmine.sources.lines import parse_basket_fields
from sparkmine.sources.reports import read_itemset_report
from sparkmine.sources.tables import read_table, table_path
from sparkmine.workspace import measure, new_scratch_path

MIN_CO_RATERS = 15
MIN_CONFIDENCE = 0.5
WORD_SET_SUPPORT = SupportRule(one_in=10)


def basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct items and the source row count of each basket."""
    baskets_df = baskets.build_baskets(Baskets.of(_read_basket_items(spark, data_dir)))
    return baskets_df.select("basket_id", _join_items(), _set_size(), "item_rows")


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent single items with their absolute and relative support."""
    return baskets.frequent_items(read_table(spark, data_dir, "basket_items"))


def frequent_itemsets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report and return the frequent itemsets of all sizes, numbered in report order."""
    itemsets_df = _write_report(spark, data_dir, new_scratch_path(spark, "itemsets"))
    return itemsets_df.select(_join_items(), "set_size", "support", "row_no")


def itemset_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frequent itemset report and read it back, one line per itemset size."""
    report_path = new_scratch_path(spark, "itemsets")
    return read_itemset_report(_write_report(spark, data_dir, report_path), report_path)


def son_chunk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SON candidates (itemsets frequent in at least one chunk), verified against all baskets."""
    candidates_df = analysis.verified_candidates(
        Baskets.of(_read_basket_items(spark, data_dir))
    )
    return candidates_df.select(_join_items(), "chunks_hit", "support", "is_frequent")


def son_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``frequent_itemsets_report``, mined with the SON algorithm."""
    itemsets_df = _write_report(
        spark, data_dir, new_scratch_path(spark, "itemsets"), method="son"
    )
    return itemsets_df.select(_join_items(), "set_size", "support", "row_no")


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from a sample, which may miss a few, and count their support over all baskets."""
    itemsets_df = analysis.sampled_itemsets(
        Baskets.of(_read_basket_items(spark, data_dir))
    )
    return itemsets_df.select(
        _join_items(), _set_size(), col("support").alias("estimated_support")
    )


def watched_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support count of each itemset on the analysts' watchlist."""
    watched_df = normalize_watched_itemsets(read_table(spark, data_dir, "watched_sets"))
    return count_itemsets(_read_basket_items(spark, data_dir), watched_df).select(
        "set_id", "set_size", "support"
    )


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets that have no frequent proper superset."""
    frequent_df = frequent_itemsets(Baskets.of(_read_basket_items(spark, data_dir)))
    return analysis.maximal_itemsets(frequent_df).select(
        _join_items(), _set_size(), "support"
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the association rules with a single-item consequent and a confidence of at least 0.5."""
    all_baskets = Baskets.of(_read_basket_items(spark, data_dir))
    rules_df = analysis.association_rules(
        frequent_itemsets(all_baskets), all_baskets.count, MIN_CONFIDENCE
    )
    return rules_df.withColumn("antecedent", array_join("antecedent", ","))


def basket_item_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return rule-based recommendations of items not yet in each basket, ranked by confidence."""
    output_path = new_scratch_path(spark, "suggestions")
    return recommend_items(
        spark,
        table_path(data_dir, "basket_items"),
        SupportRule(),
        MIN_CONFIDENCE,
        output_path,
    )


def co_rated_business_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of two or more businesses co-rated by at least 15 users."""
    items_df = (
        filter_valid_ratings(read_table(spark, data_dir, "train_ratings"))
        .select(*PAIR_KEYS)
        .toDF("basket_id", "item")
    )
    itemsets_df = frequent_itemsets(Baskets.of(items_df), MIN_CO_RATERS).filter(
        size("items") >= 2
    )
    return itemsets_df.select(_join_items("businesses"), _set_size(), "support")


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of words that co-occur in at least 10% of the reviews."""
    docs_df, metrics = measure(
        read_review_documents(spark, data_dir).select("doc_id", "words"),
        size=count("*"),
    )
    word_sets_df = frequent_itemsets(
        Baskets.of(word_baskets(docs_df)), WORD_SET_SUPPORT.threshold(metrics["size"])
    )
    return word_sets_df.select(_join_items("word_set", " "), _set_size(), "support")


def frequent_itemsets_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the baskets, merge the new files, and report which itemsets become, remain or stop being frequent."""
    store = ItemsetStore(spark, new_scratch_path(spark, "baskets"))
    store.merge(read_table(spark, data_dir, "basket_items"), "initial")
    trends_df = store.merge(
        read_table(spark, data_dir, "basket_lines").withColumns(parse_basket_fields()),
        "delivery",
    )
    return trends_df.select(_join_items(), "old_support", "new_support", "trend")


def _read_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_items(read_table(spark, data_dir, "basket_items"))


def _write_report(
    spark: SparkSession, data_dir: str, path: str, method: str = "projection"
) -> DataFrame:
    return report_itemsets(
        spark, table_path(data_dir, "basket_items"), SupportRule(), path, method
    )


def _join_items(alias: str = "itemset", separator: str = ",") -> Column:
    return array_join("items", separator).alias(alias)


def _set_size() -> Column:
    return size("items").alias("set_size")

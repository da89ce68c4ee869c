"""Frequent itemset analysis: chunked and sampled mining, ordering, maximal itemsets, association rules and trends.

An itemset DataFrame has a sorted ``items`` array and its ``support``.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sparkmine.operators.itemsets.baskets import Baskets, SupportRule, absolute_support
from sparkmine.operators.itemsets.counting import ItemsetCounter, count_itemsets
from sparkmine.operators.itemsets.mining import frequent_itemsets
from sparkmine.operators.joins import (
    lookup_join,
    materialize_lookup_table,
    prefilter_by_keys,
)
from sparkmine.operators.ordering import number_rows
from sparkmine.workspace import materialize

BASKETS_PER_CHUNK = 50_000
MIN_CHUNKS = 4

# The sampling fraction is SAMPLED_SUPPORT / (SAMPLED_SUPPORT + threshold), so with a relative threshold the sample size
# stays bounded as the data grows.
SAMPLED_SUPPORT = 100
SAMPLE_RESOLUTION = 1 << 40

# Used instead of SAMPLED_SUPPORT when results are not verified against all baskets, which requires a larger sample.
ESTIMATED_SUPPORT = 250

# An itemset with this multiple of the threshold is missed only if its sample count is this many standard deviations
# below the expected value.
CONFIDENT_SUPPORT_FACTOR = 1.25
CONFIDENT_Z_SCORE = 3.3

STAYED = "stayed"
ENTERED = "entered"
LEFT = "left"


def son_candidates(baskets: Baskets, threshold: int, chunks: int) -> DataFrame:
    """Return ``items`` and ``chunks_hit`` for each itemset that meets the per-chunk threshold in at least one chunk.

    A globally frequent itemset is locally frequent in some chunk (Savasere, Omiecinski and Navathe, VLDB 1995). Items
    are prefixed with their basket's chunk id, so one mining run covers all chunks and no chunk has to fit in a task.
    """
    chunk_id = crc32(col("basket_id").cast("binary")) % chunks
    tagged_rows = baskets.rows.withColumn(
        "item", concat_ws(":", chunk_id.cast("string"), "item")
    )
    local_itemsets = frequent_itemsets(
        replace(baskets, rows=tagged_rows), max(1, threshold // chunks)
    )
    untagged_items = transform("items", lambda item: split(item, ":", 2)[1])
    return local_itemsets.groupBy(untagged_items.alias("items")).agg(
        count("*").cast("int").alias("chunks_hit")
    )


def verified_candidates(
    baskets: Baskets,
    support: int | SupportRule = SupportRule(),
    chunks: int | None = None,
) -> DataFrame:
    """Return ``son_candidates`` with their global ``support`` and an ``is_frequent`` flag.

    Raises ``ValueError`` if chunking lowers the per-chunk threshold below 2, which would make every subset of every
    basket a candidate.
    """
    threshold = absolute_support(support, baskets.count)
    chunks = chunks or max(MIN_CHUNKS, math.ceil(baskets.count / BASKETS_PER_CHUNK))
    if threshold // chunks < min(threshold, 2):
        raise ValueError(
            f"A support of {threshold} is too low for {chunks} chunks; ask for fewer chunks"
        )
    candidates = count_itemsets(
        baskets.rows, son_candidates(baskets, threshold, chunks)
    )
    return candidates.withColumn("is_frequent", col("support") >= threshold)


def sampled_itemsets(
    baskets: Baskets, support: int | SupportRule = SupportRule()
) -> DataFrame:
    """Return the frequent itemsets found in a sample of whole baskets, with their exact ``support``.

    The sample is mined at a lowered threshold and the candidates are verified against all baskets (Toivonen, VLDB
    1996). There are no false positives, and the false negative rate is below 0.1% for itemsets 25% above the threshold.
    """
    threshold = absolute_support(support, baskets.count)
    fraction = SAMPLED_SUPPORT / (SAMPLED_SUPPORT + threshold)
    expected_support = math.ceil(CONFIDENT_SUPPORT_FACTOR * threshold) * fraction
    sample_threshold = math.floor(
        expected_support
        - CONFIDENT_Z_SCORE * math.sqrt(expected_support * (1 - fraction))
    )
    candidates = frequent_itemsets(
        _sample_baskets(baskets.rows, fraction), sample_threshold
    )
    return count_itemsets(baskets.rows, candidates.select("items")).filter(
        col("support") >= threshold
    )


def estimated_itemsets(
    rows: DataFrame, support: int | SupportRule = SupportRule()
) -> DataFrame:
    """Return approximate frequent itemsets for valid basket ``rows``, with their estimated global ``support``.

    The input is scanned twice and never shuffled: an approximate distinct count of basket ids sets the sampling
    fraction, and only the sampled baskets are mined. With the default rule, the sample has at most about 250,000
    baskets regardless of input size.

    The standard error is about 6% at the threshold and lower above it. The false negative rate is therefore below 0.1%
    for itemsets 25% above the threshold, but itemsets close to it may be misclassified either way.
    """
    approx_count = rows.agg(approx_count_distinct("basket_id")).first()[0]
    fraction = ESTIMATED_SUPPORT / (
        ESTIMATED_SUPPORT + absolute_support(support, approx_count)
    )
    sample = _sample_baskets(rows, fraction)
    threshold = absolute_support(support, round(sample.count / fraction))
    itemsets = frequent_itemsets(sample, round(threshold * fraction))
    return itemsets.withColumn(
        "support", F.round(col("support") / fraction).cast("bigint")
    )


def order_itemsets(itemsets: DataFrame) -> DataFrame:
    """Add ``set_size`` and a ``row_no`` ordered by size, then lexicographically by items."""
    return number_rows(
        itemsets.withColumn("set_size", size("items")), ["set_size", "items"], "row_no"
    )


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the itemsets that have no frequent superset. Only supersets with one extra item need to be checked."""
    itemsets = materialize(itemsets)
    subsets = (
        _leave_one_out_subsets(itemsets).select(col("rest").alias("items")).distinct()
    )
    return itemsets.join(subsets.hint("merge"), "items", "anti")


def association_rules(
    itemsets: DataFrame, num_baskets: int, min_confidence: float = 0.5
) -> DataFrame:
    """Generate ``antecedent`` to single-item ``consequent`` rules with ``support``, ``confidence`` and ``lift``."""
    itemsets = materialize(itemsets)
    supports = itemsets.select("items", "support").hint("merge")
    rules = lookup_join(
        _leave_one_out_subsets(itemsets), supports.toDF("rest", "rest_support"), "rest"
    )
    confidence = col("support") / col("rest_support")
    strong_rules = rules.filter(confidence >= min_confidence).withColumn(
        "single", array("item")
    )
    return lookup_join(
        strong_rules, supports.toDF("single", "item_support"), "single"
    ).select(
        col("rest").alias("antecedent"),
        col("item").alias("consequent"),
        "support",
        confidence.alias("confidence"),
        (confidence / (col("item_support") / num_baskets)).alias("lift"),
    )


def item_suggestions(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend each consequent ``item`` missing from a basket that contains the rule's antecedent.

    ``confidence`` is the maximum over matching rules. ``rank_no`` ranks a basket's recommendations by descending
    confidence, with ties broken by item.
    """
    consequents = collect_list(struct(col("consequent").alias("item"), "confidence"))
    counter = ItemsetCounter(
        rules.groupBy(col("antecedent").alias("items")).agg(
            consequents.alias("outcomes")
        )
    )
    consequents = materialize_lookup_table(
        counter.candidates.select("set_no", inline("outcomes"))
    )
    predictions = (
        lookup_join(counter.holders(rows), consequents, "set_no")
        .groupBy("basket_id", "item")
        .agg(F.max("confidence").alias("confidence"))
    )
    existing_items = prefilter_by_keys(
        rows, consequents.select("item").distinct()
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("basket_id").orderBy(desc("confidence"), "item")
    )
    return predictions.join(
        existing_items.hint("merge"), ["basket_id", "item"], "anti"
    ).withColumn("rank_no", rank)


def support_gains(
    counter: ItemsetCounter, before_rows: DataFrame, after_rows: DataFrame
) -> DataFrame:
    """Return the counter's candidates with ``gain``, the change in support from ``before_rows`` to ``after_rows``."""
    signed_supports = counter.supports(after_rows).union(
        counter.supports(before_rows).select("set_no", -col("support"))
    )
    gains = signed_supports.groupBy("set_no").agg(F.sum("support").alias("gain"))
    return (
        counter.candidates.join(gains, "set_no", "left")
        .fillna(0, ["gain"])
        .drop("set_no")
    )


def itemset_trends(
    old_itemsets: DataFrame,
    new_itemsets: DataFrame,
    old_rows: DataFrame,
    added_rows: DataFrame,
) -> DataFrame:
    """Compare the frequent itemsets before and after rows were added.

    Returns ``items``, ``old_support``, ``new_support`` and ``trend``. For an itemset that is frequent on only one side,
    the missing support is computed incrementally from the baskets affected by the new rows.
    """
    old_support = col("old_support")
    new_support = col("new_support")
    old_itemsets = old_itemsets.toDF("items", "old_support")
    new_itemsets = new_itemsets.toDF("items", "new_support")
    joined = materialize(old_itemsets.join(new_itemsets, "items", "full"))
    is_in_both = old_support.isNotNull() & new_support.isNotNull()
    affected_ids = materialize_lookup_table(added_rows.select("basket_id").distinct())
    before_rows = materialize(lookup_join(old_rows, affected_ids, "basket_id", "semi"))
    changed = support_gains(
        ItemsetCounter(joined.filter(~is_in_both)),
        before_rows,
        before_rows.unionByName(added_rows),
    ).select(
        "items",
        coalesce(old_support, new_support - col("gain")).alias("old_support"),
        coalesce(new_support, old_support + col("gain")).alias("new_support"),
        when(old_support.isNull(), ENTERED).otherwise(LEFT).alias("trend"),
    )
    return (
        joined.filter(is_in_both).withColumn("trend", lit(STAYED)).unionByName(changed)
    )


def _leave_one_out_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets of two or more items into one row per ``item``, with the remaining items in ``rest``."""
    exploded = itemsets.filter(size("items") > 1).withColumn("item", explode("items"))
    return exploded.select(
        array_remove("items", col("item")).alias("rest"), "item", "support"
    )


def _sample_baskets(rows: DataFrame, fraction: float) -> Baskets:
    """Materialize a deterministic sample of whole baskets, selected by hashing ``basket_id``."""
    is_sampled = (
        pmod(xxhash64("basket_id"), lit(SAMPLE_RESOLUTION))
        < fraction * SAMPLE_RESOLUTION
    )
    return Baskets.of(materialize(rows.filter(is_sampled)))

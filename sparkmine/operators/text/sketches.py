"""Approximate corpus statistics using fixed-size sketches, which avoid shuffling the vocabulary."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from sparkmine.operators.text.words import occurrences

WHOLE_CORPUS = "all"

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_PRECISION = 14

# Tracking this many words keeps each count's error within 0.006% of the total word count.
TRACKED_WORDS = 40_000

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 64


def vocabulary_sizes(documents: DataFrame, group_col: str) -> DataFrame:
    """Return ``documents``, ``occurrences`` and estimated ``distinct_words`` per ``scope`` (each group and overall)."""
    # Hash the words first, because the sketch ignores empty strings but the empty token must be counted.
    word_hash = when(col("word").isNotNull(), xxhash64("word"))
    partial_sketches = (
        documents.select(group_col, posexplode_outer("words").alias("place", "word"))
        .withColumns(
            {"word": word_hash, "merge_group": spark_partition_id() % MERGE_GROUPS}
        )
        .groupBy(group_col, "merge_group")
        .agg(
            count_if(zeroifnull("place") == 0).alias("documents"),
            count("word").alias("occurrences"),
            hll_sketch_agg("word", DISTINCT_PRECISION).alias("sketch"),
        )
    )
    scopes = array_compact(array(lit(WHOLE_CORPUS), col(group_col).cast("string")))
    empty_corpus_row = documents.sparkSession.range(1, numPartitions=1).select(
        lit(WHOLE_CORPUS).alias("scope")
    )
    return (
        partial_sketches.withColumn("scope", explode(scopes))
        .unionByName(empty_corpus_row, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("documents", "occurrences")
            ),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("distinct_words"),
        )
    )


def common_words(documents: DataFrame, min_fraction: float = 0.0009) -> DataFrame:
    """Return each ``word`` whose ``estimated_count`` is at least ``min_fraction`` of the exact ``total_words``."""
    max_words = math.ceil(1.1 / min_fraction)
    partial_sketches = (
        occurrences(documents)
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("words"),
            expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("sketch"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_WORDS}), {max_words})"
    )
    return (
        partial_sketches.groupBy(lit(WHOLE_CORPUS))
        .agg(top_k.alias("top"), F.sum("words").alias("total_words"))
        .select(inline("top").alias("word", "estimated_count"), "total_words")
        .filter(col("estimated_count") >= min_fraction * col("total_words"))
    )

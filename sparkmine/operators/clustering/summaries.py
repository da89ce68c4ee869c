"""Cluster summaries that are independent of the clustering algorithm.

``assignments`` is a DataFrame with one row per member and its ``cluster_id``. Error metrics also require each member's
``sq_distance`` to its center.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    sqrt,
    struct,
)

from sparkmine.operators.ordering import number_rows_within_group, top_per_group
from sparkmine.operators.text.words import occurrences

TOP_TERMS = 10


def attach_clusters(assignments: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join ``clusters``, which has one row per cluster, to each cluster's members.

    ``clusters`` is broadcast, so it must come from a model that has passed the size check.
    """
    return assignments.join(broadcast(clusters), "cluster_id")


def number_cluster_members(assignments: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``cluster_size`` and ``member_no``, the row number within each cluster in ascending id order."""
    return number_rows_within_group(
        assignments, "cluster_id", [id_col], "member_no"
    ).withColumnRenamed("group_size", "cluster_size")


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Return the ``cluster_size`` of each ``cluster_id``."""
    return assignments.groupBy("cluster_id").agg(count("*").alias("cluster_size"))


def cluster_errors(assignments: DataFrame) -> DataFrame:
    """Return ``cluster_id``, ``cluster_size`` and ``cluster_error``, the square root of the summed squared distances."""
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        sqrt(F.sum("sq_distance")).alias("cluster_error"),
    )


def cluster_word_counts(documents: DataFrame) -> DataFrame:
    """Count the raw ``occurrences`` of each ``word`` per ``cluster_id``."""
    return (
        occurrences(documents, "cluster_id")
        .groupBy("cluster_id", "word")
        .agg(count("*").alias("occurrences"))
    )


def top_terms_by_count(documents: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    """Return the ``n`` most frequent words in each document cluster, with their ``rank_no``."""
    return top_terms_by_weight(cluster_word_counts(documents), n, "occurrences")


def top_terms_by_weight(
    words: DataFrame, n: int = TOP_TERMS, weight: str = "weight"
) -> DataFrame:
    """Return the ``n`` highest-weighted words in each cluster, with their ``rank_no``. Ties are broken by word."""
    return top_per_group(words, ["cluster_id"], [desc(weight), "word"], n)


def cluster_report(
    clusters: DataFrame, assignments: DataFrame, top_terms: DataFrame
) -> DataFrame:
    """Add ``cluster_size``, ``cluster_error``, the list of ``terms`` and the overall ``wsse`` to ``clusters``.

    ``wsse`` is the sum of all squared distances. An empty cluster has size 0, error 0 and no terms.
    The report has only one row per model center, so it is computed once and collected to the driver.
    """
    ranked_terms = sort_array(collect_list(struct("rank_no", "word")))["word"]
    report = (
        clusters.join(cluster_errors(assignments), "cluster_id", "left")
        .join(
            top_terms.groupBy("cluster_id").agg(ranked_terms.alias("terms")),
            "cluster_id",
            "left",
        )
        .fillna(0, ["cluster_size", "cluster_error"])
        .withColumn("terms", coalesce("terms", array()))
    )
    arrow_table = report.toArrow()
    wsse = math.fsum(error**2 for error in arrow_table["cluster_error"].to_pylist())
    return report.sparkSession.createDataFrame(arrow_table, report.schema).withColumn(
        "wsse", lit(wsse)
    )

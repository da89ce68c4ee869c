"""Readers and writers for the report formats.

A report is a directory of part files written in parallel. Concatenating them in file name order gives the full report;
a small report is a single part file. No writer overwrites an existing path.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    lit,
    ltrim,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from sparkmine.functions.literals import typed_literal
from sparkmine.operators.ordering import Order, number_rows, row_index_in_partition
from sparkmine.sources.lines import FILE_ORDER_COLUMNS, scan_lines

# Header lines of the two prediction files.
ALS_HEADER = "UserId, BusinessId, Pred Star"
USER_CF_HEADER = "UserId,BusinessId,Pred_rating"

# Bucket labels for the error report, in ascending order of error.
ERROR_BUCKET_LABELS = (
    ">= 0 and < 1",
    ">= 1 and < 2",
    ">= 2 and < 3",
    ">= 3 and < 4",
    ">= 4",
)

# Schema of the JSON cluster report.
CLUSTER_REPORT_SCHEMA = "algorithm string, WSSE double, clusters array<struct<id: int, size: bigint, error: double, terms: array<string>>>"

# Part file numbers are padded to five digits, so only this many files sort correctly by name.
MAX_ORDERED_FILES = 100_000

BYTE_ORDER_MARK = "\ufeff"


def write_csv_report(
    df: DataFrame, path: str, order_by: Order, columns: Sequence[str]
) -> None:
    """Write ``columns`` as sorted, headerless CSV, quoting every field and preserving whitespace."""
    df.orderBy(*order_by).select(*columns).write.csv(
        path,
        quoteAll=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_summary(spark: SparkSession, lines: Sequence[str], path: str) -> None:
    """Write a few summary lines to a single text file."""
    spark.createDataFrame(pa.table({"text": ["\n".join(lines)]})).write.text(path)


def write_predictions(predictions: DataFrame, path: str, header: str) -> None:
    """Write ``user,business,prediction`` lines sorted by both IDs, with ``header`` once at the top."""
    line = concat_ws(",", "user_id", "business_id", col("prediction").cast("string"))
    body_df = predictions.select("user_id", "business_id", line.alias("line"))
    header_df = predictions.sparkSession.range(1, numPartitions=1).select(
        lit(header).alias("line")
    )
    lines_df = body_df.unionByName(header_df, allowMissingColumns=True)
    lines_df.orderBy(asc_nulls_first("user_id"), "business_id").select(
        "line"
    ).write.text(path)


def format_error_report(histogram: DataFrame) -> list[str]:
    """Format the five buckets of an error histogram as text lines, followed by the RMSE."""
    buckets = sorted(histogram.select("bucket", "ratings", "rmse").collect())
    return [
        *(f"{ERROR_BUCKET_LABELS[row.bucket]}: {row.ratings}" for row in buckets),
        f"RMSE = {buckets[0].rmse}",
    ]


def format_ranking_report(user_metrics: DataFrame, n: int) -> list[str]:
    """Format the number of evaluated users and their mean precision, recall and NDCG at ``n``."""
    count, *means = user_metrics.agg(
        F.count("*"), *map(avg, ("precision", "recall", "ndcg"))
    ).first()
    labels = ("Precision", "Recall", "NDCG")
    return [
        f"Users = {count}",
        *(f"{label}@{n} = {mean}" for label, mean in zip(labels, means)),
    ]


def write_itemsets(itemsets: DataFrame, path: str) -> None:
    """Write row-numbered itemsets as one line per size, like ``(a, b), (a, c)``, with a blank line between sizes.

    Lines are never built in memory. Each itemset is written as a record prefixed with its separator and terminated by
    its closing parenthesis, so a long line can span multiple part files.
    """
    first_rows = itemsets.groupBy("set_size").agg(F.min("row_no").alias("first_row_no"))
    row_no = col("row_no")
    separator = (
        when(row_no == 1, "")
        .when(row_no == col("first_row_no"), "\n\n")
        .otherwise(", ")
    )
    record = concat(separator, lit("("), array_join("items", ", "))
    itemsets.join(broadcast(first_rows), "set_size").orderBy(row_no).select(
        record
    ).write.text(path, lineSep=")")


def read_itemset_report(itemsets: DataFrame, path: str) -> DataFrame:
    """Return ``set_size``, ``set_count`` and ``line`` for each line of the report written from ``itemsets``.

    Reports are not escaped, so an item may contain any delimiter, including a newline. The files are therefore split
    into chunks at each closing parenthesis, and ``itemsets`` determines how many chunks make up each line.
    """
    paren_count = regexp_count(array_join("items", ""), lit(r"\)")) + 1
    size_stats = sorted(
        itemsets.groupBy("set_size").agg(F.count("*"), F.sum(paren_count)).collect()
    )
    end_offsets = accumulate(num_chunks for _, _, num_chunks in size_stats)
    line_bounds = typed_literal(
        [
            {"set_size": size, "set_count": count, "end": end}
            for (size, count, _), end in zip(size_stats, end_offsets)
        ],
        "array<struct<set_size: int, set_count: bigint, end: bigint>>",
    )
    chunks = number_rows(
        scan_lines(itemsets.sparkSession, path, line_end=")"),
        FILE_ORDER_COLUMNS,
        "piece_no",
    )
    line_text = array_join(
        sort_array(collect_list(struct("piece_no", "line")))["line"], ")"
    )
    return (
        chunks.withColumn(
            "owner",
            F.filter(line_bounds, lambda bound: bound["end"] >= col("piece_no"))[0],
        )
        .groupBy("owner.set_size", "owner.set_count")
        .agg(concat(ltrim(line_text, lit("\n")), lit(")")).alias("line"))
    )


def write_cluster_report(report: DataFrame, algorithm: str, path: str) -> None:
    """Write a DataFrame with one row per cluster as a single JSON object matching ``CLUSTER_REPORT_SCHEMA``."""
    cluster = struct(
        col("cluster_id").alias("id"),
        col("cluster_size").alias("size"),
        col("cluster_error").alias("error"),
        "terms",
    )
    report.agg(
        lit(algorithm).alias("algorithm"),
        coalesce(F.max("wsse"), lit(0.0)).alias("WSSE"),
        sort_array(collect_list(cluster)).alias("clusters"),
    ).write.json(path)


def read_cluster_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON cluster report into a DataFrame with one row per cluster."""
    report = spark.read.schema(CLUSTER_REPORT_SCHEMA).json(path, mode="FAILFAST")
    clusters = report.select(inline("clusters"), "WSSE", "algorithm")
    return clusters.toDF(
        "cluster_id", "cluster_size", "cluster_error", "terms", "wsse", "algorithm"
    )


def write_corpus(texts: DataFrame, path: str, files: int) -> None:
    """Write non-null texts one per line, in ``doc_id`` order across ``files`` files. Line breaks become spaces."""
    line = regexp_replace("text", "[\r\n]", " ")
    # Readers strip a file's leading byte order mark (BOM), so prepend another if its first text starts with one.
    needs_bom = (row_index_in_partition(col("position")) == 0) & line.startswith(
        BYTE_ORDER_MARK
    )
    (
        texts.filter(col("text").isNotNull())
        .repartitionByRange(min(files, MAX_ORDERED_FILES), "doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("position", monotonically_increasing_id())
        .select(concat(when(needs_bom, BYTE_ORDER_MARK).otherwise(""), line))
        .write.text(path)
    )

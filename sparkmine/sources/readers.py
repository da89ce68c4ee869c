"""Input readers for the batch jobs.

Each reader accepts a file, directory or glob in the raw text format. A path ending in ``.parquet`` is read as an
already parsed table instead, so jobs behave the same with either format.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkmine.functions.text import has_unclosed_quote
from sparkmine.parallelism import spread
from sparkmine.sources import tables
from sparkmine.sources.csv_records import read_multiline_csv
from sparkmine.sources.lines import (
    STATUS_OK,
    RESPONSE_HEADERS,
    parse_basket_fields,
    parse_rating_lines,
    read_lines,
    scan_lines,
)


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read quoted CSV with a header, with all columns as strings. Raises an error if headers differ between files.

    Each file is split across tasks. With ``multiline``, quoted fields may contain line breaks. Otherwise the lines are
    validated first, and any line with an unclosed quote raises an error so that records are not silently corrupted.
    """
    if multiline:
        return read_multiline_csv(spark, path)
    unclosed_quote_row = (
        spark.read.text(path)
        .filter(has_unclosed_quote(col("value")))
        .select("_metadata.file_path")
        .first()
    )
    if unclosed_quote_row:
        raise ValueError(
            f"A line of {unclosed_quote_row.file_path} ends inside quotes, which needs the multiline option"
        )
    return spark.read.csv(path, header=True, escape='"', enforceSchema=False)


def read_responses(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read ``country``, ``salary`` and ``salary_type`` from the survey responses, resolving columns by header name."""
    if tables.is_parquet_table(path):
        raw_df, column_mapping = spark.read.parquet(path), {
            column: column for column in RESPONSE_HEADERS
        }
    else:
        raw_df, column_mapping = read_csv(spark, path, multiline), RESPONSE_HEADERS
    missing_columns = [
        name for name in column_mapping.values() if name not in raw_df.columns
    ]
    if missing_columns:
        raise ValueError(f"{path} has no column named {', '.join(missing_columns)}")
    return raw_df.select(
        *(col(name).alias(column) for column, name in column_mapping.items())
    )


def read_ratings(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read ``user_id``, ``business_id`` and ``stars``, dropping header lines and invalid lines.

    If ``numbered``, prepend a ``line_no`` column. This requires an extra scan of text files, so enable it only if needed.
    """
    columns = ["line_no"] * numbered + ["user_id", "business_id", "stars"]
    if tables.is_parquet_table(path):
        return spark.read.schema(tables.RATINGS_SCHEMA).parquet(path).select(columns)
    if numbered:
        parsed_df = parse_rating_lines(read_lines(spark, path))
    else:
        lines_df = scan_lines(spark, path).withColumnRenamed("scan_position", "line_id")
        parsed_df = parse_rating_lines(
            lines_df, heads=lines_df.filter("split_start = 0")
        )
    return (
        parsed_df.filter(col("status") == STATUS_OK)
        .withColumnRenamed("line_id", "line_no")
        .select(columns)
    )


def read_basket_items(spark: SparkSession, path: str) -> DataFrame:
    """Read ``basket_id`` and ``item`` from each line. Missing fields are null."""
    if tables.is_parquet_table(path):
        return spark.read.schema(tables.BASKET_ITEMS_SCHEMA).parquet(path)
    lines_df = spark.read.text(path).select(col("value").alias("line"))
    return lines_df.withColumns(parse_basket_fields()).drop("line")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id`` and ``text`` for each document. In text files, each line is a document, numbered from 0."""
    if tables.is_parquet_table(path):
        return spread(
            spark.read.schema(tables.TEXTS_SCHEMA)
            .parquet(path)
            .select("doc_id", "text"),
            "doc_id",
        )
    return read_lines(spark, path).select(
        col("line_id").alias("doc_id"), col("line").alias("text")
    )


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read input files as a DataFrame of unparsed lines."""
    return (
        spark.read.schema(tables.LINES_SCHEMA).parquet(path)
        if tables.is_parquet_table(path)
        else read_lines(spark, path)
    )

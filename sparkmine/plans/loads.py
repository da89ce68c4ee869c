"""Queries that ingest raw input files and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from sparkmine.jobs.loads import load_files
from sparkmine.sources.deliveries import LoadedLines, summarize_basket_load
from sparkmine.sources.readers import read_corpus
from sparkmine.sources.reports import write_corpus
from sparkmine.sources.tables import read_table, table_path
from sparkmine.workspace import new_scratch_path

MIN_CORPUS_FILES = 4


def survey_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey CSV line's parse status and, if valid, its country, salary and salary type."""
    return _load(spark, data_dir, "responses", "survey_lines").lines.drop("line")


def rating_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating line's parse status and, if valid, its user, business and stars."""
    return _load(spark, data_dir, "ratings", "rating_lines").lines.drop("line")


def basket_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load statistics for each basket file, including loaded and rejected line counts."""
    return summarize_basket_load(_load(spark, data_dir, "baskets", "basket_lines"))


def corpus_line_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews as a plain text corpus and read it back with the line indexes the clustering jobs use."""
    reviews_df = read_table(spark, data_dir, "review_texts")
    corpus_path = new_scratch_path(spark, "corpus")
    write_corpus(
        reviews_df,
        corpus_path,
        files=max(MIN_CORPUS_FILES, reviews_df.rdd.getNumPartitions()),
    )
    return read_corpus(spark, corpus_path).withColumnRenamed("doc_id", "line_index")


def _load(spark: SparkSession, data_dir: str, kind: str, table: str) -> LoadedLines:
    return load_files(
        spark,
        kind,
        table_path(data_dir, table),
        new_scratch_path(spark, f"loaded-{kind}"),
    )

"""Idempotent ingestion of input files into a table, with invalid lines quarantined."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.sources.batch_table import BatchTable
from sparkmine.sources.lines import (
    STATUS_BLANK,
    STATUS_HEADER,
    STATUS_OK,
    parse_basket_lines,
    parse_rating_lines,
    parse_response_lines,
)
from sparkmine.sources.tables import LINES_SCHEMA

# Status of the marker row written once per file to record that it has been ingested.
STATUS_RECEIPT = "receipt"


@dataclass(frozen=True)
class LineFormat:
    """A line parser and the DDL schema of the fields it adds."""

    parse: Callable[[DataFrame], DataFrame]
    fields: str


LINE_FORMATS = {
    "responses": LineFormat(
        parse_response_lines, "country string, salary string, salary_type string"
    ),
    "ratings": LineFormat(
        parse_rating_lines, "user_id string, business_id string, stars double"
    ),
    "baskets": LineFormat(parse_basket_lines, "basket_id string, item string"),
}


@dataclass(frozen=True)
class LoadedLines:
    """All lines ingested so far. The table is partitioned by status, so each view reads only its own partitions."""

    lines: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Valid rows with typed columns."""
        return self.lines.filter(col("status") == STATUS_OK).drop("status", "line")

    @property
    def quarantine(self) -> DataFrame:
        """Rejected lines with their raw text, source file and error status."""
        rejected_df = self.lines.filter(
            ~col("status").isin(STATUS_OK, STATUS_HEADER, STATUS_BLANK)
        )
        return rejected_df.select("line_id", "file_name", "status", "line")


def load_delivery(
    lines_df: DataFrame, line_format: LineFormat, path: str
) -> LoadedLines:
    """Parse the files in ``lines_df`` that have not been ingested yet and append them to the table at ``path``.

    Valid rows, rejected lines and per-file marker rows are written in one atomic commit. An interrupted run therefore
    loads all of them or none, and a rerun skips exactly the files that have a marker row.
    """
    schema = f"{LINES_SCHEMA}, status string, {line_format.fields}"
    table = BatchTable(lines_df.sparkSession, path, schema, partition_by=["status"])
    status = col("status")
    num_batches = len(table.batches())
    if num_batches:
        loaded_files_df = materialize_lookup_table(
            table.read().filter(status == STATUS_RECEIPT).select("file_name")
        )
        lines_df = lookup_join(lines_df, loaded_files_df, "file_name", "anti")
    if not num_batches or not lines_df.isEmpty():
        parsed_df = line_format.parse(lines_df).withColumn(
            "line", when(status != STATUS_OK, col("line"))
        )
        file_markers_df = (
            lines_df.select("file_name")
            .distinct()
            .withColumn("status", lit(STATUS_RECEIPT))
        )
        table.commit(
            parsed_df.unionByName(file_markers_df, allowMissingColumns=True),
            f"load-{num_batches}",
        )
    return LoadedLines(table.read().filter(status != STATUS_RECEIPT))


def summarize_basket_load(loaded: LoadedLines) -> DataFrame:
    """Count loaded and rejected lines, and distinct baskets, items and (basket, item) pairs, per basket file."""
    pair_counts_df = loaded.lines.groupBy("file_name", "basket_id", "item").agg(
        count("*").alias("lines")
    )
    is_loaded = col("item").isNotNull()
    return pair_counts_df.groupBy("file_name").agg(
        F.sum(when(is_loaded, col("lines")).otherwise(0)).alias("loaded"),
        F.sum(when(is_loaded, 0).otherwise(col("lines"))).alias("rejected"),
        count_distinct("basket_id").alias("baskets"),
        count_distinct("item").alias("distinct_items"),
        count("item").alias("distinct_pairs"),
    )

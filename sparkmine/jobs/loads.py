"""Job that ingests delivered text files into tables."""

from pyspark.sql import SparkSession

from sparkmine.sources.deliveries import LINE_FORMATS, LoadedLines, load_delivery
from sparkmine.sources.readers import read_delivery


def load_files(
    spark: SparkSession, kind: str, input_path: str, table_path: str
) -> LoadedLines:
    """Incrementally load new files into a table, quarantining invalid lines."""
    if kind not in LINE_FORMATS:
        raise ValueError(f"kind must be one of {', '.join(LINE_FORMATS)}, not {kind!r}")
    return load_delivery(
        read_delivery(spark, input_path), LINE_FORMATS[kind], table_path
    )

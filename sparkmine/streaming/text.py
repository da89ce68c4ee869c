"""Streaming jobs that compute word statistics for incoming reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_if,
    lit,
    posexplode,
    size,
)

from sparkmine.operators.text.words import inverse_document_frequency, split_documents
from sparkmine.sources import tables
from sparkmine.streaming.job import StreamJob


class WordStatistics(StreamJob):
    """Maintains each word's occurrence count and document frequency.

    Every new document changes the IDF of every word, so IDF is computed at read time. The total document count is
    stored as the document frequency of a null sentinel word that is appended to each document.
    """

    input_schema = tables.TEXTS_SCHEMA
    result_schema = "word string, occurrences bigint, doc_freq bigint"
    result_keys = ("word",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Append each document's distinct words to its word list so that a single aggregation computes both counts.
        combined_words = concat("words", array_distinct("words"), array(lit(None)))
        is_occurrence = col("place") < col("length")
        return (
            split_documents(stream_df)
            .select(
                size("words").alias("length"),
                posexplode(combined_words).alias("place", "word"),
            )
            .groupBy("word")
            .agg(
                count_if(is_occurrence).alias("occurrences"),
                count_if(~is_occurrence).alias("doc_freq"),
            )
        )

    def current(self) -> DataFrame:
        counts = self.results.read()
        num_docs = counts.filter(col("word").isNull()).select("doc_freq").scalar()
        idf = inverse_document_frequency(num_docs, col("doc_freq"))
        return counts.filter(col("word").isNotNull()).withColumn("idf", idf)

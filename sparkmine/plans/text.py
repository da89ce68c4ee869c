"""Word-level queries on the review texts. Text is tokenized on spaces, and words are compared without normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkmine.jobs.text import find_related
from sparkmine.operators.text import sketches, words
from sparkmine.operators.text.features import (
    hashing_tf,
    tfidf_vectors,
    explode_vector_entries,
)
from sparkmine.parallelism import spread
from sparkmine.sources.tables import read_table, table_path
from sparkmine.workspace import new_scratch_path

NUM_RELATED_DOCUMENTS = 10


def read_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``stars`` and ``words`` for each review with non-null text."""
    return words.split_documents(
        spread(read_table(spark, data_dir, "review_texts"), "doc_id")
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, words and distinct words in the corpus."""
    return words.corpus_stats(read_review_documents(spark, data_dir))


def word_counts_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences in the corpus and rank the words by count."""
    return words.rank_terms(
        words.word_counts(read_review_documents(spark, data_dir)), "occurrences"
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's count and relative term frequency per document."""
    return words.term_frequency(read_review_documents(spark, data_dir))


def word_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's document frequency and IDF, using both floating-point and integer division."""
    return words.term_idf(read_review_documents(spark, data_dir))


def word_tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's corpus-level TF-IDF, using both mean term frequency and the legacy last-document rule."""
    return words.term_tfidf(read_review_documents(spark, data_dir))


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per document by TF-IDF."""
    return words.document_keywords(read_review_documents(spark, data_dir))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's term counts hashed into 15,000 buckets, one row per non-empty bucket."""
    entries_df = explode_vector_entries(
        hashing_tf(read_review_documents(spark, data_dir)), "doc_id"
    )
    return entries_df.select(
        "doc_id", "bucket", col("value").cast("bigint").alias("occurrences")
    )


def hashed_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed TF-IDF vectors used by the clustering jobs, one row per non-empty bucket."""
    entries_df = explode_vector_entries(
        tfidf_vectors(read_review_documents(spark, data_dir)), "doc_id"
    )
    return entries_df.withColumnRenamed("value", "tfidf")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each review's ten nearest neighbors by TF-IDF cosine similarity."""
    return find_related(
        spark,
        table_path(data_dir, "review_texts"),
        NUM_RELATED_DOCUMENTS,
        new_scratch_path(spark, "related"),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words, overall and per star rating, for sizing the feature space."""
    return sketches.vocabulary_sizes(read_review_documents(spark, data_dir), "stars")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up roughly 0.1% or more of the corpus, with approximate counts."""
    return sketches.common_words(read_review_documents(spark, data_dir))

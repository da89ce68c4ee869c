"""Preprocessing pipeline that turns raw documents into token ids for a training data mix.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages process texts of any length without truncation and return an empty DataFrame for empty input.
Every stage except the last preserves its input columns, including extra columns of any name.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sparkmine.llm import bpe, queries
from sparkmine.llm.frames import store
from sparkmine.llm.mixing import assign_cyclic_weights, mix_sources
from sparkmine.llm.pii.detector import fit_detector, redact
from sparkmine.llm.pii.examples import generate_synthetic_examples
from sparkmine.llm.quality import drop_low_quality
from sparkmine.llm.simhash import drop_near_duplicates
from sparkmine.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Documents that fall exactly on
    an outlier threshold are kept.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of SimHash near-duplicates.

    Null and empty texts form one group. Duplicate rows are reduced to one, but rows with a null id are all kept.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column is present.

    All rows are kept, including duplicates. Null and empty texts are unchanged. Overlapping spans share one tag.
    """
    redacted = redact(docs, fit_detector(generate_synthetic_examples(spark)))
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source proportions. Copies keep their ``doc_id``.

    Texts with no words are dropped, a null source sorts last, and duplicate rows all get the same number of copies.
    """
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        max_copies=queries.MAX_COPIES,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, with digests for verifying the encode/decode round trip.

    Each input row produces one output row. Null and empty texts have no tokens. Upsampled copies are encoded once.
    """
    encoded = bpe.encode(
        docs.select("doc_id", "text"), queries.default_tokenizer_path(), round_trip=True
    )
    return encoded.select("doc_id", *queries.token_digest_columns(), "token_ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_dedup", deduplicate),
    ("pii_redaction", redact_personal_data),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def encoded_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the token counts and digests for each row of the stored ``encoded_corpus``."""
    return encoded_corpus(spark, sf_dir).drop("token_ids")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    encoded_corpus(build_session(), arguments.data_dir).write.parquet(arguments.output)

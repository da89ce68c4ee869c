"""Named queries that run the corpus operators on a directory of Parquet tables with production settings.

For operators that output text or files, the query returns counts and digests of that output.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_sum,
)

from sparkmine.functions.literals import typed_literal
from sparkmine.llm import bpe
from sparkmine.llm.collisions import CollisionSearch
from sparkmine.llm.embedding_dedup import group_similar_embeddings
from sparkmine.llm.frames import attach, fields
from sparkmine.llm.mixing import assign_cyclic_weights, plan_mix
from sparkmine.llm.pii.candidates import PII_TYPES
from sparkmine.llm.pii.detector import detect_pii, fit_detector
from sparkmine.llm.pii.examples import generate_synthetic_examples
from sparkmine.llm.quality import assess_quality
from sparkmine.llm.sharding import equal_weights, rendezvous_shard, write_shards
from sparkmine.llm.simhash import group_by_simhash
from sparkmine.llm.substring_dedup import remove_repeated_passages
from sparkmine.llm.token_counts import count_tokens
from sparkmine.llm.token_shards import TokenShards, write_token_shards
from sparkmine.llm.toxicity import fit_toxicity, score_toxicity
from sparkmine.llm.vector_codes import compress_vectors
from sparkmine.llm.whitening import fit_whitening, whiten
from sparkmine.llm.words import text_or_empty, split_words
from sparkmine.operators.joins import materialize_lookup_table
from sparkmine.parallelism import spread
from sparkmine.sources.filesystem import qualify_path
from sparkmine.sources.tables import table_path
from sparkmine.workspace import new_scratch_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_COSINE = 0.98
SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SHARDS = 40
LABEL_FOLDS = 5
WINDOW_WORDS = 20
CONTEXT_TOKENS = 1_024
TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer_path() -> str:
    """Return the path of the tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id``, ``embedding`` and ``label`` from the ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding", "label"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = group_by_simhash(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether deduplication keeps it."""
    return group_similar_embeddings(
        read_embeddings(spark, data_dir), CollisionSearch(MIN_COSINE)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it passes its language and source rules, and its outlier signals."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's validated PII, plus all spans that would be redacted."""
    detections = detect_pii(
        read_documents(spark, data_dir),
        fit_detector(generate_synthetic_examples(spark)),
    )
    validated_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(pii_type: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span["kind"] == pii_type))
            .cast("bigint")
            .alias(f"n_{pii_type}")
        )

    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(validated_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with cyclic source weights 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_copies=MAX_COPIES
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shards and return each one's location and its assignment if a shard were added."""
    docs = read_documents(spark, data_dir)
    return write_shards(
        docs, new_scratch_path(spark, "document-shards"), equal_weights(SHARDS)
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 16).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(col("doc_id"), equal_weights(SHARDS + 1)).alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained with one fifth of the labels held out."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % LABEL_FOLDS == 0
    train_labels = spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~is_held_out
    )
    model = fit_toxicity(read_documents(spark, data_dir), train_labels)
    return score_toxicity(_read_texts(spark, data_dir), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        expr(
            "array_join(transform(passages, p -> concat(p.start, ':', p.end)), ',') AS passages"
        ),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 20 or more words and return each document's word counts and a digest of its remaining words."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), WINDOW_WORDS
    )
    remaining_text = array_join(split_words(text_or_empty()), " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards in training order and return each slot's index entry and checksum status."""
    shards = _build_token_shards(spark, data_dir)
    stored_checksums = shards.checksums(spark).withColumnRenamed(
        "crc32", "stored_crc32"
    )
    return (
        shards.index(spark)
        .join(stored_checksums.hint("merge"), "slot", "full")
        .selectExpr(
            "slot",
            f"int(slot DIV {shards.sequences_per_shard}) AS shard",
            f"slot % {shards.sequences_per_shard} * {shards.stride} AS byte_offset",
            "sequence",
            "n_tokens",
            "array_join(doc_ids, ',', 'null') AS doc_ids",
            "stored_crc32",
            "stored_crc32 <=> crc32 AS intact",
        )
    )


def shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and return the CRC-32 of the bytes read back from each slot."""
    return _build_token_shards(spark, data_dir).checksums(spark)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return bpe.encode(
        _read_texts(spark, data_dir), default_tokenizer_path(), round_trip=True
    ).select("doc_id", *token_digest_columns())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and BPE token counts, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(
        read_documents(spark, data_dir).select("doc_id", "text"),
        default_tokenizer_path(),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 8-byte code in hex, its squared error, its label's total error, and a codebook digest."""
    compression = compress_vectors(read_embeddings(spark, data_dir))
    label_errors = materialize_lookup_table(
        compression.codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    serialized_codebooks = ",".join(
        map(str, compression.codebooks.entries.ravel().tolist())
    )
    return attach(
        compression.codes, label_errors, {"label": col("label")}, fields("label_error")
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's whitened coordinate along each of four principal components, with fit statistics.

    ``deviation`` is ``n ** 2`` times the squared distance from the mean of the ``n`` distinct points.
    """
    embeddings = read_embeddings(spark, data_dir)
    model = fit_whitening(embeddings)
    whitened = whiten(embeddings, model).withColumn(
        "deviation", model.centre.scaled_squared_distance()
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.centre.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        typed_literal(model.explained.tolist(), "array<double>")[col("place")].alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def token_digest_columns() -> list[Column]:
    """Build the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns from the output of a BPE round trip."""
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _build_token_shards(spark: SparkSession, data_dir: str) -> TokenShards:
    path = qualify_path(spark, new_scratch_path(spark, "token-shards"))
    return write_token_shards(
        read_documents(spark, data_dir), path, default_tokenizer_path()
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_documents(spark, data_dir).select("doc_id", "text"), "doc_id")


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``, sorted by start offset and then by PII type."""

    def to_sortable_struct(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            span["start"],
            array_position(lit(list(PII_TYPES)), span["kind"]),
            label.alias("label"),
        )

    return array_join(sort_array(transform(spans, to_sortable_struct))["label"], ",")

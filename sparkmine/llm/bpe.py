"""Byte-level BPE encoding and decoding, using tree concatenation to encode texts of any length.

A long text is split into leaves regardless of word boundaries, since it may have none, and the leaves are encoded in
parallel across the cluster. The encodings are then merged pairwise up a binary tree. Only tokens near a boundary can
be wrong, so a window around it is re-encoded and widened until its margins match the tokens of both halves.

This is sufficient because a token sequence is the BPE encoding of its text if each adjacent token pair is the BPE
encoding of its own text, and because the pre-tokenization rules look only a few characters to either side.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    unhex,
)

from sparkmine.llm.byte_bpe import ByteBpe, load_tokenizer
from sparkmine.llm.frames import attach, with_derived_columns, fields
from sparkmine.llm.words import lean_chunks, valid_utf8_text, text_or_empty

LEAF_CHARS = 32_768

# Bytes of context that determine whether the pre-tokenizer splits at a position, excluding special tokens.
_SPLIT_CONTEXT_BYTES = 24
_DECODE_BATCH_SIZE = 256
_CACHED_WORDS = 300_000


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    round_trip: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, a ``decoded`` column with the ids decoded back to text.

    The ids match the tokenizer's ``encode`` without added special tokens, padding or truncation. Null and empty texts
    have no tokens. Each input row produces one output row, including duplicates, and ``doc_id`` is not used. Only
    texts longer than ``leaf_chars`` bytes are shuffled. Identical long texts are encoded once, as are duplicates
    within a batch.
    """
    create_encoder = ByteBpe.shared(
        docs.sparkSession, load_tokenizer(tokenizer_path), _CACHED_WORDS
    )
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )
    result_schema = ", ".join(map(" ".join, output_types.items()))

    def build_result(bpe: ByteBpe, ids: pa.ListArray) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [ids, _decode_in_batches(bpe, ids)] if round_trip else [ids],
            list(output_types),
        )

    @arrow_udf(result_schema)
    def encode_short_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = create_encoder()
        for texts in (
            chunk.dictionary_encode()
            for batch in batches
            for chunk in lean_chunks(batch)
        ):
            yield build_result(bpe, bpe.encode(texts.dictionary)).take(texts.indices)

    @arrow_udf("array<int>")
    def encode_leaf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            create_encoder().encode, chain.from_iterable(map(lean_chunks, batches))
        )

    @arrow_udf(result_schema)
    def merge_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = create_encoder()
        for leaves in chain.from_iterable(batches):
            merged_ids = merge_leaf_encodings(
                bpe, [leaf.values.to_numpy() for leaf in leaves.values]
            )
            yield build_result(bpe, pa.array([merged_ids], pa.list_(pa.int32())))

    is_long = octet_length(text_or_empty()) > leaf_chars
    digest = unhex(sha2(text_or_empty(), 256))
    leaves = regexp_extract_all(valid_utf8_text(), lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    long_encodings = (
        docs.filter(is_long)
        .select(digest.alias("digest"), leaves.alias("leaves"))
        .select("digest", posexplode_outer("leaves").alias("place", "leaf"))
        .distinct()
        .select(
            "digest", struct("place", encode_leaf("leaf").alias("ids")).alias("leaf")
        )
        .groupBy("digest")
        .agg(sort_array(collect_list("leaf"))["ids"].alias("leaves"))
        .select("digest", merge_leaves("leaves").alias("result"))
        .select("digest", "result.*")
    )
    long_docs = attach(
        docs.filter(is_long),
        long_encodings.hint("merge"),
        {"digest": digest},
        fields(*output_types),
    )
    return with_derived_columns(
        docs.filter(~is_long),
        encode_short_texts(valid_utf8_text()),
        fields(*output_types),
    ).union(long_docs)


def decode(encoded_docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special tokens.

    As in the tokenizer, unknown ids are skipped and invalid UTF-8 becomes U+FFFD. Null is treated as no tokens.
    """
    create_encoder = ByteBpe.shared(
        encoded_docs.sparkSession, load_tokenizer(tokenizer_path)
    )

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = create_encoder()
        return (_decode_in_batches(bpe, ids) for ids in batches)

    return encoded_docs.withColumn("decoded", decode_ids("token_ids"))


def merge_leaf_encodings(bpe: ByteBpe, leaves: list[np.ndarray]) -> np.ndarray:
    """Merge the independently encoded, consecutive leaves of a text into the token ids of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return _merge_at_boundary(
        bpe,
        merge_leaf_encodings(bpe, leaves[:middle]),
        merge_leaf_encodings(bpe, leaves[middle:]),
    )


def _merge_at_boundary(bpe: ByteBpe, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Every token is at least one byte long, so this many tokens cover all the context that can affect a split.
    added_tokens = bpe.tokenizer.get_added_tokens_decoder().values()
    context_size = _SPLIT_CONTEXT_BYTES + max(
        (len(token.content.encode()) for token in added_tokens), default=0
    )
    margin = 2 * context_size
    radius = 4 * context_size
    while True:
        start = max(len(left) - radius, 0)
        end = min(radius, len(right))
        while start > 0 and not bpe.starts_character(left[start]):
            start -= 1
        while end < len(right) and not bpe.starts_character(right[end]):
            end += 1
        window = bpe.reencode(np.concatenate([left[start:], right[:end]]))
        left_matches = start == 0 or np.array_equal(
            window[:margin], left[start : start + margin]
        )
        right_matches = end == len(right) or np.array_equal(
            window[-margin:], right[end - margin : end]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window, right[end:]])
        radius *= 2


def _decode_in_batches(bpe: ByteBpe, ids: pa.ListArray) -> pa.Array:
    starts = range(0, len(ids), _DECODE_BATCH_SIZE)
    return pa.concat_arrays(
        [bpe.decode(ids[start : start + _DECODE_BATCH_SIZE]) for start in starts]
    )

"""Count tokens per document using a two-tier, map-side lookup.

A text's token count is the sum over its pre-tokens, and a small set of pre-tokens accounts for most of any corpus. The
first tier is a broadcast hash table of token counts for the frequent pre-tokens. Misses fall back to the second tier, a
cache in each Python worker, and only cache misses are encoded. Neither texts nor pre-tokens are ever shuffled.

Finding the frequent pre-tokens also needs no shuffle. Each task builds a fixed-size Misra-Gries summary, and the
materialized summaries are combined in a multi-way merge (Agarwal et al., PODS 2012). Both tiers are only an
optimization: the counts are exact regardless of their contents.
"""

import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from sparkmine.llm.byte_bpe import load_tokenizer
from sparkmine.llm.frames import store
from sparkmine.llm.pre_tokens import (
    LengthCache,
    LengthTable,
    PreTokenSplitter,
    fits_key,
)
from sparkmine.llm.words import chunks, valid_utf8_text, text_or_empty
from sparkmine.parallelism import share

TABLE_ENTRIES = 1 << 17
CACHE_BYTES = 48 << 20
SUMMARIES_PER_MERGE = 64

_PRE_TOKENS_PER_CALL = 256
_CHUNK_BYTES = 1 << 20
_SUMMARY_SCHEMA = "pre_token string, count bigint"


def frequent_pre_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    entries: int = TABLE_ENTRIES,
    fan_in: int = SUMMARIES_PER_MERGE,
) -> DataFrame:
    """Return up to ``entries`` rows, each with a frequent ``pre_token`` and a lower bound on its ``count``.

    The result is guaranteed to include every short pre-token with a relative frequency above ``1 / entries``.
    ``entries`` also limits the size of each task's summary. Each task merges ``fan_in`` summaries at a time.
    """
    if entries < 0 or fan_in < 2:
        raise ValueError(
            "A table cannot have fewer than no entries, and a merge takes at least two summaries"
        )
    broadcast_counter = share(
        docs.sparkSession, TokenCounter(load_tokenizer(tokenizer_path))
    )

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][chunk] for batch in batches for chunk in chunks(batch["text"])
        ):
            pre_tokens, counts = (
                broadcast_counter.value.split(texts)[0].values.value_counts().flatten()
            )
            yield pa.record_batch({"pre_token": pre_tokens, "count": counts}).filter(
                fits_key(pre_tokens)
            )

    texts_df = docs.select(valid_utf8_text().alias("text"))
    return _merge_summaries(
        texts_df.mapInArrow(
            lambda batches: _summarize_heavy_hitters(
                entries, count_pre_tokens(batches)
            ),
            _SUMMARY_SCHEMA,
        ),
        entries,
        fan_in,
    )


def build_length_table(
    frequent_df: DataFrame, tokenizer_path: str, entries: int = TABLE_ENTRIES
) -> LengthTable:
    """Build the first-tier lookup table from one ``frequent_pre_tokens`` result or a union of several.

    Larger inputs are merged down to at most ``entries`` rows before being collected, which gives at most 4.5 MB with
    the default. Token counts are computed here, so saved pre-tokens remain usable when the tokenizer changes.
    """
    if frequent_df.count() > entries:
        frequent_df = _merge_summaries(
            frequent_df.select("pre_token", "count"), entries, SUMMARIES_PER_MERGE
        )
    totals = frequent_df.toArrow().group_by("pre_token").aggregate([("count", "sum")])
    sorted_pre_tokens = totals.sort_by([("count_sum", "descending")])[
        "pre_token"
    ].combine_chunks()
    return LengthTable.of(
        sorted_pre_tokens,
        _encoded_lengths(load_tokenizer(tokenizer_path), sorted_pre_tokens.to_pylist()),
    )


def build_length_table_from_docs(
    docs: DataFrame,
    tokenizer_path: str,
    entries: int = TABLE_ENTRIES,
    fan_in: int = SUMMARIES_PER_MERGE,
) -> LengthTable:
    """Run ``frequent_pre_tokens`` on ``docs`` and pass the result to ``build_length_table``."""
    return build_length_table(
        frequent_pre_tokens(docs, tokenizer_path, entries, fan_in),
        tokenizer_path,
        entries,
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table: LengthTable | None = None,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, counting without added special tokens, padding or truncation.

    A special token that appears literally in a text counts as one token. Null and empty texts count as 0, invalid UTF-8
    is encoded as U+FFFD, and there is no limit on text length. Every input row is preserved, including duplicates.

    If ``table`` is omitted, it is built from ``docs``, which costs an extra scan. To skip that scan, or to process a
    streaming DataFrame, pass a ``build_length_table`` result for a similar corpus and the same tokenizer.
    """
    table = (
        build_length_table_from_docs(docs, tokenizer_path) if table is None else table
    )
    # The cache is part of the broadcast value, so it is reused across tasks.
    broadcast_counter = share(
        docs.sparkSession,
        TokenCounter(load_tokenizer(tokenizer_path), table, cache_bytes),
    )

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_counter.value.count(texts[chunk])
                    for chunk in chunks(texts, _CHUNK_BYTES)
                ]
            )
        )

    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens_udf(valid_utf8_text())}
    )


class TokenCounter:
    """Per-worker token counter with a two-tier lookup. ``encoded`` counts the pre-tokens that missed both tiers."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        table: LengthTable | None = None,
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self.encoded = 0
        self._tokenizer = tokenizer
        self._splitter = PreTokenSplitter(tokenizer)
        self._cache_bytes = cache_bytes
        self._table = table or LengthTable(0)
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special_pattern = (
            "|".join(map(re.escape, reversed(special_tokens))) or r"[^\s\S]"
        )

    def split(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the pre-tokens and the number of special tokens for each text."""
        spans = pc.split_pattern_regex(texts.cast(pa.string()), self._special_pattern)
        span_pre_tokens = self._splitter.split(spans.values)
        text_pre_tokens = pa.ListArray.from_arrays(
            span_pre_tokens.offsets.take(spans.offsets), span_pre_tokens.values
        )
        return text_pre_tokens, spans.value_lengths().to_numpy() - 1

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null, valid UTF-8."""
        pre_tokens, special_counts = self.split(texts)
        lengths = self._table.get(pre_tokens.values)
        miss_indices = np.flatnonzero(lengths == 0)
        misses = pre_tokens.values.take(miss_indices).dictionary_encode()
        lengths[miss_indices] = self._cached_lengths(misses.dictionary)[
            misses.indices.to_numpy()
        ]
        return (
            np.diff(np.append(0, np.cumsum(lengths))[pre_tokens.offsets])
            + special_counts
        )

    @cached_property
    def _cache(self) -> LengthCache:
        return LengthCache(self._cache_bytes)

    def _cached_lengths(self, distinct_pre_tokens: pa.Array) -> np.ndarray:
        lengths = self._cache.get(distinct_pre_tokens)
        is_miss = lengths == 0
        misses = distinct_pre_tokens.filter(is_miss)
        lengths[is_miss] = _encoded_lengths(self._tokenizer, misses.to_pylist())
        self._cache.add(misses, lengths[is_miss])
        self.encoded += len(misses)
        return lengths


def _encoded_lengths(tokenizer: Tokenizer, pre_tokens: list[str]) -> np.ndarray:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    batches = (
        pre_tokens[i : i + _PRE_TOKENS_PER_CALL]
        for i in range(0, len(pre_tokens), _PRE_TOKENS_PER_CALL)
    )
    word_ids = (
        tokenizer.encode(batch, is_pretokenized=True, add_special_tokens=False).word_ids
        for batch in batches
    )
    return np.fromiter(
        chain.from_iterable(map(np.bincount, word_ids)), np.int64, len(pre_tokens)
    )


def _merge_summaries(summaries_df: DataFrame, entries: int, fan_in: int) -> DataFrame:
    while (
        row_count := (
            summaries_df := store(summaries_df, "frequent-pre-tokens")
        ).count()
    ) > entries:
        coalesced_df = summaries_df.coalesce(
            math.ceil(row_count / (fan_in * max(entries, 1)))
        )
        summaries_df = coalesced_df.mapInArrow(
            partial(_summarize_heavy_hitters, entries), _SUMMARY_SCHEMA
        )
    return summaries_df


def _summarize_heavy_hitters(
    entries: int, tallies: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge counts into a Misra-Gries summary. Above ``entries`` rows, subtract the largest evicted count from all."""
    summary: list[pa.RecordBatch] = []
    for batch in tallies:
        grouped = pa.Table.from_batches([*summary, batch]).group_by(
            "pre_token", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        counts = totals["count_sum"].to_numpy()
        if len(counts) > entries:
            counts = counts - np.partition(counts, -entries - 1)[-entries - 1]
        summary = (
            pa.table([totals["pre_token"], counts], schema=batch.schema)
            .filter(counts > 0)
            .to_batches()
        )
    yield from summary

"""Tests for token counts against the reference tokenizer, and for the length table and cache that avoid re-encoding."""

import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from sparkmine.llm import queries
from sparkmine.llm.pre_tokens import MAX_KEY_BYTES, LengthTable, PreTokenSplitter
from sparkmine.llm.token_counts import (
    TokenCounter,
    count_tokens,
    build_length_table_from_docs,
    frequent_pre_tokens,
    build_length_table,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    documents,
    generated,
    numbered,
    prose,
    run_as_stream,
    with_conflicting_columns,
)
from tests.support import data_dir, get_physical_plan, collect_sorted_rows

# Synthetic fragments whose combinations cover every kind of pre-token boundary.
TEXT_FRAGMENTS = [
    *"' s t re ve m ll d l S a é 日 7 ٣ ½ ! 😀 ́ ​ <|endoftext|> <|endof text|> \x00".split(
        " "
    ),
    *" \n\t\r\x1c\x85\xa0 　",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.default_tokenizer_path())


def reference_token_count(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def reference_pre_tokens(tokenizer: Tokenizer, text: str) -> list[str]:
    return [
        text[start:end]
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_splits_and_counts_match_tokenizer_on_arbitrary_text(tokenizer, texts):
    assert PreTokenSplitter(tokenizer).split(pa.array(texts)).to_pylist() == [
        reference_pre_tokens(tokenizer, text) for text in texts
    ]
    assert TokenCounter(tokenizer).count(pa.array(texts)).tolist() == [
        reference_token_count(tokenizer, text) for text in texts
    ]


def test_counts_match_tokenizer_on_all_fragment_triples(tokenizer):
    texts = [
        a + b + c
        for a in TEXT_FRAGMENTS
        for b in TEXT_FRAGMENTS
        for c in TEXT_FRAGMENTS
    ]
    assert TokenCounter(tokenizer).count(pa.array(texts)).tolist() == [
        reference_token_count(tokenizer, text) for text in texts
    ]


def test_length_table_matches_only_stored_keys():
    stored_keys = [
        "a",
        "a\x00",
        "x" * 8,
        "x" * MAX_KEY_BYTES,
        *(f" w{i}" for i in range(4_092)),
    ]
    missing_keys = [
        "a\x00\x00",
        "x" * 9,
        "x" * 16,
        "x" * 271,
        *(f" v{i}" for i in range(4_000)),
    ]
    lengths = np.arange(len(stored_keys)) % 15 + 1
    table = LengthTable.of(pa.array(stored_keys), lengths)
    assert (
        table.get(pa.array(missing_keys + stored_keys)).tolist()
        == [0] * len(missing_keys) + lengths.tolist()
    )
    assert table.keys.nbytes + table.lengths.nbytes == 34 * len(stored_keys)


def test_encodes_only_on_table_and_cache_miss(tokenizer):
    counter = TokenCounter(tokenizer, LengthTable.of(pa.array([" the"]), np.array([1])))
    counter.count(pa.array([" the quokka the quokka", " the numbat"]))
    counter.count(pa.array([" numbat the quokka"]))
    assert counter.encoded == 2


@pytest.mark.parametrize("stem", [" ", " 1234567890123456"], ids=["short", "long"])
@pytest.mark.parametrize(("cache_bytes", "encoded"), [(1 << 20, 50), (500, 100)])
def test_cache_avoids_reencoding_until_full(tokenizer, stem, cache_bytes, encoded):
    counter = TokenCounter(tokenizer, cache_bytes=cache_bytes)
    texts = [f"{stem}{i}" for i in range(50)] * 2
    assert [counter.count(pa.array([text]))[0] for text in texts] == [
        reference_token_count(tokenizer, text) for text in texts
    ]
    assert counter.encoded == encoded


def test_merged_summaries_keep_every_frequent_pre_token(spark, tokenizer):
    texts = [
        f"{prose(seed, 40)} the cat and the hat{' local' * 30 * (seed < 5)}"
        for seed in range(90)
    ]
    table = build_length_table_from_docs(
        documents(spark, numbered(texts), 9),
        queries.default_tokenizer_path(),
        entries=64,
        fan_in=2,
    )
    counts = Counter(
        pre_token
        for text in texts
        for pre_token in reference_pre_tokens(tokenizer, text)
    )
    frequent = [
        pre_token for pre_token, count in counts.items() if 64 * count > counts.total()
    ]
    assert {" the", " cat", " local"} <= set(frequent) and table.size <= 64
    assert table.get(pa.array(frequent)).tolist() == [
        reference_token_count(tokenizer, pre_token) for pre_token in frequent
    ]


@pytest.mark.parametrize("entries", [0, 1_000])
def test_edge_case_and_duplicate_row_counts_are_independent_of_table_and_cache_size(
    spark, tokenizer, entries
):
    rows = numbered(EDGE_CASE_TEXTS) + [(None, "no id", None, None)] * 2
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens", "pre_token")
    path = queries.default_tokenizer_path()
    counts_df = count_tokens(
        docs,
        path,
        build_length_table_from_docs(docs, path, entries),
        cache_bytes=entries,
    )
    expected = [
        (doc_id, len((text or "").encode()), reference_token_count(tokenizer, text))
        for doc_id, text, *_ in rows
    ]
    assert Counter(
        collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens")
    ) == Counter(expected)
    assert_conflicting_columns_unchanged(counts_df, "pre_token")


def test_counts_stream_with_pre_tokens_saved_from_two_corpora_and_different_tokenizer(
    spark, tokenizer, tmp_path
):
    corpora = [
        [prose(seed, 60) + f" {word}" * 40 for seed in range(5)]
        for word in ("quokka", "numbat")
    ]
    for texts in corpora:
        frequent_df = frequent_pre_tokens(
            documents(spark, numbered(texts)), queries.default_tokenizer_path()
        )
        frequent_df.write.parquet(f"{tmp_path}/frequent", mode="append")
    config = json.loads(tokenizer.to_str())
    path = f"{tmp_path}/fewer-merges.json"
    config["model"]["merges"] = config["model"]["merges"][:20]
    small_tokenizer = Tokenizer.from_str(json.dumps(config))
    small_tokenizer.save(path)

    table = build_length_table(
        spark.read.parquet(f"{tmp_path}/frequent"), path, entries=16
    )
    words = [" quokka", " numbat"]
    assert table.size <= 16 and reference_token_count(
        small_tokenizer, " numbat"
    ) > reference_token_count(tokenizer, " numbat")
    assert table.get(pa.array(words)).tolist() == [
        reference_token_count(small_tokenizer, word) for word in words
    ]
    texts = [*corpora[0], *corpora[1], None, ""]
    counts_df = run_as_stream(
        documents(spark, numbered(texts)),
        lambda stream: count_tokens(stream, path, table),
        tmp_path,
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (n, reference_token_count(small_tokenizer, text))
        for n, text in enumerate(texts)
    ]


def test_invalid_utf8_counts_as_replacement_characters(spark, tokenizer):
    # Deliberately corrupted for the test.
    docs = spark.range(1).select(lit(b"bad \xff byte").cast("string").alias("text"))
    counts_df = count_tokens(docs, queries.default_tokenizer_path())
    assert collect_sorted_rows(counts_df, "n_bytes", "n_tokens") == [
        (10, reference_token_count(tokenizer, "bad � byte"))
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            count_tokens(documents(spark, []), queries.default_tokenizer_path()),
            "doc_id",
            "n_tokens",
        )
        == []
    )


def test_query_matches_tokenizer_without_shuffle(spark, tokenizer):
    counts_df = queries.token_counts(spark, data_dir("sf0.01"))
    sizes = (
        (
            d["doc_id"],
            len(d["text"].encode()),
            reference_token_count(tokenizer, d["text"]),
        )
        for d in generated("documents")
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (*row, row[2] > 1_024) for row in sizes
    )
    assert "Exchange" not in get_physical_plan(counts_df)

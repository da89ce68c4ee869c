"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkmine.llm import bpe, byte_bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    documents,
    generated,
    numbered,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows

# Fragments that exercise the boundary cases of the pre-tokenization rules.
TEXT_FRAGMENTS = [
    *" \n\t\r'sa1.é日😀\xa0\u2003\u3000\x85\x1c\u1680\u205f’",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return byte_bpe.ByteBpe(tokenizer, byte_bpe.get_token_bytes(tokenizer))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=8,
    )
)
def test_per_word_encoding_matches_reference_and_round_trips(tokenizer, encoder, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_token_ids(tokenizer, text) for text in texts]
    assert encoder.decode(ids).to_pylist() == texts


def test_encoding_matches_reference_when_cache_is_full(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_CACHED_WORDS", 3)
    for text in ("one two three four five", "five four six one", "six two seven"):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(tokenizer, text)
        ]


@pytest.mark.parametrize(
    "alphabet",
    [
        TEXT_FRAGMENTS,
        "a",
        "ab",
        " ",
        "\n ",
        "=-",
        "0123456789",
        "日本語😀",
        "'s",
        TEXT_FRAGMENTS[-2:],
    ],
)
def test_merged_leaf_encodings_match_full_encoding_for_any_split(
    tokenizer, encoder, alphabet
):
    rng = random.Random(11)
    for num_leaves in (2, 2, 3, 5, 9, 150):
        text = "".join(
            fragment * rng.choice([1, 1, 1, 2, 3, 40])
            for fragment in rng.choices(alphabet, k=600)
        )
        offsets = [
            0,
            *sorted(rng.sample(range(1, len(text)), num_leaves - 1)),
            len(text),
        ]
        leaf_encodings = [
            np.array(reference_token_ids(tokenizer, text[start:end]), np.int32)
            for start, end in zip(offsets, offsets[1:])
        ]
        assert bpe.merge_leaf_encodings(
            encoder, leaf_encodings
        ).tolist() == reference_token_ids(tokenizer, text)


def test_round_trip_matches_reference_on_generated_documents(spark, tokenizer):
    def compute_digests(text):
        ids = reference_token_ids(tokenizer, text)
        values = (
            ",".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in values
        )

    expected = sorted(
        (doc["doc_id"], *compute_digests(doc["text"])) for doc in generated("documents")
    )
    assert (
        collect_sorted_rows(queries.bpe_round_trip(spark, data_dir("sf0.01")))
        == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_encodes_edge_case_and_duplicate_rows(spark, tokenizer):
    rows = (
        numbered([*EDGE_CASE_TEXTS, "a😀" * 9_000])
        + [(None, "é " * 2_000, None, None)] * 2
    )
    docs = with_conflicting_columns(documents(spark, rows), "token_ids")
    encoded = bpe.encode(
        docs, queries.default_tokenizer_path(), round_trip=True, leaf_chars=3_001
    )
    expected = {
        doc_id: (doc_id, reference_token_ids(tokenizer, text), text or "")
        for doc_id, text, *_ in rows
    }
    actual = collect_sorted_rows(encoded, "doc_id", "token_ids", "decoded")
    assert actual == [
        expected[doc_id] for doc_id in (None, None, *range(len(rows) - 2))
    ]
    assert_conflicting_columns_unchanged(encoded)


def test_replaces_invalid_utf8(spark):
    docs = spark.sql("SELECT string(X'61FF20E697') AS text")
    assert (
        bpe.encode(docs, queries.default_tokenizer_path(), round_trip=True)
        .first()
        .decoded
        == "a\ufffd \ufffd"
    )


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer):
    rng = random.Random(12)
    id_lists = [
        [],
        [50_256, 99_999],
        *(
            rng.choices([*range(94, 256), *range(50_250, 50_260)], k=12)
            for _ in range(600)
        ),
    ]
    table = pa.table(
        {"n": range(len(id_lists) + 2), "token_ids": [*id_lists, None, [None, -1, 64]]}
    )
    decoded = bpe.decode(spark.createDataFrame(table), queries.default_tokenizer_path())
    expected = [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert collect_sorted_rows(decoded, "n", "decoded") == list(enumerate(expected))


def test_load_tokenizer_disables_truncation_and_rejects_non_byte_level(
    tokenizer, tmp_path
):
    truncation = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
        "direction": "Right",
    }
    (tmp_path / "short.json").write_text(
        json.dumps(json.loads(tokenizer.to_str()) | {"truncation": truncation})
    )
    assert (
        len(byte_bpe.load_tokenizer(str(tmp_path / "short.json")).encode("a b c d").ids)
        == 4
    )
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )

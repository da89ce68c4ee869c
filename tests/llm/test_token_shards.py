"""Tests for token shards: the permutation, a lossless write/read round trip, and resumed reads."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkmine.llm import queries
from sparkmine.llm.feistel import FeistelPermutation
from sparkmine.llm.token_shards import (
    TokenShards,
    to_arrow_uri,
    write_shard,
    write_token_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generated,
    numbered,
    prose,
    with_conflicting_columns,
)
from tests.support import data_dir

SHARD_LAYOUT = {"sequence_length": 64, "sequences_per_shard": 500}
TEXTS = [*EDGE_CASE_TEXTS, *(prose(n, n) for n in range(1, 150))]
ROWS = numbered(TEXTS) + [(None, "a repeated row", None, None)] * 3


def read_all(shards, start=0, stop=None):
    return np.concatenate(list(shards.read(start, stop)))


def reference_slot(index, size, key):
    """Permute one index with a pure-Python Feistel network with cycle-walking."""
    half_modulus = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, half_modulus)
        for round_no in range(8):
            mixed = (right + xxhash.xxh64_intdigest(key.encode(), round_no)) % 2**64
            for shift, factor in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ):
                mixed = (mixed ^ mixed >> shift) * factor % 2**64
            left, right = right, left ^ mixed % half_modulus
        if (index := right * half_modulus + left) < size:
            return index


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "shards")
    return write_token_shards(
        with_conflicting_columns(documents(spark, ROWS)),
        path,
        queries.default_tokenizer_path(),
        **SHARD_LAYOUT,
    )


@given(st.integers(0, 1_100), st.text(max_size=5))
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = FeistelPermutation(size, key)
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.inverse(slots).tolist() == list(range(size))


def test_permutation_mixes_well_for_small_and_large_domains():
    indices = np.arange(20_000)
    for size in (len(indices), 3 * 10**13):
        slots, other_slots = (
            FeistelPermutation(size, key).forward(indices) for key in "ab"
        )
        assert slots.max() < size and slots.mean() == pytest.approx(size / 2, rel=0.02)
        assert (
            np.abs(
                np.corrcoef([slots, indices, other_slots, np.roll(slots, 1)])[0, 1:]
            ).max()
            < 0.03
        )
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a").forward(np.array([5]))


def test_shards_contain_every_document_exactly_once(spark, shards):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    sequences = read_all(TokenShards.open(shards.path))
    index = shards.index(spark).orderBy("sequence").collect()
    assert [row.slot for row in index] == [
        reference_slot(i, len(sequences), shards.key) for i in range(len(sequences))
    ]
    recovered_docs, pending_tokens = [], []
    for row in index:
        assert row.crc32 == zlib.crc32(sequences[row.slot])
        assert (sequences[row.slot, row.n_tokens :] == shards.separator_id).all()
        doc_ids = iter(row.doc_ids)
        for token in sequences[row.slot, : row.n_tokens].tolist():
            pending_tokens.append(token)
            if token == shards.separator_id:
                recovered_docs.append((next(doc_ids), tuple(pending_tokens[:-1])))
                pending_tokens = []
        assert len(list(doc_ids)) == bool(pending_tokens)
    assert Counter(recovered_docs) == Counter(
        (row[0], tuple(tokenizer.encode(row[1] or "").ids)) for row in ROWS
    )


def test_stride_is_fixed_and_reads_resume_at_any_slot(shards):
    files = sorted(Path(shards.path).glob("shard-*.bin"))
    assert len(files) == shards.shard_count > 6
    assert {file.stat().st_size for file in files[:-1]} == {500 * 64 * 2}
    all_sequences = np.frombuffer(
        b"".join(file.read_bytes() for file in files), "<u2"
    ).reshape(-1, 64)
    for start, stop in (
        (0, None),
        (499, 501),
        (500, 10**9),
        (1_234, 2_600),
        (shards.sequences - 1, None),
    ):
        assert np.array_equal(read_all(shards, start, stop), all_sequences[start:stop])
    assert not list(shards.read(shards.sequences))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sequence_order_depends_only_on_key(spark, configure, shards, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    docs = documents(spark, ROWS[::-1], 5)
    output_dir = f"file:{tmp_path}/new 100% shards"
    other_shards = write_token_shards(
        docs,
        output_dir,
        queries.default_tokenizer_path(),
        "other",
        waves=1,
        **SHARD_LAYOUT,
    )
    assert not np.array_equal(read_all(other_shards), read_all(shards))
    unshuffled = (
        read_all(s)[
            FeistelPermutation(s.sequences, s.key).forward(np.arange(s.sequences))
        ]
        for s in (shards, other_shards)
    )
    assert np.array_equal(*unshuffled)
    with pytest.raises(FileExistsError):
        write_token_shards(docs, shards.path, queries.default_tokenizer_path())


def test_converts_spark_paths_to_arrow_uris():
    assert to_arrow_uri("s3a://corpus/epoch 0") == "s3://corpus/epoch%200"
    assert to_arrow_uri("hdfs://namenode:8020/a#b") == "hdfs://namenode:8020/a%23b"


def test_interrupted_write_keeps_existing_shard_and_leaves_no_temp_files(tmp_path):
    layout = TokenShards(
        str(tmp_path), 2, 1, sequences_per_shard=5, dtype="<u2", separator_id=0, key=""
    )
    batches = [
        pa.record_batch({"slot": [slot], "tokens": [tokens]})
        for slot, tokens in enumerate([b"ab", b"cd"])
    ]
    assert len(list(write_shard(layout, iter(batches)))) == 2
    with pytest.raises(OSError, match="lacks 1"):
        list(write_shard(layout, iter(batches[:1])))
    cancelled_write = write_shard(layout, iter(batches))
    next(cancelled_write)
    cancelled_write.close()
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "shard-0000000.bin": b"abcd"
    }


def test_shard_queries_on_generated_documents(spark):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    docs = generated("documents", "sf0.001")
    slots = queries.training_shards(spark, data_dir("sf0.001")).collect()
    assert sorted(row.slot for row in slots) == list(range(len(slots)))
    assert all(row.intact and row.byte_offset == 4_096 * row.slot for row in slots)
    checksums = queries.shard_checksums(spark, data_dir("sf0.001"))
    assert dict(checksums.collect()) == {row.slot: row.stored_crc32 for row in slots}
    assert sum(row.n_tokens for row in slots) == sum(
        len(tokenizer.encode(doc["text"]).ids) + 1 for doc in docs
    )
    assert {int(n) for row in slots for n in row.doc_ids.split(",")} == {
        doc["doc_id"] for doc in docs
    }

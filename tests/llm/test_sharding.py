"""Tests for rendezvous sharding: key distribution, resharding and output files."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, nullifzero

from sparkmine.llm import queries
from sparkmine.llm.sharding import (
    equal_weights,
    read_shards,
    rendezvous_shard,
    resharding_moves,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    collect_by_id,
    documents,
    generated,
    numbered,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows

NUM_KEYS = 60_000


def assert_contiguous_slots_in_key_order(rows):
    rows_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        keys = [-1 if row.doc_id is None else row.doc_id for row in shard_rows]
        assert keys == sorted(keys)


def reference_shard(key, weights):
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)
    uniform_hashes = {
        n: ((xxhash.xxh64_intdigest(n.to_bytes(4, "little"), seed) >> 12) + 0.5) / 2**52
        for n in weights
    }
    return max(
        (math.log(uniform_hashes[shard]) / weight, shard)
        for shard, weight in weights.items()
    )[1]


@pytest.mark.parametrize(
    "weights",
    [equal_weights(40), {3: 1.0, 7: 2.5, 9: 0.5}, {1: math.inf, 2: math.inf, 5: 1.0}],
)
def test_selects_highest_score_and_breaks_ties_by_higher_shard_id(spark, weights):
    keys_df = spark.range(-500, 500).select(nullifzero("id").alias("key"))
    assignments = collect_sorted_rows(
        keys_df.withColumn("shard", rendezvous_shard(col("key"), weights))
    )
    assert assignments == [
        (key, reference_shard(key, weights)) for key, _ in assignments
    ]


def test_shards_generated_documents(spark):
    rows_by_id = collect_by_id(queries.rendezvous_shards(spark, data_dir("sf0.01")))
    texts = {doc["doc_id"]: doc["text"].encode() for doc in generated("documents")}
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row.size, row.text_crc32, row.law)
        for doc_id, row in rows_by_id.items()
    } == expected
    assert {row.shard for row in rows_by_id.values()} == set(range(40))
    assert {
        row.grown_shard for row in rows_by_id.values() if row.grown_shard != row.shard
    } == {40}
    assert_contiguous_slots_in_key_order(rows_by_id.values())


def test_shard_sizes_are_proportional_to_weights_regardless_of_key_type(spark):
    weights = {0: 1, 3: 2.5, 4: 0, 9: 6.5}
    shard_cols = (
        rendezvous_shard(col("id").cast(key_type), weights)
        for key_type in ("int", "string")
    )
    counts = Counter(map(tuple, spark.range(NUM_KEYS).select(*shard_cols).collect()))
    assert counts == pytest.approx(
        {(shard, shard): NUM_KEYS * w / 10 for shard, w in weights.items() if w},
        rel=0.04,
    )


@pytest.mark.parametrize(
    "change, side, share",
    [
        ({10: 1.0}, "shard", 1 / 11),
        ({3: 0.0}, "old_shard", 1 / 10),
        ({5: 3.0}, "shard", 3 / 12 - 1 / 10),
    ],
)
def test_resharding_minimizes_key_movement(spark, change, side, share):
    moves_df = resharding_moves(
        spark.range(NUM_KEYS), equal_weights(10), equal_weights(10) | change, "id"
    )
    assert dict(collect_sorted_rows(moves_df.groupBy(side).count())) == pytest.approx(
        dict.fromkeys(change, NUM_KEYS * share), rel=0.05
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_write_round_trips_edge_case_rows_and_splits_hot_key_across_tasks(
    spark, tmp_path
):
    rows = (
        numbered([*EDGE_CASE_TEXTS, *"abcdefgh"])
        + [(None, None, None, None)] * 2
        + [(5, "hot", None, None)] * 200
    )
    docs = with_conflicting_columns(documents(spark, rows, 6), "slot", "shard")
    written_df = write_shards(docs, str(tmp_path), equal_weights(3))
    assert Counter(
        collect_sorted_rows(written_df, "doc_id", "text", "lang", "source")
    ) == Counter(rows)
    assert_conflicting_columns_unchanged(written_df)
    assert_contiguous_slots_in_key_order(read_shards(spark, str(tmp_path)).collect())
    assert (
        max(row.rows for row in spark.read.parquet(f"{tmp_path}/manifest").collect())
        < 100
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, str(tmp_path), equal_weights(3))


@pytest.mark.parametrize(
    "weights", [{}, {0: 0.0}, {0: 1.0, 1: -1.0}, {0: float("nan")}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(col("id"), weights)

"""Tests for SimHash near-duplicate detection, checked against brute-force results."""

import itertools
import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash

from sparkmine.llm import queries
from sparkmine.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    group_by_simhash,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    collect_by_id,
    documents,
    generated,
    numbered,
    prose,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_arrow_table, data_dir, create_df, collect_sorted_rows


def plain_fingerprint(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_groups(fingerprints, max_distance=3):
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_generated_documents_and_edited_copies_match_brute_force(spark, tmp_path):
    texts = [doc["text"] for doc in generated("documents")]
    texts += [
        text + " edited" * num_edits for text in texts[:100] for num_edits in (1, 3, 6)
    ]
    pq.write_table(
        create_arrow_table(numbered(texts), DOCUMENTS_SCHEMA),
        tmp_path / "documents.parquet",
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    components = reference_groups(fingerprints)
    assert (
        len(set(components.values()))
        < len(set(fingerprints.values()))
        < len(components)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted_rows(queries.simhash_dedup(spark, str(tmp_path))) == expected


def test_handles_edge_case_texts_and_tied_bit_votes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "four words tie bits",
        "école école 😀😀 日本語 İı ß\x00\x01",
    ]
    rows_by_id = collect_by_id(
        group_by_simhash(
            with_conflicting_columns(documents(spark, numbered(texts)), "fingerprint")
        )
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in rows_by_id.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in rows_by_id.items()
    } == reference_groups(fingerprints)
    assert [
        rows_by_id[doc_id].component_id for doc_id in (0, 1, 2, len(EDGE_CASE_TEXTS))
    ] == [0, 0, 0, 4]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "tile_size, max_distance",
    [(4, 3), (100, 5), (20, 5)],
    ids=["four segments", "two segments", "scopes"],
)
def test_tiling_preserves_all_edges(spark, tile_size, max_distance):
    rng = random.Random(3)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    fingerprints = dict(zip(rng.sample(range(10_000), len(values)), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    result_df = group_fingerprints(
        create_df(spark, signed_rows, "doc_id bigint, fingerprint bigint"),
        max_distance,
        tile_size,
    )
    assert dict(
        collect_sorted_rows(result_df, "doc_id", "component_id")
    ) == reference_groups(fingerprints, max_distance)


def test_keeps_one_row_per_duplicate_group(spark):
    text, other_text = prose(1, 3_000), prose(2)
    rows = [
        (9, text),
        (4, text.upper()),
        (7, text + " more"),
        (5, other_text),
        (5, other_text),
        (None, other_text),
    ]
    rows += [(6, None), (8, "")]
    docs = with_conflicting_columns(
        documents(spark, [(*row, None, None) for row in rows]).select("text", "doc_id"),
        "kept",
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, other_text),
        (4, text.upper()),
        (5, other_text),
        (6, None),
    ]
    assert_conflicting_columns_unchanged(deduped_df, "kept")


def test_shuffles_only_candidate_duplicate_texts(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    deduped_df = drop_near_duplicates(queries.read_documents(spark, data_dir("sf0.01")))
    assert len(deduped_df.collect()) == len(
        {plain_fingerprint(doc["text"]) for doc in generated("documents")}
    )
    deduped_df.explain("formatted")
    shuffle_row_counts = [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
        )
    ]
    assert 0 < max(shuffle_row_counts) < 150

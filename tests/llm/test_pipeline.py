"""Tests for the corpus pipeline stages, including edge-case rows, and for all corpus queries on empty tables."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sparkmine.llm import queries
from sparkmine.workspace import write_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    numbered,
    prose,
    with_invalid_utf8,
    with_conflicting_columns,
)
from tests.support import data_dir

QUERIES = [
    queries.simhash_dedup,
    queries.embedding_dedup,
    queries.quality_rules,
    queries.personal_data,
    queries.source_mix,
    queries.rendezvous_shards,
    queries.toxicity_scores,
    queries.substring_dedup,
    queries.training_shards,
    queries.bpe_round_trip,
    queries.token_counts,
    corpus_pipeline.run,
]


def run_stages(spark, docs, output_dir):
    """Run the stages in order and return their outputs, writing each to `<output_dir>/<stage>/documents.parquet`."""
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            write_table(
                stage(spark, (outputs or [docs])[-1], ""),
                f"{output_dir}/{name}/documents.parquet",
            )
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return outputs


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    filtered_df, deduped_df, redacted_df, mixed_df, encoded_df = run_stages(
        spark, queries.read_documents(spark, input_dir), tmp_path
    )

    assert (
        collect_by_id(filtered_df).keys()
        == collect_by_id(queries.quality_rules(spark, input_dir).filter("kept")).keys()
    )
    before = collect_by_id(deduped_df)
    after = collect_by_id(redacted_df)
    simhash_rows = queries.simhash_dedup(spark, f"{tmp_path}/quality_rules").collect()
    assert (
        before.keys()
        == after.keys()
        == {row.component_id for row in simhash_rows}
        < collect_by_id(filtered_df).keys()
    )

    assert any("@" in row.text for row in before.values())
    assert not any(
        re.search(r"@|\d{3}", row.text) or row.n_chars != len(row.text)
        for row in after.values()
    )
    assert all(
        after[doc_id] == row
        for doc_id, row in before.items()
        if not re.search(r"\d\d|@", row.text)
    )

    plan_rows = queries.source_mix(spark, f"{tmp_path}/pii_redaction").collect()
    assert Counter(mixed_df.collect()) == Counter(
        {after[row.doc_id]: row.copies for row in plan_rows}
    )
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    expected = sorted(
        (row.doc_id, tokenizer.encode(row.text).ids) for row in mixed_df.collect()
    )
    assert sorted(encoded_df.select("doc_id", "token_ids").collect()) == expected


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    docs = documents(
        spark, numbered(EDGE_CASE_TEXTS) + [(50, prose(1), None, None)] * 2
    )
    docs = docs.union(
        with_invalid_utf8(documents(spark, [(None, prose(2), "en", None)], 1))
    )
    *_, encoded_df = run_stages(
        spark,
        with_conflicting_columns(docs, "kept", "spans", "size", "copies"),
        tmp_path,
    )
    assert Counter(row.doc_id for row in encoded_df.collect()) == {
        len(EDGE_CASE_TEXTS) - 1: 1,
        50: 3,
        None: 3,
    }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    for name in ("documents", "embeddings", "labels"):
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []

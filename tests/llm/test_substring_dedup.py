"""Tests for substring deduplication, checked against brute-force results."""

import random

import duckdb
import pytest

from sparkmine.llm import queries
from sparkmine.llm.queries_sql import TEXTS_WITHOUT_REPEATS
from sparkmine.llm.substring_dedup import remove_repeated_passages, repeated_intervals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    collect_by_id,
    documents,
    numbered,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal, data_dir, collect_sorted_rows


def reference_intervals(rows, window):
    seen, intervals_by_id = set(), {}
    for doc_id, text, *_ in sorted(rows):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                intervals = intervals_by_id.setdefault(doc_id, [])
                merged_start = (
                    intervals.pop()[0]
                    if intervals and intervals[-1][1] >= start
                    else start
                )
                intervals.append((merged_start, start + window))
            seen.add(ngram)
    return intervals_by_id


def test_generated_documents_match_reference_sql(spark):
    with duckdb.connect() as db:
        db.read_parquet(f"{data_dir('sf0.01')}/documents.parquet").create_view(
            "documents"
        )
        expected = db.sql(TEXTS_WITHOUT_REPEATS).to_arrow_table()
    assert_tables_equal(
        queries.substring_dedup(spark, data_dir("sf0.01")).toArrow(), expected
    )


@pytest.mark.parametrize(
    "window, bucket_bytes, max_fan_out, max_partitions",
    [(8, 1 << 20, 4_096, 99), (8, 1_500, 3, 99), (1, 4_000, 4, 99), (8, 100, 20, 3)],
)
def test_intervals_do_not_depend_on_partitioning_settings(
    spark, window, bucket_bytes, max_fan_out, max_partitions
):
    rng = random.Random(10)
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 98)]
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 200))), None, None)
        for doc_id in doc_ids
    ]
    rows += numbered([prose(1, 40)] * 50)
    result_df = repeated_intervals(
        documents(spark, rows, 4), window, bucket_bytes, max_fan_out, max_partitions
    )
    assert {
        doc_id: row.removed for doc_id, row in collect_by_id(result_df).items()
    } == reference_intervals(rows, window)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "a b c x d e f",
        "new\n a  b\tc\nd e f  end\n",
        "a b C",
        "p q p q p q p",
        "a a b c b c",
        "a b",
    ]
    result_df = remove_repeated_passages(
        documents(spark, numbered(texts)), window_words=3
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_words", "n_removed", "removed"
    ) == [
        (0, "a b c x d e f", 7, 0, []),
        (1, "new\n end\n", 8, 6, [(1, 7)]),
        (2, "a b C", 3, 0, []),
        (3, "p q ", 7, 5, [(2, 7)]),
        (4, "a b c", 6, 3, [(1, 4)]),
        (5, "a b", 2, 0, []),
    ]


def test_handles_edge_case_rows(spark):
    text = prose(2, 30)
    duplicate_rows = numbered(EDGE_CASE_TEXTS, 100)
    rows = (
        numbered(EDGE_CASE_TEXTS)
        + duplicate_rows
        + [(50, text, None, None)] * 2
        + [(None, text, None, None)]
    )
    rows += [(60, text, None, None)] * 2 + [(None, "another text", None, None)]
    rows += [(70, None, None, None), (70, "", None, None)]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "removed", "n_words")
    )
    expected = [
        (doc_id, text) for doc_id, text, *_ in rows if doc_id not in (9, 60, 109, 111)
    ]
    expected += [(9, "again "), (60, ""), (60, ""), (109, ""), (111, "")]
    assert sorted(collect_sorted_rows(result_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text))
        for row in result_df.collect()
    )
    assert_conflicting_columns_unchanged(result_df)


def test_rejects_duplicate_doc_id_with_different_texts(spark):
    text = prose(2, 30)
    rows = [
        (50, text, None, None),
        (60, text, None, None),
        (60, "shorter text", None, None),
    ]
    with pytest.raises(ValueError, match="share the doc_id 60"):
        remove_repeated_passages(documents(spark, rows))

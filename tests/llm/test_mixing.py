"""Tests for source mixing: hand-computed targets, sampling rates and rounding."""

import math
import random
from collections import Counter, defaultdict

import pytest

from sparkmine.llm import queries
from sparkmine.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    assert_no_python_udfs,
    documents,
    generated,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_dir, create_df, get_physical_plan, collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def assert_balanced(rows, max_copies=3):
    """Assert that a source's rates follow a single capped exponential tilt and meet its target.

    After rounding to whole copies, the total size must be within half the largest document of the target.
    """
    target = rows[0].target
    assert sum(row.size * row.rate for row in rows) == pytest.approx(target, rel=1e-4)
    tilts = [
        math.log(row.rate) / row.size for row in rows if 1e-200 < row.rate < max_copies
    ]
    assert tilts == pytest.approx(tilts[:1] * len(tilts), abs=1e-12)
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= max_copies
        for row in rows
    )
    assert (
        abs(sum(row.size * row.copies for row in rows) - target)
        <= max(row.size for row in rows) / 2
    )


def reference_rates(rows, max_copies=3):
    """Compute a source's sampling rates, solving for the tilt by bisection only."""
    low, high = -50.0, 50.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = [math.exp(min(tilt * row.size, math.log(max_copies))) for row in rows]
        is_below_target = (
            sum(row.size * rate for row, rate in zip(rows, rates)) < rows[0].target
        )
        low, high = (tilt, high) if is_below_target else (low, tilt)
    return rates


def test_generated_documents_match_reference_rates(spark):
    docs = {doc["doc_id"]: doc for doc in generated("documents")}
    mix_df = queries.source_mix(spark, data_dir("sf0.01"))
    rows_by_source = defaultdict(list)
    for row in mix_df.collect():
        assert (row.size, row.taken) == (
            len(split_words(docs[row.doc_id]["text"])),
            row.size * row.copies,
        )
        rows_by_source[docs[row.doc_id]["source"]].append(row)
    total_size = sum(rows[0].source_size for rows in rows_by_source.values())
    weights = {
        source: rank % 3 + 1 for rank, source in enumerate(sorted(rows_by_source))
    }
    for source, rows in rows_by_source.items():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert rows[0].target == pytest.approx(
            total_size * weights[source] / sum(weights.values())
        )
        assert_balanced(rows)
        assert [row.rate for row in rows] == pytest.approx(
            reference_rates(rows), abs=2e-3
        )
    assert_no_python_udfs(get_physical_plan(mix_df))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_plan_redistributes_excess_from_capped_targets_and_is_deterministic(spark):
    word_counts = {"B": 7_000, "a": 100, "z": 1_100, "é": 1_800, "😀": 0, None: 1_000}
    sources = [
        source
        for source, total in word_counts.items()
        for _ in range(max(total // 20, 1))
    ]
    rows = [
        (i, "w " * (10 + 20 * (i % 2)) if word_counts[name] else None, None, name)
        for i, name in enumerate(sources)
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    docs = documents(spark, rows)
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    assert dict(collect_sorted_rows(weights)) == dict(
        zip(word_counts, (1, 2, 3, 1, 2, 3))
    )

    # "😀" and "a" hit their caps first. Redistributing their excess caps the null source, and then "z".
    targets = {source: 3 * sizes[source] for source in ("😀", "a", None, "z")}
    targets |= dict.fromkeys("Bé", (sizes.total() - sum(targets.values())) / 2)
    plan_rows = plan_mix(docs, weights).collect()
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    for source in word_counts:
        assert_balanced([row for row in plan_rows if row.source == source])
    assert sorted(
        plan_mix(documents(spark, rows[::-1], 5), weights).collect()
    ) == sorted(plan_rows)


def test_newton_solver_converges_for_extreme_ratios_and_sizes(spark):
    rng = random.Random(8)
    ratios = {
        "tiny": 1e-5,
        "half": 0.5,
        "same": 1.0,
        "nearly full": 4.9995,
        "alone": 1.7,
        "unwanted": 0.0,
    }
    sizes = {
        source: [1, 30_000, *(int(rng.lognormvariate(3, 2)) + 1 for _ in range(60))]
        for source in ratios
    }
    sizes |= {"alone": [10], "unlisted": [5]}
    rows = [
        (rng.getrandbits(60), "w " * size, None, source)
        for source in sizes
        for size in sizes[source]
    ]
    targets = {source: ratio * sum(sizes[source]) for source, ratio in ratios.items()}
    budget = sum(targets.values()) / sum(map(sum, sizes.values()))
    plan_rows = plan_mix(
        documents(spark, rows),
        create_df(spark, list(targets.items()), WEIGHTS_SCHEMA),
        budget,
        5,
    ).collect()
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        targets | {"unlisted": 0}
    )
    for source in sizes:
        assert_balanced([row for row in plan_rows if row.source == source], 5)


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = [(i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "the same row", None, None)
    ] * 4
    docs = with_conflicting_columns(documents(spark, rows), "size", "copies", "rate")
    weights = assign_cyclic_weights(docs, (1,))
    mixed_df = mix_sources(docs, weights)
    plan_df = plan_mix(docs, weights)
    assert mixed_df.columns == docs.columns
    assert_conflicting_columns_unchanged(mixed_df, "size", "copies", "rate")
    assert all(row.size == len(split_words(row.text)) for row in plan_df.collect())
    copies = Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
    assert copies == Counter(
        doc_id
        for doc_id, count in collect_sorted_rows(plan_df, "doc_id", "copies")
        for _ in range(count)
    )
    assert [copies[doc_id] for doc_id in (None, 0, 1, 2, len(EDGE_CASE_TEXTS) - 1)] == [
        12,
        0,
        0,
        0,
        1,
    ]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(
            documents(spark, [(1, "a", None, "s")]),
            create_df(spark, [("s", -1.0)], WEIGHTS_SCHEMA),
        )

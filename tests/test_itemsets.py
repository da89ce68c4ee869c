"""Tests for frequent itemset mining and support counting, comparing every code path with brute force."""

import random
from collections import Counter
from itertools import chain, combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import sort_array

from sparkmine.cli import main
from sparkmine.jobs.itemsets import ItemsetStore, report_itemsets
from sparkmine.kernels.bitmaps import count_itemset_support, frequent_sets
from sparkmine.operators.itemsets import mining
from sparkmine.operators.itemsets.analysis import (
    estimated_itemsets,
    sampled_itemsets,
    verified_candidates,
)
from sparkmine.operators.itemsets.baskets import (
    Baskets,
    SupportRule,
    build_baskets,
    valid_items,
)
from sparkmine.operators.itemsets.counting import ItemsetCounter, count_itemsets
from sparkmine.operators.itemsets.mining import frequent_itemsets
from sparkmine.plans.itemsets import approx_frequent_itemsets
from sparkmine.sources.tables import BASKET_ITEMS_SCHEMA, read_table
from tests.support import data_dir, create_df, read_report_text, collect_sorted_rows

BASKET_FILE = "1,a\n1,b\n1,c\n2,a\n2,b\n2,a\n3,a\n3,c,ignored\n4,a\n4,b\n4,c\n5,d\n"

small_baskets = st.lists(
    st.frozensets(st.integers(0, 7)).map(sorted), min_size=1, max_size=150
)


def count_subsets(baskets) -> Counter:
    subsets = (
        combinations(sorted(set(basket)), size)
        for basket in baskets
        for size in range(1, len(basket) + 1)
    )
    return Counter(chain.from_iterable(subsets))


def frequent(baskets, min_support: int) -> dict[tuple, int]:
    return {
        items: count
        for items, count in count_subsets(baskets).items()
        if count >= min_support
    }


def collect_itemsets_as_dict(
    itemsets_df, value_col: str = "support"
) -> dict[tuple, int]:
    rows = itemsets_df.collect()
    support_by_itemset = {tuple(row["items"]): row[value_col] for row in rows}
    assert len(support_by_itemset) == len(rows)
    return support_by_itemset


def create_baskets_df(spark, baskets, first_id: int = 0):
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets, first_id)
        for item in basket
    ]
    return create_df(spark, rows, BASKET_ITEMS_SCHEMA)


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    """Return random baskets with one hot item. A third are duplicates, and three contain nearly every item."""
    rng = random.Random(5)
    items = ["hot", "10", "2", "a", "A", "b ", "é", "😀", "x:y", "rare", "rarer"]
    random_baskets = [
        rng.choices(
            items, [12, 6, 5, 4, 3, 3, 2, 2, 2, 0.5, 0.2], k=rng.randrange(1, 9)
        )
        for _ in range(100)
    ]
    return (
        random_baskets
        + [["hot", "2", "é"]] * 50
        + [items * 20, items[1:] * 3, items[:-2] * 2]
    )


@given(small_baskets, st.integers(1, 20))
@settings(deadline=None, database=None)
def test_single_block_mining_matches_brute_force(block, min_support):
    actual = {
        tuple(items): count
        for items, count in frequent_sets(
            pa.array(block, pa.list_(pa.int64())), min_support
        )
    }
    assert actual == frequent(block, min_support)


@given(small_baskets, st.sampled_from([100, 1 << 30]))
@settings(deadline=None, database=None)
def test_single_block_counting_matches_brute_force(block, max_bits):
    itemsets_by_size = [list(combinations(range(9), size)) for size in (1, 2, 4)]
    with patch("sparkmine.kernels.bitmaps.MAX_BLOCK_BITS", max_bits):
        counts = count_itemset_support(
            pa.array(block, pa.list_(pa.int32())),
            [np.array(itemsets) for itemsets in itemsets_by_size],
            9,
        )
    assert list(counts) == list(
        map(count_subsets(block).__getitem__, chain(*itemsets_by_size))
    )


@pytest.mark.parametrize(
    ("oversized_above", "task_entries"),
    [(5000, 10**6), (5000, 120), (5000, 1), (10, 10**6), (5, 120)],
    ids=[
        "in tasks",
        "heavy prefixes split",
        "all on the cluster",
        "a few bitmaps",
        "many bitmaps and heavy prefixes",
    ],
)
def test_mining_matches_brute_force(spark, baskets, oversized_above, task_entries):
    itemsets_df = frequent_itemsets(
        Baskets.of(create_baskets_df(spark, baskets), oversized_above), 8, task_entries
    )
    assert collect_itemsets_as_dict(itemsets_df) == frequent(baskets, 8)


def test_oversized_baskets_exceeding_min_support_skip_in_task_mining(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "sparkmine.operators.itemsets.huge_baskets.ITEMS_PER_RANGE", 300
    )
    # Each item is in five of the twelve baskets, and at most one other item is in the same five.
    baskets_by_item = [*combinations(range(12), 5), *combinations(range(6), 5)]
    oversized_baskets = [
        [
            f"{item:03}"
            for item, basket_ids in enumerate(baskets_by_item)
            if basket_id in basket_ids
        ]
        for basket_id in range(12)
    ]
    with patch.object(
        mining, "_finish_in_tasks", wraps=mining._finish_in_tasks
    ) as finish_spy:
        actual = collect_itemsets_as_dict(
            frequent_itemsets(
                Baskets.of(
                    create_baskets_df(spark, oversized_baskets), oversized_above=100
                ),
                5,
                20_000,
            )
        )
    frequent_pairs = [
        (f"{baskets_by_item.index(basket_ids):03}", str(792 + n))
        for n, basket_ids in enumerate(baskets_by_item[792:])
    ]
    assert actual == dict.fromkeys(
        [*((f"{item:03}",) for item in range(len(baskets_by_item))), *frequent_pairs], 5
    )
    assert all(call.args[0].isEmpty() for call in finish_spy.call_args_list)


def test_support_is_summed_across_regular_and_oversized_baskets(spark):
    rng = random.Random(6)
    oversized_baskets = [rng.sample("abcdefghijklmnop", 7) for _ in range(70)]
    all_baskets = (
        oversized_baskets
        + [rng.sample("ijklmnopqrst", 3) for _ in range(150)]
        + [["q", "r", "s", "i"]] * 17
    )
    dataset = Baskets.of(create_baskets_df(spark, all_baskets), oversized_above=6)
    assert collect_itemsets_as_dict(frequent_itemsets(dataset, 17)) == frequent(
        all_baskets, 17
    )
    assert collect_itemsets_as_dict(
        verified_candidates(dataset, 17, chunks=2).filter("is_frequent")
    ) == frequent(all_baskets, 17)


def test_build_baskets_does_not_truncate_oversized_baskets(spark, baskets):
    baskets_df = build_baskets(
        Baskets.of(create_baskets_df(spark, baskets), oversized_above=10)
    )
    expected = {
        str(basket_id): (sorted(set(basket)), len(basket))
        for basket_id, basket in enumerate(baskets)
    }
    assert {row.basket_id: row[1:] for row in baskets_df.collect()} == expected


def test_mining_matches_fp_growth(spark):
    dataset = Baskets.of(
        valid_items(read_table(spark, data_dir("sf0.01"), "basket_items"))
    )
    fp_growth_df = (
        FPGrowth(minSupport=19.5 / dataset.count)
        .fit(build_baskets(dataset))
        .freqItemsets
    )
    assert collect_itemsets_as_dict(
        frequent_itemsets(dataset, 20)
    ) == collect_itemsets_as_dict(
        fp_growth_df.withColumn("items", sort_array("items")), "freq"
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0], ids=["broadcast", "joined"])
def test_candidate_counting_matches_brute_force(spark, baskets, max_broadcast_bytes):
    itemsets = [
        *combinations(["10", "2", "hot", "rarer", "unseen", "é"], 3),
        ("hot",),
        ("unseen",),
    ]
    candidates_df = create_df(
        spark, [(list(items),) for items in itemsets], "items array<string>"
    )
    expected_counts = count_subsets(baskets)
    counts_df = count_itemsets(
        create_baskets_df(spark, baskets), candidates_df, max_broadcast_bytes
    )
    assert collect_itemsets_as_dict(counts_df) == {
        items: expected_counts[items] for items in itemsets
    }
    counter = ItemsetCounter(candidates_df, max_broadcast_bytes)
    matches_df = counter.holders(create_baskets_df(spark, baskets)).join(
        counter.candidates, "set_no"
    )
    expected = [
        (str(n), list(items))
        for n, basket in enumerate(baskets)
        for items in itemsets
        if {*items} <= {*basket}
    ]
    assert collect_sorted_rows(matches_df, "basket_id", "items") == sorted(expected)


@pytest.mark.parametrize("method", ["projection", "son"])
def test_report_spans_multiple_part_files(spark, as_on_a_cluster, tmp_path, method):
    (tmp_path / "baskets").write_text(BASKET_FILE)
    main(
        [
            "itemsets",
            f"{tmp_path}/baskets",
            "2",
            f"{tmp_path}/out",
            "--method",
            method,
            "--chunks",
            "1",
        ]
    )
    assert (
        read_report_text(tmp_path / "out")
        == "(a), (b), (c)\n\n(a, b), (a, c), (b, c)\n\n(a, b, c)"
    )


def test_report_is_empty_if_nothing_is_frequent(spark, tmp_path):
    (tmp_path / "baskets").write_text(BASKET_FILE)
    assert (
        report_itemsets(spark, f"{tmp_path}/baskets", 5, f"{tmp_path}/out").collect()
        == []
    )
    assert (tmp_path / "out").is_dir() and read_report_text(tmp_path / "out") == ""


def test_support_rule_rounds_up():
    assert [
        SupportRule().threshold(num_baskets) for num_baskets in (0, 30_000, 30_001)
    ] == [30, 30, 31]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_query_finds_high_support_itemsets_with_exact_counts(spark, scale):
    dataset = Baskets.of(
        valid_items(read_table(spark, data_dir(scale), "basket_items"))
    )
    exact = {
        ",".join(items): support
        for items, support in collect_itemsets_as_dict(
            frequent_itemsets(dataset)
        ).items()
    }
    actual = {
        row.itemset: row.estimated_support
        for row in approx_frequent_itemsets(spark, data_dir(scale)).collect()
    }
    high_support_itemsets = [
        items
        for items, support in exact.items()
        if support >= 1.25 * SupportRule().threshold(dataset.count)
    ]
    assert actual.items() <= exact.items()
    assert (
        sum(items in actual for items in high_support_itemsets)
        >= 0.99 * len(high_support_itemsets)
        > 0
    )


def test_high_min_support_uses_small_sample(spark):
    dataset = Baskets.of(
        valid_items(read_table(spark, data_dir("sf0.1"), "basket_items"))
    )
    exact = collect_itemsets_as_dict(frequent_itemsets(dataset, 700))
    with patch(
        "sparkmine.operators.itemsets.analysis.frequent_itemsets",
        wraps=frequent_itemsets,
    ) as mining_spy:
        actual = collect_itemsets_as_dict(sampled_itemsets(dataset, 700))
    assert mining_spy.call_args.args[0].count == pytest.approx(
        dataset.count / 8, rel=0.05
    )
    assert (
        {entry for entry in exact.items() if entry[1] >= 875}
        <= actual.items()
        <= exact.items()
    )


def test_sample_estimates_are_close_to_exact_support(spark):
    items_df = valid_items(read_table(spark, data_dir("sf0.1"), "basket_items"))
    dataset = Baskets.of(items_df)
    exact = collect_itemsets_as_dict(frequent_itemsets(dataset, 250))
    with patch(
        "sparkmine.operators.itemsets.analysis.frequent_itemsets",
        wraps=frequent_itemsets,
    ) as mining_spy:
        estimated = collect_itemsets_as_dict(estimated_itemsets(items_df, 500))
    assert mining_spy.call_args.args[0].count == pytest.approx(
        dataset.count / 3, rel=0.05
    )
    assert (
        set()
        < {items for items, support in exact.items() if support >= 625}
        <= estimated.keys()
        <= exact.keys()
    )
    assert estimated == pytest.approx(
        {items: exact[items] for items in estimated}, rel=0.25
    )


@pytest.mark.parametrize("content", [BASKET_FILE, ""], ids=["few baskets", "none"])
def test_estimate_matches_exact_report_for_small_input(spark, tmp_path, content):
    (tmp_path / "baskets").write_text(content)
    for method in ("projection", "estimate"):
        main(
            [
                "itemsets",
                f"{tmp_path}/baskets",
                "2",
                f"{tmp_path}/{method}",
                "--method",
                method,
            ]
        )
    assert read_report_text(tmp_path / "estimate") == read_report_text(
        tmp_path / "projection"
    )


def test_rejects_too_many_chunks_for_min_support(spark, baskets):
    with pytest.raises(ValueError, match="fewer chunks"):
        verified_candidates(Baskets.of(create_baskets_df(spark, baskets)), 7)


def test_suggest_command_writes_item_suggestions(spark, tmp_path):
    (tmp_path / "baskets").write_text(BASKET_FILE)
    main(["suggest", f"{tmp_path}/baskets", "2", "0.7", f"{tmp_path}/out"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("2", "c", 0.75, 1),
        ("3", "b", 0.75, 1),
    ]
    main(["suggest", f"{tmp_path}/baskets", "9", "0.7", f"{tmp_path}/none"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/none")) == []


def test_merge_reports_itemset_trends_and_is_idempotent(spark, tmp_path):
    old_baskets = [["a", "b"], ["a", "b"], ["a"], ["c"]]
    new_baskets = [["a", "c"], ["d"], ["d"], ["d", "a"]]
    store = ItemsetStore(spark, str(tmp_path), SupportRule(one_in=2, at_least=1))
    store.merge(create_baskets_df(spark, old_baskets), "old")
    trends_df = store.merge(create_baskets_df(spark, new_baskets, first_id=2), "added")
    assert {tuple(row["items"]): row[1:] for row in trends_df.collect()} == {
        ("a",): (3, 4, "stayed"),
        ("b",): (2, 2, "left"),
        ("a", "b"): (2, 2, "left"),
        ("d",): (0, 3, "entered"),
    }
    stored_row_count = store.baskets.read().count()
    for batch_id in ("added", "added-again"):
        with patch(
            "sparkmine.jobs.itemsets.frequent_itemsets",
            side_effect=AssertionError("nothing new to mine"),
        ):
            store.merge(create_baskets_df(spark, new_baskets, first_id=2), batch_id)
        assert store.baskets.read().count() == stored_row_count
        assert collect_itemsets_as_dict(store.frequent_sets()) == {("a",): 4, ("d",): 3}


def test_replicated_row_keeps_only_its_heavy_items_assigned_to_the_group(spark):
    schema = "prefix array<bigint>, tail array<bigint>, groups int, heavy array<bigint>"
    planned_df = spark.createDataFrame(
        [([], [1, 2, 11, 12, 13], 2, list(range(10, 900)))], schema
    )
    assert collect_sorted_rows(
        mining._replicate_to_groups(planned_df), "group", "heavy", "tail"
    ) == [
        (0, [12], [2, 11, 12, 13]),
        (1, [11, 13], [1, 2, 11, 12, 13]),
    ]
